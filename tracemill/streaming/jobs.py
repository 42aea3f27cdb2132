"""Structured Streaming jobs over newly landing export, sample, log and event files.

Every job reads its input folder with ``readStream`` (each new Parquet file is
picked up once), processes micro-batches and keeps its progress in a
checkpoint under ``location``. Batches write to their own ``batch_id=<n>``
folder or overwrite exactly the partitions they recompute, so a batch that is
replayed after a failure leaves the same result. Each function runs what is
available now, stops, and returns the current result table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ..functions.columns import utc_text_to_micros
from ..operators import metric_exports as mx
from ..operators import runs as rn
from ..operators import service_metrics as sm
from ..operators import timeseries as ts
from ..operators import traffic as tf
from .common import by_folder, file_stream, read_if_present, run_available, write_batch


def read_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType,
    keys: DataFrame,
    batch_id: int,
    key_types: dict | None = None,
) -> DataFrame:
    """Rows of the stored batches up to ``batch_id`` in the partitions named by ``keys``.

    ``keys`` (a few rows per batch: the runs and days or hours it touched) is
    turned into a partition filter on each column, so other folders are not read,
    and a join picks the exact combinations, however many there are.
    Partition columns are declared, not inferred, so ids keep their text form.
    """
    names = keys.columns
    fields = [f for f in schema.fields if f.name not in names]
    fields += [StructField(n, (key_types or {}).get(n, StringType())) for n in names]
    fields.append(StructField("batch_id", LongType()))
    wanted = [tuple(r) for r in keys.collect()]
    if not wanted:
        return spark.createDataFrame([], StructType(fields)).drop("batch_id")
    stored = spark.read.schema(StructType(fields)).parquet(table).where(F.col("batch_id") <= batch_id)
    for n, values in zip(names, zip(*wanted)):
        stored = stored.where(F.col(n).isin(*set(values)))
    exact = spark.createDataFrame(wanted, StructType([f for f in fields if f.name in names]))
    return stored.join(F.broadcast(exact), names, "left_semi").drop("batch_id")


# ---------------------------------------------------------------- access logs


def stream_log_request_counts(spark: SparkSession, lines_path: str, location: str, max_files: int | None = None) -> DataFrame:
    """Requests per source and absolute second, counted as log files land.

    Each batch writes its own partial counts; the result sums them. Partials
    need no streaming state, and a replayed batch overwrites its own folder,
    so every file is counted exactly once across restarts.
    """
    partials = f"{location}/partials"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = tf.parse_log_time(tf.log_lines_in_scope(batch)).where(F.col("epoch_s").isNotNull())
        counts = parsed.groupBy(F.col("source").alias("dataset"), "epoch_s").agg(F.count(F.lit(1)).alias("request_count"))
        write_batch(counts, partials, batch_id)

    run_available(file_stream(spark, lines_path, max_files), f"{location}/checkpoint", process)
    done = read_if_present(spark, partials)
    if done is None:
        schema = "dataset string, epoch_s bigint, request_count bigint"
        return spark.createDataFrame([], schema)
    return done.groupBy("dataset", "epoch_s").agg(F.sum("request_count").cast("long").alias("request_count"))


# ---------------------------------------------------------------- run events

EVENT_COLUMNS = [
    "event",
    "utc",
    "run_id",
    "scenario_id",
    "schedule_file",
    "workers",
    "run_time",
    "shape_file",
    "shape_duration_s",
    "shape_spawn_rate",
    "exit_code",
]


def stream_run_events(spark: SparkSession, events_path: str, location: str, max_files: int | None = None) -> DataFrame:
    """Each distinct event line once, with its parsed UTC time, across restarts.

    Streaming deduplication on all columns keeps the seen lines in the
    checkpointed state; the Parquet file sink commits each batch exactly once.
    """
    out = f"{location}/events"
    stream = file_stream(spark, events_path, max_files).select(*EVENT_COLUMNS).dropDuplicates()
    stream = stream.withColumn("event_time", F.timestamp_micros(utc_text_to_micros("utc")))
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{location}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select(*EVENT_COLUMNS, "event_time")


# ---------------------------------------------------------------- spans

SPAN_KEY = ["run_id", "day", "searched_service", "trace_id", "span_id"]
SPAN_PAYLOAD = ["window", "process_id", "start_time_us", "duration_us", "trace_pos", "span_pos"]


def stream_span_dedup(spark: SparkSession, spans_path: str, location: str, max_files: int | None = None) -> DataFrame:
    """Each span key once as trace slices land; within a batch the first copy in window order wins.

    A batch keeps its first copy per key, drops keys already emitted by earlier
    batches of the same run, day and searched service (reading only those
    partitions), and writes the rest to its own batch folder.
    """
    emitted = f"{location}/emitted"

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.where(F.col("trace_id").isNotNull() & F.col("span_id").isNotNull())
        first = b.groupBy(*SPAN_KEY).agg(
            F.min_by(F.struct(*SPAN_PAYLOAD), F.struct("window", "trace_pos", "span_pos")).alias("p")
        ).select(*SPAN_KEY, "p.*")
        touched = first.select("run_id", "day", "searched_service").distinct()
        if batch_id > 0:
            seen = read_partitions(spark, emitted, first.schema, touched, batch_id - 1).select(*SPAN_KEY)
            first = first.join(seen, SPAN_KEY, "left_anti")
        write_batch(first, emitted, batch_id, ["run_id", "day", "searched_service"])

    run_available(file_stream(spark, spans_path, max_files), f"{location}/checkpoint", process)
    cols = SPAN_KEY + ["window", "process_id", "start_time_us", "duration_us"]
    source = spark.read.parquet(spans_path).schema
    parts = ["run_id", "day", "searched_service"]
    fields = [source[c] for c in SPAN_KEY + SPAN_PAYLOAD if c not in parts]
    fields += [StructField(c, StringType()) for c in parts] + [StructField("batch_id", LongType())]
    try:
        done = spark.read.schema(StructType(fields)).parquet(emitted)
    except AnalysisException:
        return spark.read.parquet(spans_path).select(*cols).limit(0)
    return done.select(*cols)


# ---------------------------------------------------------------- metric windows

METRIC_RESULT = StructType(
    [
        StructField("metric", StringType()),
        StructField("series_key", StringType()),
        StructField("ts_s", LongType()),
        StructField("value", StringType()),
        StructField("run_id", StringType()),
        StructField("day", StringType()),
    ]
)


def stream_metric_samples(spark: SparkSession, files_path: str, location: str, max_files: int | None = None) -> DataFrame:
    """Merged metric samples kept current as export windows land, in any order.

    Each batch stores its flattened points, then recomputes the merge for every
    run and day it touches from all points stored for them and overwrites just
    those partitions of the result. The last copy by window order wins however
    late a window arrives; progress is committed only after the write.
    """
    store = f"{location}/points"
    result = f"{location}/samples"

    def process(batch: DataFrame, batch_id: int) -> None:
        pts = mx.flatten_points(batch)
        write_batch(pts, store, batch_id, ["run_id", "day"])
        touched = pts.select("run_id", "day").distinct()
        stored = read_partitions(spark, store, pts.schema, touched, batch_id)
        merged = mx.dedup_points(stored)
        (
            by_folder(merged.select("metric", "series_key", "ts_s", "value", "run_id", "day"), ["run_id", "day"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "day")
            .parquet(result)
        )

    run_available(file_stream(spark, files_path, max_files), f"{location}/checkpoint", process)
    try:
        done = spark.read.schema(METRIC_RESULT).parquet(result)
    except AnalysisException:
        return spark.createDataFrame([], METRIC_RESULT).select("run_id", "day", "metric", "series_key", "ts_s", "value")
    return done.select("run_id", "day", "metric", "series_key", "ts_s", "value")


# ---------------------------------------------------------------- raw samples

RATE_RESULT = StructType(
    [
        StructField("t_s", LongType()),
        StructField("service", StringType()),
        StructField("value", DoubleType()),
        StructField("run_id", StringType()),
        StructField("hour", LongType()),
    ]
)


def stream_service_in_rps(
    spark: SparkSession, samples_path: str, runs: DataFrame, location: str, namespace: str = "ob", max_files: int | None = None
) -> DataFrame:
    """Incoming request rate per destination service and step, kept current as samples land.

    Each batch stores its raw rows, finds the run-hours whose steps its samples
    fall into, recomputes those hours from every stored sample of their windows
    and overwrites just those partitions. A late sample therefore updates its
    step however late it arrives; repeated rows count once.
    """
    store = f"{location}/raw"
    result = f"{location}/rates"
    grid = rn.run_steps(rn.run_catalog(runs))

    def process(batch: DataFrame, batch_id: int) -> None:
        raw = batch.where(F.col("name") == sm.REQUESTS).select(
            "run_id", "name", "labels", "ts_ms", "value", F.floor(F.col("ts_ms") / 3_600_000).cast("long").alias("hour")
        )
        write_batch(raw, store, batch_id, ["run_id", "hour"])
        hits = ts.series_samples(raw)
        steps = ts.steps_covering(hits, grid, 60).select(
            "run_id", F.floor((F.col("base_s") + F.col("step_s") * F.col("k")) / 3600).cast("long").alias("hour")
        ).distinct()
        # A step early in an hour also needs the last minute of the hour before.
        needed = steps.unionByName(steps.select("run_id", (F.col("hour") - 1).alias("hour"))).distinct()
        stored = read_partitions(spark, store, raw.drop("run_id", "hour").schema, needed, batch_id, {"hour": LongType()})
        stored = stored.drop("hour")
        window = stored.join(steps, "run_id").where(
            (F.col("ts_ms") > (F.col("hour") * 3600 - 60) * 1000) & (F.col("ts_ms") <= (F.col("hour") * 3600 + 3600) * 1000)
        ).drop("hour")
        ev = sm.Evaluator(window, grid)
        rates = sm.service_in_rps(ev, namespace)
        fresh = rates.withColumn("hour", F.floor(F.col("t_s") / 3600)).join(steps, ["run_id", "hour"], "left_semi")
        (
            by_folder(fresh.select("t_s", "service", "value", "run_id", "hour"), ["run_id", "hour"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "hour")
            .parquet(result)
        )

    run_available(file_stream(spark, samples_path, max_files), f"{location}/checkpoint", process)
    try:
        done = spark.read.schema(RATE_RESULT).parquet(result)
    except AnalysisException:
        return spark.createDataFrame([], RATE_RESULT).select("run_id", "t_s", "service", "value")
    return done.select("run_id", "t_s", "service", "value")
