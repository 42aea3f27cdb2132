"""Readers for telemetry as it lies on disk: export trees, manifests, event logs, logs and CSVs.

The readers return the same tables the jobs consume (``metric_files``,
``trace_exports``, ``span_exports``, ``export_windows``, ``runs``,
``run_events``, ``log_lines``, ``request_series``, ``schedule_points``), so a
job can run on a fresh export tree as well as on stored tables.

Export tree layout below ``root``::

    exported/run_id=<run>/prom/<day>/<window>/<metric>.json     (+ meta.json)
    exported/run_id=<run>/jaeger/<day>/<service>/<window>/traces.json (+ meta.json)

Run, day, service, window and metric come from the file path
(``_metadata.file_path``). Each JSON file is one document (``multiLine``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PROM_DOC = (
    "status string, data struct<resultType:string, result:array<struct<metric:map<string,string>, "
    "values:array<array<string>>>>>"
)
JAEGER_DOC = (
    "data array<struct<traceID:string, spans:array<struct<traceID:string, spanID:string, operationName:string, "
    "references:array<struct<refType:string, traceID:string, spanID:string>>, startTime:bigint, duration:bigint, "
    "tags:array<struct<key:string, type:string, value:string>>, processID:string>>, "
    "processes:map<string, struct<serviceName:string>>, warnings:array<string>>>"
)
META_DOC = (
    "run_id string, scenario_id string, time_mode string, start_utc string, end_utc string, start_s bigint, "
    "end_s bigint, timeout_s int, namespace string, step_s int, window string, service string, `limit` int, "
    "start_us bigint, end_us bigint"
)
RUN_MANIFEST = (
    "run_id string, scenario_id string, status string, inject_start_utc string, inject_end_utc string, "
    "schedule_file string, requested_run_time string, workers int, profile string, launch_requested_utc string, "
    "process_exit_utc string, exit_code int"
)
RUN_EVENT = (
    "event string, utc string, run_id string, scenario_id string, schedule_file string, workers int, "
    "run_time string, shape_file string, shape_duration_s string, shape_spawn_rate string, exit_code int"
)

_PROM_PATH = r"run_id=([^/]+)/prom/([^/]+)/([^/]+)/([^/]+)\.json$"
_JAEGER_PATH = r"run_id=([^/]+)/jaeger/([^/]+)/([^/]+)/([^/]+)/[^/]+\.json$"


def _json(spark: SparkSession, schema: str, path: str) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", True).json(path).select("*", F.col("_metadata.file_path").alias("_path"))


def read_metric_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exported metric files as ``metric_files`` rows: one row per file, series in file order."""
    docs = _json(spark, PROM_DOC, f"{root}/exported/run_id=*/prom/*/*/*.json").where(
        ~F.col("_path").endswith("/meta.json")
    )

    def series(r):
        labels = F.transform(F.map_entries(r["metric"]), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
        points = F.transform(
            r["values"], lambda v: F.struct(v[0].cast("double").alias("ts"), v[1].alias("value"))
        )
        return F.struct(labels.alias("labels"), points.alias("points"))

    return docs.select(
        F.regexp_extract("_path", _PROM_PATH, 1).alias("run_id"),
        F.regexp_extract("_path", _PROM_PATH, 2).alias("day"),
        F.regexp_extract("_path", _PROM_PATH, 3).alias("window"),
        F.regexp_extract("_path", _PROM_PATH, 4).alias("metric"),
        F.coalesce(F.col("status"), F.lit("error")).alias("status"),
        F.when(F.col("status") == "success", F.transform(F.col("data.result"), series)).alias("series"),
    )


def read_trace_exports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Exported trace files as (``trace_exports``, ``span_exports``) rows with their positions."""
    docs = _json(spark, JAEGER_DOC, f"{root}/exported/run_id=*/jaeger/*/*/*/traces.json")
    base = docs.select(
        F.regexp_extract("_path", _JAEGER_PATH, 1).alias("run_id"),
        F.regexp_extract("_path", _JAEGER_PATH, 2).alias("day"),
        F.regexp_extract("_path", _JAEGER_PATH, 3).alias("searched_service"),
        F.regexp_extract("_path", _JAEGER_PATH, 4).alias("window"),
        F.posexplode("data").alias("trace_pos", "t"),
    )
    key = ["run_id", "day", "searched_service", "window", "trace_pos"]
    traces = base.select(
        *key,
        F.col("t.traceID").alias("trace_id"),
        F.transform(
            F.map_entries(F.coalesce(F.col("t.processes"), F.create_map().cast("map<string,struct<serviceName:string>>"))),
            lambda e: F.struct(e["key"].alias("process_id"), e["value"]["serviceName"].alias("service_name")),
        ).alias("processes"),
        F.col("t.warnings").alias("warnings"),
    )
    spans = base.select(*key, F.col("t.traceID").alias("trace_id"), F.posexplode("t.spans").alias("span_pos", "s")).select(
        *key,
        "span_pos",
        "trace_id",
        F.col("s.spanID").alias("span_id"),
        F.col("s.processID").alias("process_id"),
        F.col("s.operationName").alias("operation_name"),
        F.col("s.startTime").alias("start_time_us"),
        F.col("s.duration").alias("duration_us"),
        F.transform(
            "s.references",
            lambda r: F.struct(r["refType"].alias("ref_type"), r["traceID"].alias("trace_id"), r["spanID"].alias("span_id")),
        ).alias("references"),
        F.col("s.tags").alias("tags"),
    )
    return traces, spans


def read_export_meta(spark: SparkSession, root: str) -> DataFrame:
    """Export sidecars (``meta.json``) as ``export_windows`` rows."""
    prom = _json(spark, META_DOC, f"{root}/exported/run_id=*/prom/*/*/meta.json").select(
        "*",
        F.lit("prom").alias("source"),
        F.regexp_extract("_path", r"/prom/([^/]+)/([^/]+)/meta\.json$", 1).alias("day"),
        F.regexp_extract("_path", r"/prom/([^/]+)/([^/]+)/meta\.json$", 2).alias("dir_window"),
        F.col("window").alias("rate_window"),
    )
    jaeger = _json(spark, META_DOC, f"{root}/exported/run_id=*/jaeger/*/*/*/meta.json").select(
        "*",
        F.lit("jaeger").alias("source"),
        F.regexp_extract("_path", r"/jaeger/([^/]+)/([^/]+)/([^/]+)/meta\.json$", 1).alias("day"),
        F.regexp_extract("_path", r"/jaeger/([^/]+)/([^/]+)/([^/]+)/meta\.json$", 3).alias("dir_window"),
        F.lit(None).cast("string").alias("rate_window"),
    )
    both = prom.unionByName(jaeger)
    return both.select(
        F.coalesce(F.col("run_id"), F.regexp_extract("_path", r"run_id=([^/]+)/", 1)).alias("run_id"),
        "source",
        "day",
        F.col("dir_window").alias("window"),
        "scenario_id",
        "time_mode",
        "start_utc",
        "end_utc",
        "start_s",
        "end_s",
        "timeout_s",
        F.when(F.col("source") == "prom", F.col("namespace")).alias("namespace"),
        F.when(F.col("source") == "prom", F.col("step_s")).alias("step_s"),
        "rate_window",
        F.when(F.col("source") == "jaeger", F.col("service")).alias("service"),
        F.col("limit").alias("trace_limit"),
        "start_us",
        "end_us",
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Run manifests (one JSON document per file) as ``runs`` rows."""
    return spark.read.schema(RUN_MANIFEST).option("multiLine", True).json(path)


def read_run_events(spark: SparkSession, path: str) -> DataFrame:
    """The append-only run event log (JSON lines) as ``run_events`` rows."""
    return spark.read.schema(RUN_EVENT).json(path)


def numbered_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based, per file) to rows read in file order.

    Rows of one file split over several partitions are numbered from per-
    partition counts and running offsets, so no file is numbered in one task.
    """
    tagged = df.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    parts = tagged.groupBy("_file", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    w = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_file", "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    j = tagged.join(offsets, ["_file", "_part"])
    return j.withColumn("line_no", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_id", "_first", "_offset"
    )


def read_access_logs(spark: SparkSession, path: str, source: str | None = None, glob: str = "*") -> DataFrame:
    """Access-log files as ``log_lines`` rows; compressed copies (``.gz``) are not read.

    ``source`` names the log source; by default it is the folder holding the file.
    """
    lines = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .text(path)
        .where(~F.col("_metadata.file_name").endswith(".gz"))
        .select(F.col("value"), F.col("_metadata.file_path").alias("_file"))
    )
    numbered = numbered_lines(lines)
    src = F.lit(source) if source else F.regexp_extract("_file", r"([^/]+)/[^/]+$", 1)
    return numbered.select(
        F.regexp_extract("_file", r"([^/]+/[^/]+)$", 1).alias("file_name"), "line_no", src.alias("source"), "value"
    )


def read_request_series(spark: SparkSession, path: str) -> DataFrame:
    """Per-second request CSVs (``timestamp,request_count``) as ``request_series`` rows; the folder names the dataset."""
    df = (
        spark.read.option("header", True)
        .option("recursiveFileLookup", True)
        .schema("timestamp string, request_count bigint")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    return df.select(
        F.regexp_extract("_file", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.regexp_extract("_file", r"([^/]+)/[^/]+$", 1).alias("dataset"),
        "timestamp",
        "request_count",
    )


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Schedule CSVs (``t_s,users,...``) as ``schedule_points`` rows with their position in the file."""
    df = (
        spark.read.option("header", True)
        .schema("t_s double, users double")
        .csv(path)
        .select("t_s", "users", F.col("_metadata.file_path").alias("_file"))
    )
    numbered = numbered_lines(df)
    return numbered.select(
        F.regexp_extract("_file", r"([^/]+/[^/]+)$", 1).alias("schedule_file"),
        (F.col("line_no") - 1).cast("int").alias("point_pos"),
        "t_s",
        "users",
    )
