"""Writers for the prepared tables and the canonical metric documents.

Tables are written as partitioned Parquet (or CSV/JSON) with dynamic partition
overwrite, so rewriting one run replaces only that run's folders. The
canonical metric layer is written as one JSON matrix document per run, day and
metric, with the day's merge summary next to it as an index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import canonical_labels


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` below ``path``, replacing only the partitions it contains."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def metric_documents(series: DataFrame) -> DataFrame:
    """One matrix document per run, day and metric from canonical series, series ordered by key.

    A document holds every series of one metric and day, the unit a reader of
    the canonical layer asks for.
    """
    entry = F.struct(
        F.col("series_key"),
        F.struct(
            F.map_from_entries(canonical_labels("labels")).alias("metric"),
            F.transform("points", lambda p: F.array(p["ts_s"].cast("string"), p["value"])).alias("values"),
        ).alias("series"),
    )
    def by_key(a, b):
        return F.when(a["series_key"] < b["series_key"], -1).when(a["series_key"] > b["series_key"], 1).otherwise(0)

    docs = series.groupBy("run_id", "day", "metric").agg(F.array_sort(F.collect_list(entry), by_key).alias("s"))
    return docs.select(
        "run_id",
        "day",
        "metric",
        F.lit("success").alias("status"),
        F.struct(
            F.lit("matrix").alias("resultType"), F.transform("s", lambda e: e["series"]).alias("result")
        ).alias("data"),
    )


def write_canonical_metrics(series: DataFrame, summary: DataFrame, root: str) -> None:
    """Write matrix documents under ``root/metrics`` and the merge summary under ``root/metrics_summary``."""
    write_table(metric_documents(series), f"{root}/metrics", ["run_id", "day", "metric"], "json")
    write_table(summary, f"{root}/metrics_summary", ["run_id", "day"], "json")


def write_canonical_traces(assembled: DataFrame, root: str) -> None:
    """Write one trace per JSON line under ``root/traces``, by run, day and searched service.

    Within each folder the traces are ordered by their earliest span.
    """
    (
        assembled.repartition("run_id", "day", "searched_service")
        .sortWithinPartitions("trace_start_us", "trace_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "day", "searched_service")
        .json(f"{root}/traces")
    )


def write_request_series(series: DataFrame, path: str) -> None:
    """A CSV series per dataset with the header ``timestamp,request_count``; a long one has several files, in time order."""
    (
        series.repartitionByRange("dataset", "epoch_s")
        .sortWithinPartitions("dataset", "epoch_s")
        .select("dataset", "timestamp", "request_count")
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy("dataset")
        .csv(path)
    )


def write_schedule(schedule: DataFrame, path: str) -> None:
    """A CSV schedule per dataset: ``t_s,users,req_count,rps_avg`` with six decimals; a long one has several files, in time order."""
    (
        schedule.repartitionByRange("dataset", "t_s")
        .sortWithinPartitions("dataset", "t_s")
        .select("dataset", "t_s", "users", "req_count", F.format_string("%.6f", "rps_avg").alias("rps_avg"))
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy("dataset")
        .csv(path)
    )
