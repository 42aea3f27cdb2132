"""Merging overlapping exported metric windows into canonical series.

Exported metric files hold matrices: a list of series, each a label set and a
list of ``(ts, value)`` points, values kept as text. Neighbouring windows share
samples, sometimes with different values. Samples are flattened to one row per
point, keyed by a canonical series key (the labels as sorted JSON), and the last
copy by (window name, series position, point position) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import labels_json

FILE_KEY = ["run_id", "day", "metric"]
SERIES_KEY = FILE_KEY + ["series_key"]
SAMPLE_KEY = SERIES_KEY + ["ts_s"]


def flatten_series(files: DataFrame) -> DataFrame:
    """One row per series of every metric file, with its position and canonical key.

    Error files carry a null series list and give no rows.
    """
    s = files.select(
        "run_id", "day", "window", "metric", "status", F.posexplode("series").alias("series_pos", "s")
    )
    return s.select(
        "run_id",
        "day",
        "window",
        "metric",
        "status",
        "series_pos",
        labels_json("s.labels").alias("series_key"),
        F.col("s.labels").alias("labels"),
        F.col("s.points").alias("points"),
    )


def flatten_points(files: DataFrame, label_of_metric: Column | None = None) -> DataFrame:
    """One row per exported point with a time: the series key, whole second and text value.

    ``label_of_metric``, an expression over ``metric`` naming a label, adds that
    label's value of the series as ``label_value`` (null when absent).
    """
    s = flatten_series(files)
    extra = []
    if label_of_metric is not None:
        hits = F.filter("labels", lambda e: e["key"] == label_of_metric)
        extra = [F.try_element_at(hits, F.lit(-1))["value"].alias("label_value")]
    p = s.select(
        "run_id",
        "day",
        "window",
        "metric",
        "series_key",
        "series_pos",
        *extra,
        F.posexplode("points").alias("point_pos", "p"),
    )
    return p.where(F.col("p.ts").isNotNull()).select(
        "run_id",
        "day",
        "window",
        "metric",
        "series_key",
        "series_pos",
        "point_pos",
        *(["label_value"] if extra else []),
        F.col("p.ts").cast("long").alias("ts_s"),
        F.col("p.value").alias("value"),
    )


def dedup_points(points: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Last copy per sample key; ``carry`` columns depend on the series key only and ride along."""
    return points.groupBy(*SAMPLE_KEY, *(carry or [])).agg(
        F.max_by("value", F.struct("window", "series_pos", "point_pos")).alias("value")
    )


def dedup_metric_samples(files: DataFrame) -> DataFrame:
    """One value per run, day, metric, series and second; the last exported copy wins.

    ``max_by`` over (window, series position, point position) is a partial
    aggregate: copies collapse map-side, then once more after the shuffle by
    sample key. Applying it to its own output changes nothing.
    """
    return dedup_points(flatten_points(files))


def canonical_metric_series(files: DataFrame) -> DataFrame:
    """One merged series per run, day, metric and label set, points in time order.

    Series seen only without points are kept with an empty point list. The
    labels are those of the series' last copy. A series' points for one day are
    gathered into one array, which is bounded by the seconds of a day.
    """
    series = flatten_series(files.where(F.col("status") == "success"))
    labels = series.groupBy(*SERIES_KEY).agg(
        F.max_by("labels", F.struct("window", "series_pos")).alias("labels")
    )
    points = (
        dedup_metric_samples(files)
        .groupBy(*SERIES_KEY)
        .agg(F.array_sort(F.collect_list(F.struct("ts_s", "value"))).alias("points"))
    )
    empty = F.array().cast("array<struct<ts_s:bigint,value:string>>")
    return labels.join(points, on=SERIES_KEY, how="left").select(
        *SERIES_KEY, "labels", F.coalesce("points", empty).alias("points")
    )


def metric_dedup_summary(files: DataFrame) -> DataFrame:
    """Per run, day and metric: files read, points read, unique points, duplicates removed, series."""
    file_counts = files.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("source_file_count"))
    windows = files.groupBy("run_id", "day").agg(F.sort_array(F.collect_set("window")).alias("source_windows"))
    src = flatten_points(files).groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("source_rows"))
    uniq = dedup_metric_samples(files).groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("unique_rows"))
    series = flatten_series(files).groupBy(*FILE_KEY).agg(F.count_distinct("series_key").alias("series_count"))
    out = (
        file_counts.join(src, FILE_KEY, "left")
        .join(uniq, FILE_KEY, "left")
        .join(series, FILE_KEY, "left")
        .join(windows, ["run_id", "day"], "left")
        .fillna(0, subset=["source_rows", "unique_rows", "series_count"])
    )
    return out.select(
        *FILE_KEY,
        "source_file_count",
        "source_rows",
        "unique_rows",
        (F.col("source_rows") - F.col("unique_rows")).alias("removed_duplicate_rows"),
        "series_count",
        "source_windows",
    )
