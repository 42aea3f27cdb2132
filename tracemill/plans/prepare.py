"""Preparation jobs: exported metrics and traces to the run tables.

:func:`prepare` declares the whole lazy plan once -- merged metric samples, the
service-minute pivot, call edges, dependency features, trimming, day
deduplication and indexes. Each job below selects the piece it returns; Spark
reuses identical shuffle stages inside one plan, so shared inputs are scanned
and exchanged once per query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import metric_exports as mx
from ..operators import runs as rn
from ..operators import traces as tr
from ..sources.tables import materialize, read_table

APP_NAME = "application"


@dataclass
class Prepared:
    catalog: DataFrame
    bounds: DataFrame
    metric_files: DataFrame
    samples: DataFrame
    pivot: DataFrame
    pivot_trimmed: DataFrame
    edges: DataFrame
    edges_trimmed: DataFrame
    dependencies: DataFrame
    features_before_dedup: DataFrame
    index: DataFrame
    features: DataFrame
    edges_before_dedup: DataFrame
    edge_table: DataFrame


def prepare(
    spark: SparkSession,
    root: str,
    excluded: list[str] | None = None,
    namespace: str = "ob",
    scenario_override: str | None = None,
    materialized: bool = False,
) -> Prepared:
    """Declare every stage from the export tables under ``root`` to the run tables.

    With ``materialized``, the trimmed pivot and the trimmed call edges -- the
    two results every later stage branches from -- are computed once into the
    session's checkpoint folder instead of once per branch.
    """
    return prepare_frames(
        read_table(spark, root, "runs"),
        read_table(spark, root, "metric_files"),
        read_table(spark, root, "span_exports"),
        read_table(spark, root, "trace_exports"),
        excluded,
        namespace,
        scenario_override,
        materialized,
    )


def prepare_frames(
    runs: DataFrame,
    files: DataFrame,
    spans: DataFrame,
    traces: DataFrame,
    excluded: list[str] | None = None,
    namespace: str = "ob",
    scenario_override: str | None = None,
    materialized: bool = False,
) -> Prepared:
    """Declare every stage from the given run, metric-file, span and trace frames."""
    catalog = rn.run_catalog(runs, scenario_override)
    bounds = rn.run_effective_bounds(catalog)
    points = mx.flatten_points(files.where(F.col("metric").isin(*feat.METRIC_SPEC_NAMES)), feat.service_label_of_metric())
    samples = mx.dedup_points(points, ["label_value"])
    pivot = feat.pivot_service_minutes(samples, excluded, namespace)
    pivot_trimmed = feat.trim_to_bounds(pivot, bounds)
    edges = tr.call_edges_by_minute(tr.cross_service_calls(spans, traces, excluded, namespace))
    edges_trimmed = feat.trim_to_bounds(edges, bounds)
    if materialized:
        pivot_trimmed = materialize(pivot_trimmed)
        edges_trimmed = materialize(edges_trimmed)
    deps = feat.edge_dependency_features(edges_trimmed)
    before = feat.attach_dependencies(pivot_trimmed, deps)
    index = feat.service_index(pivot_trimmed)
    features = feat.service_minute_features(before, catalog, index)
    edges_kept = feat.edges_with_feature_days(edges_trimmed, pivot_trimmed)
    edge_table = feat.service_call_edge_minute(edges_kept, catalog, index)
    return Prepared(
        catalog=catalog,
        bounds=bounds,
        metric_files=files,
        samples=samples,
        pivot=pivot,
        pivot_trimmed=pivot_trimmed,
        edges=edges,
        edges_trimmed=edges_trimmed,
        dependencies=deps,
        features_before_dedup=before,
        index=index,
        features=features,
        edges_before_dedup=edges_kept,
        edge_table=edge_table,
    )


def dedup_metric_samples(spark: SparkSession, root: str) -> DataFrame:
    """One value per run, day, metric, series and second; the last exported copy wins."""
    return mx.dedup_metric_samples(read_table(spark, root, "metric_files"))


def canonical_metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Merged series per run, day, metric and label set with points in time order."""
    return mx.canonical_metric_series(read_table(spark, root, "metric_files"))


def metric_dedup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, points, unique points, removed duplicates and series per run, day and metric."""
    return mx.metric_dedup_summary(read_table(spark, root, "metric_files"))


def pivot_service_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen metric columns per run, export day, minute and service."""
    return prepare(spark, root).pivot


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar features of every minute that has service metrics."""
    return feat.calendar_features(prepare(spark, root).pivot)


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clean run rows with parsed injection times and resolved scenario."""
    return rn.run_catalog(read_table(spark, root, "runs"))


def run_effective_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Usable minute range of each run."""
    return rn.run_effective_bounds(rn.run_catalog(read_table(spark, root, "runs")))


def service_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense per-run service numbering shared by the feature and edge tables."""
    return prepare(spark, root).index


def edge_dependency_features(spark: SparkSession, root: str) -> DataFrame:
    """Upstream and downstream call summaries per run, day, minute and service."""
    return prepare(spark, root).dependencies


def service_minute_features(spark: SparkSession, root: str) -> DataFrame:
    """The main modelling table: one row per run, minute and service."""
    return prepare(spark, root, materialized=True).features


def service_minute_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metric columns of the main modelling table, from the metric exports alone, with each run's scenario."""
    catalog = run_catalog(spark, root)
    files = read_table(spark, root, "metric_files").where(F.col("metric").isin(*feat.METRIC_SPEC_NAMES))
    pivot = feat.pivot_service_minutes(mx.dedup_points(mx.flatten_points(files, feat.service_label_of_metric()), ["label_value"]))
    trimmed = feat.trim_to_bounds(pivot, rn.run_effective_bounds(catalog))
    kept = feat.earliest_day(trimmed, ["run_id", "timestamp_bucket_s", "service"], ["day"])
    return kept.join(catalog.select("run_id", "scenario_id"), "run_id", "left")


def service_call_edge_minute(spark: SparkSession, root: str) -> DataFrame:
    """The final caller-to-callee edge table per run and minute."""
    return prepare(spark, root, materialized=True).edge_table


def service_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Index and active range of every service of each run's feature table."""
    return feat.service_metadata(prepare(spark, root, materialized=True).features)


def run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Time range and service count per run and export day of the feature table."""
    return feat.run_metadata(prepare(spark, root, materialized=True).features, APP_NAME)


def ready_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows written and duplicates removed per run for the finished tables."""
    p = prepare(spark, root, materialized=True)
    return feat.ready_summary(
        p.catalog, p.metric_files, p.features_before_dedup, p.features, p.edges_before_dedup, p.edge_table
    )
