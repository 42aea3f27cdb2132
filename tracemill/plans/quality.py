"""Quality and chart jobs over the prepared feature and edge tables.

The tables are built from the exports under ``root`` (see :mod:`.prepare`);
each check looks at every run's latest UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as qa
from ..sources.tables import materialize
from .prepare import prepare


def _latest_day(spark: SparkSession, root: str) -> DataFrame:
    return materialize(qa.select_day(prepare(spark, root, materialized=True).features))


def service_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Missing minutes inside each service's feature series."""
    return qa.service_gap_stats(_latest_day(spark, root))


def column_quality(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every numeric feature column per run."""
    return qa.column_quality(_latest_day(spark, root))


def approx_column_quality(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every numeric feature column per run with approximate percentiles."""
    return qa.column_quality(_latest_day(spark, root), approximate=True)


def negative_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Negative values in feature columns that must not be negative."""
    return qa.negative_value_counts(_latest_day(spark, root))


def duplicate_feature_keys(spark: SparkSession, root: str) -> DataFrame:
    """Leftover duplicate keys in the feature and edge tables."""
    p = prepare(spark, root, materialized=True)
    rows = materialize(qa.select_day(p.features))
    return qa.duplicate_feature_keys(rows, qa.edges_of_selected_days(p.edge_table, rows))


def service_feature_series(spark: SparkSession, root: str) -> DataFrame:
    """Long-form feature values of every service by feature group."""
    return qa.service_feature_series(_latest_day(spark, root))


def global_overview(spark: SparkSession, root: str) -> DataFrame:
    """Mean over services of eleven features per run and minute."""
    return qa.global_overview(_latest_day(spark, root))


def inspection_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-run quality report of the feature and edge tables."""
    p = prepare(spark, root, materialized=True)
    return qa.inspection_report(materialize(p.features), materialize(p.edge_table))
