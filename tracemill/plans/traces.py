"""Trace jobs: read the exported span and trace tables under ``root`` and merge them.

Each function takes ``(spark, root)`` where ``root`` is the folder holding the
input tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import traces as ops
from ..sources.tables import read_table


def _spans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "span_exports")


def _traces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trace_exports")


def dedup_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each exported span once per run, day and searched service; the first copy wins."""
    return ops.dedup_spans(_spans(spark, root)).select(*ops.SPAN_COLUMNS)


def merged_trace_processes(spark: SparkSession, root: str) -> DataFrame:
    """Process id to service name per trace, united over all exported copies."""
    return ops.merged_trace_processes(_traces(spark, root))


def merged_trace_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Warning list per trace, merged over its exported copies in order."""
    return ops.merged_trace_warnings(_traces(spark, root))


def span_service_names(spark: SparkSession, root: str) -> DataFrame:
    """Service of every deduplicated span, raw and without the namespace suffix."""
    return ops.span_service_names(_spans(spark, root), _traces(spark, root))


def span_parent_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved parent span of every deduplicated span that has one."""
    return ops.span_parent_links(_spans(spark, root))


def span_error_flags(spark: SparkSession, root: str) -> DataFrame:
    """Error flag of every deduplicated span from its first status or flag tag."""
    return ops.span_error_flags(_spans(spark, root))


def cross_service_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls between two different known services, one row per child span."""
    return ops.cross_service_calls(_spans(spark, root), _traces(spark, root))


def call_edges_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Caller-to-callee call statistics per minute, run, day and searched service."""
    calls = ops.cross_service_calls(_spans(spark, root), _traces(spark, root))
    return ops.call_edges_by_minute(calls)


def service_own_time_minute(spark: SparkSession, root: str) -> DataFrame:
    """Time that each service spent itself per minute, without waiting for the calls it made."""
    return ops.service_own_time_minute(_spans(spark, root), _traces(spark, root))


def trace_dedup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trace and span rows read, unique and removed, per run, day and searched service."""
    return ops.trace_dedup_summary(_traces(spark, root), _spans(spark, root))


def repeated_traces(spark: SparkSession, root: str) -> DataFrame:
    """Example traces exported in more than one window (the first 20 per partition)."""
    return ops.repeated_traces(_traces(spark, root))
