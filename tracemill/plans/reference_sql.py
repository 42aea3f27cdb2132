"""Reference SQL for jobs whose result plain SQL can state, used to check the jobs.

Each statement runs over the input tables registered as views under their
names (for instance in DuckDB) and returns the job's columns. A line with the name of
another statement in braces stands for that statement.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

CHECKED_JOBS = (
    "dedup_spans",
    "trace_dedup_summary",
    "truncated_trace_slices",
    "export_window_coverage",
    "merged_trace_processes",
    "repeated_traces",
    "schedule_extent",
    "raw_sample_duplicates",
    "call_edges_by_minute",
    "users_schedule",
    "daily_minute_curves",
    "span_service_names",
    "span_parent_links",
    "span_error_flags",
    "trace_search",
    "export_slices",
    "run_catalog",
    "run_effective_bounds",
    "log_line_rejects",
    "merged_request_counts",
    "dedup_metric_samples",
    "daily_peaks",
    "schedule_minute_stats",
    "pivot_service_minutes",
    "calendar_features",
    "service_index",
    "edge_dependency_features",
    "service_call_edge_minute",
    "service_minute_features",
    "service_metadata",
    "run_metadata",
    "ready_summary",
    "service_gap_stats",
    "global_overview",
    "column_quality",
    "negative_value_counts",
    "duplicate_feature_keys",
    "regularize_schedule",
    "service_feature_series",
    "run_target_users",
    "request_series_from_logs",
    "log_extraction_summary",
    "logs_to_users_schedule",
    "cross_service_calls",
    "roll_up_pods",
    "incomplete_export_slices",
    "stream_log_request_counts",
    "stream_span_dedup",
    "metric_dedup_summary",
    "canonical_metric_series",
    "telemetry_time_range",
    "stable_metric_increment",
    "compare_runs",
    "plan_service_capacity",
    "find_failure_origins",
    "find_latency_drivers",
    "build_forecast_samples",
)

# Streams whose final result equals a batch job share that job's statement.
SAME_AS_BATCH = {
    "stream_metric_samples": "dedup_metric_samples",
}


# Results that hold the rows of several tables, told apart by ``table_name``.
SEVERAL_TABLES = {"stream_minute_tables": ("service_minute_features", "service_call_edge_minute")}


def reference_sql(name: str) -> str:
    if name in SEVERAL_TABLES:
        parts = (f"SELECT *, '{part}' AS table_name FROM (\n{reference_sql(part).rstrip().rstrip(';')}\n)" for part in SEVERAL_TABLES[name])
        return "\nUNION ALL BY NAME\n".join(parts)
    text = (HERE / f"{SAME_AS_BATCH.get(name, name)}.sql").read_text()
    return re.sub(r"^ *\{(\w+)\}$", lambda part: reference_sql(part[1]).rstrip(), text, flags=re.MULTILINE)
