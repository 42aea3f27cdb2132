"""Run bounds, pivot, dependency features and day deduplication on small hand-built rows."""

import pytest
from pyspark.sql import Row

from tracemill.operators import features as feat
from tracemill.operators import metric_exports as mx
from tracemill.operators import runs as rn

RUNS = (
    "run_id string, scenario_id string, status string, inject_start_utc string, inject_end_utc string, "
    "workers int, profile string"
)


def test_catalog_and_bounds(spark):
    runs = spark.createDataFrame(
        [
            ("a", " s1 ", "completed", "2026-03-10T10:00:20Z", "2026-03-10 10:05:20+00:00", 4, "smoke"),
            ("b", None, "completed", "2026-03-10T10:00:00.000000+00:00", "2026-03-10T10:05:00Z", 4, "smoke"),
            ("c", "", "failed", "2026-03-10T10:00:00Z", None, 4, "smoke"),
            ("d", "x", "completed", "2026-06-31T10:00:00Z", "2026-07-01T10:00:00Z", 4, "smoke"),
        ],
        RUNS,
    )
    cat = {r.run_id: r for r in rn.run_catalog(runs).collect()}
    assert set(cat) == {"a", "b"}
    assert cat["a"].scenario_id == "s1" and cat["b"].scenario_id == "None"
    bounds = {r.run_id: (r.effective_start_s, r.effective_end_s) for r in rn.run_effective_bounds(rn.run_catalog(runs)).collect()}
    t0 = 1773136800  # 2026-03-10T10:00:00Z
    assert bounds["a"] == (t0 + 120, t0 + 300)
    assert bounds["b"] == (t0 + 60, t0 + 240)
    override = {r.run_id: r.scenario_id for r in rn.run_catalog(runs, " o ").collect()}
    assert override == {"a": "o", "b": "o"}


def test_empty_effective_range_fails(spark):
    runs = spark.createDataFrame([("a", "s", "completed", "2026-03-10T10:00:20Z", "2026-03-10T10:01:20Z", 1, "p")], RUNS)
    with pytest.raises(Exception):
        rn.run_effective_bounds(rn.run_catalog(runs)).collect()


def test_metric_merge_last_copy_and_series_key(spark):
    schema = (
        "run_id string, day string, window string, metric string, status string, "
        "series array<struct<labels:array<struct<key:string,value:string>>,points:array<struct<ts:double,value:string>>>>"
    )

    def series(labels, points):
        return Row(labels=[Row(key=k, value=v) for k, v in labels], points=[Row(ts=t, value=v) for t, v in points])

    files = spark.createDataFrame(
        [
            ("r", "d", "w1", "service_in_rps", "success", [series([("b", "y"), ("a", "x")], [(60.5, "1"), (120.0, "NaN")])]),
            ("r", "d", "w2", "service_in_rps", "success", [series([("a", "x"), ("b", "y")], [(60.9, "2"), (None, "9")])]),
            ("r", "d", "w2", "service_in_rps", "error", None),
            ("r", "d", "w2", "cpu_cores", "success", [series([("a", "x"), ("a", "z")], [])]),
        ],
        schema,
    )
    got = {(r.metric, r.series_key, r.ts_s): r.value for r in mx.dedup_metric_samples(files).collect()}
    assert got == {("service_in_rps", '{"a":"x","b":"y"}', 60): "2", ("service_in_rps", '{"a":"x","b":"y"}', 120): "NaN"}
    canon = {r.metric: r for r in mx.canonical_metric_series(files).collect()}
    assert canon["cpu_cores"].series_key == '{"a":"z"}' and canon["cpu_cores"].points == []
    summary = {r.metric: r for r in mx.metric_dedup_summary(files).collect()}
    s = summary["service_in_rps"]
    assert (s.source_file_count, s.source_rows, s.unique_rows, s.removed_duplicate_rows, s.series_count) == (3, 3, 2, 1, 1)


def test_dependency_features_example(spark):
    edges = spark.createDataFrame(
        [
            ("r", "d", "s1", 60, "a", "x", 3, 10.0, 12.0),
            ("r", "d", "s1", 60, "b", "x", 1, 50.0, 50.0),
        ],
        "run_id string, day string, searched_service string, timestamp_bucket_s bigint, caller_service string, "
        "callee_service string, call_count bigint, latency_mean_ms double, latency_max_ms double",
    )
    rows = {r.service: r for r in feat.edge_dependency_features(edges).collect()}
    x = rows["x"]
    assert (x.upstream_total_calls, x.upstream_service_count, x.upstream_latency_mean_ms) == (4.0, 2.0, 20.0)
    assert (x.top1_upstream_calls, x.top2_upstream_calls, x.top3_upstream_calls) == (3.0, 1.0, 0.0)
    assert x.downstream_total_calls == 0.0 and x.upstream_latency_max_ms == 50.0
    assert rows["a"].downstream_total_calls == 3.0 and rows["a"].upstream_service_count == 0.0


def test_earliest_day_wins_whole(spark):
    df = spark.createDataFrame(
        [("r", 60, "a", "b", "2026-03-11", "s", 9), ("r", 60, "a", "b", "2026-03-10", "s", 2)],
        "run_id string, timestamp_bucket_s bigint, caller_service string, callee_service string, day string, "
        "searched_service string, call_count bigint",
    )
    out = feat.earliest_day(df, ["run_id", "timestamp_bucket_s", "caller_service", "callee_service"], ["day", "searched_service"])
    assert [r.call_count for r in out.collect()] == [2]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(1773187200,), (1772928000,)], "timestamp_bucket_s bigint")  # 2026-03-11 00:00, 2026-03-08 00:00
    rows = {r.timestamp_bucket_s: r for r in feat.calendar_features(df).collect()}
    wed, sun = rows[1773187200], rows[1772928000]
    assert wed.timestamp_bucket_utc == "2026-03-11T00:00:00Z" and wed.day_of_week == 2 and wed.is_weekend == 0
    assert sun.day_of_week == 6 and sun.is_weekend == 1 and sun.hour_sin == 0.0 and sun.hour_cos == 1.0
