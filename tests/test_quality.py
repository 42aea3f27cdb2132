"""Quality checks on small hand-built feature rows."""

import math

import pytest

from tracemill.operators import quality as qa


def test_gap_example(spark):
    rows = spark.createDataFrame([("r", "s", t) for t in (0, 60, 240, 360, 360)], "run_id string, service string, timestamp_bucket_s bigint")
    r = qa.service_gap_stats(rows).first()
    assert (r.points, r.gap_minutes, r.max_gap_minutes) == (4, 3, 2)


def test_column_profile_example(spark):
    rows = spark.createDataFrame(
        [("r", "s", 0.0), ("r", "s", 2.0), ("r", "s", 4.0), ("r", "s", None)], "run_id string, service string, cpu_cores double"
    )
    r = qa.column_quality(rows).first()
    assert (r.column, r.missing, r.missing_ratio, r.zero_ratio) == ("cpu_cores", 1, 0.25, 0.25)
    assert (r.min, r.p50, r.p95, r.max) == (0.0, 2.0, pytest.approx(3.8), 4.0)
    empty = spark.createDataFrame([("r", "s", float("nan"))], "run_id string, service string, cpu_cores double")
    e = qa.column_quality(empty).first()
    assert e.missing == 1 and math.isnan(e.p50) and math.isnan(e.min)


def test_approximate_profile_within_rank_bound(spark):
    vals = [float(i % 37) for i in range(500)]
    rows = spark.createDataFrame([("r", "s", v) for v in vals], "run_id string, service string, cpu_cores double")
    r = qa.column_quality(rows, approximate=True).first()
    ordered = sorted(vals)
    for q, got in ((0.5, r.p50), (0.95, r.p95)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert any(abs(k - q * len(vals)) <= 0.01 * len(vals) + 1 for k in ranks)


def test_negative_values(spark):
    rows = spark.createDataFrame(
        [("r", "s", -1.0, -5.0, 1), ("r", "s", float("nan"), float("-inf"), 2)],
        "run_id string, service string, cpu_cores double, hour_sin double, service_idx int",
    )
    got = {(r.column, r.violations) for r in qa.negative_value_counts(rows).collect()}
    assert got == {("cpu_cores", 1)}
