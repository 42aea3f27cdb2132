"""Export planning, time ranges and incremental windows on small hand-built rows."""

import pytest
from pyspark.sql import Row

from tracemill.operators import exports as ex
from tracemill.operators import runs as rn


def test_resolve_time_range():
    assert ex.resolve_time_range("2026-03-10T10:00:00Z", "2026-03-10T10:30:00+00:00") == (1773136800.0, 1773138600.0)
    assert ex.resolve_time_range(start=100, duration_s=50) == (100.0, 150.0)
    assert ex.resolve_time_range(end=100, duration_s=50) == (50.0, 100.0)
    assert ex.resolve_time_range(now_s=5000) == (3200.0, 5000.0)
    with pytest.raises(ValueError):
        ex.resolve_time_range("2026-03-10T10:00:00", "2026-03-10T11:00:00Z")
    with pytest.raises(ValueError):
        ex.resolve_time_range(200, 100)


def test_increment_windows_example(spark):
    runs = spark.createDataFrame([("a",), ("b",)], "run_id string")
    cursors = spark.createDataFrame([("a", 600)], "run_id string, last_end_s bigint")
    w = {r.run_id: (r.window_start_s, r.window_end_s) for r in ex.increment_windows(runs, 1000, cursors).collect()}
    assert w == {"a": (540, 840), "b": (240, 840)}
    assert ex.increment_windows(runs, 100).count() == 0
    moved = {r.run_id: r.last_end_s for r in ex.advanced_cursors(ex.increment_windows(runs, 1000, cursors), cursors).collect()}
    assert moved == {"a": 840, "b": 840}


def test_time_range_keeps_both_ends(spark):
    raw = spark.createDataFrame(
        [("r", "m", [Row(key="a", value="1")], ms, 1.0) for ms in (99_999, 100_000, 150_000, 200_000, 200_001)],
        "run_id string, name string, labels array<struct<key:string,value:string>>, ts_ms bigint, value double",
    )
    assert sorted(r.ts_ms for r in ex.select_time_range(raw, 100, 200).collect()) == [100_000, 150_000, 200_000]


def test_export_slices_plan(spark):
    runs = spark.createDataFrame(
        [("r", "s", "completed", "2026-03-10T23:54:25Z", "2026-03-11T00:06:25Z", 4, "p")],
        "run_id string, scenario_id string, status string, inject_start_utc string, inject_end_utc string, workers int, profile string",
    )
    slices = ex.export_slices(rn.run_catalog(runs)).collect()
    prom = [s for s in slices if s.source == "prom"]
    assert [(p.window, p.day) for p in prom] == [("2026-03-10T23-49-25Z_2026-03-11T00-11-25Z", "2026-03-10")]
    jaeger = [s for s in slices if s.source == "jaeger"]
    assert len(jaeger) == 22 * 3
    last = max(jaeger, key=lambda s: s.start_s)
    assert last.end_s - last.start_s == 60 and last.day == "2026-03-11"
