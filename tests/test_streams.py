"""Streams resume from their checkpoint and end equal to the batch jobs, also with a late file."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tracemill.operators import metric_exports as mx
from tracemill.plans.prepare import prepare
from tracemill.streaming import jobs
from tracemill.streaming import minute_tables as mt
from tracemill.streaming.common import write_batch
from tracemill.sources.tables import read_table


def _split(df, column, parts):
    keys = sorted(r[0] for r in df.select(column).distinct().collect())
    size = max(1, len(keys) // parts)
    return [df.where(F.col(column).isin(keys[i : i + size])) for i in range(0, len(keys), size)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rounded(df):
    """Rows with floats rounded, for results whose sums may be taken in another order."""
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def _land(df, inbox, name):
    """Write ``df`` as one Parquet file directly inside ``inbox``, as an arriving file would."""
    staging = tempfile.mkdtemp(prefix="staging-")
    out = os.path.join(staging, "t")
    df.coalesce(1).write.parquet(out)
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    shutil.copy(os.path.join(out, part), os.path.join(inbox, f"{name}.parquet"))


def test_metric_stream_late_window_wins(spark, small):
    files = read_table(spark, small, "metric_files")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    state = tempfile.mkdtemp(prefix="state-")
    windows = _split(files, "window", 2)
    _land(windows[-1], inbox, "later-windows-first")
    jobs.stream_metric_samples(spark, inbox, state)
    _land(windows[0], inbox, "earlier-windows-late")
    got = jobs.stream_metric_samples(spark, inbox, state)
    assert _rows(got) == _rows(mx.dedup_metric_samples(files))


def test_run_events_stream_keeps_each_line_once(spark, small):
    events = read_table(spark, small, "run_events")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    state = tempfile.mkdtemp(prefix="state-")
    _land(events, inbox, "a")
    jobs.stream_run_events(spark, inbox, state)
    _land(events, inbox, "b")  # the same lines again
    got = jobs.stream_run_events(spark, inbox, state)
    assert got.count() == events.distinct().count()


def test_span_stream_emits_each_key_once(spark, small):
    spans = read_table(spark, small, "span_exports")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    state = tempfile.mkdtemp(prefix="state-")
    for i, part in enumerate(_split(spans, "window", 3)):
        _land(part, inbox, f"w{i}")
    got = jobs.stream_span_dedup(spark, inbox, state)
    keys = ["run_id", "day", "searched_service", "trace_id", "span_id"]
    assert got.count() == got.select(*keys).distinct().count()
    want = spans.where("trace_id is not null and span_id is not null").select(*keys).distinct()
    assert _rows(got.select(*keys)) == _rows(want)


def test_minute_tables_follow_late_traces(spark, small, monkeypatch):
    """Metrics land first, traces later and in parts, and a refresh stops half way: the tables end up as the batch job's."""
    files, spans, traces = (read_table(spark, small, name) for name in ("metric_files", "span_exports", "trace_exports"))
    runs = read_table(spark, small, "runs")
    inboxes = [tempfile.mkdtemp(prefix="inbox-") for _ in range(3)]
    state = tempfile.mkdtemp(prefix="state-")
    early, late = _split(files, "window", 2)[:2]
    _land(late, inboxes[0], "later-windows-first")
    features, edges = mt.follow_minute_tables(spark, *inboxes, runs, state)
    assert features.count() > 0 and edges.count() == 0

    _land(early, inboxes[0], "earlier-windows")
    _land(traces, inboxes[2], "traces")
    first, *rest = _split(spans, "day", 2)
    _land(first, inboxes[1], "first-day")
    with monkeypatch.context() as stopped:
        stopped.setattr(mt, "prepare_frames", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mt.follow_minute_tables(spark, *inboxes, runs, state)
    mt.follow_minute_tables(spark, *inboxes, runs, state)

    for i, part in enumerate(rest):
        _land(part, inboxes[1], f"late-spans-{i}")
    features, edges = mt.follow_minute_tables(spark, *inboxes, runs, state)
    p = prepare(spark, small)
    assert _rounded(features) == _rounded(p.features)
    assert _rounded(edges) == _rounded(p.edge_table)
    assert mt.refresh(spark, runs, state) == []


def test_request_rate_stream_recomputes_late_steps(spark, small):
    from tracemill.operators import runs as rn
    from tracemill.operators import service_metrics as sm

    raw = read_table(spark, small, "raw_samples")
    runs = read_table(spark, small, "runs")
    inbox = tempfile.mkdtemp(prefix="inbox-")
    state = tempfile.mkdtemp(prefix="state-")
    cut = raw.selectExpr("percentile_approx(ts_ms, 0.5)").first()[0]
    _land(raw.where(F.col("ts_ms") > cut), inbox, "later-samples-first")
    jobs.stream_service_in_rps(spark, inbox, runs, state)
    _land(raw.where(F.col("ts_ms") <= cut), inbox, "earlier-samples-late")
    _land(raw.where(F.col("ts_ms") <= cut), inbox, "repeated-rows")
    got = jobs.stream_service_in_rps(spark, inbox, runs, state)
    ev = sm.Evaluator(raw, rn.run_steps(rn.run_catalog(runs)))
    assert _rounded(got) == _rounded(sm.service_in_rps(ev).select("run_id", "t_s", "service", "value"))


def test_batches_touch_many_folders(spark):
    """A batch may touch thousands of run-hours, and only their exact combinations are read."""
    table = tempfile.mkdtemp(prefix="state-")
    rows = spark.createDataFrame([(7, "r1", 1), (8, "r1", 2), (9, "r2", 1)], "value long, run_id string, hour long")
    rows.write.partitionBy("run_id", "hour").parquet(f"{table}/batch_id=0")
    keys = spark.createDataFrame([("r1", 1), ("r2", 2), *((f"other{i}", i) for i in range(3000))], "run_id string, hour long")
    found = jobs.read_partitions(spark, table, rows.select("value").schema, keys, 0, {"hour": LongType()})
    assert [r.value for r in found.collect()] == [7]


def test_small_files_share_a_batch(spark):
    inbox, state = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="state-")
    line = "[11/Jul/2025:10:00:00 +0000] made up for the test"
    for i in range(3):
        _land(spark.createDataFrame([("a.log", i, "shop", line)], "file_name string, line_no int, source string, value string"), inbox, f"f{i}")
    assert jobs.stream_log_request_counts(spark, inbox, state).first().request_count == 3
    assert [f for f in os.listdir(f"{state}/partials") if "=" in f] == ["batch_id=0"]


def test_each_folder_gets_one_file(spark):
    table = tempfile.mkdtemp(prefix="state-")
    write_batch(spark.range(400, numPartitions=4).selectExpr("id", "id % 3 as part"), table, 0, ["part"])
    files = [[f for f in os.listdir(f"{table}/batch_id=0/part={i}") if f.endswith(".parquet")] for i in range(3)]
    assert [len(f) for f in files] == [1, 1, 1]
