"""Readers of single files: manifests, event logs, sidecars and request series. The files are made up for the test."""

import json

from tracemill.sources import export_tree as et
from tracemill.sources.sinks import write_canonical_metrics
from tracemill.sources.tables import read_run_tables


def put(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_run_manifests(spark, tmp_path):
    put(tmp_path / "a" / "run_manifest.json", json.dumps({"run_id": "007", "status": "completed", "inject_start_utc": "2026-03-02T10:00:00Z", "workers": 16}, indent=2))
    put(tmp_path / "b" / "run_manifest.json", json.dumps({"run_id": "8", "status": "failed", "inject_start_utc": None, "unknown": [1]}))
    rows = {r.run_id: r for r in et.read_runs(spark, f"{tmp_path}/*/run_manifest.json").collect()}
    assert set(rows) == {"007", "8"} and rows["007"].workers == 16 and rows["007"].inject_start_utc == "2026-03-02T10:00:00Z"
    assert rows["8"].status == "failed" and rows["8"].inject_start_utc is None


def test_run_events(spark, tmp_path):
    lines = [{"event": "launch_requested", "utc": "2026-03-02T10:00:00Z", "run_id": "007"}, {"event": "process_exit", "run_id": "007", "exit_code": 1}]
    put(tmp_path / "events.jsonl", "\n".join(map(json.dumps, [*lines, lines[0]])))
    rows = et.read_run_events(spark, f"{tmp_path}/events.jsonl").collect()
    assert sorted((r.event, r.run_id, r.exit_code) for r in rows if r.exit_code) == [("process_exit", "007", 1)] and len(rows) == 3


def test_export_sidecars(spark, tmp_path):
    window = "2026-03-02T10-00-00Z_2026-03-02T11-00-00Z"
    at = tmp_path / "exported" / "run_id=007"
    put(at / "prom" / "2026-03-02" / window / "meta.json", json.dumps({"run_id": "007", "start_s": 5, "end_s": 65, "namespace": "ob", "step_s": 60, "window": "1m"}))
    put(at / "jaeger" / "2026-03-02" / "orders.ob" / window / "meta.json", json.dumps({"start_s": 5, "service": "orders.ob", "limit": 10000, "start_us": 5000000}))
    prom, jaeger = sorted(et.read_export_meta(spark, str(tmp_path)).collect(), key=lambda r: r.source, reverse=True)
    assert (prom.run_id, prom.day, prom.window, prom.rate_window, prom.step_s, prom.service) == ("007", "2026-03-02", window, "1m", 60, None)
    assert (jaeger.run_id, jaeger.window, jaeger.service, jaeger.trace_limit, jaeger.rate_window) == ("007", window, "orders.ob", 10000, None)


def test_request_series(spark, tmp_path):
    put(tmp_path / "edge-east" / "series.csv", "timestamp,request_count\n2025-07-11T23:59:59-04:00,3\n2025-07-14T00:00:00-04:00,\n")
    rows = sorted(map(tuple, et.read_request_series(spark, str(tmp_path)).collect()), key=str)
    assert rows == [("edge-east/series.csv", "edge-east", "2025-07-11T23:59:59-04:00", 3), ("edge-east/series.csv", "edge-east", "2025-07-14T00:00:00-04:00", None)]


def test_missing_run_table_is_empty(spark, tmp_path):
    schema = spark.createDataFrame([], "run_id string, calls long").schema
    for fmt in ("parquet", "csv"):
        table = read_run_tables(spark, str(tmp_path), "service_call_edge_minute", fmt, schema)
        assert table.schema == schema and table.collect() == []


def test_canonical_metrics_read_back(spark, small, tmp_path):
    """The written matrix documents hold the merged series: labels, and points in time order."""
    from tracemill.operators.metric_exports import metric_dedup_summary
    from tracemill.plans.prepare import canonical_metric_series
    from tracemill.sources.tables import read_table

    series = canonical_metric_series(spark, small)
    write_canonical_metrics(series, metric_dedup_summary(read_table(spark, small, "metric_files")), str(tmp_path))
    documents = spark.read.schema(
        "run_id string, day string, metric string, status string, data struct<resultType: string, result: array<struct<metric: map<string,string>, values: array<array<string>>>>>"
    ).json(f"{tmp_path}/metrics")
    written = [(d.run_id, d.metric, len(s["values"])) for d in documents.collect() for s in d.data.result]
    assert len(written) == series.count() and sum(n for *_, n in written) > 0
    for d in documents.collect():
        for s in d.data.result:
            times = [float(p[0]) for p in s["values"]]
            assert d.status == "success" and s.metric is not None and times == sorted(set(times))
