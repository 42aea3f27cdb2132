"""Round trip: stored tables written as an on-disk export tree and read back give the same merged results."""

import json
import os
import tempfile

from tracemill.operators import metric_exports as mx
from tracemill.operators import traces as tr
from tracemill.sources import export_tree as et
from tracemill.sources.tables import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _write(path, doc):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        json.dump(doc, f)


def _tree(spark, small):
    root = tempfile.mkdtemp(prefix="export-tree-")
    for r in read_table(spark, small, "metric_files").collect():
        doc = {"status": r.status}
        if r.series is not None:
            doc["data"] = {
                "resultType": "matrix",
                "result": [
                    {"metric": {l.key: l.value for l in s.labels}, "values": [[p.ts, p.value] for p in s.points]}
                    for s in r.series
                ],
            }
        _write(f"{root}/exported/run_id={r.run_id}/prom/{r.day}/{r.window}/{r.metric}.json", doc)
    spans = {}
    for s in read_table(spark, small, "span_exports").collect():
        spans.setdefault((s.run_id, s.day, s.searched_service, s.window, s.trace_pos), []).append(s)
    files = {}
    for t in read_table(spark, small, "trace_exports").orderBy("trace_pos").collect():
        k = (t.run_id, t.day, t.searched_service, t.window, t.trace_pos)
        files.setdefault(k[:4], []).append(
            {
                "traceID": t.trace_id,
                "processes": {p.process_id: {"serviceName": p.service_name} for p in t.processes or []},
                "warnings": t.warnings,
                "spans": [
                    {
                        "traceID": s.trace_id,
                        "spanID": s.span_id,
                        "processID": s.process_id,
                        "operationName": s.operation_name,
                        "startTime": s.start_time_us,
                        "duration": s.duration_us,
                        "references": [{"refType": x.ref_type, "traceID": x.trace_id, "spanID": x.span_id} for x in s.references or []],
                        "tags": [{"key": x.key, "type": x.type, "value": x.value} for x in s.tags or []],
                    }
                    for s in sorted(spans.get(k, []), key=lambda s: s.span_pos)
                ],
            }
        )
    for (run, day, svc, window), data in files.items():
        _write(f"{root}/exported/run_id={run}/jaeger/{day}/{svc}/{window}/traces.json", {"data": data})
    return root


def test_metric_files_round_trip(spark, small):
    root = _tree(spark, small)
    back = et.read_metric_exports(spark, root)
    files = read_table(spark, small, "metric_files")
    assert _sorted(mx.dedup_metric_samples(back)) == _sorted(mx.dedup_metric_samples(files))
    assert back.count() == files.count()


def test_trace_files_round_trip(spark, small):
    root = _tree(spark, small)
    traces, spans = et.read_trace_exports(spark, root)
    stored_spans = read_table(spark, small, "span_exports")
    stored_traces = read_table(spark, small, "trace_exports")
    assert _sorted(tr.dedup_spans(spans)) == _sorted(tr.dedup_spans(stored_spans))
    assert _sorted(tr.merged_trace_warnings(traces)) == _sorted(tr.merged_trace_warnings(stored_traces))


def test_access_log_line_numbers(spark):
    d = tempfile.mkdtemp(prefix="logs-")
    os.makedirs(f"{d}/east")
    # Made-up log lines.
    with open(f"{d}/east/access.log", "w") as f:
        f.write("\n".join(f"h - - [11/Jul/2025:18:00:{i % 60:02d} -0400] x" for i in range(2500)) + "\n")
    with open(f"{d}/east/access.log.gz", "wb") as f:
        f.write(b"not read")
    lines = et.read_access_logs(spark.newSession(), d)
    rows = lines.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 2501))
    assert rows[0].source == "east" and rows[0].file_name == "east/access.log"
    assert rows[61].value.startswith("h - - [11/Jul/2025:18:00:01")


def test_assembled_traces_and_writers(spark, small):
    from tracemill.sources.sinks import write_canonical_traces, write_request_series, write_schedule
    from tracemill.sources.tables import ensure_event_time, read_run_tables

    spans = read_table(spark, small, "span_exports")
    traces = read_table(spark, small, "trace_exports")
    a = tr.assemble_traces(spans, traces)
    rows = a.collect()
    assert len(rows) == tr.merged_trace_warnings(traces).count()
    for r in rows:
        starts = [(s.start_time_us, s.span_id) for s in r.spans]
        assert starts == sorted(starts)
        assert r.trace_start_us == (starts[0][0] if starts else 0)
    out = tempfile.mkdtemp(prefix="canonical-")
    write_canonical_traces(a, out)
    assert spark.read.json(f"{out}/traces").count() == len(rows)

    series = spark.createDataFrame([("d", 1, "2025-07-11T00:00:01-04:00", 3)], "dataset string, epoch_s bigint, timestamp string, request_count bigint")
    write_request_series(series, f"{out}/series")
    assert open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{out}/series") for f in fs if f.endswith(".csv"))).read().splitlines()[0] == "timestamp,request_count"
    sched = spark.createDataFrame([("d", 0, 10, 5, 0.5)], "dataset string, t_s bigint, users int, req_count bigint, rps_avg double")
    write_schedule(sched, f"{out}/schedule")
    text = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{out}/schedule") for f in fs if f.endswith(".csv"))).read()
    assert "0.500000" in text

    feats = spark.createDataFrame([(60, None), (120, None)], "timestamp_bucket_s bigint, timestamp_bucket_utc string")
    assert ensure_event_time(feats).where("event_time is null").count() == 0
    feats.write.partitionBy("timestamp_bucket_s").parquet(f"{out}/tables/t")
    assert read_run_tables(spark, f"{out}/tables", "t").count() == 2
