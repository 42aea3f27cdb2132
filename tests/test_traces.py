"""Trace merging and call-edge rules on small hand-built exports (ids are made up for the tests)."""

import pytest
from pyspark.sql import Row

from tracemill.operators import traces as tr

SPAN_SCHEMA = (
    "run_id string, day string, searched_service string, window string, trace_pos int, span_pos int, "
    "trace_id string, span_id string, process_id string, operation_name string, start_time_us bigint, "
    "duration_us bigint, references array<struct<ref_type:string,trace_id:string,span_id:string>>, "
    "tags array<struct<key:string,type:string,value:string>>"
)
TRACE_SCHEMA = (
    "run_id string, day string, searched_service string, window string, trace_pos int, trace_id string, "
    "processes array<struct<process_id:string,service_name:string>>, warnings array<string>"
)
W1 = "2026-03-10T10-00-00Z_2026-03-10T10-01-00Z"
W2 = "2026-03-10T10-01-00Z_2026-03-10T10-02-00Z"


def span(window, tpos, spos, sid, pid, start, dur, refs=(), tags=(), tid="t1"):
    return ("r", "2026-03-10", "svc.ob", window, tpos, spos, tid, sid, pid, "op", start, dur,
            [Row(ref_type=a, trace_id=tid, span_id=b) for a, b in refs],
            [Row(key=k, type="string", value=v) for k, v in tags])


def trace(window, tpos, procs, warnings=None, tid="t1"):
    return ("r", "2026-03-10", "svc.ob", window, tpos, tid, [Row(process_id=a, service_name=b) for a, b in procs], warnings)


@pytest.fixture()
def exports(spark):
    spans = spark.createDataFrame(
        [
            span(W1, 0, 0, "a", "p1", 60_000_000, 5_000),
            span(W1, 0, 1, "b", "p2", 60_100_000, 1_000, [("CHILD_OF", "a")], [("http.status_code", "200")]),
            # The later copy of b has a longer duration; the first copy must win.
            span(W2, 3, 0, "b", "p2", 60_100_000, 9_000, [("CHILD_OF", "a")]),
            # c: first reference unresolved, second resolves to b; FOLLOWS_FROM ignored.
            span(W1, 0, 2, "c", "p3", 60_200_000, 2_000, [("FOLLOWS_FROM", "a"), ("CHILD_OF", "zz"), ("CHILD_OF", "b")],
                 [("response_flags", "UT"), ("http.status_code", "200")]),
            # d calls from the same service as its parent: dropped from calls.
            span(W1, 0, 3, "d", "p3", 60_300_000, None, [("CHILD_OF", "c")]),
            # odd rows: null span id, empty span id
            span(W1, 0, 4, None, "p3", 1, 1),
            span(W1, 0, 5, "", "p3", 1, 1, [("CHILD_OF", "a")]),
        ],
        SPAN_SCHEMA,
    )
    traces = spark.createDataFrame(
        [
            trace(W1, 0, [("p1", "storefront.ob"), ("p2", "orders.ob"), ("p3", "pricing.ob")], ["a", "a"]),
            trace(W2, 3, [("p1", "storefront.ob"), ("p2", "orders.ob.ob"), ("p3", "pricing.ob")], ["b", "a", "b"]),
            trace(W2, 9, [], ["c"]),
            trace(W1, 1, [("p1", "x")], None, tid=None),
        ],
        TRACE_SCHEMA,
    )
    return spans, traces


def test_dedup_keeps_first_copy_and_is_idempotent(exports):
    spans, _ = exports
    d = tr.dedup_spans(spans)
    rows = {r.span_id: r for r in d.collect()}
    assert set(rows) == {"a", "b", "c", "d", ""}
    assert rows["b"].duration_us == 1_000 and rows["b"].window == W1
    again = tr.dedup_spans(d.select(*spans.columns))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, d.select(*again.columns).collect()))


def test_processes_last_copy_wins(exports):
    _, traces = exports
    procs = {r.process_id: r.service_name for r in tr.merged_trace_processes(traces).collect()}
    assert procs == {"p1": "storefront.ob", "p2": "orders.ob.ob", "p3": "pricing.ob"}


def test_warnings_merge_in_order(exports):
    _, traces = exports
    rows = tr.merged_trace_warnings(traces).collect()
    assert len(rows) == 1
    assert rows[0].warnings == ["a", "a", "b", "c"]


def test_parent_is_first_resolving_child_of(exports):
    spans, _ = exports
    links = {r.span_id: (r.parent_span_id, r.ref_pos) for r in tr.span_parent_links(spans).collect()}
    assert links == {"b": ("a", 0), "c": ("b", 2), "d": ("c", 0)}


@pytest.mark.parametrize(
    "tags, expected",
    [
        ([("http.status_code", "200"), ("response_flags", "UT")], 0),
        ([("response_flags", "UT"), ("http.status_code", "200")], 1),
        ([("response_flags", "-"), ("http.status_code", "503")], 0),
        ([("http.status_code", "503")], 1),
        ([("http.status_code", " 503 ")], 1),
        ([("http.status_code", "503.0")], 0),
        ([("response_flags", None)], 1),
        ([("response_flags", "")], 0),
        ([("grpc.status_code", "14")], 0),
        ([], 0),
    ],
)
def test_error_flag_rules(spark, tags, expected):
    df = spark.createDataFrame([([Row(key=k, type="string", value=v) for k, v in tags],)], "tags array<struct<key:string,type:string,value:string>>")
    assert df.select(tr.error_flag("tags").alias("e")).first().e == expected


def test_cross_service_calls_and_edges(exports):
    spans, traces = exports
    calls = {r.span_id: r for r in tr.cross_service_calls(spans, traces).collect()}
    # b: storefront -> orders.ob (stripped once); c: orders.ob -> pricing; d: same service, dropped
    assert set(calls) == {"b", "c"}
    assert (calls["b"].caller_service, calls["b"].callee_service) == ("storefront", "orders.ob")
    assert calls["c"].error == 1 and calls["c"].duration_ms == 2.0
    edges = tr.call_edges_by_minute(tr.cross_service_calls(spans, traces)).collect()
    assert {e.timestamp_bucket_s for e in edges} == {60}


def test_p95_interpolates(spark):
    calls = spark.createDataFrame(
        [("r", "d", "s", "t", str(i), "a", "b", 0, float(v), 0) for i, v in enumerate([10, 20, 40])],
        "run_id string, day string, searched_service string, trace_id string, span_id string, caller_service string, "
        "callee_service string, start_time_us bigint, duration_ms double, error int",
    )
    e = tr.call_edges_by_minute(calls).first()
    assert e.call_count == 3 and e.latency_p95_ms == pytest.approx(38.0) and e.latency_mean_ms == pytest.approx(70 / 3)


def test_repeated_traces_rank(exports):
    _, traces = exports
    rows = tr.repeated_traces(traces).collect()
    assert [(r.trace_id, r.rank, r.windows) for r in rows] == [("t1", 1, [W1, W2])]


def _brute_calls(span_rows, trace_rows, excluded):
    first = {}
    for r in sorted(span_rows, key=lambda r: (r.window, r.trace_pos, r.span_pos)):
        if r.trace_id is None or r.span_id is None:
            continue
        first.setdefault((r.run_id, r.day, r.searched_service, r.trace_id, r.span_id), r)
    procs = {}
    for t in sorted(trace_rows, key=lambda t: (t.window, t.trace_pos)):
        if t.trace_id is None:
            continue
        m = procs.setdefault((t.run_id, t.day, t.searched_service, t.trace_id), {})
        for p in t.processes or []:
            m[p.process_id] = p.service_name
    named = {k: v for k, v in first.items() if k[4] != ""}

    def service(k, r):
        raw = procs.get(k[:4], {}).get(r.process_id) if r.process_id is not None else None
        raw = raw or ""
        return raw, raw[:-3] if raw.endswith(".ob") else raw

    out = {}
    for k, r in named.items():
        parent = None
        for ref in r.references or []:
            if ref.ref_type == "CHILD_OF" and k[:4] + (ref.span_id,) in named:
                parent = named[k[:4] + (ref.span_id,)]
                break
        if parent is None:
            continue
        craw, csvc = service(k, parent)
        eraw, esvc = service(k, r)
        if not csvc or not esvc or {craw, csvc, eraw, esvc} & set(excluded) or csvc == esvc:
            continue
        out[k] = (csvc, esvc, r.start_time_us or 0, (r.duration_us or 0) / 1000.0)
    return out


def test_calls_match_brute_force(spark, small):
    from tracemill.functions.columns import DEFAULT_EXCLUDED_SERVICES
    from tracemill.sources.tables import read_table

    spans = read_table(spark, small, "span_exports")
    traces = read_table(spark, small, "trace_exports")
    got = {
        (r.run_id, r.day, r.searched_service, r.trace_id, r.span_id): (r.caller_service, r.callee_service, r.start_time_us, r.duration_ms)
        for r in tr.cross_service_calls(spans, traces).collect()
    }
    assert got == _brute_calls(spans.collect(), traces.collect(), DEFAULT_EXCLUDED_SERVICES)


def test_own_time_leaves_out_what_children_cover(spark):
    ms = 1_000
    spans = spark.createDataFrame(
        [
            span(W1, 0, 0, "a", "p1", 0, 100 * ms),
            span(W1, 0, 1, "b", "p2", 10 * ms, 30 * ms, [("CHILD_OF", "a")]),
            span(W1, 0, 2, "c", "p2", 30 * ms, 90 * ms, [("CHILD_OF", "a")]),
            # Covered by c already, without a duration, negative, and before its parent: none of them adds waiting time.
            span(W1, 0, 3, "d", "p2", 40 * ms, 5 * ms, [("CHILD_OF", "a")]),
            span(W1, 0, 4, "e", "p2", 0, None, [("CHILD_OF", "a")]),
            span(W1, 0, 5, "f", "p9", 2 * ms, -4 * ms, [("CHILD_OF", "a")]),
            span(W1, 0, 6, "g", "p2", 60_000 * ms, 7 * ms, [("CHILD_OF", "b")]),
        ],
        SPAN_SCHEMA,
    )
    traces = spark.createDataFrame([trace(W1, 0, [("p1", "storefront.ob"), ("p2", "orders")])], TRACE_SCHEMA)
    got = {(r.timestamp_bucket_s, r.service): (r.span_count, r.total_ms, r.own_ms) for r in tr.service_own_time_minute(spans, traces).collect()}
    assert got == {(0, "storefront"): (1, 100.0, 10.0), (0, "orders"): (3, 125.0, 125.0), (0, ""): (1, 0.0, 0.0), (60, "orders"): (1, 7.0, 7.0)}
