"""Counter rates, gauge lookups and histogram quantiles against worked examples and brute force."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import Row

from tracemill.operators import runs as rn
from tracemill.operators import service_metrics as sm
from tracemill.operators import timeseries as ts
from tracemill.sources.tables import read_table

RAW = "run_id string, name string, labels array<struct<key:string,value:string>>, ts_ms bigint, value double"


def grid(spark, base_s, last_k):
    return spark.createDataFrame([("r", base_s, last_k, 60)], "run_id string, base_s bigint, last_k bigint, step_s bigint")


def raw(spark, points, name="x_total", labels=(("a", "1"),)):
    lab = [Row(key=k, value=v) for k, v in labels]
    return spark.createDataFrame([("r", name, lab, t, v) for t, v in points], RAW)


def test_rate_examples(spark):
    g = grid(spark, 0, 2)
    plain = ts.counter_rate(ts.series_samples(raw(spark, [(15_000, 100.0), (45_000, 130.0)])), g).collect()
    assert [(r.t_s, r.rate) for r in plain] == [(60, pytest.approx(1.0))]
    reset = ts.counter_rate(ts.series_samples(raw(spark, [(15_000, 100.0), (45_000, 6.0)])), g).collect()
    assert reset[0].rate == pytest.approx(0.2)


def test_rate_needs_two_samples_and_ignores_repeats(spark):
    g = grid(spark, 0, 3)
    # one sample in (60, 120]; the repeated row and the label order do not matter
    a = raw(spark, [(15_000, 1.0), (45_000, 2.0), (45_000, 2.0), (90_000, 5.0)])
    b = raw(spark, [(45_000, 1.5)], labels=(("a", "1"),))
    rows = ts.counter_rate(ts.series_samples(a.unionByName(b)), g).collect()
    assert [r.t_s for r in rows] == [60]


def test_gauge_lookback(spark):
    g = grid(spark, 0, 10)
    rows = ts.gauge_at_steps(ts.series_samples(raw(spark, [(30_000, 1.0), (70_000, float("nan"))], name="g")), g).collect()
    got = {r.t_s: r.value for r in rows}
    assert sorted(got) == [60, 120, 180, 240, 300, 360]
    assert got[60] == 1.0 and math.isnan(got[120]) and math.isnan(got[360])


def test_bucket_quantile_example(spark):
    rows = [("h", le, float(c)) for le, c in [("10", 50), ("50", 90), ("100", 98), ("+Inf", 100)]]
    b = spark.createDataFrame(rows, "h string, le string, count double")
    assert ts.bucket_quantile(b, ["h"], 0.95).first().value == pytest.approx(81.25)
    assert ts.bucket_quantile(b, ["h"], 0.99).first().value == pytest.approx(100.0)
    no_inf = b.where("le != '+Inf'")
    assert math.isnan(ts.bucket_quantile(no_inf, ["h"], 0.5).first().value)
    zero = spark.createDataFrame([("h", "10", 0.0), ("h", "+Inf", 0.0)], "h string, le string, count double")
    assert math.isnan(ts.bucket_quantile(zero, ["h"], 0.5).first().value)


@pytest.mark.parametrize(
    "pod, deployment",
    [("basket-cache-7d9f8b6c5d-x2k4p", "basket-cache"), ("kvstore-0", ""), ("a-1234567-abcde", ""), ("", "")],
)
def test_pod_roll_up(spark, pod, deployment):
    df = spark.createDataFrame([(pod,)], "pod string")
    assert df.select(sm.deployment_of_pod("pod").alias("d")).first().d == deployment


def _brute_rate(samples, t, window=60):
    pts = sorted((ms / 1000.0, v) for ms, v in samples if t - window < ms / 1000.0 <= t)
    if len(pts) < 2:
        return None
    inc = pts[-1][1] - pts[0][1] + sum(p[1] for p, q in zip(pts, pts[1:]) if q[1] < p[1])
    span = pts[-1][0] - pts[0][0]
    avg = span / (len(pts) - 1)
    head, tail = pts[0][0] - (t - window), t - pts[-1][0]
    head = avg / 2 if head >= 1.1 * avg else head
    tail = avg / 2 if tail >= 1.1 * avg else tail
    if inc > 0 and pts[0][1] >= 0:
        head = min(head, span * pts[0][1] / inc)
    return inc * (span + head + tail) / span / window


def test_counter_rate_matches_brute_force(spark, small):
    raw_df = read_table(spark, small, "raw_samples").where("name = 'istio_requests_total'")
    catalog = rn.run_catalog(read_table(spark, small, "runs"))
    g = rn.run_steps(catalog)
    got = {
        (r.run_id, tuple((x.key, x.value) for x in r.labels), r.t_s): r.rate
        for r in ts.counter_rate(ts.series_samples(raw_df), g).collect()
    }
    series = defaultdict(dict)
    for r in raw_df.collect():
        key = (r.run_id, tuple(sorted((x.key, x.value) for x in r.labels)))
        series[key][r.ts_ms] = max(series[key].get(r.ts_ms, r.value), r.value)
    grids = {r.run_id: (r.base_s, r.last_k) for r in g.collect()}
    expected = {}
    for (run, labels), pts in series.items():
        if run not in grids:
            continue
        base, last_k = grids[run]
        for k in range(last_k + 1):
            v = _brute_rate(list(pts.items()), base + 60 * k)
            if v is not None:
                expected[(run, labels, base + 60 * k)] = v
    assert set(got) == set(expected)
    for key, v in expected.items():
        assert got[key] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_gauge_matches_brute_force(spark, small):
    raw_df = read_table(spark, small, "raw_samples").where("name = 'container_memory_working_set_bytes'")
    g = rn.run_steps(rn.run_catalog(read_table(spark, small, "runs")))
    got = {
        (r.run_id, tuple((x.key, x.value) for x in r.labels), r.t_s): r.value
        for r in ts.gauge_at_steps(ts.series_samples(raw_df), g).collect()
    }
    series = defaultdict(dict)
    for r in raw_df.collect():
        key = (r.run_id, tuple(sorted((x.key, x.value) for x in r.labels)))
        series[key][r.ts_ms] = max(series[key].get(r.ts_ms, r.value), r.value)
    expected = {}
    for run, (base, last_k) in {r.run_id: (r.base_s, r.last_k) for r in g.collect()}.items():
        for (srun, labels), pts in series.items():
            if srun != run:
                continue
            for k in range(last_k + 1):
                t = base + 60 * k
                inside = [(ms, v) for ms, v in pts.items() if t - 300 < ms / 1000.0 <= t]
                if inside:
                    expected[(run, labels, t)] = max(inside)[1]
    assert set(got) == set(expected)
    for key, v in expected.items():
        assert (math.isnan(v) and math.isnan(got[key])) or got[key] == v


def test_null_samples_never_count(spark):
    g = grid(spark, 0, 2)
    with_null = ts.counter_rate(ts.series_samples(raw(spark, [(15_000, 100.0), (30_000, None), (45_000, 6.0)])), g).collect()
    without = ts.counter_rate(ts.series_samples(raw(spark, [(15_000, 100.0), (45_000, 6.0)])), g).collect()
    assert with_null == without and without[0].rate > 0
    gauge = ts.gauge_at_steps(ts.series_samples(raw(spark, [(15_000, 3.0), (59_000, None)], "x_bytes")), g).collect()
    assert {r.value for r in gauge} == {3.0}


def test_short_label_keys_tell_the_same_series_apart(spark):
    """Odd label sets (missing, empty, null or repeated entries, any order) give the same rates with keys in place of labels."""
    a, b = Row(key="a", value="1"), Row(key="b", value="2")
    sets = [None, [], [a], [a, b], [b, a], [Row(key="a", value="0"), a], [Row(key="a", value=None)], [Row(key=None, value="a")], [Row(key="a", value="")], [None]]
    rows = [("r", "x_total", labels, t, t * (i + 1.0)) for i, labels in enumerate(sets) for t in (15_000, 45_000, 45_000)]
    samples = spark.createDataFrame([*rows, (None, "x_total", [a], 15_000, 1.0)], RAW)
    g = grid(spark, 0, 2)
    rates = ts.counter_rate(ts.series_samples(samples, short=True), g)
    short = ts.with_label_sets(rates, samples.select(*ts.SERIES).distinct())
    plain = ts.counter_rate(ts.series_samples(samples), g)
    assert short.columns == plain.columns
    assert sorted(map(repr, short.collect())) == sorted(map(repr, plain.collect())) and plain.count() > 5


def test_shared_rates_group_samples_without_their_labels(spark, monkeypatch):
    """Label sets are large, so the samples that are shuffled and sorted carry a key of fixed size instead."""
    seen = []
    for name in ("counter_rate", "gauge_at_steps"):
        monkeypatch.setattr(ts, name, lambda s, *a, f=getattr(ts, name): (seen.append(s.schema["labels"].dataType.simpleString()), f(s, *a))[1])
    samples = raw(spark, [(15_000, 1.0), (45_000, 4.0)]).union(raw(spark, [(15_000, 2.0)], name="x_bytes"))
    ev = sm.Evaluator(samples, grid(spark, 0, 1)).share({"x_total"}, {"x_bytes"})
    assert seen == ["binary", "binary"]
    assert [(r.labels[0].value, r.t_s, r.rate) for r in ev.rates("x_total").collect()] == [("1", 60, pytest.approx(5.5 / 60))]
    assert [(r.labels[0].value, r.t_s, r.value) for r in ev.gauges("x_bytes").collect()] == [("1", 60, 2.0)]
