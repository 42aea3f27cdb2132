"""Values of every service metric from made-up samples, each with series that its filters have to leave out.

Counters grow steadily, so a series' rate is known exactly, and what is checked is which series count and how they are combined.
"""

import pytest

from tracemill.operators import service_metrics as sm

SCHEMA = "run_id string, name string, labels array<struct<key:string,value:string>>, ts_ms bigint, value double"
BASKET = "basket-7d9f8c6b5d-x2x4z"
BASKET_TOO = "basket-7d9f8c6b5d-k8k9q"


def request(source, destination, code, flags, reporter, source_namespace="ob", namespace="ob"):
    return {
        "source_workload": source, "source_workload_namespace": source_namespace, "destination_workload": destination,
        "destination_workload_namespace": namespace, "response_code": code, "response_flags": flags, "reporter": reporter,
    }


def duration(destination, reporter, namespace="ob", **more):
    return {"destination_workload": destination, "destination_workload_namespace": namespace, "reporter": reporter, **more}


def container(pod, namespace="ob", name="app", image="img"):
    return {"pod": pod, "namespace": namespace, "container": name, "image": image}


#: Name, labels and growth per second of each counter.
COUNTERS = [
    (sm.REQUESTS, request("web", "basket", "200", "-", "destination"), 4),
    (sm.REQUESTS, request("web", "basket", "503", "UT", "destination"), 1),
    (sm.REQUESTS, request("web", "basket", "500", "-", "source"), 2),
    (sm.REQUESTS, request("web", "basket", "500", "UF", "destination", namespace="elsewhere"), 8),
    (sm.REQUESTS, request("gateway", "orders", "5000", "DC,URX", "source", source_namespace="edge"), 3),
    (sm.DURATION_COUNT, duration("basket", "destination"), 5),
    (sm.DURATION_SUM, duration("basket", "destination"), 1000),
    (sm.DURATION_COUNT, duration("basket", "source"), 2),
    (sm.DURATION_SUM, duration("basket", "source"), 400),
    (sm.DURATION_COUNT, duration("basket", "source", "elsewhere"), 70),
    (sm.DURATION_SUM, duration("basket", "source", "elsewhere"), 7),
    (sm.DURATION_COUNT, duration("idle", "source"), 0),
    (sm.DURATION_SUM, duration("idle", "source"), 0),
    *[(sm.DURATION_BUCKET, duration("basket", "source", le=le), rate) for le, rate in [("100", 5), ("200", 10), ("+Inf", 10)]],
    *[(sm.DURATION_BUCKET, duration("basket", "source", "elsewhere", le=le), rate) for le, rate in [("100", 0), ("200", 90), ("+Inf", 90)]],
    *[(sm.DURATION_BUCKET, duration("idle", "source", le=le), 0) for le in ("100", "200", "+Inf")],
    *[
        (name, labels, rate * share)
        for name, share in [(sm.CPU_SECONDS, 1), (sm.CFS_PERIODS, 16), (sm.CFS_THROTTLED, 4)]
        for labels, rate in [
            (container(BASKET), 0.5),
            (container(BASKET_TOO), 0.25),
            (container("kvstore-0"), 0.125),
            (container(BASKET, name=""), 9),
            (container(BASKET, image=""), 9),
            (container(BASKET, namespace="elsewhere"), 9),
        ]
    ],
]
GAUGES = [
    (sm.MEMORY, container(BASKET), 100),
    (sm.MEMORY, container(BASKET_TOO), 50),
    (sm.MEMORY, container("kvstore-0"), 7),
    (sm.MEMORY, container(BASKET, name=""), 900),
    (sm.MEMORY, container(BASKET, namespace="elsewhere"), 900),
    (sm.REPLICAS_SPEC, {"deployment": "basket", "namespace": "ob"}, 3),
    (sm.REPLICAS_SPEC, {"deployment": "basket", "namespace": "elsewhere"}, 9),
    (sm.REPLICAS_AVAILABLE, {"deployment": "basket", "namespace": "ob"}, 2),
    *[(sm.POD_INFO, {"pod": pod, "node": node, "namespace": "ob"}, 1) for pod, node in [(BASKET, "n1"), (BASKET_TOO, "n1"), ("basket-7d9f8c6b5d-aaaaa", "n2")]],
    (sm.POD_INFO, {"pod": BASKET, "node": "n3", "namespace": "elsewhere"}, 1),
]

#: Each metric's rows at the only step: key and value.
EXPECTED = {
    "service_in_rps": {"basket": 7, "orders": 3},
    "service_out_rps": {"web": 15},
    "service_error_5xx_rps": {"basket": 3},
    "service_error_rate": {"basket": 3 / 7, "orders": 0},
    "service_timeout_rate": {"basket": 1 / 7, "orders": 1},
    "service_latency_mean_ms": {"basket": 200, "idle": 0},
    "cpu_cores": {"basket": 0.75, "": 0.125},
    "memory_working_set_bytes": {"basket": 150, "": 7},
    "replicas_spec": {"basket": 3},
    "replicas_available": {"basket": 2},
    "active_node_count": {"basket": 2},
    "cpu_throttling_ratio": {"basket": 0.25, "": 0.25},
}


@pytest.fixture(scope="module")
def evaluator(spark):
    rows = [("r", name, list(labels.items()), s * 1000, 1e6 + rate * s) for name, labels, rate in COUNTERS for s in range(0, 301, 15)]
    rows += [("r", name, list(labels.items()), 290_000, float(value)) for name, labels, value in GAUGES]
    grid = spark.createDataFrame([("r", 300, 0, 60)], "run_id string, base_s long, last_k long, step_s long")
    return sm.Evaluator(spark.createDataFrame(rows, SCHEMA), grid)


@pytest.mark.parametrize("metric", sorted(EXPECTED))
def test_value(evaluator, metric):
    rows = getattr(sm, metric)(evaluator).collect()
    assert {r.service: r.value for r in rows} == pytest.approx(EXPECTED[metric]) and len(rows) == len(EXPECTED[metric])
    assert {(r.run_id, r.t_s) for r in rows} == {("r", 300)}


@pytest.mark.parametrize(("q", "latency"), [(0.95, 190), (0.99, 198)])
def test_latency_quantile(evaluator, q, latency):
    assert {r.service: r.value for r in sm.service_latency_quantile(evaluator, q).collect()} == pytest.approx({"basket": latency, "idle": 0})


def test_diagnostics(evaluator):
    edges = sm.edge_rps(evaluator).collect()
    assert [(r.source_service, r.destination_service) for r in edges] == [("web", "basket")] and edges[0].value == pytest.approx(5)
    health = sm.destination_reported_health(evaluator).collect()
    assert [r.service for r in health] == ["basket"]
    assert (health[0].rps, health[0].error_5xx_rps, health[0].latency_mean_s) == pytest.approx((5, 1, 0.2))
    pods = {r.pod: (r.cpu_cores, r.memory_bytes) for r in sm.pod_resources(evaluator).collect()}
    assert pods == {BASKET: pytest.approx((0.5, 100)), BASKET_TOO: pytest.approx((0.25, 50)), "kvstore-0": pytest.approx((0.125, 7))}


def test_features_hold_the_same_values(evaluator):
    rows = {r.service: r for r in sm.features_from_raw_samples(evaluator).collect()}
    assert rows["basket"].timestamp_bucket_s == 300
    columns = {"replica_count": "replicas_spec", "ready_replica_count": "replicas_available"}
    for column in set(sm.FEATURE_SOURCES) - {"service_latency_p95_ms", "service_latency_p99_ms"}:
        assert rows["basket"][column] == pytest.approx(EXPECTED[columns.get(column, column)].get("basket", 0)), column
    assert (rows["basket"].service_latency_p95_ms, rows["orders"].service_timeout_rate) == pytest.approx((190, 1))
