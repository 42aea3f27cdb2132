"""Service metrics computed straight from raw scraped samples.

These are the fourteen exported service metrics plus three diagnostics, each
as a DataFrame job over raw samples: select the series by name and labels, rate
or sample them on each run's step grid (:mod:`.timeseries`), then sum per
service. Rates are taken per series before summing, as a metrics server does.

Every function returns ``run_id, t_s, <key columns>, value``. Series filters
run before any rating, so the scan reads only the metric names involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import canonical_labels, excluded_services, guarded_ratio, ieee_divide, label_or_empty, strip_namespace
from ..sources.tables import discard, materialize
from . import timeseries as ts

REQUESTS = "istio_requests_total"
DURATION_BUCKET = "istio_request_duration_milliseconds_bucket"
DURATION_SUM = "istio_request_duration_milliseconds_sum"
DURATION_COUNT = "istio_request_duration_milliseconds_count"
CPU_SECONDS = "container_cpu_usage_seconds_total"
CFS_PERIODS = "container_cpu_cfs_periods_total"
CFS_THROTTLED = "container_cpu_cfs_throttled_periods_total"
MEMORY = "container_memory_working_set_bytes"
REPLICAS_SPEC = "kube_deployment_spec_replicas"
REPLICAS_AVAILABLE = "kube_deployment_status_replicas_available"
POD_INFO = "kube_pod_info"

# Pod names made by a deployment end in a replica-set hash and a pod hash.
POD_NAME_PATTERN = r"^(.*)-[a-z0-9]{8,10}-[a-z0-9]{5}\z"
# Response flags of a request that timed out or failed upstream.
TIMEOUT_FLAGS = ("UT", "URX", "UF")


def lbl(key: str) -> Column:
    """Label of the current series, ``''`` when absent."""
    return label_or_empty("labels", key)


def deployment_of_pod(pod: str | Column) -> Column:
    """Deployment that owns a pod: the name without its two hash suffixes, else ``''``."""
    c = F.col(pod) if isinstance(pod, str) else pod
    return F.regexp_extract(c, POD_NAME_PATTERN, 1)


def roll_up_pods(raw: DataFrame) -> DataFrame:
    """Distinct (run, pod label) pairs with the deployment each pod belongs to."""
    pods = raw.select("run_id", label_or_empty("labels", "pod").alias("pod")).distinct()
    return pods.select("run_id", "pod", deployment_of_pod("pod").alias("deployment"))


class Evaluator:
    """Rates and samples raw series on each run's step grid.

    ``raw`` is the raw sample table, ``grid`` the per-run step grid from
    :func:`runs.run_steps`. Each call filters by metric name first, so only
    those rows are read and shuffled.
    """

    def __init__(self, raw: DataFrame, grid: DataFrame, window_s: int = 60, lookback_s: int = 300):
        self.raw = raw
        self.grid = grid
        self.window_s = window_s
        self.lookback_s = lookback_s
        self._shared_rates: tuple[set[str], DataFrame] | None = None
        self._shared_gauges: tuple[set[str], DataFrame] | None = None

    def share(self, counters: set[str], gauges: set[str]) -> "Evaluator":
        """Rate all ``counters`` and sample all ``gauges`` in one pass each.

        Both results are written once to the session's checkpoint folder
        (otherwise each consumer's filter would be pushed back into its own
        copy of the plan). Later calls for these names filter the written
        result instead of scanning, deduplicating and rating the raw samples
        again; a rate or a gauge value is per series, so filtering series
        afterwards is the same as filtering them first. Samples are shuffled
        and grouped with a short key in place of their labels, which are
        written once for each series.
        """
        named = self.raw.where(F.col("name").isin(*counters, *gauges))
        sets = materialize(named.select(*ts.SERIES).distinct())
        if counters:
            s = ts.series_samples(self.raw.where(F.col("name").isin(*counters)), short=True)
            rates = ts.counter_rate(s, self.grid, self.window_s)
            self._shared_rates = (set(counters), materialize(ts.with_label_sets(rates, sets)))
        if gauges:
            s = ts.series_samples(self.raw.where(F.col("name").isin(*gauges)), short=True)
            values = ts.gauge_at_steps(s, self.grid, self.lookback_s)
            self._shared_gauges = (set(gauges), materialize(ts.with_label_sets(values, sets)))
        discard(sets)
        return self

    def samples(self, name: str, where: Column | None = None) -> DataFrame:
        s = ts.series_samples(self.raw.where(F.col("name") == name))
        return s if where is None else s.where(where)

    @staticmethod
    def _pick(shared: DataFrame, name: str, where: Column | None) -> DataFrame:
        picked = shared.where(F.col("name") == name)
        return picked if where is None else picked.where(where)

    def rates(self, name: str, where: Column | None = None) -> DataFrame:
        if self._shared_rates and name in self._shared_rates[0]:
            return self._pick(self._shared_rates[1], name, where)
        return ts.counter_rate(self.samples(name, where), self.grid, self.window_s)

    def gauges(self, name: str, where: Column | None = None) -> DataFrame:
        if self._shared_gauges and name in self._shared_gauges[0]:
            return self._pick(self._shared_gauges[1], name, where)
        return ts.gauge_at_steps(self.samples(name, where), self.grid, self.lookback_s)


def _sum_by(df: DataFrame, value: str, **keys: Column) -> DataFrame:
    cols = [c.alias(k) for k, c in keys.items()]
    return df.groupBy("run_id", "t_s", *cols).agg(F.sum(value).alias("value"))


def _container_filter(namespace: str) -> Column:
    return (lbl("namespace") == namespace) & (lbl("container") != "") & (lbl("image") != "")


def _by_deployment(per_pod: DataFrame) -> DataFrame:
    """Sum per-pod values into deployments; pods without a deployment form the group ``''``."""
    return per_pod.groupBy("run_id", "t_s", deployment_of_pod("pod").alias("service")).agg(F.sum("value").alias("value"))


def _zero_filled_ratio(num: DataFrame, den: DataFrame, key: list[str]) -> DataFrame:
    """One row per denominator row: numerator (0 when absent) over ``max(denominator, 1e-12)``."""
    j = den.alias("d").join(num.alias("n"), key, "left")
    return j.select(*key, guarded_ratio(F.coalesce(F.col("n.value"), F.lit(0.0)), F.col("d.value")).alias("value"))


KEY = ["run_id", "t_s", "service"]


def service_in_rps(ev: Evaluator, namespace: str = "ob", rates: DataFrame | None = None) -> DataFrame:
    r = rates if rates is not None else ev.rates(REQUESTS)
    r = r.where(lbl("destination_workload_namespace") == namespace)
    return _sum_by(r, "rate", service=lbl("destination_workload"))


def service_out_rps(ev: Evaluator, namespace: str = "ob", rates: DataFrame | None = None) -> DataFrame:
    r = rates if rates is not None else ev.rates(REQUESTS)
    r = r.where(lbl("source_workload_namespace") == namespace)
    return _sum_by(r, "rate", service=lbl("source_workload"))


def _is_5xx() -> Column:
    code = lbl("response_code")
    return (F.length(code) == 3) & code.startswith("5")


def service_error_5xx_rps(ev: Evaluator, namespace: str = "ob", rates: DataFrame | None = None) -> DataFrame:
    r = rates if rates is not None else ev.rates(REQUESTS)
    r = r.where((lbl("destination_workload_namespace") == namespace) & _is_5xx())
    return _sum_by(r, "rate", service=lbl("destination_workload"))


def service_error_rate(ev: Evaluator, namespace: str = "ob", rates: DataFrame | None = None) -> DataFrame:
    r = rates if rates is not None else ev.rates(REQUESTS)
    return _zero_filled_ratio(service_error_5xx_rps(ev, namespace, r), service_in_rps(ev, namespace, r), KEY)


def service_timeout_rate(ev: Evaluator, namespace: str = "ob", rates: DataFrame | None = None) -> DataFrame:
    r = rates if rates is not None else ev.rates(REQUESTS)
    flags = lbl("response_flags")
    timed_out = F.lit(False)
    for f in TIMEOUT_FLAGS:
        timed_out = timed_out | flags.contains(f)
    num = _sum_by(r.where((lbl("destination_workload_namespace") == namespace) & timed_out), "rate", service=lbl("destination_workload"))
    return _zero_filled_ratio(num, service_in_rps(ev, namespace, r), KEY)


def _duration_rates(ev: Evaluator, name: str, namespace: str, reporter: str | None = None) -> DataFrame:
    where = lbl("destination_workload_namespace") == namespace
    if reporter is not None:
        where = where & (lbl("reporter") == reporter)
    return _sum_by(ev.rates(name, where), "rate", service=lbl("destination_workload"))


def service_latency_mean_ms(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    num = _duration_rates(ev, DURATION_SUM, namespace)
    den = _duration_rates(ev, DURATION_COUNT, namespace)
    return _zero_filled_ratio(num, den, KEY)


def service_latency_quantile(ev: Evaluator, q: float, namespace: str = "ob") -> DataFrame:
    """Histogram quantile per destination service, 0.0 where the service is idle.

    Where the request-count rate exists and is 0, or exists without a quantile,
    the value is 0.0; otherwise it is the quantile (NaN included).
    """
    buckets = ev.rates(DURATION_BUCKET, lbl("destination_workload_namespace") == namespace)
    quant = ts.histogram_quantile(buckets.withColumn("service", lbl("destination_workload")), q, by=["service"])
    base = _duration_rates(ev, DURATION_COUNT, namespace)
    j = quant.alias("q").join(base.alias("b"), KEY, "full_outer")
    value = F.when(F.col("b.value").isNotNull() & ((F.col("b.value") == 0) | F.col("q.value").isNull()), F.lit(0.0)).otherwise(
        F.col("q.value")
    )
    return j.select(*KEY, value.alias("value"))


def cpu_cores(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    per_pod = _sum_by(ev.rates(CPU_SECONDS, _container_filter(namespace)), "rate", pod=lbl("pod"))
    return _by_deployment(per_pod)


def memory_working_set_bytes(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    per_pod = _sum_by(ev.gauges(MEMORY, _container_filter(namespace)), "value", pod=lbl("pod"))
    return _by_deployment(per_pod)


def _replicas(ev: Evaluator, name: str, namespace: str) -> DataFrame:
    g = ev.gauges(name, lbl("namespace") == namespace)
    return g.select("run_id", "t_s", "labels", lbl("deployment").alias("service"), "value")


def replicas_spec(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    return _replicas(ev, REPLICAS_SPEC, namespace)


def replicas_available(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    return _replicas(ev, REPLICAS_AVAILABLE, namespace)


def active_node_count(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    g = ev.gauges(POD_INFO, lbl("namespace") == namespace)
    return g.groupBy("run_id", "t_s", deployment_of_pod(lbl("pod")).alias("service")).agg(
        F.count_distinct(lbl("node")).cast("double").alias("value")
    )


def cpu_throttling_ratio(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    num = _by_deployment(_sum_by(ev.rates(CFS_THROTTLED, _container_filter(namespace)), "rate", pod=lbl("pod")))
    den = _by_deployment(_sum_by(ev.rates(CFS_PERIODS, _container_filter(namespace)), "rate", pod=lbl("pod")))
    j = num.alias("n").join(den.alias("d"), KEY)
    return j.select(*KEY, ieee_divide(F.col("n.value"), F.col("d.value")).alias("value"))


def edge_rps(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    where = (lbl("reporter") == "destination") & (lbl("destination_workload_namespace") == namespace)
    return _sum_by(
        ev.rates(REQUESTS, where), "rate", source_service=lbl("source_workload"), destination_service=lbl("destination_workload")
    )


def pod_resources(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    cpu = _sum_by(ev.rates(CPU_SECONDS, _container_filter(namespace)), "rate", pod=lbl("pod"))
    mem = _sum_by(ev.gauges(MEMORY, _container_filter(namespace)), "value", pod=lbl("pod"))
    j = cpu.alias("c").join(mem.alias("m"), ["run_id", "t_s", "pod"], "full_outer")
    return j.select("run_id", "t_s", "pod", F.col("c.value").alias("cpu_cores"), F.col("m.value").alias("memory_bytes"))


def destination_reported_health(ev: Evaluator, namespace: str = "ob") -> DataFrame:
    dest = (lbl("reporter") == "destination") & (lbl("destination_workload_namespace") == namespace)
    r = ev.rates(REQUESTS, dest)
    rps = _sum_by(r, "rate", service=lbl("destination_workload"))
    err = _sum_by(r.where(_is_5xx()), "rate", service=lbl("destination_workload"))
    s = _duration_rates(ev, DURATION_SUM, namespace, "destination")
    c = _duration_rates(ev, DURATION_COUNT, namespace, "destination")
    j = (
        rps.alias("r")
        .join(err.alias("e"), KEY, "left")
        .join(s.alias("s"), KEY, "left")
        .join(c.alias("c"), KEY, "left")
    )
    latency = ieee_divide(ieee_divide(F.col("s.value"), F.col("c.value")), F.lit(1000.0))
    return j.select(
        *KEY, F.col("r.value").alias("rps"), F.col("e.value").alias("error_5xx_rps"), latency.alias("latency_mean_s")
    )


# Feature column filled by each service metric, in the feature-table order.
FEATURE_SOURCES = (
    "service_in_rps",
    "service_out_rps",
    "service_latency_mean_ms",
    "service_latency_p95_ms",
    "service_latency_p99_ms",
    "service_error_rate",
    "service_timeout_rate",
    "cpu_cores",
    "memory_working_set_bytes",
    "replica_count",
    "ready_replica_count",
    "cpu_throttling_ratio",
    "active_node_count",
)


def features_from_raw_samples(
    ev: Evaluator, namespace: str = "ob", excluded: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """The thirteen service-minute metric columns evaluated directly from raw samples.

    All counters are rated in one pass and all gauges sampled in another; the
    thirteen metrics filter those shared results. Each step maps to its minute;
    a service with the namespace suffix and one without fall into the same
    cell, where the greatest raw name wins.
    """
    ev.share(
        {REQUESTS, DURATION_BUCKET, DURATION_SUM, DURATION_COUNT, CPU_SECONDS, CFS_PERIODS, CFS_THROTTLED},
        {MEMORY, REPLICAS_SPEC, REPLICAS_AVAILABLE, POD_INFO},
    )
    req = ev.rates(REQUESTS)
    parts = {
        "service_in_rps": service_in_rps(ev, namespace, req),
        "service_out_rps": service_out_rps(ev, namespace, req),
        "service_latency_mean_ms": service_latency_mean_ms(ev, namespace),
        "service_latency_p95_ms": service_latency_quantile(ev, 0.95, namespace),
        "service_latency_p99_ms": service_latency_quantile(ev, 0.99, namespace),
        "service_error_rate": service_error_rate(ev, namespace, req),
        "service_timeout_rate": service_timeout_rate(ev, namespace, req),
        "cpu_cores": cpu_cores(ev, namespace),
        "memory_working_set_bytes": memory_working_set_bytes(ev, namespace),
        "replica_count": replicas_spec(ev, namespace).select(*KEY, "value"),
        "ready_replica_count": replicas_available(ev, namespace).select(*KEY, "value"),
        "cpu_throttling_ratio": cpu_throttling_ratio(ev, namespace),
        "active_node_count": active_node_count(ev, namespace),
    }
    long = None
    for column, df in parts.items():
        part = df.select(*KEY, "value", F.lit(column).alias("column"))
        long = part if long is None else long.unionByName(part)
    names = excluded_services(excluded)
    stripped = strip_namespace(F.col("service"), namespace)
    cells = long.select(
        "run_id",
        (F.col("t_s") - F.pmod(F.col("t_s"), F.lit(60))).alias("timestamp_bucket_s"),
        stripped.alias("svc"),
        F.col("service").alias("service_raw"),
        "column",
        "value",
    ).where((F.col("svc") != "") & ~F.col("service_raw").isin(*names) & ~F.col("svc").isin(*names))
    cell_key = ["run_id", "timestamp_bucket_s", "svc"]
    winners = cells.repartition(*cell_key).groupBy(*cell_key, "column").agg(F.max_by("value", "service_raw").alias("v"))
    wide = winners.groupBy(*cell_key).agg(*[F.max(F.when(F.col("column") == c, F.col("v"))).alias(c) for c in FEATURE_SOURCES])
    return wide.select(
        "run_id",
        "timestamp_bucket_s",
        F.col("svc").alias("service"),
        *[F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c) for c in FEATURE_SOURCES],
    )


def raw_sample_duplicates(raw: DataFrame) -> DataFrame:
    """Per run and metric name: rows, distinct series, and rows beyond the first per (series, instant)."""
    keyed = raw.select("run_id", "name", canonical_labels("labels").alias("labels"), "ts_ms")
    per_key = keyed.groupBy("run_id", "name", "labels", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("run_id", "name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_distinct("labels").alias("series"),
        F.sum(F.col("n") - 1).cast("long").alias("duplicates"),
    )
