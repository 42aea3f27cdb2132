"""Jobs that evaluate service metrics directly from the raw sample table.

Each job reads ``raw_samples`` and ``runs`` under ``root``, builds each run's
one-minute step grid over the padded run range (five minutes on each side of
the injection window) and evaluates the metric on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import runs as rn
from ..operators import service_metrics as sm
from ..operators import timeseries as ts
from ..sources.tables import read_table

NAMESPACE = "ob"


def evaluator(spark: SparkSession, root: str) -> sm.Evaluator:
    raw = read_table(spark, root, "raw_samples")
    grid = rn.run_steps(rn.run_catalog(read_table(spark, root, "runs")))
    return sm.Evaluator(raw, grid)


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rate of every raw counter series at each step of each run."""
    ev = evaluator(spark, root)
    return ts.counter_rate(ts.counters(ts.series_samples(ev.raw)), ev.grid)


def gauge_at_steps(spark: SparkSession, root: str) -> DataFrame:
    """Every raw gauge series read at each step: the latest sample within five minutes."""
    ev = evaluator(spark, root)
    return ts.gauge_at_steps(ts.gauges(ts.series_samples(ev.raw)), ev.grid)


def histogram_quantile(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    """Request-latency quantile per run, step and histogram label set."""
    ev = evaluator(spark, root)
    return ts.histogram_quantile(ev.rates(sm.DURATION_BUCKET), q)


def roll_up_pods(spark: SparkSession, root: str) -> DataFrame:
    """Deployment owning each pod seen in the raw samples."""
    return sm.roll_up_pods(read_table(spark, root, "raw_samples"))


def service_in_rps(spark: SparkSession, root: str) -> DataFrame:
    """Incoming request rate per destination service and step."""
    return sm.service_in_rps(evaluator(spark, root), NAMESPACE)


def service_out_rps(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing request rate per source service and step."""
    return sm.service_out_rps(evaluator(spark, root), NAMESPACE)


def service_error_5xx_rps(spark: SparkSession, root: str) -> DataFrame:
    """Rate of 5xx responses per destination service and step."""
    return sm.service_error_5xx_rps(evaluator(spark, root), NAMESPACE)


def service_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of 5xx responses per destination service and step."""
    return sm.service_error_rate(evaluator(spark, root), NAMESPACE)


def service_timeout_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of timed-out or upstream-failed requests per destination service and step."""
    return sm.service_timeout_rate(evaluator(spark, root), NAMESPACE)


def service_latency_mean_ms(spark: SparkSession, root: str) -> DataFrame:
    """Mean request latency per destination service and step."""
    return sm.service_latency_mean_ms(evaluator(spark, root), NAMESPACE)


def service_latency_p95_ms(spark: SparkSession, root: str) -> DataFrame:
    """95th percentile request latency per destination service and step, 0 when idle."""
    return sm.service_latency_quantile(evaluator(spark, root), 0.95, NAMESPACE)


def service_latency_p99_ms(spark: SparkSession, root: str) -> DataFrame:
    """99th percentile request latency per destination service and step, 0 when idle."""
    return sm.service_latency_quantile(evaluator(spark, root), 0.99, NAMESPACE)


def cpu_cores(spark: SparkSession, root: str) -> DataFrame:
    """CPU cores per deployment and step."""
    return sm.cpu_cores(evaluator(spark, root), NAMESPACE)


def memory_working_set_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Working-set memory per deployment and step."""
    return sm.memory_working_set_bytes(evaluator(spark, root), NAMESPACE)


def replicas_spec(spark: SparkSession, root: str) -> DataFrame:
    """Desired replicas per deployment series and step."""
    return sm.replicas_spec(evaluator(spark, root), NAMESPACE)


def replicas_available(spark: SparkSession, root: str) -> DataFrame:
    """Available replicas per deployment series and step."""
    return sm.replicas_available(evaluator(spark, root), NAMESPACE)


def active_node_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct nodes hosting each deployment's pods per step."""
    return sm.active_node_count(evaluator(spark, root), NAMESPACE)


def cpu_throttling_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of throttled CPU periods per deployment and step."""
    return sm.cpu_throttling_ratio(evaluator(spark, root), NAMESPACE)


def edge_rps(spark: SparkSession, root: str) -> DataFrame:
    """Request rate per source and destination service pair and step."""
    return sm.edge_rps(evaluator(spark, root), NAMESPACE)


def pod_resources(spark: SparkSession, root: str) -> DataFrame:
    """CPU cores and working-set memory per pod and step."""
    return sm.pod_resources(evaluator(spark, root), NAMESPACE)


def destination_reported_health(spark: SparkSession, root: str) -> DataFrame:
    """Request rate, 5xx rate and mean latency per destination service, destination-reported only."""
    return sm.destination_reported_health(evaluator(spark, root), NAMESPACE)


def features_from_raw_samples(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen service-minute metric columns straight from raw samples."""
    return sm.features_from_raw_samples(evaluator(spark, root), NAMESPACE)


def raw_sample_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated raw samples per run and metric name."""
    return sm.raw_sample_duplicates(read_table(spark, root, "raw_samples"))
