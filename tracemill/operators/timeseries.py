"""Time-series evaluation over raw scraped samples.

Raw samples are ``(run_id, name, labels, ts_ms, value)`` rows. A series is a
run, a metric name and a label set (label order ignored). The operators here
evaluate series on each run's step grid -- ``S - pad + step * k`` up to
``E + pad`` -- the way a metrics server evaluates range queries:

* :func:`counter_rate` -- per-second growth over a sliding window, corrected
  for counter resets and extrapolated to the window edges;
* :func:`gauge_at_steps` -- the latest sample within a lookback;
* :func:`bucket_quantile` -- a quantile from cumulative histogram buckets.

Samples are mapped to the steps whose window contains them by integer
arithmetic against the run's grid, never by a range join. The grid has one
row per run, so it is broadcast: a run holding most of the samples is still
spread over all tasks instead of landing in one shuffle partition. Each (series, step) group holds only the
few samples of one window, so a very long or very hot series is spread over
many independent groups instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import canonical_labels, drop_label, is_counter, label_value

SERIES = ["run_id", "name", "labels"]


def series_samples(raw: DataFrame, short: bool = False) -> DataFrame:
    """Samples with canonical labels; exact repeats once, two values at one instant keep the larger, null values never count.

    With ``short``, ``labels`` holds the :func:`label_key` of the labels. A label set takes several hundred bytes in memory, and
    rating keeps it beside each sample; :func:`with_label_sets` puts it back once the series are evaluated.
    """
    labels = canonical_labels("labels")
    labels = label_key(labels) if short else labels
    s = raw.where("value is not null").select("run_id", "name", labels.alias("labels"), "ts_ms", "value")
    return s.groupBy(*SERIES, "ts_ms").agg(F.max("value").alias("value"))


def label_key(labels: Column) -> Column:
    """16 bytes that stand for a canonical label set; a missing set, an empty one and null entries have keys of their own.

    The key is never null. The default value makes that known, or a join on keys would compute each sample's key twice to test it.
    """
    return F.coalesce(F.unhex(F.md5(F.to_json(F.struct(labels.alias("labels"))))), F.lit(b""))


def with_label_sets(values: DataFrame, sets: DataFrame) -> DataFrame:
    """``values`` of series that carry a :func:`label_key`, with the label sets themselves. ``sets`` has the raw labels of each series."""
    canonical = sets.select("run_id", "name", canonical_labels("labels").alias("label_set")).distinct()
    keyed = canonical.withColumn("labels", label_key(F.col("label_set")))
    return values.join(keyed, SERIES).select(*[F.col("label_set").alias(c) if c == "labels" else c for c in values.columns])


def _k_at_or_after(ms: Column, base_s: Column, step_s: Column) -> Column:
    """Smallest grid index whose step time is at or after ``ms``."""
    return F.ceil((ms - base_s * 1000) / (step_s * 1000)).cast("long")


def steps_covering(samples: DataFrame, grid: DataFrame, window_s: int) -> DataFrame:
    """Pair each sample with every grid step ``t`` such that ``t - window < ts <= t``."""
    j = samples.join(grid, "run_id")
    lo = F.greatest(_k_at_or_after(F.col("ts_ms"), F.col("base_s"), F.col("step_s")), F.lit(0))
    hi = F.least(
        _k_at_or_after(F.col("ts_ms") + window_s * 1000, F.col("base_s"), F.col("step_s")) - 1, F.col("last_k")
    )
    return j.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("k"))


def counter_rate(samples: DataFrame, grid: DataFrame, window_s: int = 60) -> DataFrame:
    """Per-second rate of each counter series at every grid step.

    ``samples`` come from :func:`series_samples`; ``grid`` from
    :func:`runs.run_steps`. For step ``t`` the window is ``(t - window_s, t]``;
    with fewer than two samples there is no row. The increase is last minus
    first plus the value before each drop; it is extrapolated towards the window
    edges (by at most half the mean sample gap where the data stops short, and
    never below a zero counter value) and divided by the window length.
    """
    pairs = steps_covering(samples, grid, window_s)
    g = pairs.groupBy(*SERIES, "k", "base_s", "step_s").agg(
        F.array_sort(F.collect_list(F.struct("ts_ms", "value"))).alias("pts")
    )
    n = F.size("pts")
    pts = F.col("pts")
    first = pts[0]["value"]
    last = F.element_at(pts, -1)["value"]
    t_first = pts[0]["ts_ms"] / 1000.0
    t_last = F.element_at(pts, -1)["ts_ms"] / 1000.0
    resets = F.aggregate(
        F.sequence(F.lit(1), n - 1),
        F.lit(0.0),
        lambda acc, i: acc + F.when(pts[i]["value"] < pts[i - 1]["value"], pts[i - 1]["value"]).otherwise(0.0),
    )
    t = (F.col("base_s") + F.col("step_s") * F.col("k")).cast("long")
    ev = g.where(n >= 2).select(
        *SERIES,
        t.alias("t_s"),
        (last - first + resets).alias("increase"),
        (t_last - t_first).alias("span"),
        ((t_last - t_first) / (n - 1)).alias("avg_gap"),
        (t_first - (t - window_s)).alias("head0"),
        (t - t_last).alias("tail0"),
        first.alias("first"),
    )
    head1 = F.when(F.col("head0") >= 1.1 * F.col("avg_gap"), F.col("avg_gap") / 2).otherwise(F.col("head0"))
    tail = F.when(F.col("tail0") >= 1.1 * F.col("avg_gap"), F.col("avg_gap") / 2).otherwise(F.col("tail0"))
    to_zero = F.col("span") * F.col("first") / F.col("increase")
    head = F.when((F.col("increase") > 0) & (F.col("first") >= 0), F.least(head1, to_zero)).otherwise(head1)
    rate = F.col("increase") * (F.col("span") + head + tail) / F.col("span") / float(window_s)
    return ev.select(*SERIES, "t_s", rate.alias("rate"))


def gauge_at_steps(samples: DataFrame, grid: DataFrame, lookback_s: int = 300) -> DataFrame:
    """Value of each gauge series at every grid step: the latest sample in ``(t - lookback, t]``.

    Samples are first reduced to the latest one per step interval (only it can
    ever be the answer from that interval), then spread over the steps of the
    lookback and reduced again with ``max_by`` on the sample time.
    """
    cell = _k_at_or_after(F.col("ts_ms"), F.col("base_s"), F.col("step_s"))
    latest = (
        samples.join(grid, "run_id")
        .select(*SERIES, "ts_ms", "value", "base_s", "step_s", "last_k", cell.alias("cell"))
        .groupBy(*SERIES, "cell", "base_s", "step_s", "last_k")
        .agg(F.max_by("value", "ts_ms").alias("value"), F.max("ts_ms").alias("ts_ms"))
    )
    lo = F.greatest(F.col("cell"), F.lit(0))
    hi = F.least(
        _k_at_or_after(F.col("ts_ms") + lookback_s * 1000, F.col("base_s"), F.col("step_s")) - 1, F.col("last_k")
    )
    spread = latest.where(lo <= hi).select(
        *SERIES, "ts_ms", "value", "base_s", "step_s", F.explode(F.sequence(lo, hi)).alias("k")
    )
    t = (F.col("base_s") + F.col("step_s") * F.col("k")).cast("long")
    return spread.groupBy(*SERIES, t.alias("t_s")).agg(F.max_by("value", "ts_ms").alias("value"))


def counters(samples: DataFrame) -> DataFrame:
    return samples.where(is_counter("name"))


def gauges(samples: DataFrame) -> DataFrame:
    return samples.where(~is_counter("name"))


def le_value(le: str | Column) -> Column:
    """Bucket bound text as a number; ``+Inf`` is infinity."""
    c = F.col(le) if isinstance(le, str) else le
    return F.when(F.lower(c).isin("+inf", "inf"), F.lit(float("inf"))).otherwise(c.try_cast("double"))


def bucket_quantile(buckets: DataFrame, by: list[str], q: float) -> DataFrame:
    """Quantile ``q`` from cumulative bucket counts per group ``by``.

    ``buckets`` has the ``by`` columns, ``le`` (text bound) and ``count``.
    Buckets are ordered by numeric bound with ``+Inf`` last and made
    non-decreasing by a running maximum. The first bucket reaching
    ``q * total`` is interpolated linearly from the previous bound (0 for the
    first bucket); landing in ``+Inf`` gives the highest finite bound. No
    ``+Inf`` bucket, fewer than two buckets or a zero total give NaN. A group
    holds one histogram's buckets, a few dozen values.
    """
    g = buckets.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(le_value("le").alias("le"), F.col("count").cast("double").alias("c")))).alias("b")
    )
    b = F.col("b")
    cum = F.transform(b, lambda x, i: F.struct(x["le"].alias("le"), F.array_max(F.transform(F.slice(b, 1, i + 1), lambda y: y["c"])).alias("c")))
    g = g.select(*by, cum.alias("cum"))
    cum = F.col("cum")
    n = F.size(cum)
    total = F.element_at(cum, -1)["c"]
    has_inf = F.element_at(cum, -1)["le"] == F.lit(float("inf"))
    rank = total * q
    idx = F.array_position(F.transform(cum, lambda x: x["c"] >= rank), True).cast("int")
    hit = F.try_element_at(cum, F.greatest(idx, F.lit(1)))
    prev = F.try_element_at(cum, F.greatest(idx - 1, F.lit(1)))
    lower = F.when(idx == 1, F.lit(0.0)).otherwise(prev["le"])
    prev_c = F.when(idx == 1, F.lit(0.0)).otherwise(prev["c"])
    highest_finite = F.try_element_at(cum, F.greatest(n - 1, F.lit(1)))["le"]
    nan = F.lit(float("nan"))
    value = (
        F.when(~has_inf | (n < 2) | (total == 0) | F.isnan(total), nan)
        .when(idx == 0, nan)
        .when(hit["le"] == F.lit(float("inf")), highest_finite)
        .otherwise(lower + (hit["le"] - lower) * (rank - prev_c) / (hit["c"] - prev_c))
    )
    return g.select(*by, value.alias("value"))


def histogram_quantile(rates: DataFrame, q: float, by: list[str] | None = None) -> DataFrame:
    """Quantile per run, step and histogram from rated ``_bucket`` series.

    ``rates`` are :func:`counter_rate` rows of bucket series. Rates are summed
    per run, step, ``le`` and the remaining labels (or the ``by`` columns when
    given), then :func:`bucket_quantile` is applied.
    """
    with_le = rates.select("*", label_value("labels", "le").alias("le"))
    if by is None:
        grouped = with_le.withColumn("labels", drop_label("labels", "le"))
        keys = ["run_id", "labels", "t_s"]
    else:
        grouped = with_le
        keys = ["run_id", "t_s", *by]
    summed = grouped.groupBy(*keys, "le").agg(F.sum("rate").alias("count"))
    return bucket_quantile(summed, keys, q)
