"""Column expressions used across the operators.

Everything here builds plain Spark SQL expressions, so the work stays inside the
JVM and whole-stage code generation; nothing calls back into Python per row.
Time values are handled as epoch integers and rendered through ``TIMESTAMP_NTZ``
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label-name suffix that marks counters; everything else is read as a gauge.
COUNTER_SUFFIXES = ("_total", "_sum", "_count", "_bucket")

# Service names that never form a feature row or a call edge. Callers may add
# names; these four always stay excluded.
DEFAULT_EXCLUDED_SERVICES = (
    "istio-ingressgateway.istio-system",
    "loadgenerator",
    "loadgenerator.ob",
    "jaeger-all-in-one",
)

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def excluded_services(extra: tuple[str, ...] | list[str] | None = None) -> list[str]:
    """The default exclusions plus any names the caller adds."""
    names = list(DEFAULT_EXCLUDED_SERVICES)
    for name in extra or ():
        if name not in names:
            names.append(name)
    return names


# ---------------------------------------------------------------- labels


def label_value(labels: str | Column, key: str) -> Column:
    """Value of ``key`` in an ``array<struct<key,value>>``; the later entry wins; null if absent."""
    hits = F.filter(col(labels), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["value"]


def label_or_empty(labels: str | Column, key: str) -> Column:
    """Like :func:`label_value` but an absent label reads as the empty string."""
    return F.coalesce(label_value(labels, key), F.lit(""))


def canonical_labels(labels: str | Column) -> Column:
    """Label set with repeated keys resolved to their later value, sorted by key.

    Two series that differ only in label order map to the same array, so the
    result can be used as (part of) a grouping key.
    """
    arr = col(labels)
    n = F.size(arr)

    def keep(e: Column, i: Column) -> Column:
        later = F.slice(arr, i + 2, F.greatest(n - i - 1, F.lit(0)))
        return ~F.exists(later, lambda o: o["key"] == e["key"])

    return F.array_sort(F.filter(arr, keep))


def labels_json(labels: str | Column) -> Column:
    """Series key text: the canonical label set as a JSON object, keys ascending, no spaces."""
    return F.to_json(F.map_from_entries(canonical_labels(labels)))


def drop_label(labels: str | Column, key: str) -> Column:
    return F.filter(col(labels), lambda e: e["key"] != F.lit(key))


def is_counter(name: str | Column) -> Column:
    c = col(name)
    cond = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        cond = cond | c.endswith(suffix)
    return cond


# ---------------------------------------------------------------- names


def strip_suffix(name: str | Column, suffix: str) -> Column:
    """Remove exactly one trailing ``suffix`` (case-sensitive).

    A single anchored regular expression references the input once, so large
    input expressions are not repeated in the generated code.
    """
    return F.regexp_replace(col(name), r"\Q" + suffix + r"\E\z", "")


def strip_namespace(name: str | Column, namespace: str = "ob") -> Column:
    """Remove one trailing ``.<namespace>`` from a service name."""
    return strip_suffix(name, "." + namespace)


# ---------------------------------------------------------------- time


def epoch_to_ntz(seconds: str | Column) -> Column:
    """Epoch seconds as a zone-free timestamp holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", col(seconds), F.expr(_EPOCH_NTZ))


def iso_utc(seconds: str | Column) -> Column:
    """Epoch seconds as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return F.date_format(epoch_to_ntz(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_date_text(seconds: str | Column) -> Column:
    return F.date_format(epoch_to_ntz(seconds), "yyyy-MM-dd")


def window_stamp(seconds: str | Column) -> Column:
    """Epoch seconds as the ``YYYY-MM-DDTHH-MM-SSZ`` stamp used in window names."""
    return F.date_format(epoch_to_ntz(seconds), "yyyy-MM-dd'T'HH-mm-ss'Z'")


def floor_multiple(x: str | Column, m: int) -> Column:
    """Largest multiple of ``m`` at or below integer ``x`` (also for negatives)."""
    c = col(x).cast("long")
    return c - F.pmod(c, F.lit(m))


_UTC_TEXT = (
    r"^\s*(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:[.,](\d{1,9}))?"
    r"\s*(Z|z|[+-]\d{2}:?\d{2})?\s*$"
)


def utc_text_to_micros(text: str | Column) -> Column:
    """Parse ISO-8601 text (``T`` or space, optional fraction, ``Z``/offset/none) to epoch micros.

    Text that does not match, or names a day or time that does not exist, gives null.
    A missing zone is read as UTC.
    """
    c = col(text)

    def g(i: int) -> Column:
        return F.regexp_extract(c, _UTC_TEXT, i)

    ts = F.try_make_timestamp(
        g(1).try_cast("int"),
        g(2).try_cast("int"),
        g(3).try_cast("int"),
        g(4).try_cast("int"),
        g(5).try_cast("int"),
        g(6).try_cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    frac = F.when(g(7) == "", F.lit(0)).otherwise(F.substring(F.rpad(g(7), 6, "0"), 1, 6).try_cast("long"))
    zone = g(8)
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(F.regexp_replace(zone, ":", ""), 4, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = F.when((zone == "") | (F.upper(zone) == "Z"), F.lit(0)).otherwise(sign * (off_h * 3600 + off_m * 60))
    valid = c.rlike(_UTC_TEXT) & ts.isNotNull() & offset_s.isNotNull()
    return F.when(valid, F.unix_micros(ts) + frac - offset_s.cast("long") * 1_000_000)


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days of a (proleptic Gregorian) month."""
    leap = ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (F.pmod(year, F.lit(400)) == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def civil_days(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a calendar date, by integer arithmetic (days-from-civil).

    Pure arithmetic keeps the expression cheap wherever the optimizer repeats
    it, for instance in pushed-down filters.
    """
    y = (year - F.when(month <= 2, F.lit(1)).otherwise(F.lit(0))).cast("long")
    era = F.floor(y / 400)
    yoe = y - era * 400
    mp = F.when(month > 2, month - 3).otherwise(month + 9)
    doy = F.floor((153 * mp + 2) / 5) + day - 1
    doe = yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100) + doy
    return (era * 146097 + doe - 719468).cast("long")


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    The value comes out of a one-element generator. Filters on ``name`` are
    then evaluated on the column instead of receiving a copy of ``expr`` in
    every pushed-down predicate, which matters for expensive expressions such
    as pattern matches and text parsing.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def micros_to_timestamp(micros: str | Column) -> Column:
    return F.timestamp_micros(col(micros))


def ceil_minute_s(micros: str | Column) -> Column:
    """Smallest multiple of 60 s at or after the instant, in epoch seconds."""
    m = col(micros).cast("long")
    minute_us = F.lit(60_000_000)
    floored = m - F.pmod(m, minute_us)
    up = F.when(floored == m, floored).otherwise(floored + minute_us)
    return (up / F.lit(1_000_000)).cast("long")


def floor_seconds(micros: str | Column) -> Column:
    """Epoch micros truncated down to whole epoch seconds."""
    m = col(micros).cast("long")
    return ((m - F.pmod(m, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


# ---------------------------------------------------------------- arithmetic


def ieee_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with IEEE results for a zero denominator (0/0 NaN, x/0 +-inf).

    Spark's ANSI mode raises on division by zero; ratios that are defined
    without a guard need these values instead.
    """
    n, d = col(num).cast("double"), col(den).cast("double")
    inf = F.lit(float("inf"))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(F.isnan(n) | (n == 0), F.lit(float("nan")))
        .when(n > 0, inf)
        .otherwise(-inf)
    )


def guarded_ratio(num: str | Column, den: str | Column, floor: float = 1e-12) -> Column:
    """``num / max(den, floor)`` as used for rates that must stay finite."""
    return col(num).cast("double") / F.greatest(col(den).cast("double"), F.lit(floor))
