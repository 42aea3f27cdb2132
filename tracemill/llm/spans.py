"""Places where a pattern matches a text, from built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, value: string, before: string, after: string>"
#: Characters kept on either side of a match.
CONTEXT = 80


def found(text: Column, pattern: str | Column, hint: str | None = None) -> Column:
    """All matches, leftmost first and without overlap; texts that lack ``hint`` are not searched."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.contains(hint), hits) if hint else hits


def located(text: Column, hits: Column, pattern: str | Column) -> Column:
    """Each of the ``hits`` (see ``found``) with its start and end in code points and the text around it.

    The text between matches comes from a split at the same pattern, so a match starts where
    the lengths of all pieces before it end. Null without matches.
    """
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), F.slice(gaps, 2, 2**31 - 1).alias("next"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        hit, gap, following = piece["hit"], piece["gap"], piece["next"]
        start = done["at"] + F.length(gap)
        end = start + F.coalesce(F.length(hit), F.lit(0))
        span = F.struct(
            start.alias("start"), end.alias("end"), hit.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before"),
            F.left(following, F.lit(CONTEXT)).alias("after"),
        )
        spans = F.when(hit.isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(F.size(hits) > 0, F.aggregate(pieces, nothing, add)["spans"])


def labels(kind: str | Column, spans: Column) -> Column:
    """``kind:start:end`` of each span; an empty array for null."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.coalesce(F.transform(spans, lambda s: F.concat_ws(":", kind, s["start"], s["end"])), F.array().cast("array<string>"))
