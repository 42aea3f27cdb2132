"""Find secrets, and tell live-looking ones from examples that everybody copies.

Candidates are found by their form. Their hashes are then counted over the whole
corpus: a value that several owners or very many repositories hold is a published example, one that
only a few repositories of a single owner hold looks live. Bare tokens, which no keyword or prefix gives away, are
reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .spans import found, located

_ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
#: Pattern of each kind, in the order of reports. Runs shorter than the kind's least length are never matched.
KINDS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "bare": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{24,}",
}
BASE = ("assign", "access", "hex")
#: A value held by at least so many owners, or by so many repositories, is a published example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10


def secret_value(kind: Column, match: Column) -> Column:
    """The secret itself: what is assigned, or the whole match."""
    return F.when(kind == "assign", F.regexp_extract(match, _ASSIGN, 1)).otherwise(match)


def find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """``doc_id``, ``owner``, ``repository``, ``text_hash`` and all candidate spans (``kind``, ``start``, ``end``, ``secret`` hash)."""
    text = F.col("text")
    held_by = [F.col(owner).alias("owner"), F.col(repository).alias("repository")]
    hits = docs.select("doc_id", "text", *held_by, *(found(text, p).alias(k) for k, p in KINDS.items()))
    spans = [located(text, F.col(k), p).alias(k) for k, p in KINDS.items()]
    placed = hits.select("doc_id", "owner", "repository", F.xxhash64("text").alias("text_hash"), *spans)

    def candidates(kind: str) -> Column:
        name = F.lit(kind)
        spans = F.transform(
            kind,
            lambda s: F.struct(
                s["start"].alias("start"), name.alias("kind"), s["end"].alias("end"), secret_value(name, s["value"]).alias("value")
            ),
        )
        long_enough = F.filter(spans, lambda s: F.length(s["value"]) >= 6)
        return F.coalesce(long_enough, F.array().cast("array<struct<start: int, kind: string, end: int, value: string>>"))

    every = F.flatten(F.array(*map(candidates, KINDS)))
    hashed = F.transform(every, lambda s: s.withField("secret", F.sha2(s["value"], 256)).dropFields("value"))
    return placed.select("doc_id", "owner", "repository", "text_hash", hashed.alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """For each ``secret`` hash the number of distinct owners and repositories that hold it."""
    held = candidates.select("owner", "repository", F.explode("spans.secret").alias("secret")).distinct()
    by_owner = held.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Every document's ``spans`` of secrets: ``start``, ``kind``, ``end``, ``secret`` (SHA-256), ``n_owners``, ``n_repositories``, ``live``.

    A secret is ``live`` if fewer than ``example_owners`` owners and ``example_repositories`` repositories hold it. All assigned values, access
    keys and long hexadecimal numbers are returned; bare mixed tokens only if they are live and do not
    lie within one of those. Positions count code points. Null and empty texts have no spans; null owners
    are one owner. Rows with the same id and text get the same spans and are all kept.
    """
    candidates = materialize(find_candidates(docs, owner, repository))
    counted = materialize(ownership(candidates))
    each = candidates.where(F.size("spans") > 0).select("doc_id", "text_hash", F.explode("spans").alias("s")).distinct()
    live = (F.col("n_owners") < example_owners) & (F.col("n_repositories") < example_repositories)
    judged = each.select("doc_id", "text_hash", "s.*").join(counted, "secret").withColumn("live", live)
    span = F.struct("start", "kind", "end", "secret", "n_owners", "n_repositories", "live")
    kept = judged.where(F.col("live") | F.col("kind").isin(*BASE))
    merged = kept.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")).agg(F.collect_list(span).alias("all"))
    known = F.filter("all", lambda s: s["kind"] != "bare")
    within = lambda s: F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    alone = F.filter("all", lambda s: (s["kind"] != "bare") | ~within(s))
    spans = merged.select("of_id", "of_text", alone.alias("judged"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text"))
    empty = F.array().cast(spans.schema["judged"].dataType)
    return candidates.drop("spans").join(spans, same, "left").select("doc_id", F.coalesce("judged", empty).alias("spans"))


def _in_order(spans: Column) -> Column:
    """Spans by start, then by the order of ``KINDS``."""
    rank = F.array(*map(F.lit, KINDS))
    return F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")
            ),
        )
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every stored document: counts by kind, a digest of those found by form, all spans, and the number of live ones."""
    secrets = find_secrets(read_table(spark, root, "documents"))
    ordered = secrets.select("doc_id", _in_order(F.col("spans")).alias("ordered"), F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"))
    kinds = F.transform("ordered", lambda s: s["kind"])
    counts = [(F.size("ordered") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE]
    by_form = F.filter("ordered", lambda s: s["kind"] != "bare")
    return ordered.select(
        "doc_id", *counts, F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("ordered")).alias("spans"), "n_live"
    )
