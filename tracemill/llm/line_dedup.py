"""Remove passages of three or more lines, and whole shorter texts, that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """Every window of three consecutive lines: its document, first and last line number, and two independent hashes.

    Lines are compared without the white space around them; blank lines are passed over,
    so a window may span them. A text of one or two lines has a single window with all of them.
    """
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(F.regexp_replace(x, r"\s+", " ")).alias("line")))
    filled = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.filter(lines, lambda x: x["line"] != "").alias("lines"))
    enough = filled.where(F.size("lines") > 0)
    begins = F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW_LINES, F.lit(0)))

    def window(i):
        held = [F.get("lines", i + k) for k in range(WINDOW_LINES)]
        text = [x["line"] for x in held]
        return F.struct(
            held[0]["at"].alias("first_line"),
            F.coalesce(*(x["at"] for x in reversed(held))).alias("last_line"),
            F.xxhash64(*text).alias("hash"),
            F.xxhash64(F.lit("again"), *text).alias("check"),
        )

    return enough.select("doc_id", "text_hash", F.explode(F.transform(begins, window)).alias("w")).select("doc_id", "text_hash", "w.*")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Line ranges ``spans`` per document (``doc_id``, ``text_hash``) that repeat a window found earlier.

    Windows are ordered by document id, then text, then position; the first one of its kind stays.
    """
    windows = materialize(line_windows(docs))
    place = F.struct("doc_id", "text_hash", "first_line")
    repeated = materialize(windows.groupBy("hash", "check").agg(F.min(place).alias("origin"), F.max(place).alias("last")).where("origin < last"))
    later = windows.join(repeated.drop("last"), ["hash", "check"]).where(place > F.col("origin"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first_line", "last_line")).alias("spans"))


def without_lines(text: str, spans: list[dict]) -> str | None:
    """The text without the lines of the merged spans; null if no line with a word is left."""
    lines = text.split("\n")
    change = np.zeros(len(lines) + 1, np.int64)
    np.add.at(change, [s["first_line"] for s in spans], 1)
    np.add.at(change, [s["last_line"] + 1 for s in spans], -1)
    kept = [line for line, covered in zip(lines, np.cumsum(change), strict=False) if not covered]
    return "\n".join(kept) if any(line.strip() for line in kept) else None


def remove_repeated_lines(docs: DataFrame, count: str = "n_removed_lines") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the number of lines cut added as the column ``count``.

    A text of which nothing is left becomes null. At least one copy of every line stays
    in the corpus. Rows with the same id and text are one document that was read twice:
    they are treated alike and all kept. Null and blank texts stay as they are. A text of
    one or two lines goes if an earlier text consists of the same lines. Other columns are kept, whatever their names; only one
    called like ``count`` is replaced. The spans grow with
    the corpus, so they are never broadcast: the plan is the same at every size.
    """
    spans = materialize(repeated_passages(docs)).hint("merge")
    docs = docs.drop(count)
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (F.xxhash64(docs["text"]) == spans["text_hash"])
    joined = docs.join(spans, same, "left").select(*(docs[c] for c in docs.columns), spans["spans"])
    names = [*docs.columns, count]
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(at).to_pylist(), np.zeros(len(batch), np.int64)
            spans = batch.column(len(names) - 1)
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
                shorter = without_lines(texts[i], spans[i].as_py())
                removed[i] = texts[i].count("\n") + 1 - (0 if shorter is None else shorter.count("\n") + 1)
                texts[i] = shorter
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 : -1], pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, names)

    numbered = joined.toDF(*(f"column {i}" for i in range(len(names))))
    return numbered.mapInArrow(cut, docs.select("*", F.lit(0).cast("long").alias(count)).schema)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document without the passages that an earlier one holds."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
