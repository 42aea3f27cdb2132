"""Document rules whose limits tighten for hosts where many documents fail.

Each document is measured and held against fixed limits. The share of failing
documents is then taken per host and shrunk towards the share of all hosts by a
beta prior fitted to them, so that a host with few documents is not judged by
chance. Documents of hosts with a poor record, by itself or next to the other hosts', have to meet half the limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .batches import small_batches
from .shingles import Words, mix, range_hashes, shingle_hashes, text_bytes, translate, words

MIN_WORDS = 50
REPEATED_WORDS = 0.5
SYMBOLS_PER_WORD = 0.3
REPEATED_LINES = 0.6
#: A host is poor if so many of its documents fail, or if its rate lies so many deviations of the prior above the mean.
POOR_HOST = 0.5
DEVIATIONS = 2.0

_SYMBOL = bytes(b in b"#*$%&|<>" for b in range(256))
_LETTER = bytes(b not in b" \t\n\v\f\r" and b & 0xC0 != 0x80 for b in range(256))
_MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def count_by_document(data: np.ndarray, offsets: np.ndarray, table: bytes) -> np.ndarray:
    """How many bytes of each document the table marks."""
    marked = np.flatnonzero(translate(data, table))
    return np.diff(np.searchsorted(marked, offsets))


def line_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every ``\\n``-separated line, and the first line of each document."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts = np.empty(len(breaks) + len(offsets) - 1, np.int64)
    ends = np.empty_like(starts)
    is_head = np.zeros(len(starts), bool)
    is_head[first[:-1]] = True
    is_tail = np.zeros(len(starts), bool)
    is_tail[first[1:] - 1] = True
    starts[is_head], starts[~is_head] = offsets[:-1], breaks + 1
    ends[is_tail], ends[~is_tail] = offsets[1:], breaks
    return starts, ends, first


def _within(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that also tell the documents of a batch apart."""
    doc = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    return mix(hashes + mix(doc + np.uint64(1)))


def words_in_repeated_windows(found: Words, width: int = 3) -> np.ndarray:
    """Per document, the words that lie in a window of ``width`` words which the document holds at least twice."""
    counts = np.diff(found.first)
    hashes, begins = shingle_hashes(found, width)
    own = _within(hashes, begins)
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(counts), np.int64)
    at = np.minimum(np.searchsorted(twice, own), len(twice) - 1)
    window = np.flatnonzero(twice[at] == own)
    doc = np.searchsorted(begins, window, "right") - 1
    word = window - begins[doc] + found.first[doc]
    covered = np.zeros(len(found.hashes) + width, np.int64)
    for i in range(width):
        covered[word + i] = 1
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[found.first[1:]] - total[found.first[:-1]]


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    found = words(texts, lower=False)
    starts, ends, first = line_ranges(data, offsets)
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    kept = np.concatenate([[0], np.cumsum(filled)])[first]
    lines = _within(range_hashes(data, starts[filled], ends[filled]), kept)
    distinct = np.sort(np.unique(lines, return_index=True)[1])
    n_lines = np.diff(kept)
    return [
        np.diff(found.first),
        count_by_document(data, offsets, _LETTER),
        count_by_document(data, offsets, _SYMBOL),
        n_lines,
        n_lines - np.diff(np.searchsorted(distinct, kept)),
        words_in_repeated_windows(found),
    ]


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and what the rules look at: words, their characters, symbols, lines, repeated lines and words.

    Words are runs of characters other than ASCII white space, told apart by case. Lines
    without a word do not count. A repeated line equals an earlier line of its document;
    repeated words lie in a three-word window that the document holds at least twice.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = [batch.column("doc_id"), batch.column("host"), *map(pa.array, _measure(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", *(x.split()[0] for x in _MEASURES.split(", "))])

    read = docs.select("doc_id", F.col(host).alias("host"), "text")
    schema = f"doc_id {read.schema['doc_id'].dataType.simpleString()}, host {read.schema['host'].dataType.simpleString()}"
    return read.mapInArrow(measure, f"{schema}, {_MEASURES}")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > REPEATED_WORDS * F.col("n_words"))


def exceeds(share: float) -> Column:
    """Whether a document breaks one of the further rules, at this share of their limits."""
    return (F.col("n_symbols") > share * SYMBOLS_PER_WORD * F.col("n_words")) | (
        F.col("n_dup_lines") > share * REPEATED_LINES * F.col("n_lines")
    )


def host_failure_rates(measures: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, ``n_failed``, ``rate``: the share of failing documents, shrunk by a beta prior, and whether the host is ``poor``.

    The prior has the mean and variance of the hosts' own shares (method of moments),
    and weighs between one and a thousand documents.
    """
    failed = (base_failed() | exceeds(1)).cast("long")
    hosts = materialize(measures.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed")))
    share = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(share).alias("spread")).first()
    mean = prior["mean"] or 0.0
    weight = mean * (1 - mean) / prior["spread"] - 1 if prior["spread"] else 1000.0
    weight = min(max(weight, 1.0), 1000.0)
    limit = min(POOR_HOST, mean + DEVIATIONS * (mean * (1 - mean) / (weight + 1)) ** 0.5)
    rated = hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))
    return rated.withColumn("poor", F.col("rate") > limit)


def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures of each document with ``base_failed`` and ``kept``, and its host's failure ``rate``.

    A document is kept if it meets all limits; if its host is poor, it must keep to half of the further limits. Null texts count as empty and fail; null
    hosts are one host. Repeated rows are judged alike and all kept in the result.
    """
    measures = materialize(document_measures(docs, host))
    rates = host_failure_rates(measures).select(F.col("host").alias("rated"), "rate", "poor")
    judged = measures.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").drop("rated")
    return judged.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~(F.col("base_failed") | exceeds(1) | (F.col("poor") & exceeds(0.5)))
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return apply_quality_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rate"
    )
