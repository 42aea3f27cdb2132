"""Document quality from a chain of line labels.

A linear-chain conditional random field labels every line good or bad. What it
sees of a line are shares of symbols, capitals, digits and repeated words, also
those of the lines before and after it; what it knows of a document is that
neighbouring lines tend to share their label. The forward-backward algorithm
gives each line's probability of being good, and a document's score is their
mean, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .batches import small_batches
from .quality_rules import line_ranges
from .shingles import text_bytes, translate, words

#: Labelled documents that the model is fitted on, at most, and the lines that such a document may have.
FIT_DOCUMENTS = 3000
FIT_LINES = 300

_COUNTED = (
    bytes(b in b"#*$%&<>=~^@_{}[]" for b in range(256)),
    bytes(b == 124 for b in range(256)),
    bytes(b == 33 for b in range(256)),
    bytes(65 <= b <= 90 for b in range(256)),
    bytes(48 <= b <= 57 for b in range(256)),
)
N_FEATURES = 1 + 3 * (len(_COUNTED) + 3)


class Chain(NamedTuple):
    """A fitted model: weights of the features for a good line, and scores of label pairs of neighbouring lines."""

    weights: np.ndarray
    pairs: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of each line that has a word, and the first such line of each document."""
    data, offsets = text_bytes(texts)
    found = words(texts)
    starts, ends, first = line_ranges(data, offsets)
    word_from, word_to = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    filled = word_to > word_from
    first = np.concatenate([[0], np.cumsum(filled)])[first]
    starts, ends, word_from, word_to = starts[filled], ends[filled], word_from[filled], word_to[filled]
    n_words, length = word_to - word_from, ends - starts
    own = np.empty((len(starts), len(_COUNTED) + 3))
    for i, table in enumerate(_COUNTED):
        marked = np.flatnonzero(translate(data, table))
        own[:, i] = np.minimum(1, 3 * (np.searchsorted(marked, ends) - np.searchsorted(marked, starts)) / length)
    again = np.zeros(len(found.hashes) + 1, np.int64)
    again[1:-1] = np.cumsum(found.hashes[1:] == found.hashes[:-1]) if len(found.hashes) else 0
    again[-1:] = again[-2:-1] if len(again) > 1 else 0
    own[:, -3] = (again[word_to - 1] - again[word_from]) / n_words
    own[:, -2] = np.minimum(1, np.log1p(n_words) / 7)
    own[:, -1] = np.minimum(1, length / n_words / 20)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1][first[:-1] < len(own)]] = 0
    after[first[1:][first[1:] > 0] - 1] = 0
    return np.hstack([np.ones((len(own), 1)), own, before, after]), length, first


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """For each position in a document, the lines at that position; longer documents come first."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = first[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    return [heads[:n] + t for t, n in enumerate(alive)]


def marginals(model: Chain, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair of neighbouring labels."""
    n = len(features)
    line = np.ones((n, 2))
    line[:, 1] = np.exp(np.clip(features @ model.weights, -30, 30))
    line /= line.sum(1, keepdims=True)
    pair = np.exp(model.pairs)
    ahead, back, steps = np.empty((n, 2)), np.ones((n, 2)), _steps(first)
    for t, at in enumerate(steps):
        value = line[at] * (ahead[at - 1] @ pair if t else 1)
        ahead[at] = value / value.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for at in reversed(steps[1:]):
        come = line[at] * back[at]
        value = come @ pair.T
        back[at - 1] = value / value.sum(1, keepdims=True)
        both = ahead[at - 1][:, :, None] * pair * come[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
    both = ahead * back
    return both[:, 1] / both.sum(1), expected


def fit_chain(features: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 250) -> Chain:
    """Fit the chain to documents whose lines all carry their document's label, by gradient ascent with momentum (Adam)."""
    lengths = np.diff(first)
    label = np.repeat(good, lengths).astype(float)
    weight = 1 / max(1, len(label))
    seen = np.diag([float(((lengths - 1) * (1 - good))[lengths > 0].sum()), float(((lengths - 1) * good)[lengths > 0].sum())])
    value = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for i in range(1, rounds + 1):
        model = Chain(value[:-4], value[-4:].reshape(2, 2))
        likely, expected = marginals(model, features, first)
        slope = np.concatenate([features.T @ (label - likely), (seen - expected).ravel()]) * weight - 1e-4 * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + 0.15 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9)
    return Chain(value[:-4], value[-4:].reshape(2, 2))


def document_scores(model: Chain, texts: pa.Array) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good; 0 for texts without a word."""
    features, length, first = line_features(texts)
    likely, _ = marginals(model, features, first)
    good = np.concatenate([[0], np.cumsum(likely * length)])[first]
    total = np.concatenate([[0], np.cumsum(length)])[first]
    return np.clip(np.diff(good) / np.maximum(np.diff(total), 1), 0, 1)


def fit_quality(labelled: DataFrame, most: int = FIT_DOCUMENTS) -> Chain:
    """Fit the model on at most ``most`` rows of ``labelled`` (``text``, ``quality`` 0 or 1), chosen by a hash of their text.

    Rows without a label, or with more than ``FIT_LINES`` lines, are not fitted on. This
    bounded sample is all that reaches the driver; without any rows every document scores 0.5.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            features, _, first = line_features(batch.column("text"))
            rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "lines"])

    short = F.length(F.regexp_replace("text", "[^\n]", "")) < FIT_LINES
    usable = labelled.where(F.col("quality").isin(0, 1) & F.col("text").isNotNull()).select("text", F.col("quality").cast("int").alias("quality"))
    chosen = usable.where(short).orderBy(F.xxhash64("text"), "quality").limit(most)
    rows = chosen.mapInArrow(summarise, "quality int, lines binary").collect()
    if not rows:
        return Chain(np.zeros(N_FEATURES), np.zeros((2, 2)))
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, N_FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    return fit_chain(np.vstack(lines).astype(float), first, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: Chain, into: str = "score") -> DataFrame:
    """All columns of ``docs`` with a score in the column ``into``: 0 to 1, higher for better texts.

    Only ``text`` is looked at. Null and empty texts score 0. Rows are neither dropped nor
    merged; a column of ``docs`` that is already called like ``into`` is replaced.
    """
    docs = docs.drop(into)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = pa.array(document_scores(model, batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, into])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias(into)).schema)


def held_out(doc_id="doc_id"):
    """One document in three, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> DataFrame:
    """``text`` and ``quality`` of at most ``most`` labelled documents outside the held-out third, chosen by a hash of their id.

    The labels are chosen before they meet the documents, so the join is with a small table and moves no texts.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    chosen = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every stored document, from a model fitted on the stored labels outside the held-out third."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(labelled_documents(docs, read_table(spark, root, "labels")))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
