"""Cut byte strings of at least 200 bytes that occur more than once in the corpus.

Every 200-byte window is filed under the smallest hash among its 32-byte pieces, its
anchor, so equal windows have equal anchors at equal places. Neighbouring windows
mostly share their anchor and form a run; only runs are exchanged. A run whose
bytes occur elsewhere is repeated as a whole. Where runs with the same anchor differ, as at the
edges of a copied passage, blocks of neighbouring windows are compared first by the bytes that all windows of
a block share, and only where these occur twice are windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import discard, materialize, read_table
from .batches import small_batches
from .shingles import powers, mix, text_bytes

MATCH_BYTES = 200
PIECE_BYTES = 32
_PIECES = MATCH_BYTES - PIECE_BYTES + 1
#: Neighbouring windows whose shared bytes are compared before the windows are.
BLOCK_WINDOWS = 16


class RangeHashes:
    """Hashes of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = powers(1 << max(16, len(data).bit_length()))
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._down[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every range of this length."""
        return mix((self._total[length:] - self._total[:-length]) * self._down[: len(self._total) - length])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: document, first and last window, place of the anchor, and hashes of the anchor and of all their bytes."""
    n_windows = np.maximum(np.diff(offsets) - MATCH_BYTES + 1, 0)
    doc = np.repeat(np.arange(len(n_windows)), n_windows)
    if not len(doc):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none
    window = np.arange(len(doc)) + np.repeat(offsets[:-1] - np.cumsum(n_windows) + n_windows, n_windows)
    hashes = RangeHashes(data)
    pieces = hashes.all_of(PIECE_BYTES)
    # The same bits for all batches but those of one very long text, so that equal windows settle on the same anchor.
    place = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    smallest = sliding_minimum((pieces & ~place) | np.arange(len(pieces), dtype=np.uint64), _PIECES)
    anchor = (smallest[window] & place).astype(np.int64)
    head = np.ones(len(doc), bool)
    head[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(head)
    first, last, anchor = window[at], window[np.append(at[1:], len(doc)) - 1], anchor[at]
    whole = mix(hashes(first, last + MATCH_BYTES) + (anchor - first).astype(np.uint64) + ((last - first) << 20).astype(np.uint64))
    begin = offsets[doc[at]]
    return doc[at], first - begin, last - begin, anchor - begin, pieces[anchor].view(np.int64), whole.view(np.int64)


def document_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``first`` and ``last`` window, place (``at``) and hash (``anchor``) of the anchor, and ``whole`` (hash of all bytes) of every run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            doc, *rest = window_runs(*text_bytes(batch.column("text")))
            of = pa.array(doc)
            columns = [batch.column("doc_id").take(of), batch.column("text_hash").take(of), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "first", "last", "at", "anchor", "whole"])

    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(cut, f"doc_id {kind}, text_hash long, first long, last long, at long, anchor long, whole long")


def attach(docs: DataFrame, lists: DataFrame, column: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` with the ``column`` that ``lists`` has for the same id and text, or null."""
    of = lists.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text"), column)
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text"))
    return read.join(of.hint("merge"), same, "left").select("doc_id", "text_hash", "text", column)


Pieces = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def window_blocks(first: np.ndarray, last: np.ndarray, at: np.ndarray) -> Pieces:
    """Cut runs into blocks of windows: first and last window, and the byte range that all windows of a full block share.

    Blocks are counted from the anchor, so equal windows lie in blocks that share the same bytes, wherever their runs begin and end.
    """
    low, high = (at - last) // BLOCK_WINDOWS, (at - first) // BLOCK_WINDOWS
    n = high - low + 1
    of = np.repeat(np.arange(len(n)), n)
    near = (low[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)) * BLOCK_WINDOWS
    far = np.minimum(near + BLOCK_WINDOWS, _PIECES) - 1
    at = at[of]
    return np.maximum(first[of], at - far), np.minimum(last[of], at - near), at - near, at - far + MATCH_BYTES


def single_windows(first: np.ndarray, last: np.ndarray, _at: np.ndarray) -> Pieces:
    """Every window of the runs, with its own byte range."""
    n = last - first + 1
    window = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    return window, window, window, window + MATCH_BYTES


def hashed_pieces(docs: DataFrame, runs: DataFrame, cut: Callable[[np.ndarray, np.ndarray, np.ndarray], Pieces]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``first`` and ``last`` window and ``hash`` of the pieces into which ``cut`` divides the given runs."""
    lists = runs.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last", "at")).alias("runs"))
    read = attach(docs, lists, "runs").where("runs is not null")

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for i, runs in enumerate(batch.column("runs")):
                data, _ = text_bytes(batch.column("text").slice(i, 1))
                first, last, start, end = cut(*(runs.values.field(name).to_numpy() for name in ("first", "last", "at")))
                own = pa.array(np.full(len(first), i))
                found = RangeHashes(data)(start, end).view(np.int64)
                columns = [batch.column("doc_id").take(own), batch.column("text_hash").take(own), *map(pa.array, (first, last, found))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "first", "last", "hash"])

    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(hash_pieces, f"doc_id {kind}, text_hash long, first long, last long, hash long")


def repeated_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces whose hash occurs more than once."""
    twice = pieces.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return pieces.join(twice, "hash").select("doc_id", "text_hash", "first", "last")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``spans``: byte ranges (``start``, ``end``) that are covered by repeated windows, for each document (``doc_id``, ``text_hash``) that has any.

    Each intermediate table is deleted as soon as the next one is written, so they don't add up on disk.
    """
    runs = materialize(document_runs(docs))
    kinds = materialize(runs.groupBy("anchor", "whole").agg(F.count("*").alias("n")))
    repeated = materialize(kinds.where("n > 1").select("whole"))
    unlike = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor"))
    discard(kinds)

    place = F.struct("doc_id", "text_hash", "first", "last", "at")
    compared = materialize(runs.join(unlike, "anchor").groupBy("anchor", "whole").agg(F.min(place).alias("r")).select("r.*"))
    discard(unlike)
    as_whole = materialize(runs.join(repeated, "whole").select("doc_id", "text_hash", "first", "last"))
    discard(runs)
    discard(repeated)
    blocks = materialize(hashed_pieces(docs, compared, window_blocks))
    discard(compared)
    alike = materialize(repeated_pieces(blocks))
    discard(blocks)
    windows = materialize(hashed_pieces(docs, alike.withColumn("at", F.col("first")), single_windows))
    discard(alike)
    span = F.struct(F.col("first").alias("start"), (F.col("last") + MATCH_BYTES).alias("end"))
    found = as_whole.union(repeated_pieces(windows)).groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("spans"))
    spans = materialize(found)
    discard(as_whole)
    discard(windows)
    return spans


def cut_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` bytes, and ``removed``: the byte ranges that were cut, merged and in order.

    Texts are compared as UTF-8 bytes, so what is left may begin or end within a character. A
    string counts as repeated wherever else it starts, in the same document too, and all its copies go.
    Null texts are empty. Rows with the same id and text are copies of each other.
    """
    lists = repeated_spans(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, kept, removed = [], [], []
            for i, spans in enumerate(batch.column("spans")):
                data, _ = text_bytes(batch.column("text").slice(i, 1))
                change = np.zeros(len(data) + 1, np.int64)
                for side, step in (("start", 1), ("end", -1)) if spans.is_valid else ():
                    np.add.at(change, spans.values.field(side).to_numpy(), step)
                covered = np.cumsum(change) > 0
                turns = np.flatnonzero(np.diff(covered, prepend=False)).tolist()
                sizes.append(len(data))
                kept.append(data[~covered[:-1]].tobytes())
                removed.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return attach(docs, lists, "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is cut from every stored document, and a digest of the rest."""
    cut = cut_repeated_bytes(read_table(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
