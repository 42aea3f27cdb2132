"""Find short test items inside documents.

Items are split by size. The MinHash signature of an item is its smallest shingle
hashes, as many as its size class needs so that a document holding the wanted
share of the item must hold one of them, however long the document is. Documents
that hold such a value are then compared with the item shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .batches import small_batches
from .shingles import shingle_sets

#: Share of an item's distinct shingles that a document must hold.
CONTAINMENT = 0.8
#: Items searched for at once; more are searched for in several passes over the documents.
BLOCK_ITEMS = 20_000

_BITS = np.uint64(64 - 22)


class Signatures(NamedTuple):
    """Sorted signature values with the item of each, the items' sorted shingles, and a first filter by leading bits."""

    values: np.ndarray
    items: np.ndarray
    shingles: list[np.ndarray]
    leading: np.ndarray


def signature_size(n: int, containment: float) -> int:
    """Smallest hashes that an item of ``n`` shingles needs, taken for the largest size of its class (powers of two)."""
    largest = 1 << (n - 1).bit_length()
    return min(n, largest - ceil(containment * largest - 1e-9) + 1)


def sign_items(texts: list[str | None], containment: float = CONTAINMENT) -> Signatures:
    sets, begins = shingle_sets(pa.array(texts, pa.string()))
    shingles = [sets[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
    taken = [x[: signature_size(len(x), containment)] if len(x) else x for x in shingles]
    values = np.concatenate([*taken, np.zeros(0, np.uint64)])
    items = np.repeat(np.arange(len(taken)), [len(x) for x in taken])
    order = np.argsort(values, kind="stable")
    leading = np.zeros(1 << 22, bool)
    leading[values >> _BITS] = True
    return Signatures(values[order], items[order], shingles, leading)


def contained_items(signed: Signatures, texts: pa.Array, containment: float) -> Iterator[tuple[int, int, int]]:
    """``(document, item, shared shingles)`` for every item of which a document holds the wanted share."""
    sets, begins = shingle_sets(texts)
    maybe = np.flatnonzero(signed.leading[sets >> _BITS])
    low, high = (np.searchsorted(signed.values, sets[maybe], side) for side in ("left", "right"))
    hit = high > low
    maybe, low, high = maybe[hit], low[hit], high[hit]
    found = {
        (doc, item)
        for doc, a, b in zip(np.searchsorted(begins, maybe, "right") - 1, low, high, strict=True)
        for item in signed.items[a:b]
    }
    for doc, item in sorted(found):
        own, wanted = sets[begins[doc] : begins[doc + 1]], signed.shingles[item]
        at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        shared = int((own[at] == wanted).sum())
        if shared >= containment * len(wanted) - 1e-9:
            yield int(doc), int(item), shared


def find_test_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, block: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``containment`` of the distinct shingles.

    Returns ``doc_id``, ``item_id``, ``n_shared`` and ``n_item`` (shingles). Shingles are five
    lower-cased words; an item with fewer words is one shingle, found only in documents that
    consist of the same words. Items and documents without words match nothing. Repeated rows
    are compared one by one. Items are held ``block`` at a time, so memory does not grow with them.
    """
    read = docs.select("doc_id", "text")
    numbered = benchmark.select("item_id", "text").where("text is not null")
    n_blocks = max(1, ceil(numbered.count() / block))
    schema = f"doc_id {read.schema['doc_id'].dataType.simpleString()}, item int, n_shared long, n_item long"

    def pairs(rows: list) -> DataFrame:
        signed = read.sparkSession.sparkContext.broadcast(sign_items([r.text for r in rows], containment))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = list(contained_items(signed.value, batch.column("text"), containment))
                doc, item, shared = (np.array(x, np.int64) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
                sizes = np.array([len(signed.value.shingles[i]) for i in item], np.int64)
                ids = batch.column("doc_id").take(pa.array(doc))
                columns = [ids, pa.array(item, pa.int32()), pa.array(shared), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item", "n_shared", "n_item"])

        ids = numbered.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {numbered.schema['item_id'].dataType.simpleString()}"
        )
        return read.mapInArrow(search, schema).join(ids, "item").select("doc_id", "item_id", "n_shared", "n_item")

    found = None
    for i in range(n_blocks):
        part = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i) if n_blocks > 1 else numbered
        matches = pairs(part.collect())
        found = matches if found is None else found.union(matches)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no test item; null ids are judged together, and so are rows that share an id."""
    held = materialize(find_test_items(docs, benchmark, containment).select("doc_id").distinct())
    return docs.join(held, docs["doc_id"].eqNullSafe(held["doc_id"]), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that hold a stored test item."""
    return find_test_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
