"""Words and word shingles of whole Arrow batches, hashed with numpy.

A batch of texts is one contiguous byte buffer, so words are found and hashed
for all its documents at once: a polynomial hash of every word comes from
running sums over the buffer, and a shingle's hash combines those of its words.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = bytes(b not in b" \t\n\v\f\r" for b in range(256))
#: Bytes hashed at a time, few enough to stay in a processor's cache.
_BLOCK = 1 << 16


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace every byte by its entry in a table of 256 bytes."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


class Words(NamedTuple):
    """Words of a batch in order: hash, byte range within the batch's buffer, and the first word of each document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array as one buffer, and the offsets of its documents; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    out = np.full((2, n), 1, np.uint64)
    out[0, 1:], out[1, 1:] = _BASE, _INVERSE
    np.multiply.accumulate(out, axis=1, out=out)
    return out[0], out[1]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; the ranges are in order and do not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    longest = int((ends - starts).max()) if len(starts) else 0
    size = max(_BLOCK, 1 << longest.bit_length())
    up, down = powers(size + 1)
    low = 0
    while low < len(starts):
        at = starts[low]
        high = int(np.searchsorted(ends, at + size, "right"))
        part = data[at : ends[high - 1]].astype(np.uint64)
        part *= up[: len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=total[1:])
        a, b = starts[low:high] - at, ends[low:high] - at
        hashes[low:high] = (total[b] - total[a]) * down[a] + (b - a).astype(np.uint64)
        low = high
    return mix(hashes)


def words(texts: pa.Array, lower: bool = True) -> Words:
    """All words (runs of characters other than ASCII white space); with ``lower``, A-Z are hashed as a-z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = translate(data, _WORD).view(bool)
    edge = np.empty(len(data) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[0], edge[-1] = inside[0], inside[-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
    turns = np.flatnonzero(edge)
    if len(joined):
        turns = np.sort(np.concatenate([turns, joined, joined]))
    starts, ends = turns[::2], turns[1::2]
    hashes = range_hashes(translate(data, _LOWER) if lower else data, starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(found: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the first one of each document.

    A document with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    h, first = found.hashes, found.first
    counts = np.diff(first)
    per_doc = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(per_doc)])
    if not begins[-1]:
        return np.zeros(0, np.uint64), begins
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], per_doc)
    length = np.repeat(np.minimum(counts, width), per_doc)
    padded = np.concatenate([h, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    whole = bool((length == width).all())
    for i in range(width):
        word = padded[at + i]
        if not whole:
            word = np.where(i < length, word, np.uint64(i + 1))
        out = out * _BASE + word
    return mix(out), begins


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document in ascending order, and the first one of each document."""
    hashes, begins = shingle_hashes(words(texts), width)
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=keep[1:-1])
    keep[begins] = True
    kept = np.concatenate([[0], np.cumsum(keep[:-1])])
    return hashes[keep[:-1]], kept[begins]
