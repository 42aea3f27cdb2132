"""Words and shingles against plain Python."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tracemill.llm.shingles import shingle_hashes, shingle_sets, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def expected_shingles(text, width=5):
    w = expected_words(text)
    return [tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))] if w else []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBb é\n\t世", max_size=40)), max_size=8), st.integers(0, 2))
def test_hashes_tell_words_and_shingles_apart(texts, skip):
    array = pa.array(texts, pa.string())[skip:]
    texts = texts[skip:]
    found = words(array)
    plain = [w for t in texts for w in expected_words(t)]
    assert len(found.hashes) == len(plain)
    assert len(set(zip(found.hashes.tolist(), plain, strict=True))) == len(set(plain)) == len(set(found.hashes.tolist()))
    assert [b - a for a, b in zip(found.first, found.first[1:], strict=False)] == [len(expected_words(t)) for t in texts]
    hashes, begins = shingle_hashes(found)
    plain = [s for t in texts for s in expected_shingles(t)]
    assert len(set(zip(hashes.tolist(), plain, strict=True))) == len(set(plain)) == len(set(hashes.tolist()))
    sets, begins = shingle_sets(array)
    assert [b - a for a, b in zip(begins, begins[1:], strict=False)] == [len(set(expected_shingles(t))) for t in texts]
    assert all((sets[a + 1 : b] > sets[a : b - 1]).all() for a, b in zip(begins[:-1], begins[1:], strict=True) if b > a)


def test_very_long_word():
    found = words(pa.array(["x" * 300_000 + " y", "y " + "x" * 300_000]))
    assert found.hashes[0] == found.hashes[3] and found.hashes[1] == found.hashes[2]
