"""Classes of near duplicates against a comparison of all pairs."""

import random

import pytest

import tracemill.llm.similar_documents as sd

SCHEMA = "doc_id long, text string"


def shingles(text):
    w = (text or "").lower().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def plain(rows):
    sets = {i: shingles(t) for i, t in rows}
    name = {i: i for i in sets}

    def root(x):
        while name[x] != x:
            x = name[x]
        return x

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                name[b] = a
    return {(i, len(sets[i]), root(i)) for i in ids}


def corpus():
    """Made-up families of near copies, from one changed word to borderline ones, and texts sharing a passage."""
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(40)]
    rows, i = [], 0
    for size, length in [(60, 60), (25, 120), (8, 30), (5, 7), (4, 300), *[(2, 50)] * 15, *[(1, 45)] * 60]:
        base = [word() for _ in range(length)]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.3:
                text += passage[: rng.choice([10, 40])]
            rows.append((i, " ".join(text)))
            i += 3
    rows += [(i, None), (i + 1, ""), (i + 2, " \n"), (i + 3, "one two"), (i + 4, "One\ttwo"), (1, rows[0][1]), (i + 5, "x " * 9000)]
    rng.shuffle(rows)
    return rows


def test_matches_comparison_of_all_pairs(spark):
    rows = corpus()
    got = sd.similar_document_classes(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == plain(rows) and len(got) == len(rows)


@pytest.mark.parametrize("matrix_nodes", [3, 1024])
def test_links_between_groups_are_complete(spark, monkeypatch, matrix_nodes):
    """With groups of two nodes most links are left to the token-group matrix; its own groups are small or hold everything."""
    monkeypatch.setattr(sd, "GROUP_NODES", 2)
    monkeypatch.setattr(sd, "BLOCK_NODES", 7)
    monkeypatch.setattr(sd, "MATRIX_NODES", matrix_nodes)
    monkeypatch.setattr(sd, "COMMON_NODES", 3)
    monkeypatch.setattr(sd, "BUCKET_SHINGLES", 1000)
    rows = corpus()
    got = sd.similar_document_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == plain(rows)


def test_odd_tables(spark):
    """Null ids, repeated rows and ids, columns with names that the operator uses itself, and no rows at all."""
    base = [f"w{i}" for i in range(60)]
    near = lambda i: " ".join([*base[:i], "changed", *base[i + 1 :]])
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (5, "z"), (5, "another text"), (5, ""), (6, None), (None, "alone")]
    rows += [(8, near(0)), (None, near(2)), (9, near(59)), (9, near(57))]  # the text without an id may link the others
    table = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA + ", node int, left_id int, class int")
    got = sd.similar_document_classes(table).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (0, 8), (4, 4), (4, 4), (5, 5), (5, 5), (5, 5), (6, 6), (8, 8), (9, 8), (9, 8)]
    kept = sd.keep_one_of_each_class(table)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "alone"), (4, "a b c d e f"), (5, ""), (5, "another text"), (5, "z"), (6, ""), (8, near(0))]
    assert kept.columns == table.columns
    assert sd.similar_document_classes(table.limit(0)).collect() == [] == sd.keep_one_of_each_class(table.limit(0)).collect()


def test_link_only_through_a_text_without_an_id(spark):
    """Two texts are each similar to a third, which has no id, but not to one another."""
    words = [f"w{i}" for i in range(104)]
    swapped = lambda *at: " ".join("x" if i in at else w for i, w in enumerate(words))
    rows = [(2, swapped(20, 40)), (None, swapped()), (7, swapped(60, 80))]
    assert plain([(2, rows[0][1]), (7, rows[2][1])]) == {(2, 100, 2), (7, 100, 7)}
    got = sd.similar_document_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in got] == [2, 2, 2]
