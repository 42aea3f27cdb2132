"""Planted test items, against a comparison of all pairs."""

import random

from tracemill.llm.decontamination import find_test_items, remove_contaminated

DOCS, ITEMS = "doc_id long, text string", "item_id int, text string"


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def corpus():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randrange(1, 5)))
    items = [" ".join(word() for _ in range(rng.choice([1, 3, 5, 6, 12, 30, 45]))) for _ in range(60)] + ["", None, "one two"]
    docs = []
    for _ in range(220):
        body = [word() for _ in range(rng.choice([0, 10, 300, 4000]))]
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(items) or "").upper().split()
            for _ in range(rng.randrange(3)):
                if passage:
                    passage[rng.randrange(len(passage))] = word()
            at = rng.randrange(len(body) + 1)
            body[at:at] = passage
        docs.append(" ".join(body))
    return docs + [None, "", "One\ntwo", "one two three"], items


def test_matches_comparison_of_all_pairs(spark):
    docs, items = corpus()
    want = {
        (i, j, len(shingles(d) & shingles(t)), len(shingles(t)))
        for i, d in enumerate(docs)
        for j, t in enumerate(items)
        if shingles(t) and len(shingles(d) & shingles(t)) >= 0.8 * len(shingles(t)) - 1e-9
    }
    assert len(want) > 40
    table, tests = spark.createDataFrame(list(enumerate(docs)), DOCS), spark.createDataFrame(list(enumerate(items)), ITEMS)
    assert {tuple(r) for r in find_test_items(table, tests).collect()} == want
    assert sorted(tuple(r) for r in find_test_items(table, tests, block=20).collect()) == sorted(want)
    clean = remove_contaminated(table, tests).collect()
    assert {r.doc_id for r in clean} == set(range(len(docs))) - {x[0] for x in want}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 1), (1, "a b c d e f", 2), (1, "z", 3)], DOCS + ", item_id int")
    items = spark.createDataFrame([(7, "A b c d e"), (7, "A b c d e")], ITEMS)
    assert find_test_items(docs, items).count() == 4
    assert remove_contaminated(docs, items).collect() == []
    assert remove_contaminated(docs, items.limit(0)).count() == 3
    assert find_test_items(docs.limit(0), items).collect() == []
