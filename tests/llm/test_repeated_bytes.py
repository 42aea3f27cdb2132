"""Repeated byte strings against plain Python."""

import os
import random
from collections import Counter

from tracemill.llm.repeated_bytes import cut_repeated_bytes

SCHEMA = "doc_id long, text string"


def plain(rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[k : k + 200] for _, d in data for k in range(len(d) - 199))
    out = []
    for i, d in data:
        covered = bytearray(len(d))
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                covered[k : k + 200] = b"\1" * 200
        out.append((i, len(d), bytes(x for x, c in zip(d, covered, strict=True) if not c), sum(covered)))
    return sorted(out)


def test_matches_plain_python(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("ab é世") for _ in range(n))
    passages = [text(n) for n in (130, 190, 200, 260, 900)]
    rows = []
    for i in range(60):
        parts = [text(rng.randrange(300)) for _ in range(3)]
        parts[1:1] = [rng.choice(passages)[rng.randrange(3) :] for _ in range(rng.randrange(3))]
        rows.append((i, "".join(parts)))
    rows += [(70, None), (71, ""), (72, "x" * 5000), (73, "ab" * 300), (74, "q" * 200), (75, "r" * 201), (76, rows[0][1]), (77, "x" * 199)]
    rows += [(80, text(700))] * 2
    got = cut_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in got) == plain(rows)


def test_intermediate_tables_are_deleted(spark):
    """Of all tables written on the way, only the ranges to cut are still there when the result is read."""
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/materialized"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    cut = cut_repeated_bytes(spark.createDataFrame([(1, "ab" * 300), (2, "cd" * 90)], SCHEMA))
    assert len(set(os.listdir(folder)) - before) == 1
    assert {r.doc_id: len(r.kept) for r in cut.collect()} == {1: 0, 2: 180}


def test_empty_table(spark):
    assert cut_repeated_bytes(spark.createDataFrame([], SCHEMA + ", spans int")).collect() == []
