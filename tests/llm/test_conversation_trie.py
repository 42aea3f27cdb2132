"""The trie of conversations against one built prefix by prefix. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from tracemill.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(said)] for c, said in turns.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            members[tuple(paths[c][:depth])].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_trie_built_by_prefix(spark):
    rng = random.Random(2)
    rows = [(c, turn, rng.choice("ua"), rng.choice(["yes", "no then", ""])) for c in range(1, 120) for turn in range(rng.randrange(6))]
    rows += [(c, turn, "u", "a common opening") for c in range(200, 300) for turn in range(2)]
    rows += [(400, turn, "u", f"turn {turn} of a long conversation") for turn in range(60)]
    rows += [(c, turn, "u", f"turn {turn} of a repeated one") for c in (500, 501) for turn in range(9)]
    rng.shuffle(rows)
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_odd_rows(spark):
    """Null turns, roles, texts and ids, repeated rows, a very long text, and conversations without turns."""
    rows = [(1, None, "u", None), (1, 2, None, "b c"), (2, 1, "u", ""), (2, 2, "", "b c"), (3, 1, "u", "x " * 200_000), (3, 1, "u", "x " * 200_000), (None, 1, "u", "lost")]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", depth int")
    ids = spark.createDataFrame([(c,) for c in (1, 2, 3, 8, 9, 10, 10, None)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(table, ids).collect()), key=str) == plain(rows[:-1], (8, 9, 10))
    assert prefix_trie(table.limit(0)).collect() == []
    assert [r.n_convs for r in prefix_trie(table.limit(0), ids).collect()] == [6]
