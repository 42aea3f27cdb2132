"""Repeated passages against plain Python."""

import random

from tracemill.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string"


def plain(rows):
    seen, cover = set(), {}
    for i, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        lines = [(k, " ".join(x.split())) for k, x in enumerate(text.split("\n")) if x.strip()]
        for window in [lines[k : k + 3] for k in range(max(len(lines) - 2, min(len(lines), 1)))]:
            key = tuple(line for _, line in window)
            if key in seen:
                cover.setdefault(i, set()).update(range(window[0][0], window[-1][0] + 1))
            seen.add(key)
    out = {}
    for i, text in rows:
        kept = text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in cover.get(i, ()))
        out[i] = None if i in cover and not kept.strip() else kept
    return out


def test_matches_plain_python(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choice(["a", "b", " b", "c", "d", "e", "f", "", "g  h"]) for _ in range(rng.randrange(14)))) for i in range(80)]
    rows += [(90, None), (91, rows[3][1]), (92, "\n".join(map(str, range(20000))))]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain(rows)


def test_copies_of_short_texts_go(spark):
    rows = [(1, "one line"), (2, "one line"), (3, "two\n\nlines"), (4, " two\nlines"), (5, "two"), (6, "two\nlines\nmore"), (7, "\n"), (8, "\n")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (text, 0) for i, text in rows} | {2: (None, 1), 4: (None, 2)}


def test_odd_tables(spark):
    text = "x\ny\nz"
    rows = [(1, text, 5), (1, text, 6), (None, "q\nr\ns\nt", 7), (2, "w\n" + text, 8), (None, "q\nr\ns\nt", 9)]
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA + ", spans int")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed_lines) for r in got) == [
        (0, "q\nr\ns\nt", 0), (0, "q\nr\ns\nt", 0), (1, text, 0), (1, text, 0), (2, "w", 3)
    ]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
