"""Measures against plain Python, and verdicts of hosts with few and many failing documents."""

import random
import re

from tracemill.llm.quality_rules import apply_quality_rules, document_measures, host_failure_rates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"


def plain(text):
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "B", "é ", "\n", "#", "世 ", "\t", " a\n"]) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [None, "", " \n ", "a", "a a", "a a a a", "x " * 3000]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    for r in document_measures(spark.createDataFrame(rows, SCHEMA)).collect():
        assert tuple(r)[2:] == plain(texts[r.doc_id]), texts[r.doc_id]


def prose(i):
    return " ".join(f"word{i}x{k}" for k in range(60))


def test_verdicts(spark):
    rows = [(i, prose(i), "good") for i in range(30)]
    rows += [(100 + i, "short", "bad") for i in range(30)]
    rows += [(200, prose(200), "bad"), (201, prose(201) + " ###" * 4, "bad"), (202, prose(202) + " ###" * 4, "good")]
    rows += [(203, " ".join("a#" for _ in range(80)), "good"), (204, None, None), (204, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in apply_quality_rules(df).collect()}
    assert len(got) == 65
    assert all(got[i].kept for i in range(30)) and not any(got[100 + i].kept for i in range(30))
    assert got[200].kept and not got[201].kept and got[202].kept and not got[203].kept and not got[204].kept
    rates = {r.host: r for r in host_failure_rates(document_measures(df)).collect()}
    assert rates[None].n_docs == 2 and rates[None].rate < 1
    assert rates["good"].rate < 0.3 < 0.7 < rates["bad"].rate


def test_host_that_stands_out_among_good_ones(spark):
    """Far less than half of its documents fail, but many more than elsewhere. The same text stays on another host."""
    rows = [(100 * h + i, "short" if i < 1 + 12 * (h == 7) else prose(i), f"host{h}") for h in range(20) for i in range(60)]
    rows += [(9000 + h, prose(h) + " ###" * 4, f"host{h}") for h in (3, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r.host for r in host_failure_rates(document_measures(df)).where("poor").collect()] == ["host7"]
    got = {r.doc_id: r.kept for r in apply_quality_rules(df).where("doc_id >= 9000").collect()}
    assert got == {9003: True, 9007: False}


def test_empty_table_and_clashing_columns(spark):
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).collect() == []
    more = spark.createDataFrame([(1, prose(1), "s", 5, "h")], SCHEMA + ", kept int, host string")
    assert apply_quality_rules(more).first().kept
