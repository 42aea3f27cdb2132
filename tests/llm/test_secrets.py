"""Spans against plain Python, and the count of owners; all credentials are made up for the tests."""

import hashlib
import random
import re

from tracemill.llm.secrets import document_secrets, find_secrets

SCHEMA = "doc_id long, text string, source string"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)]


def test_spans_match_plain_python(spark, tmp_path):
    rng = random.Random(5)
    parts = ["password", "API_key", "apikey", "=", ": ", "'", '"', " ", "short", "longer1", "AKIA", "AKIAABCDEFGHIJKL", "MNOP", "0123456789ab",
             "cdef", "é", "\n", "token", "Secret"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "f" * 100_000, "AKIA" * 20_000, "password" * 5000, "aB1" * 50_000]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_secrets(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s and not s.startswith("bare")] == want
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex"))


def test_copied_examples_are_not_live(spark):
    shared, own = "password=example123", "password=uniqueXY77"
    bare = "Zx9Qw8Er7Ty6Ui5Op4As3Df2"
    rows = [(i, shared, f"s{i}") for i in range(4)] + [(10, own, "s1"), (11, own, "s1"), (12, f"see {bare}", "s2"), (12, f"see {bare}", "s2")]
    rows += [(20 + i, f"id {bare[::-1]}", f"s{i}") for i in range(3)] + [(30, f"token={bare}", None)]
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [s.live for s in got[0]] == [False] and got[0][0].n_owners == 4
    assert [s.live for s in got[10]] == [True] and got[10][0].n_owners == 1
    assert [(s.kind, s.start, s.end) for s in got[12]] == [("bare", 4, 28)] and got[20] == []
    assert [s.kind for s in got[30]] == ["assign"] and got[30][0].n_owners == 2


def test_value_in_many_repositories_of_one_owner_is_an_example(spark):
    bare = "Zx9Qw8Er7Ty6Ui5Op4As3Df2"
    rows = [(i, f"password=template1 {bare}", "s", f"repo{i}") for i in range(10)] + [(20 + i, "password=fewplaces", "s", f"repo{i}") for i in range(9)]
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, SCHEMA + ", repo string"), repository="repo").collect()}
    assert [(s.kind, s.live, s.n_repositories) for s in got[0]] == [("assign", False, 10)]
    assert [(s.live, s.n_owners, s.n_repositories) for s in got[20]] == [(True, 1, 9)]


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
