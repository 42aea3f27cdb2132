"""Targets, flows against a linear search over all routings, and the selection of documents."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tracemill.llm.source_mix import mix_sources, mixed_documents, route_words, source_targets

SCHEMA = "doc_id long, text string, source string"


def test_targets_share_out_what_exceeds_a_limit():
    sizes = {"a": 100, "b": 400, "c": 0, None: 100}
    # 900 words at weights 5, 2, 1, 5 (null last): a and null stop at 200, b gets the rest.
    assert source_targets(sizes) == {"a": 200, "b": 500, "c": 0, None: 200}
    assert source_targets({"a": 10, "b": 1000}) == {"a": 20, "b": 1495}
    assert source_targets({}) == {}


def test_flow_is_largest_and_cheapest():
    rng = random.Random(6)
    for _ in range(25):
        supply = [(s, rng.randrange(4)) for s in (["a"], ["b"], ["a", "b"])]
        targets = {"a": rng.randrange(7), "b": rng.randrange(7)}
        options = []
        for a, b, both_a, both_b in product(range(7), repeat=4):
            used = (a, b, both_a + both_b)
            if a + both_a <= targets["a"] and b + both_b <= targets["b"] and all(u <= 2 * w for u, (_, w) in zip(used, supply, strict=True)):
                options.append((-sum(used), sum(u + 2 * max(0, u - w) for u, (_, w) in zip(used, supply, strict=True))))
        flow = route_words(supply, targets)
        cost = sum(u + 2 * max(0, u - w) for u, (_, w) in zip(flow, supply, strict=True))
        assert (-flow.sum(), cost) == pytest.approx(min(options))


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(400), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "e"), (None, "x y", "b"), (7, "same words", "c"), (7, "same words", "c")]
    df = spark.createDataFrame(rows, SCHEMA)
    taken, sources = mix_sources(df, F.array("source"))
    got = sorted(map(tuple, taken.collect()), key=repr)
    assert len(got) == len(rows) and all(0 <= r[3] <= 2 * r[2] for r in got)
    sums = Counter()
    for _, pattern, _, words in got:
        sums[pattern] += words
    for r in sources.collect():
        name = '{"s":[null]}' if r.source is None else f'{{"s":["{r.source}"]}}'
        assert abs(sums[name] - r.target) <= 2
    again, _ = mix_sources(df.repartition(7), F.array("source"))
    assert sorted(map(tuple, again.collect()), key=repr) == got


def test_overlapping_sources(spark):
    rows = [(i, "w " * 10, s) for i, s in enumerate(["a"] * 10 + ["b"] * 10 + ["a b"] * 10)]
    taken, _ = mix_sources(spark.createDataFrame(rows, SCHEMA), F.split("source", " "), lambda sizes: {"a": 190.0, "b": 110.0})
    sums = {r.pattern: r.words for r in taken.groupBy("pattern").agg(F.sum("taken").alias("words")).collect()}
    assert sums == {'{"s":["a"]}': 100, '{"s":["b"]}': 100, '{"s":["a","b"]}': 100}


def test_documents_without_a_source_stay(spark, tmp_path):
    rows = [(1, "a b c", None), (2, "a b", "s"), (3, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.size, r.source_size) for r in mixed_documents(spark, str(tmp_path)).collect()}
    assert got == {1: (3, 3), 2: (2, 2), 3: (0, 3)}


def test_empty_table(spark, small):
    taken, sources = mix_sources(spark.createDataFrame([], SCHEMA), F.array("source"))
    assert taken.collect() == sources.collect() == []
    assert mixed_documents(spark, small).count() == spark.read.parquet(f"{small}/documents.parquet").count()
