"""The chain against enumeration of all labellings, and its accuracy on held-out documents."""

from itertools import product

import numpy as np
import pyarrow as pa

from tracemill.llm.quality_classifier import (
    N_FEATURES,
    Chain,
    document_quality,
    document_scores,
    fit_quality,
    line_features,
    marginals,
    score_quality,
)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    features, first = rng.normal(size=(9, 3)), np.array([0, 4, 4, 5, 9])
    model = Chain(rng.normal(size=3), rng.normal(size=(2, 2)))
    likely, expected = marginals(model, features, first)
    pairs = np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:], strict=True):
        total, good = 0.0, np.zeros(b - a)
        counts = np.zeros((2, 2))
        for labels in product((0, 1), repeat=b - a):
            score = sum(features[a + i] @ model.weights for i, y in enumerate(labels) if y)
            score += sum(model.pairs[y, z] for y, z in zip(labels, labels[1:], strict=False))
            total += np.exp(score)
            good += np.exp(score) * np.array(labels)
            for y, z in zip(labels, labels[1:], strict=False):
                counts[y, z] += np.exp(score)
        pairs += counts / total
        np.testing.assert_allclose(likely[a:b], good / total)
    np.testing.assert_allclose(expected, pairs)


def test_features_see_only_their_own_document():
    texts = ["A A\n\nb!!", None, "", " \n", "c c\nd"]
    features, length, first = line_features(pa.array(texts))
    assert features.shape == (4, N_FEATURES) and first.tolist() == [0, 2, 2, 2, 2, 4] and length.tolist() == [3, 3, 3, 1]
    alone, _, _ = line_features(pa.array(["c c\nd"]))
    np.testing.assert_array_equal(features[2:], alone)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", None), (None, "a\n" * 5000, "y"), (3, "w" * 200_000, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    blank = fit_quality(spark.createDataFrame([], "text string, quality int"))
    got = score_quality(df, blank).collect()
    assert [r.doc_id for r in got] == [1, 1, 2, None, 3] and [r.score for r in got] == [0, 0, 0, 0.5, 0.5]
    assert document_scores(blank, pa.array([], pa.string())).tolist() == []


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = document_quality(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert len(scored) > 500
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.97
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.99
