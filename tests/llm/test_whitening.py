"""Whitened vectors against the same projection of all rows in one matrix."""

import numpy as np

from tracemill.llm.whitening import fit_whitening, usable_vectors, whiten


def test_matches_one_local_matrix(spark):
    """Correlated vectors far from zero, a third of them copies of one."""
    rng = np.random.default_rng(3)
    rows = np.round(rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) * 50 + 1e6)
    rows[:1000] = rows[0]
    table = spark.createDataFrame([(i, [int(v) for v in x]) for i, x in enumerate(rows)], "vec_id long, embedding array<long>").repartition(7)
    fitted = fit_whitening(table, components=4)
    got = whiten(table, fitted).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(3000))

    distinct = np.unique(rows, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top = np.argsort(-values)[:4]
    want = (rows - distinct.mean(0)) @ axes[:, top] / np.sqrt(values[top])
    found = np.array([r.whitened for r in got])
    assert fitted.n == len(distinct) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[top] / values.sum())
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-7)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [3.0, 2.0], 1), *[(i, x, 2) for i, x in enumerate([None, [], [1.0], [nan, 1.0], [None, 1.0]], 5)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, index int").drop("index")
    sound = usable_vectors(table)
    assert sound.count() == 3
    fitted = fit_whitening(sound)
    assert fitted.n == 2 and len(fitted.explained) == 1  # the second entry never varies
    got = sorted((r.vec_id or 0, round(abs(r.whitened[0]), 9)) for r in whiten(sound, fitted).collect())
    assert got == [(0, 1.0), (1, 1.0), (1, 1.0)]
    assert fit_whitening(usable_vectors(table.limit(0))) is None
    assert fit_whitening(sound.where("vec_id = 1")).explained == []
