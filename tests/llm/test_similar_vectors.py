"""Links between vectors against a comparison of all pairs."""

import numpy as np

from tracemill.llm.similar_vectors import link_vectors

SCHEMA = "vec_id long, embedding array<float>"


def families(rng, dims=24):
    """Lone vectors, pairs at exactly the limit or just below it, and families from very tight to loose ones."""
    unit = lambda n: (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(rng.normal(size=(n, dims)))
    parts = [unit(300)]
    one, other = unit(200), unit(200)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    for cosine in (0.951, 0.949):
        parts += [one[:100], cosine * one[:100] + np.sqrt(1 - cosine**2) * other[:100]]
        one, other = one[100:], other[100:]
    parts += [unit(1) + spread * unit(n) for n, spread in [(150, 0.01), (1200, 0.05), (90, 0.3), (60, 0.5)]]
    return np.concatenate(parts).astype(np.float32)


def plain(rows, cosine=0.95):
    """Links and smallest reachable id of each vector."""
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    name = np.arange(len(rows))
    while True:
        lower = np.where(near, name, len(rows)).min(1)
        if (lower == name).all():
            return near.sum(1) - 1, name
        name = lower


def test_links_match_all_pairs(spark):
    rows = families(np.random.default_rng(5))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], SCHEMA).repartition(5)
    got = {r.vec_id: r for r in link_vectors(table).collect()}
    links, name = plain(rows)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    limit = slice(400, 500)  # the second vectors of pairs at the limit
    assert links[limit].sum() == 100 and found[limit].sum() >= 95
    assert np.mean([got[i].component_id == name[i] for i in range(len(rows))]) >= 0.99


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], "a"),
        (1, [2.0, 0.0], "b"),
        (None, [1.0, 0.1], "c"),
        (4, [1.0, 0.0, 0.0], "of another length"),
        (5, [1e30, 1e25], "large"),
        *[(i, x, "unusable") for i, x in enumerate([None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]], 10)],
    ]
    table = spark.createDataFrame(rows, SCHEMA + ", clique string")
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in link_vectors(table).collect()))
    assert got == [(0, 3, 1), (1, 3, 1), (1, 3, 1), (4, 0, 4), (5, 3, 1), *[(i, 0, i) for i in range(10, 16)]]
    assert link_vectors(table.limit(0)).collect() == []
    assert link_vectors(table.where("vec_id = 10")).count() == 1
