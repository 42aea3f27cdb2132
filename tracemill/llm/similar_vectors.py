"""Find nearly equal vectors by counting how often they collide on many sorted one-dimensional projections.

1. Vectors that are all similar to one another are packed into cliques: if all lie within half the wanted angle
   of a centre, any two of them are close enough. Most cliques hold one vector; a large family of copies becomes a few.
2. Each vector is entered in those projections on which it lies farthest out. Few others lie there, but a similar vector does.
   Projections are numerous (their number grows with the vectors), so windows stay small at every size.
3. In each sorted projection, a window around an entry holds its collisions. Pairs that collide on enough projections are
   compared exactly. How many are enough is calibrated on made-up pairs that are just similar enough to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .components import connected_components

COSINE = 0.95
#: Projections in which a vector is entered.
ENTRIES = 24
#: Share of the pairs at exactly the wanted similarity that must pass the count.
RECALL = 0.98
#: Vectors of a clique, at most, and vectors among which cliques are sought at a time.
CLIQUE = 1024
#: Rounding errors of an angle.
SLACK = 1e-7


class Projections(NamedTuple):
    """``sides`` directions on each of two sides; every sum of one of each side is a projection. Entries collide within ``window``."""

    sides: int
    window: float

    def directions(self, dims: int) -> np.ndarray:
        """The directions of both sides for vectors of ``dims`` entries; the same in every task."""
        random = np.random.default_rng(dims).normal(size=(2, dims, self.sides))
        return random / np.linalg.norm(random, axis=1, keepdims=True) * np.sqrt(dims / 2)

    def outermost(self, unit: np.ndarray, entries: int = ENTRIES) -> tuple[np.ndarray, np.ndarray]:
        """Number and value of the ``entries`` projections on which each unit vector lies farthest out, the farthest first."""
        entries = min(entries, self.sides)
        best, at = [], []
        for side in self.directions(unit.shape[1]):
            values = unit @ side
            top = np.argpartition(-values, entries - 1, 1)[:, :entries]
            at.append(top)
            best.append(np.take_along_axis(values, top, 1))
        values = (best[0][:, :, None] + best[1][:, None, :]).reshape(len(unit), -1)
        number = (at[0][:, :, None] * self.sides + at[1][:, None, :]).reshape(len(unit), -1)
        order = np.argsort(-values, 1, kind="stable")[:, :entries]
        return np.take_along_axis(number, order, 1), np.take_along_axis(values, order, 1)


def projections_for(n: int, cosine: float) -> Projections:
    """Enough projections that few of ``n`` unrelated vectors share a window; it spans two deviations of a similar vector's value."""
    return Projections(max(32, int(np.ceil(np.sqrt(ENTRIES * n)))), 2 * float(np.sqrt(2 - 2 * cosine)))


def enough_collisions(projections: Projections, dims: int, cosine: float) -> int:
    """The largest count that ``RECALL`` of the pairs with exactly this cosine reach, measured on random pairs."""
    one, other = np.random.default_rng(0).normal(size=(2, 2048, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other = cosine * one + np.sqrt(1 - cosine**2) * other / np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    (k, v), (l, w) = projections.outermost(one), projections.outermost(other)
    near = (k[:, :, None] == l[:, None, :]) & (np.abs(v[:, :, None] - w[:, None, :]) <= projections.window)
    return max(1, int(np.quantile(near.sum((1, 2)), 1 - RECALL, method="lower")))


def unit_vectors(rows: pa.Array) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision."""
    data = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    data = data / np.abs(data).max(1, keepdims=True)
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batch of at most ``CLIQUE`` rows, each with vectors of one length, and their unit vectors."""
    for low in range(0, len(batch), CLIQUE):
        part = batch.slice(low, CLIQUE)
        lengths = pc.list_value_length(part.column("embedding")).to_numpy()
        for dims in np.unique(lengths):
            same = part.filter(pa.array(lengths == dims))
            yield same, unit_vectors(same.column("embedding"))


def split_cliques(unit: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The clique of each unit vector, and centre and radius (an angle) of each clique; any two vectors of a clique are linked."""
    half = np.arccos(cosine) / 2 - SLACK
    near = unit @ unit.T >= cosine
    label = np.where(near.sum(1) > 1, -1, 0)
    centres, radii = [unit[label == 0]], [np.zeros((label == 0).sum())]
    label[label == 0] = np.arange(len(centres[0]))
    found = len(centres[0])
    for i in np.flatnonzero(label < 0):
        if label[i] >= 0:
            continue
        mates = np.flatnonzero(near[i] & (label < 0))
        middle = unit[mates].sum(0)
        for centre in (middle / np.linalg.norm(middle), unit[i]):
            angle = np.arccos(np.clip(unit[mates] @ centre, -1, 1))
            if angle[mates == i][0] <= half:
                break
        inside = angle <= half
        label[mates[inside]] = found
        centres.append(unit[i : i + 1] if inside.sum() == 1 else centre[None])
        radii.append(np.array([0.0 if inside.sum() == 1 else angle[inside].max() + SLACK]))
        found += 1
    return label, np.concatenate(centres), np.concatenate(radii)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))


def _packed(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of matrix rows as bytes, one value for each run."""
    data = np.ascontiguousarray(rows)
    return pa.array([data[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())


def cliques(vectors: DataFrame, projections: Projections, cosine: float) -> DataFrame:
    """All vectors packed into cliques: ``ids`` and ``vectors`` of the members, ``centre`` and ``radius``, and the ranges
    (``low`` to ``high``) that a clique covers on the projections its members are entered in.

    Vectors are sorted by their outermost projection, where similar ones lie side by side. Many copies of one
    vector spread over several tasks, which is why the order ends with a hash of the id.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, unit in _by_length(batch):
                number, value = projections.outermost(unit, 1)
                columns = [*part.columns, pa.array(number[:, 0]), pa.array(value[:, 0])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "lead", "reach"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, unit in _by_length(batch):
                label, centres, radii = split_cliques(unit, cosine)
                order = np.argsort(label, kind="stable")
                starts = np.searchsorted(label[order], np.arange(len(radii) + 1))
                number, value = projections.outermost(unit)
                of, number, value = np.repeat(label, number.shape[1]), number.ravel() + (unit.shape[1] << 44), value.ravel()
                cell = np.floor(value / projections.window)
                by = np.lexsort((value, cell, number, of))
                of, number, value, cell = of[by], number[by], value[by], cell[by]
                head = np.ones(len(of) + 1, bool)
                head[1:-1] = (of[1:] != of[:-1]) | (number[1:] != number[:-1]) | (cell[1:] != cell[:-1])
                first, last = np.flatnonzero(head[:-1]), np.flatnonzero(head[1:])
                runs = np.searchsorted(of[first], np.arange(len(radii) + 1))
                columns = [
                    pa.array(done + np.arange(len(radii))),
                    pa.array(np.diff(starts)),
                    pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), part.column("vec_id").take(pa.array(order))),
                    _packed(unit[order], starts),
                    _packed(centres, np.arange(len(radii) + 1)),
                    pa.array(radii),
                    _lists(number[first], runs),
                    _lists(value[first], runs),
                    _lists(value[last], runs),
                ]
                done += len(radii)
                yield pa.RecordBatch.from_arrays(columns, ["clique", "n", "ids", "vectors", "centre", "radius", "projections", "lows", "highs"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    held = vectors.schema["embedding"].dataType.simpleString()
    led = vectors.select("vec_id", "embedding").mapInArrow(lead, f"vec_id {kind}, embedding {held}, lead long, reach double")
    order = [F.col("lead"), F.col("reach"), F.xxhash64("vec_id")]
    ordered = led.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "embedding")
    return ordered.mapInArrow(
        pack,
        f"clique long, n long, ids array<{kind}>, vectors binary, centre binary, radius double, "
        "projections array<long>, lows array<double>, highs array<double>",
    )


def colliding_cliques(packed: DataFrame, window: float, enough: int) -> DataFrame:
    """Pairs ``(a, b)`` of cliques that share a window on at least ``enough`` projections.

    Projections are cut into cells as wide as a window. An entry meets those of its own cell and of the one below.
    """
    ranges = packed.select("clique", F.inline(F.arrays_zip("projections", "lows", "highs"))).toDF("clique", "projection", "low", "high")
    held = ranges.withColumn("cell", F.floor(F.col("low") / window))
    asking = held.withColumn("down", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("cell", F.col("cell") - F.col("down"))
    asking = asking.toDF("other", "projection", "other_low", "other_high", "cell", "down")
    met = held.join(asking, ["projection", "cell"]).where((F.col("clique") < F.col("other")) | ((F.col("down") == 1) & (F.col("clique") != F.col("other"))))
    near = met.where((F.col("other_low") - F.col("high") <= window) & (F.col("low") - F.col("other_high") <= window))
    pairs = near.groupBy(F.least("clique", "other").alias("a"), F.greatest("clique", "other").alias("b")).agg(F.count("*").alias("met"))
    return pairs.where(F.col("met") >= enough).select("a", "b")


def judged_pairs(pairs: DataFrame, packed: DataFrame, cosine: float) -> DataFrame:
    """``pairs`` with ``linked``: whether all members of both cliques are linked, or null if only some may be; other pairs go."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        angle = np.arccos(cosine)
        for batch in batches:
            one, other = batch.column("one").to_pylist(), batch.column("other").to_pylist()
            cos = np.array([np.frombuffer(x) @ np.frombuffer(y) for x, y in zip(one, other, strict=True)])
            apart, reach = np.arccos(np.clip(cos, -1, 1)), batch.column("reach").to_numpy()
            linked = np.where(reach == 0, cos >= cosine, apart + reach + SLACK <= angle)
            possible = linked | ((reach > 0) & (apart - reach - SLACK <= angle))
            columns = [*batch.columns[:4], pa.array(linked, mask=~linked)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n_a", "n_b", "linked"]).filter(pa.array(possible))

    side = lambda own, vector, n, radius: packed.select(*(F.col(c).alias(x) for c, x in zip(("clique", "centre", "n", "radius"), (own, vector, n, radius), strict=True)))
    both = pairs.join(side("a", "one", "n_a", "r_a"), "a").join(side("b", "other", "n_b", "r_b"), "b")
    chosen = both.select("a", "b", "n_a", "n_b", (F.col("r_a") + F.col("r_b")).alias("reach"), "one", "other")
    return chosen.mapInArrow(judge, "a long, b long, n_a long, n_b long, linked boolean")


def member_links(pairs: DataFrame, packed: DataFrame, cosine: float) -> DataFrame:
    """For pairs of cliques of which only some members are linked: ``a``, ``b`` and how many links each member of ``clique`` gains."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in rows.itertuples():
            one, other = (np.frombuffer(x).reshape(n, -1) for x, n in ((r.one, r.n_a), (r.other, r.n_b)))
            near = one @ other.T >= cosine
            for clique, more in ((r.a, near.sum(1)), (r.b, near.sum(0))):
                at = np.flatnonzero(more)
                out.append(pd.DataFrame({"a": r.a, "b": r.b, "clique": clique, "at": at, "more": more[at]}))
        return pd.concat(out)

    one, other = (packed.select(F.col("clique").alias(c), F.col("vectors").alias(v)) for c, v in (("a", "one"), ("b", "other")))
    both = pairs.join(one, "a").join(other, "b")
    return both.groupBy("a", "b").applyInPandas(compare, "a long, b long, clique long, at int, more long")


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): how many others it is linked with (``n_links``), and the
    smallest id that it reaches over links (``component_id``).

    Two vectors of one length are linked if their cosine, in double precision, is at least ``cosine``. No other pair is linked; of the
    linked ones, those at the very limit are missed with a chance of at most ``1 - RECALL``, closer ones hardly ever.
    Vectors that are null, empty or zero, or hold null or non-finite entries are linked with nothing.
    Repeated rows count as vectors of their own; a null id is never the smallest.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(wide, lambda x: x != 0)
    marked = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    alone = marked.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    usable = marked.where("sound").select("vec_id", "embedding")
    about = usable.agg(F.count("*").alias("n"), F.min(F.size("embedding")).alias("dims")).first()
    if not about["n"]:
        return alone
    projections = projections_for(about["n"], cosine)
    packed = materialize(cliques(usable, projections, cosine))
    enough = enough_collisions(projections, about["dims"], cosine)
    pairs = materialize(judged_pairs(colliding_cliques(packed, projections.window, enough), packed, cosine))
    partly = materialize(member_links(pairs.where("linked is null"), packed, cosine))
    whole = pairs.where("linked")
    both = whole.select(F.col("a").alias("clique"), F.col("n_b").alias("more")).union(whole.select("b", "n_a"))
    gained = both.groupBy("clique").agg(F.sum("more").alias("by_clique"))
    single = partly.groupBy("clique", "at").agg(F.sum("more").alias("by_member"))

    groups = materialize(connected_components(whole.select("a", "b").union(partly.select("a", "b")), "a", "b"))
    named = packed.select("clique", F.array_min("ids").alias("low")).join(groups.withColumnRenamed("node", "clique"), "clique", "left")
    named = materialize(named.withColumn("component", F.coalesce("component", "clique")))
    smallest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    names = named.join(smallest, "component").select("clique", "component_id")
    members = packed.join(names, "clique").join(gained, "clique", "left").select("clique", "n", "component_id", "by_clique", F.posexplode("ids").alias("at", "vec_id"))
    n_links = F.col("n") - 1 + F.coalesce("by_clique", F.lit(0)) + F.coalesce("by_member", F.lit(0))
    found = members.join(single, ["clique", "at"], "left").select("vec_id", n_links.alias("n_links"), "component_id")
    return found.union(alone)


def keep_one_of_each_component(spark: SparkSession, root: str) -> DataFrame:
    """The links of all stored embeddings, and which ones stay if one vector of each component is kept."""
    linked = link_vectors(read_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
