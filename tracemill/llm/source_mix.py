"""Mix documents of overlapping sources to target shares of words.

Documents are summed by the set of sources they belong to. A minimum-cost flow
routes the words of each such pattern to the targets of its sources; taking a
document a second time costs more than taking a fresh one. Within a pattern, a
seeded order of the documents then decides which of them are taken once more.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table

#: Cost of a word's first, second, ... use; it has to rise.
REPEAT_COSTS = (1.0, 3.0)
#: Groups into which a pattern's documents are dealt to find where its selection ends.
SLICES = 4096
SEED = 17
WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` of all words, split by weight, at most ``most`` times a source's own words.

    Sources take the weights in turn, in order of their names with null last. What exceeds a
    source's limit is shared out again among the others by weight, until none is above its limit.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, targets = share * sum(sizes.values()), [s for s in names if sizes[s]], dict.fromkeys(names, 0.0)
    while free:
        rate = left / sum(weight[s] for s in free)
        full = [s for s in free if rate * weight[s] > most * sizes[s]]
        for s in full or free:
            targets[s] = most * sizes[s] if full else rate * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in full]
    return targets


def route_words(supply: Sequence[tuple[Sequence, float]], targets: Mapping, costs: Sequence[float] = REPEAT_COSTS) -> np.ndarray:
    """Words to take of each pattern, as a minimum-cost flow of the largest possible amount.

    ``supply`` holds each pattern's sources and words. The flow goes from a pattern, at a cost that
    rises with each use of its words, to its sources and from there up to their targets. It is
    built from cheapest augmenting paths (Bellman-Ford), so words of a pattern can be passed on from one
    source to another when that lets more of the targets be met.
    """
    if not supply:
        return np.zeros(0)
    names = list(targets)
    source_node = {s: 1 + len(supply) + i for i, s in enumerate(names)}
    sink = 1 + len(supply) + len(names)
    arcs: list[list] = []  # from, to, room, cost; the arc at i ^ 1 leads back

    def arc(a: int, b: int, room: float, cost: float) -> None:
        arcs.extend(([a, b, room, cost], [b, a, 0.0, -cost]))

    for i, (sources, words) in enumerate(supply):
        for cost in costs:
            arc(0, 1 + i, words, cost)
        for s in sources:
            arc(1 + i, source_node[s], words * len(costs), 0.0)
    for s in names:
        arc(source_node[s], sink, targets[s], 0.0)
    little = 1e-9 * (1 + sum(targets.values()))
    tails, heads, prices = (np.array([x[k] for x in arcs]) for k in (0, 1, 3))
    rooms = np.array([x[2] for x in arcs], float)
    while True:
        distance, reached_by = np.full(sink + 1, np.inf), np.full(sink + 1, -1)
        distance[0] = 0
        while True:
            usable = np.flatnonzero(rooms > little)
            through = distance[tails[usable]] + prices[usable]
            better = through < distance[heads[usable]] - 1e-9
            if not better.any():
                break
            usable, through = usable[better], through[better]
            order = np.argsort(-through, kind="stable")
            distance[heads[usable[order]]] = through[order]
            reached_by[heads[usable[order]]] = usable[order]
        if reached_by[sink] < 0:
            break
        path, node = [], sink
        while node:
            path.append(reached_by[node])
            node = tails[path[-1]]
        room = rooms[path].min()
        rooms[path] -= room
        rooms[np.array(path) ^ 1] += room
    flow = np.zeros(len(supply))
    for i, (a, b, _, _) in enumerate(arcs):
        if a == 0 and i % 2 == 0:
            flow[b - 1] += rooms[i ^ 1]
    return flow


def select_documents(sized: DataFrame, wanted: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``taken``: how many words the mix takes of each document, repeats counted.

    ``sized`` has ``pattern``, ``doc_id`` and ``size``; ``wanted`` has, for each ``pattern``, its ``supply`` of words
    and those ``wanted``. Every document is taken as often as the wanted words allow for all; the rest
    is filled up in a seeded order, the last document being taken in part. Sums over ``SLICES`` slices
    of that order show where it ends, so only the documents of one slice of each pattern are sorted.
    """
    dealt = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    rounds = F.floor(F.col("wanted") / F.col("supply") + 1e-9)
    rest = wanted.where("supply > 0").select(
        "pattern", rounds.alias("rounds"), F.greatest(F.lit(0.0), F.col("wanted") - rounds * F.col("supply")).alias("rest")
    )
    slices = dealt.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("pattern").orderBy("slice"))
    end = F.when(F.col("so_far") > F.col("rest"), F.struct("slice", (F.col("rest") - F.col("so_far") + F.col("words")).alias("room")))
    ends = slices.withColumn("so_far", so_far).join(rest, "pattern").groupBy("pattern", "rounds").agg(F.min(end).alias("end"))
    plan = materialize(ends.select("pattern", "rounds", F.col("end.slice").alias("last_slice"), "end.room"))
    placed = dealt.join(plan, "pattern", "left")

    last = placed.where("slice = last_slice").groupBy("pattern", "draw", "room").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("pattern").orderBy("draw"))
    share = (F.col("room") - so_far + F.col("words")) / F.col("words")
    part = materialize(last.where("words > 0").select("pattern", "draw", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("part")))
    once_more = (
        F.when(F.col("last_slice").isNull() | (F.col("slice") < F.col("last_slice")), F.lit(1.0))
        .when(F.col("slice") == F.col("last_slice"), F.coalesce("part", F.lit(0.0)))
        .otherwise(0.0)
    )
    taken = F.round(F.col("size") * (F.col("rounds") + once_more)).cast("long")
    return placed.join(part, ["pattern", "draw"], "left").select(*sized.columns, F.coalesce(taken, F.lit(0)).alias("taken"))


def mix_sources(docs: DataFrame, sources: Column, targets: Callable[[dict], dict] = source_targets, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Choose how many words to take of each document so that each source meets its target.

    ``sources`` gives the array of sources of each row, whose order and repeats do not matter. ``targets``
    turns the sources' sizes in words into wanted words. Returns the documents (``doc_id``, ``pattern``,
    ``size``, ``taken``) and the sources (``source``, ``source_size``, ``target``). Texts that are null or
    have no word have size 0 and are never taken. Only one row per pattern of sources reaches
    the driver. The result depends on the rows and the seed alone, not on their order or partitions;
    repeated rows are taken to equal parts.
    """
    pattern = F.array_sort(F.array_distinct(sources))
    sized = materialize(
        docs.select("doc_id", F.to_json(F.struct(pattern.alias("s")), {"ignoreNullFields": "false"}).alias("pattern"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    )
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("supply")).orderBy("pattern").collect()
    supply = [(json.loads(r.pattern)["s"], r.supply) for r in rows]
    sizes: dict = {}
    for names, words in supply:
        for name in names:
            sizes[name] = sizes.get(name, 0) + words
    goals = targets(sizes)
    flow = route_words(supply, goals)
    spark = docs.sparkSession
    wanted = spark.createDataFrame(
        [(r.pattern, r.supply, float(w)) for r, w in zip(rows, flow, strict=True)], "pattern string, supply long, wanted double"
    )
    table = spark.createDataFrame([(s, sizes[s], float(goals[s])) for s in sizes], "source string, source_size long, target double")
    return select_documents(sized, wanted, seed), table


def first_source() -> Column:
    """The first source of a ``pattern``, which is null for documents without one."""
    return F.from_json("pattern", "s array<string>")["s"][0]


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every stored document, with the size and target of its source."""
    docs = read_table(spark, root, "documents")
    taken, sources = mix_sources(docs, F.array("source"))
    joined = taken.withColumn("of", first_source()).join(sources, F.col("of").eqNullSafe(F.col("source")))
    return joined.select("doc_id", "size", "source_size", "target", "taken")
