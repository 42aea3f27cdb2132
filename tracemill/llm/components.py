"""Connected components of an edge table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import discard, materialize


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
    return tuple(row)


def _with_lowest(edges: DataFrame, node: str, other: str) -> tuple[DataFrame, DataFrame]:
    """The edges with the lowest node among each ``node`` and its neighbours, and the table of those lowest nodes.

    The lowest neighbours are written first: the edges then meet them in a join
    between two plain exchanges, whose large partitions Spark can split, so a
    node with very many edges does not land in one task.
    """
    lowest = materialize(edges.groupBy(node).agg(F.min(F.least(node, other)).alias("lowest")))
    return edges.join(lowest, node), lowest


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """One row ``(node, component)`` per node that has an edge; a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node it can see; the number of rounds grows with the logarithm of the
    longest path. Edges with a null end and loops are ignored; repeated edges count once.
    """
    known = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    pairs = known.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
    current = materialize(pairs.where("low < high").distinct())
    before = _fingerprint(current)
    while before[0]:
        both = current.union(current.select("high", "low")).toDF("node", "other")
        joined, lowest = _with_lowest(both, "node", "other")
        larger = materialize(
            joined.where(F.col("other") > F.col("node")).select(F.col("lowest").alias("low"), F.col("other").alias("high")).distinct()
        )
        discard(lowest)
        discard(current)
        joined, lowest = _with_lowest(larger, "high", "low")
        current = materialize(
            joined.where(F.col("low") != F.col("lowest"))
            .select(F.col("lowest").alias("low"), F.col("low").alias("high"))
            .union(lowest.select(F.col("lowest").alias("low"), "high"))
            .distinct()
        )
        discard(lowest)
        discard(larger)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
