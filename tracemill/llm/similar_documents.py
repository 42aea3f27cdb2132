"""Join documents whose word shingles overlap, and name the classes they form.

Two documents are linked when their sets of shingles have a Jaccard similarity of
at least a given percentage. The links are complete: every step below leaves out only
documents and groups that provably hold no further link.

1. Documents with equal sets become one node.
2. A similar document holds all but a few of a node's shingles, so most of the node's smallest
   shingle hashes have to occur elsewhere. Nodes for which they do not are alone.
3. The others are partitioned into groups of similar nodes, several times over, and compared
   within their groups. Linked nodes form components.
4. Components of similar texts are partitioned into groups, and a token-group matrix holds the
   union of each group's shingles. It bounds how much a node can share with any member of a group;
   only groups that reach the wanted overlap are opened and compared with the node member by member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import discard, materialize, read_table
from .batches import small_batches
from .components import connected_components
from .shingles import mix, shingle_sets

PERCENT = 80
#: Partitions into groups; each sorts the nodes by another MinHash value.
PARTITIONS = 3
#: Nodes and shingles of a group, at most (a longer document is a group of its own).
GROUP_NODES = 256
GROUP_SHINGLES = 1 << 21
#: Shingles of which the smallest hashes are compared in one place.
BUCKET_SHINGLES = 1 << 22
#: Nodes of a group in the token-group matrix, on average; more of them if they are linked.
MATRIX_NODES = 1024
#: Hashes that more nodes hold are looked up only if a node has too few others.
COMMON_NODES = 64
#: Members and queries that one task compares when a large group is opened.
BLOCK_NODES = 512


def misses(n, percent: int):
    """How many of ``n`` shingles a similar document may lack."""
    return (100 - percent) * n // 100


def query_length(n, percent: int):
    """Smallest hashes looked up for a node: more than half of them must be found."""
    return np.minimum(n, 2 * misses(n, percent) + 1)


def index_length(n, percent: int):
    """Smallest hashes kept of a node, enough to answer its largest possible partner."""
    return np.minimum(n, misses(n, percent) + misses(100 * n // percent, percent) + 1)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _nodes(sets: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets))])
    return mix(total[begins[1:]] - total[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def document_nodes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``node`` (null without words) and ``n_shingles`` of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, begins = shingle_sets(batch.column("text"))
            sizes = np.diff(begins)
            nodes = pa.array(_nodes(sets, begins), mask=sizes == 0)
            columns = [batch.column("doc_id"), batch.column("text_hash"), nodes, pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "node", "n_shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return read.mapInArrow(describe, f"doc_id {kind}, text_hash long, node long, n_shingles long")


def possibly_similar(docs: DataFrame, percent: int, n_shingles: int) -> DataFrame:
    """Nodes (``node``) of which enough of the smallest hashes occur in other nodes; ``n_shingles`` is the number in all ``docs``.

    Hashes travel in packed blocks, one for each batch of texts and range of hashes. A hash that
    several nodes of a batch hold is settled there and travels once, so a hash found in a
    third of all documents takes little room.
    """
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_shingles // BUCKET_SHINGLES))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, begins = shingle_sets(batch.column("text"))
            nodes, first = np.unique(_nodes(sets, begins), return_index=True)
            n = np.diff(begins)[first]
            nodes, first, n = nodes[n > 0], first[n > 0], n[n > 0]
            kept = index_length(n, percent)
            owner = np.repeat(np.arange(len(nodes)), kept)
            hashes = sets[_ranges(begins[first], kept)]
            asks = np.arange(len(owner)) - np.repeat(np.cumsum(kept) - kept, kept) < np.repeat(query_length(n, percent), kept)
            order = np.argsort(hashes, kind="stable")
            hashes, owner, asks = hashes[order], owner[order], asks[order]
            head = np.ones(len(hashes), bool)
            head[1:] = hashes[1:] != hashes[:-1]
            run = np.cumsum(head) - 1
            several = np.bincount(run)[run] > 1 if len(run) else head
            settled = np.bincount(owner[several & asks], minlength=len(nodes))
            owner = np.where(several, -1, np.where(asks, owner, owner + len(nodes)))[head].astype(np.int32)
            hashes = hashes[head]
            bucket = (hashes >> np.uint64(40)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            hashes, owner, cuts = hashes[order], owner[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            need = query_length(n, percent) - misses(n, percent)
            rows = [(int(nodes[0]) % buckets, nodes.tobytes(), b"", b"", (need - settled).tobytes())] if len(nodes) else []
            for b in np.flatnonzero(np.diff(cuts)):
                held = slice(cuts[b], cuts[b + 1])
                own, at = np.unique(owner[held] % len(nodes), return_inverse=True)
                at = np.where(owner[held] < 0, -1, np.where(owner[held] < len(nodes), at, at + len(own))).astype(np.int32)
                rows.append((int(b), nodes[own].tobytes(), hashes[held].tobytes(), at.tobytes(), None))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [pa.int32()] + [pa.binary()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "nodes", "hashes", "owners", "missing"]
            )

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, holders, asks, told = [], [], [], []
        for nodes, own, owner, missing in zip(rows["nodes"], rows["hashes"], rows["owners"], rows["missing"], strict=True):
            nodes, owner = np.frombuffer(nodes, np.int64), np.frombuffer(owner, np.int32)
            hashes.append(np.frombuffer(own, np.uint64))
            holders.append(np.where(owner < 0, 0, nodes[owner % len(nodes)]))
            asks.append((owner >= 0) & (owner < len(nodes)))
            if missing is not None:
                told.append(pd.DataFrame({"node": nodes, "missing": np.frombuffer(missing, np.int64), "found": 0}))
        hashes, holders, asks = np.concatenate(hashes), np.concatenate(holders), np.concatenate(asks)
        order = np.lexsort((holders, hashes))
        hashes, holders, asks = hashes[order], holders[order], asks[order]
        head = np.ones(len(hashes), bool)
        head[1:] = hashes[1:] != hashes[:-1]
        at = np.flatnonzero(head)
        run = np.cumsum(head) - 1
        last = np.concatenate([at[1:], [len(hashes)]]) - 1 if len(at) else at
        shared = (holders[at] != holders[last]) | (holders[at] == 0) | (holders[last] == 0)
        again = np.zeros(len(hashes), bool)
        again[1:] = ~head[1:] & (holders[1:] == holders[:-1])
        node, found = np.unique(holders[shared[run] & asks & ~again], return_counts=True)
        return pd.concat([*told, pd.DataFrame({"node": node, "missing": None, "found": found})]).astype({"missing": "Int64"})

    blocks = docs.select("text").mapInArrow(spread, "bucket int, nodes binary, hashes binary, owners binary, missing binary")
    answers = blocks.groupBy("bucket").applyInPandas(answer, "node long, missing long, found long")
    return answers.groupBy("node").agg(F.min("missing").alias("missing"), F.sum("found").alias("found")).where("found >= missing").select("node")


def node_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, its sorted shingle hashes ``shingles`` and its MinHash values, for the documents with these ids and text hashes."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, begins = shingle_sets(batch.column("text"))
            full = np.flatnonzero(np.diff(begins))
            packed = [sets[begins[i] : begins[i + 1]].tobytes() for i in full]
            keys = [
                np.minimum.reduceat(mix(sets ^ np.uint64(0x1234567 * (k + 1))), begins[full]).view(np.int64) if len(full) else np.zeros(0, np.int64)
                for k in range(PARTITIONS)
            ]
            columns = [pa.array(_nodes(sets, begins)[full]), pa.array(packed, pa.binary()), *map(pa.array, keys)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles", *(f"key{k}" for k in range(PARTITIONS))])

    texts, named = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), nodes.select("doc_id", "text_hash").hint("merge")
    same = texts["doc_id"].eqNullSafe(named["doc_id"]) & (texts["text_hash"] == named["text_hash"])
    chosen = texts.join(named, same, "left_semi").select("text")
    found = chosen.mapInArrow(sets_of, "node long, shingles binary, " + ", ".join(f"key{k} long" for k in range(PARTITIONS)))
    return found.dropDuplicates(["node"])


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles of each pair, from products of blocks of the two incidence matrices."""
    out = np.zeros((len(left), len(right)))
    a, b = (np.concatenate([*x, np.zeros(0, np.uint64)]) for x in (left, right))
    row, column = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (left, right))
    common = np.intersect1d(a, b)
    if left is right:
        values, counts = np.unique(a, return_counts=True)
        common = values[counts > 1]
    width = 4096
    if not len(common):
        return out
    at_a, at_b = (np.minimum(np.searchsorted(common, x), len(common) - 1) for x in (a, b))
    hit_a, hit_b = common[at_a] == a, common[at_b] == b
    at_a, row, at_b, column = at_a[hit_a], row[hit_a], at_b[hit_b], column[hit_b]
    order_a, order_b = np.argsort(at_a, kind="stable"), np.argsort(at_b, kind="stable")
    at_a, row, at_b, column = at_a[order_a], row[order_a], at_b[order_b], column[order_b]
    for low in range(0, len(common), width):
        x, y = (slice(*np.searchsorted(at, [low, low + width])) for at in (at_a, at_b))
        one, other = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        one[row[x], at_a[x] - low] = 1
        other[column[y], at_b[y] - low] = 1
        out += one @ other.T
    return out


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    shared = overlaps(left, right)
    union = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :] - shared
    return 100 * shared >= percent * union


def links_within_groups(sets: DataFrame, key: str, percent: int) -> DataFrame:
    """Edges ``(src, dst)`` that connect the linked nodes of each group; groups are runs of the nodes in order of ``key``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, held, size = [], [], 0

        def links() -> pa.RecordBatch:
            near = _linked(held, held, percent)
            np.fill_diagonal(near, True)
            label = np.arange(len(nodes))
            while True:
                lower = np.where(near, label, len(nodes)).min(1)
                if (lower == label).all():
                    break
                label = lower
            own = np.array(nodes, np.int64)
            other = label != np.arange(len(nodes))
            return pa.RecordBatch.from_arrays([pa.array(own[label[other]]), pa.array(own[other])], ["src", "dst"])

        for batch in batches:
            for node, packed in zip(batch.column("node").to_pylist(), batch.column("shingles"), strict=True):
                own = np.frombuffer(packed.as_buffer(), np.uint64)
                if nodes and (len(nodes) >= GROUP_NODES or size + len(own) > GROUP_SHINGLES):
                    yield links()
                    nodes, held, size = [], [], 0
                nodes.append(node)
                held.append(own)
                size += len(own)
        if nodes:
            yield links()

    ordered = sets.select("node", "shingles", key, F.xxhash64(F.lit(key), "node").alias("turn")).repartitionByRange(key, "turn")
    return ordered.sortWithinPartitions(key, "turn").select("node", "shingles").mapInArrow(compare, "src long, dst long")


def smallest_hashes(sets: DataFrame, percent: int) -> DataFrame:
    """One row per indexed hash of a node: ``token``, ``node``, ``component``, whether it ``asks``, and how many must be found (``need``)."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
            n = np.array([len(x) for x in held], np.int64)
            kept = index_length(n, percent)
            tokens = np.concatenate([*(x[:k] for x, k in zip(held, kept, strict=True)), np.zeros(0, np.int64)])
            of = pa.array(np.repeat(np.arange(len(held)), kept))
            rank = np.arange(len(tokens)) - np.repeat(np.cumsum(kept) - kept, kept)
            asks = rank < np.repeat(query_length(n, percent), kept)
            need = np.repeat(query_length(n, percent) - misses(n, percent), kept)
            columns = [pa.array(tokens), batch.column("node").take(of), batch.column("component").take(of), pa.array(asks), pa.array(need)]
            yield pa.RecordBatch.from_arrays(columns, ["token", "node", "component", "asks", "need"])

    return sets.select("node", "component", "shingles").mapInArrow(explode, "token long, node long, component long, asks boolean, need long")


def matrix_groups(members: DataFrame) -> DataFrame:
    """The group (``grp``) of each ``component``, whether it is ``mixed`` (holds several components), and its number of ``parts``.

    Components with the same MinHash value share a group and its union of hashes, as their texts may be almost similar enough to
    be linked. The number of groups follows from the nodes alone. A large component is a group of its own.
    """
    sizes = materialize(members.groupBy("component").agg(F.min("key0").alias("key"), F.count("*").alias("n")))
    groups = -(-(sizes.agg(F.sum("n")).first()[0] or 1) // MATRIX_NODES)
    own = F.when(F.col("n") > MATRIX_NODES, F.col("component")).otherwise(F.pmod(F.xxhash64("key"), F.lit(groups)))
    placed = sizes.select("component", "n", own.alias("grp"))
    held = placed.groupBy("grp").agg((F.count("*") > 1).alias("mixed"), F.ceil(F.sum("n") / MATRIX_NODES).alias("parts"))
    return placed.join(held, "grp").select("component", "grp", "mixed", "parts")


def without_common_hashes(rows: DataFrame) -> DataFrame:
    """``rows`` in which nodes no longer ask for hashes that very many nodes hold (``spread``), as far as they can do without.

    A similar node lacks only a few of a node's hashes, however these are chosen. So for each hash that isn't asked for, one
    less must be found, and at least one must stay. Nodes that share a passage keep the same hashes of it.
    """
    common = F.col("asks") & (F.col("spread") > COMMON_NODES)
    order = Window.partitionBy("node").orderBy(F.when(common, F.col("spread")).desc_nulls_last(), "token")
    placed = rows.withColumn("common", common).withColumn("place", F.row_number().over(order))
    left_out = F.col("common") & (F.col("place") < F.col("need"))
    fewer = F.sum(left_out.cast("long")).over(Window.partitionBy("node"))
    return placed.select("token", "node", "component", (F.col("asks") & ~left_out).alias("asks"), (F.col("need") - fewer).alias("need"))


def qualifying_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one part of a group that share enough hashes with the union of the group ``opened``."""
    node, first, found = np.unique(np.concatenate(rows["nodes"].to_list()), return_index=True, return_counts=True)
    need = np.concatenate(rows["needs"].to_list())[first]
    return pd.DataFrame({"node": node[found >= need], "opened": rows["opened"].iloc[0]})


def links_between_components(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(src, dst)`` of components that hold similar nodes.

    The token-group matrix holds the union of hashes of each group. Similarity works both ways, so of two
    groups only one has its nodes looked up in the other. The nodes of a part of a group that ask for the same
    hash (``MATRIX_NODES`` or so) travel as one row, so the rows grow with the groups that hold a hash and not with its nodes.
    """
    rows = materialize(smallest_hashes(sets, percent))
    for _ in range(2):  # a partner has to qualify as well, so what is left may shrink further
        across = rows.groupBy("token").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("spread")).where("a < b")
        met = materialize(rows.drop("spread").join(materialize(across.select("token", "spread")), "token"))
        able = materialize(met.where("asks").groupBy("node", "need").agg(F.count("*").alias("found")).where("found >= need").select("node"))
        fewer = materialize(met.join(able, "node"))
        discard(rows)
        discard(met)
        rows = fewer
    fewer = materialize(without_common_hashes(rows))
    discard(rows)
    rows = fewer

    members = materialize(sets.select("node", "component", "key0").join(able, "node"))
    members = materialize(members.join(materialize(matrix_groups(members)), "component").select("node", "grp", "mixed", F.expr("pmod(xxhash64(node), parts)").alias("part")))
    placed = materialize(rows.join(members, "node").select("token", "node", "grp", "part", "asks", "need"))
    discard(rows)
    matrix = materialize(placed.select("token", F.col("grp").alias("opened")).distinct())
    asking = placed.where("asks").groupBy("token", "grp", "part").agg(F.collect_list(F.struct("node", "need")).alias("asking"))
    met = asking.join(matrix, "token").where("opened < grp").select("grp", "part", "opened", F.col("asking.node").alias("nodes"), F.col("asking.need").alias("needs"))
    bound = met.groupBy("grp", "part", "opened").applyInPandas(qualifying_nodes, "node long, opened long")
    own = members.where("mixed").select("node", F.col("grp").alias("opened"))
    opened = materialize(bound.union(own))
    discard(placed)
    discard(matrix)

    held = members.select("node", F.col("grp").alias("opened"))
    n_members = held.groupBy("opened").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("member_blocks"))
    n_queries = opened.groupBy("opened").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("query_blocks"))
    blocks = materialize(n_members.join(n_queries, "opened"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each node once for every block of the other side."""
        placed = side.join(blocks, "opened").withColumn(own, F.pmod(F.xxhash64("node"), f"{own}s"))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        full = placed.join(sets, "node").select("component", "shingles", "opened", own, other)
        return full.toDF("component", "shingles", "opened", own, other)

    def compare(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        left, right = ([np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (queries, held))
        a, b = np.nonzero(_linked(left, right, percent)) if left and right else (np.zeros(0, int), np.zeros(0, int))
        links = pd.DataFrame({"src": queries["component"].to_numpy()[a], "dst": held["component"].to_numpy()[b]})
        return links[links["src"] != links["dst"]].drop_duplicates()

    key = ["opened", "member_block", "query_block"]
    asked, held = dealt(opened, "query_block", "member_block"), dealt(held, "member_block", "query_block")
    return asked.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(compare, "src long, dst long")


def similar_document_classes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``class`` and ``component_id``: the smallest id that a document reaches over links.

    A text's set holds its distinct shingles of five lower-cased words, or its only, shorter
    sequence; documents without words have an empty set, are linked with nothing and have no ``class``. Rows are neither
    dropped nor merged: repeated rows are documents with equal sets. Null ids are never the smallest. Different texts
    with one id are compared like any others; ``class`` tells them apart if they aren't linked.
    """
    known = materialize(document_nodes(docs))
    full = known.where("node is not null")
    first = F.min_by(F.struct("doc_id", "text_hash"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    reps = materialize(full.groupBy("node").agg(first.alias("first")).select("node", "first.*"))
    n_shingles = known.agg(F.sum("n_shingles")).first()[0] or 0
    wanted = materialize(reps.join(possibly_similar(docs, percent, n_shingles), "node"))
    sets = materialize(node_sets(docs, wanted))
    edges = reduce(DataFrame.union, [materialize(links_within_groups(sets, f"key{k}", percent)) for k in range(PARTITIONS)])
    groups = materialize(connected_components(edges))
    named = F.coalesce("component", "node").alias("component")
    grouped = materialize(sets.join(groups, "node", "left").select("node", "shingles", "key0", named))
    discard(sets)
    more = materialize(links_between_components(grouped, percent))
    discard(grouped)
    if more.limit(1).count():
        groups = materialize(connected_components(edges.union(more)))
    named = groups.join(reps, "node").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    linked = groups.join(named, "component").select("node", "component", "smallest")
    names = materialize(
        reps.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("class"), F.coalesce("smallest", "doc_id").alias("smallest"))
    )
    classes = known.join(names, "node", "left").withColumn("component_id", F.coalesce("smallest", "doc_id"))
    return classes.select("doc_id", "text_hash", "n_shingles", "class", "component_id")


def keep_one_of_each_class(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the smallest id of each class of similar documents; rows repeated as a whole are kept once.

    Of similar texts with one id, one stays. A document without an id stays only if no similar one has an id or a smaller text hash.
    Texts without words are similar to nothing and all stay. Other columns don't matter, whatever their names.
    """
    classes = materialize(similar_document_classes(docs, percent).where("class is not null"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    stay = classes.groupBy("class").agg(F.min(order).alias("stays"))
    leave = materialize(classes.join(stay, "class").where(order != F.col("stays")).select("doc_id", "text_hash").distinct()).hint("merge")
    same = docs["doc_id"].eqNullSafe(leave["doc_id"]) & (F.xxhash64(docs["text"]) == leave["text_hash"])
    return docs.join(leave, same, "left_anti").dropDuplicates(["doc_id", "text"])


def stored_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all stored documents."""
    classes = similar_document_classes(read_table(spark, root, "documents"))
    return classes.select("doc_id", "n_shingles", "component_id")
