"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns. The trie is built from its deepest
level upwards: each level merges the conversations that end there with the nodes that survive
from the level below, stripped of their last turn, and aggregates them while it groups them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import discard, materialize

WORD = r"[^ \t-\r]+"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` with the key of each of its prefixes (``keys``) and the words of each turn (``words``).

    A key is a 128-bit hash of all turns up to its own, so texts don't travel with the trie.
    """
    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).where("conv_id is not null")
    own = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    words = F.regexp_count("text", F.lit(WORD)).cast("long")
    listed = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", own.alias("own"), words.alias("words")))).alias("said"))
    if conversations is not None:
        listed = conversations.select("conv_id").where("conv_id is not null").distinct().join(listed, "conv_id", "left")
    none = F.array().cast(listed.schema["said"].dataType)
    keys = F.aggregate(
        F.coalesce("said", none),
        F.array().cast("array<binary>"),
        lambda keys, t: F.array_append(keys, F.unhex(F.md5(F.concat(F.coalesce(F.get(keys, F.size(keys) - 1), F.unhex(F.lit(""))), t["own"])))),
    )
    return listed.select("conv_id", keys.alias("keys"), F.coalesce("said", none)["words"].alias("words"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of ids of each key, the first one, and a hash of all; rows come in order of key and id."""
    names = ["conv_id", "n", "ends"]
    current = first = digest = None
    n = 0
    for batch in batches:
        keys = np.array(batch.column("key").to_pylist(), object)
        ids = batch.column("conv_id").to_pylist()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        done = []
        for low, high in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if low == high:
                continue
            if digest is None or keys[low] != current:
                if digest is not None:
                    done.append((first, n, digest.hexdigest()))
                current, first, n, digest = keys[low], ids[low], 0, hashlib.sha256()
            digest.update((("," if n else "") + ",".join(map(str, ids[low:high]))).encode())
            n += high - low
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first, n, digest.hexdigest())], names)


def sequence_ends(paths: DataFrame) -> DataFrame:
    """Each distinct whole conversation once: its smallest ``conv_id``, how many there are (``n``), and a hash of their ids (``ends``).

    The ids of equal conversations stream through their task in order, so any number of copies fits.
    """
    last = F.coalesce(F.get("keys", F.size("keys") - 1), F.unhex(F.lit("")))
    ordered = paths.select("conv_id", last.alias("key")).repartition("key").sortWithinPartitions("key", "conv_id")
    kind = paths.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_digests, f"conv_id {kind}, n long, ends string")


def own_turns(ended: DataFrame) -> DataFrame:
    """``ended`` with ``shared``: the number of first turns that another sequence has too. The turns after these are its own."""
    prefixes = ended.select("conv_id", F.posexplode("keys").alias("at", "key"))
    seen = prefixes.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.min("at").alias("at"))
    first = seen.where("n = 1").groupBy("conv_id").agg(F.min("at").alias("own"))
    return ended.join(first, "conv_id", "left").withColumn("shared", F.coalesce("own", F.size("keys"))).drop("own")


def _saved(after):
    """Words of all turns after the first ``after`` ones, saved once for each further copy of the conversation."""
    held = F.aggregate(F.slice("words", after + 1, F.size("words")), F.lit(0).cast("long"), lambda total, w: total + w)
    return F.when(F.col("n") > 1, (F.col("n") - 1) * held).otherwise(0)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the node's smallest member, ``parent_conv_id`` that of its parent (null for the root),
    ``n_convs`` counts the conversations that begin with the node, ``n_children`` and ``n_leaves`` the nodes right
    below it and the childless ones in its subtree, itself included. ``saved_tokens`` are the words that the subtree
    stores once instead of once per conversation. ``ends_sha256`` hashes the ids, in order and
    joined by commas, of the conversations that end at the node.

    Turns follow one another by ``turn``, nulls first and ties by role and text; null roles and texts are
    empty, and rows without a ``conv_id`` are left out. ``conversations`` may name further conversations, which have no turns and
    end at the root. Without any conversation there is no node.

    Turns at the end that no other sequence shares are stripped all at once. One small job runs for each level above them,
    so a conversation of hundreds of turns costs no more than a short one unless another follows it that far.
    """
    paths = materialize(conversation_paths(turns, conversations))
    ended = materialize(sequence_ends(paths).join(paths, "conv_id"))
    discard(paths)
    ended = materialize(own_turns(ended).sortWithinPartitions("shared"))
    nothing, root = F.sha2(F.lit(""), 256), F.unhex(F.lit(""))
    zero = F.lit(0).cast("long")

    own = ended.where(F.size("keys") > F.col("shared")).withColumn("at", F.explode(F.sequence("shared", F.size("keys") - 1)))
    deepest = F.col("at") == F.size("keys") - 1
    levels = [
        own.select(
            F.get("keys", "at").alias("key"),
            F.coalesce(F.get("keys", F.col("at") - 1), root).alias("parent"),
            "conv_id",
            (F.col("at") + 1).cast("long").alias("depth"),
            F.col("n").alias("n_convs"),
            F.when(deepest, 0).otherwise(1).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"),
            _saved(F.col("at")).alias("saved_tokens"),
            F.when(deepest, F.col("ends")).otherwise(nothing).alias("ends_sha256"),
        )
    ]
    goes_on = F.when(F.size("keys") > F.col("shared"), 1).otherwise(0).cast("long")
    stripped = ended.select(
        F.slice("keys", F.lit(1), F.col("shared")).alias("keys"),
        F.slice("words", F.lit(1), F.col("shared")).alias("words"),
        "conv_id",
        "n",
        goes_on.alias("children"),
        goes_on.alias("leaves"),
        _saved(F.col("shared")).alias("saved"),
        F.when(goes_on == 0, F.col("ends")).alias("ends"),
        "shared",
    )
    surviving = None
    for depth in range(ended.agg(F.max("shared")).first()[0] or 0, -1, -1):
        found = stripped.where(F.col("shared") == depth).drop("shared")
        if surviving is not None:
            found = found.union(
                surviving.select(
                    F.slice("keys", 1, depth),
                    F.slice("words", 1, depth),
                    "conv_id",
                    "n_convs",
                    F.lit(1).cast("long"),
                    "n_leaves",
                    "saved_tokens",
                    F.lit(None).cast("string"),
                )
            )
        nodes = found.groupBy((F.get("keys", F.lit(depth - 1)) if depth else root).alias("key")).agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n").alias("n_convs"),
            F.sum("children").alias("n_children"),
            F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"),
            F.sum("saved").alias("saved"),
            F.max("ends").alias("ends"),
            F.first("keys").alias("keys"),
            F.first("words").alias("words"),
        )
        saved = (F.col("n_convs") - 1) * F.get("words", F.lit(depth - 1)) if depth else zero
        surviving = materialize(
            nodes.select(
                "key",
                (F.get("keys", F.lit(depth - 2)) if depth > 1 else F.unhex(F.lit("" if depth else None))).alias("parent"),
                "conv_id",
                F.lit(depth).cast("long").alias("depth"),
                "n_convs",
                "n_children",
                "n_leaves",
                (F.col("saved") + saved).alias("saved_tokens"),
                F.coalesce("ends", nothing).alias("ends_sha256"),
                "keys",
                "words",
            )
        )
        levels.append(surviving.drop("keys", "words"))
    trie = reduce(DataFrame.union, levels)
    parents = trie.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
