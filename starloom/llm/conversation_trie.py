"""Conversations as a tree of shared beginnings.

A node is a distinct sequence of first turns. Equal conversations are first
collapsed into one weighted sequence; only these are laid out as prefixes. A
sequence that is no proper beginning of another is a leaf.

The node of a prefix is named by sums of hashes of its turns, each hashed with
its place. So a long conversation is numbered and summed up in blocks, and no
task needs all of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import shuffle_partitions, stored
from starloom.operators.keys import add_surrogate_key

BLOCK = 4096  # turns of a conversation that are summed up in one window
LANES = [f"lane_{i}" for i in range(4)]
WORD = r"[^\x20\x09-\x0D]+"


def turn_positions(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 0, ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn`` (NULL first), then by role and text. A NULL
    role or text becomes empty. Rows without ``conv_id`` belong to no
    conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    numbered = add_surrogate_key(rows, "number", ("conv_id", "turn", "role", "text"))
    first = stored(numbered.groupBy("conv_id").agg(F.min("number").alias("first")), "conversation-starts")
    return numbered.join(first, "conv_id").select(
        "conv_id", (F.col("number") - F.col("first")).alias("position"), "role", "text")


def node_name(depth: Column, lanes: list[Column]) -> Column:
    return F.md5(F.concat_ws(",", depth, *lanes))


ROOT = hashlib.md5(b"0,0,0,0,0").hexdigest()


def prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the node it ends: ``conv_id``, ``depth``, ``node``, ``parent``, ``words``, ``words_before``."""
    digest = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    rows = turn_positions(turns).select(
        "conv_id", (F.col("position") + 1).alias("depth"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.expr(f"position div {BLOCK}").alias("block"), digest.alias("digest"))
    hashes = F.xxhash64("depth", "digest"), F.xxhash64("digest", "depth")
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    rows = stored(rows.select("conv_id", "depth", "block", "words", *(h.alias(c) for h, c in zip(halves, LANES))), "turns")

    added = ["words", *LANES]
    blocks = rows.groupBy("conv_id", "block").agg(*(F.sum(c).alias(c) for c in added))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("conv_id", "block", *(F.sum(c).over(earlier).alias(f"{c}_earlier") for c in added))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.join(stored(offsets.where("block > 0"), "block-starts"), ["conv_id", "block"], "left").select(
        "*", *((F.sum(c).over(so_far) + F.coalesce(f"{c}_earlier", F.lit(0))).alias(f"{c}_total") for c in added))
    return totals.select(
        "conv_id", "depth", node_name(F.col("depth"), [F.col(f"{c}_total") for c in LANES]).alias("node"),
        node_name(F.col("depth") - 1, [F.col(f"{c}_total") - F.col(c) for c in LANES]).alias("parent"),
        "words", (F.col("words_total") - F.col("words")).alias("words_before"))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    Ids are joined in pieces by many tasks. What has to be hashed in one go is a
    stream of such pieces.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, firsts, texts = [], [], []
            for node, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if nodes and nodes[-1] == node:
                    texts[-1].append(str(conv_id))
                else:
                    nodes.append(node)
                    firsts.append(conv_id)
                    texts.append([str(conv_id)])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(firsts, pa.int64()),
                                              pa.array([",".join(ids) for ids in texts], pa.string())],
                                             ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if name == node:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*done)] or
                                             [pa.array([], pa.string())] * 2, ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    parts = shuffle_partitions(ends.sparkSession)
    pieces = (ends.select("node", "conv_id").repartitionByRange(parts, "node", "conv_id")
              .sortWithinPartitions("node", "conv_id").mapInArrow(join_ids, "node string, first long, ids string"))
    return (pieces.repartition(parts, "node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree, each named by its smallest ``conv_id`` and its ``depth``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and is read as
    ``turn_positions`` says; ``conversations`` may list ids without any turns.
    All conversations start at the root, of depth 0. Per node: ``parent_conv_id``,
    ``n_convs`` that start with it, ``n_children``, ``n_leaves`` below or at it,
    ``ends_sha256`` of the conversations that end there, and ``saved_tokens``: the
    words of last turns that needn't be stored or read again, at and below it.
    Without conversations there are no nodes. Other columns are ignored.
    """
    rows = stored(prefixes(turns), "prefixes")
    ids = (conversations or turns).select("conv_id").where("conv_id IS NOT NULL").distinct()
    lengths = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node", (F.col("words_before") + F.col("words"))
                                                         .alias("words"))).alias("last"))
    ends = stored(ids.join(lengths, "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", F.lit(ROOT)).alias("node"), F.coalesce("last.words", F.lit(0)).alias("words")),
        "conversation-ends")

    # Equal conversations become one sequence, named by the smallest id.
    sequences = stored(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                                F.min("words").alias("total")), "sequences")
    roots = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
                             F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("words"),
                             F.lit(0).cast("long").alias("words_before"), "weight")
    paths = stored(rows.join(sequences.select("conv_id", "weight"), "conv_id").unionByName(roots), "paths")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        *(F.min(c).alias(c) for c in ("depth", "parent", "words_before"))), "nodes")

    # A node's words are counted once in the sequence that names it: those from `start` on. So the savings below a
    # node are the words of all its conversations less those of its nodes, and both are sums over sequences.
    starts = nodes.groupBy("conv_id").agg(F.min("words_before").alias("start"))
    children = stored(nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
                      .agg(F.count("*").alias("n_children")), "children")
    leaves = sequences.join(children, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    start = F.coalesce("start", "total")
    facts = stored(sequences.join(starts, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", start.alias("start"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
        ((F.col("weight") - 1) * F.col("total") + start).alias("words")), "sequence-facts")
    below = paths.select("conv_id", "node").join(facts, "conv_id").groupBy("node").agg(
        F.sum("words").alias("words"), F.sum("leaf").alias("n_leaves"), F.min(F.struct("conv_id", "start")).alias("owner"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("words") - F.col("owner.start") - (F.col("n_convs") - 1) * F.col("words_before")
    return (nodes.join(stored(below, "subtrees"), "node").join(children, "node", "left")
            .join(stored(end_digests(ends), "end-digests"), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
