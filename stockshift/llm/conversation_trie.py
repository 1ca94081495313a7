"""A prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns (role and text); the root
for none. Conversations are cut into blocks of ``BLOCK_TURNS`` turns, and a
block's digest covers everything up to its end. Grouping the blocks by their
digests finds shared openings several turns at a time; single turns are compared
only where one prefix goes on in different blocks.

Sums over subtrees need no walk through the levels. Every node belongs to its
smallest conversation, so a conversation owns a chain: the last nodes of its
path, or none. Adding each chain's total to the nodes above it gives every
subtree's sum, with one row per conversation and block before grouping.

Nulls, repeats and ties: a null role or text counts as empty; turns are ordered
by ``turn``, null first, and equal ones by a digest of role and text, so repeated
rows are turns of their own. Rows without a ``conv_id`` belong to no conversation
and are left out. No conversations give no rows. Other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockshift.llm.joins import add_facts
from stockshift.llm.texts import WORD_PATTERN, written

BLOCK_TURNS = 4
DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)
# Joined ids that are hashed at once.
CHUNK_CHARS = 1 << 20

_TURN = pa.struct([("digest", pa.binary()), ("words", pa.int64())])
_BLOCK = pa.schema([
    ("conv_id", pa.int64()), ("before", pa.int64()), ("parent", pa.binary()), ("digest", pa.binary()),
    ("turns", pa.list_(_TURN)), ("is_last", pa.bool_()),
])
_BLOCK_SQL = "conv_id long, before long, parent binary, digest binary, turns array<struct<digest:binary,words:long>>, is_last boolean"


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, DIGEST_BYTES)


def _cut_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of conversations whose turns arrive one after the other; holds one block at a time."""
    conv, before, parent, turns = None, 0, ROOT, []

    def block(is_last: bool) -> dict:
        digest = hashlib.sha256(parent + b"".join(t["digest"] for t in turns)).digest()[:DIGEST_BYTES]
        return {"conv_id": conv, "before": before, "parent": parent, "digest": digest, "turns": turns, "is_last": is_last}

    done = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                if turns:
                    done.append(block(True))
                conv, before, parent, turns = row["conv_id"], 0, ROOT, []
            elif len(turns) == BLOCK_TURNS:
                done.append(block(False))
                before, parent, turns = before + BLOCK_TURNS, done[-1]["digest"], []
            turns.append({"digest": row["digest"], "words": row["words"]})
        yield pa.RecordBatch.from_pylist(done, _BLOCK)
        done = []
    if turns:
        yield pa.RecordBatch.from_pylist([block(True)], _BLOCK)


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks in order, with the digest of the prefix that ends before and after each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marked = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        _digest(F.concat(F.octet_length(role), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(_cut_blocks, _BLOCK_SQL)


def _boundaries(blocks: DataFrame, *kept: str, upto: str | None = None) -> DataFrame:
    """A row per turn of each block, or per turn up to number ``upto``: its node, the node ``above`` it, ``depth`` and ``words``."""
    ends = F.transform("turns", lambda _, i: _digest(F.aggregate(F.slice("turns", 1, i + 1), F.col("parent"), lambda all_, t: F.concat(all_, t["digest"]))))
    nodes = F.transform("turns", lambda t, i: F.struct(
        F.get("ends", i).alias("node"), F.coalesce(F.when(i > 0, F.get("ends", i - 1)), F.col("parent")).alias("above"),
        (F.col("before") + i + 1).alias("depth"), t["words"].alias("words"),
    ))
    wanted = F.slice(nodes, 1, F.col(upto)) if upto else nodes
    return blocks.withColumn("ends", ends).select(F.explode(wanted).alias("turn"), *kept).select("turn.*", *kept)


def _prefixes(blocks: DataFrame, ends: DataFrame) -> DataFrame:
    """All nodes with their smallest conversation and their number of conversations.

    A block that is the only one to follow its parent shares none of its inner
    boundaries, so these are nodes as they stand. The others are compared turn by turn.
    """
    distinct = blocks.groupBy("before", "parent", "digest", "turns").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    distinct = written(distinct, "trie_blocks")
    only = distinct.groupBy("parent").agg(F.count("*").alias("n"), F.min("digest").alias("digest")).filter("n = 1").select("digest")
    keys = ["node", "above", "depth", "words"]
    alone = distinct.join(only, "digest", "left_semi")
    diverging = distinct.join(only, "digest", "left_anti")
    merged = _boundaries(diverging, "n_convs", "conv_id").groupBy(*keys).agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id",
    )
    return _boundaries(alone, "n_convs", "conv_id").unionByName(merged).unionByName(root)


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows as comma-joined ids, in pieces of bounded length."""
    node, ids, size = None, [], 0
    rows = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "least": pa.array([ids[0]], pa.int64()), "ids": [",".join(map(str, ids))]})
    for batch in batches:
        for key, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (key != node or size > CHUNK_CHARS):
                yield rows()
                ids, size = [], 0
            node = key
            ids.append(conv)
            size += 20
    if ids:
        yield rows()


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces, which arrive in order; holds one piece at a time."""
    node, state = None, None
    result = lambda found: pa.RecordBatch.from_pydict({
        "node": pa.array([n for n, _ in found], pa.binary()), "ends_sha256": pa.array([s.hexdigest() for _, s in found], pa.string())
    })
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                state.update(b",")
            else:
                if state:
                    done.append((node, state))
                node, state = key, hashlib.sha256()
            state.update(ids.encode())
        yield result(done)
    if state:
        yield result([(node, state)])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 digest of the ascending ids of the conversations that end there.

    The ids of a node shared by very many are sorted and joined by many tasks; the last one only hashes the pieces.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_join_ids, "node binary, least long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "least").mapInArrow(_hash_ids, "node binary, ends_sha256 string")


def _chain_sums(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` of their subtrees."""
    down = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    own = written(
        nodes.withColumn("leaves", F.sum((F.col("n_children") == 0).cast("long")).over(down))
        .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("words")).over(down)),
        "trie_chains",
    )
    chains = own.filter((F.col("depth") > 0) & (F.col("parent_conv_id") != F.col("conv_id"))).select("conv_id", F.col("depth").alias("top"), "leaves", "saved")
    totals = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    # How many turns of each block lie above the chain; equal blocks are added up before they are taken apart.
    above = F.least(F.size("turns"), F.col("top") - 1 - F.col("before")).cast("int")
    shared = (
        blocks.join(chains, "conv_id").withColumn("upto", above).filter("upto > 0")
        .groupBy("before", "parent", "turns", "upto").agg(*totals)
    )
    below = (
        _boundaries(shared, "leaves", "saved", upto="upto").select("node", "leaves", "saved")
        .unionByName(chains.select(F.lit(ROOT).alias("node"), "leaves", "saved"))
        .groupBy("node").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return own.join(below, "node", "left").withColumn("n_leaves", plus("leaves", "more_leaves")).withColumn("saved_tokens", plus("saved", "more_saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists the ``conv_id`` of conversations that may have no turns; they end at the root.
    A node has the smallest of its ``n_convs`` conversations as ``conv_id`` and
    its ``depth`` in turns; both name it. ``n_leaves`` counts the childless nodes
    below or at it, and ``saved_tokens`` the words that needn't be processed again
    when shared turns of its subtree are processed once. ``ends_sha256`` digests
    the ids of the conversations that end exactly there.
    """
    blocks = written(conversation_blocks(turns), "trie_conversations")
    ends = blocks.filter("is_last").select(F.col("digest").alias("node"), "conv_id")
    if conversations is not None:
        ids = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id"))
    ends = written(ends, "trie_ends")
    nodes = written(_prefixes(blocks, ends), "trie_nodes")
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie_children")
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    nodes = add_facts(nodes, parents.withColumnRenamed("n_children", "weight"), "above", "weight").drop("weight")
    return _chain_sums(nodes, blocks).join(_end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
