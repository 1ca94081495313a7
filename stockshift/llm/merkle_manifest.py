"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

A row's leaf is the SHA-256 digest of its fields. The rows of a group, in order,
are the leaves of a tree in which every ``FANOUT`` consecutive nodes (a run)
have one parent, the digest of their joined digests; the groups' roots are the
leaves of one more tree of the same kind. A single node is the root of its tree.

Nodes are rows with an index in their tree. A node's siblings are those whose
index is its own shifted to another slot of the run, so each level is an
equijoin of the level with itself on the run's first index. Going up, the rows
in slot zero emit the parents; going down, every node puts its siblings before
its parent's path. No task holds more than a run at a time, however large a
group is.

Nulls, repeats and ties: a null field has a digest form of its own, a null group
comes first, and rows alike in the order columns are ordered by their leaves, so
exact repeats are leaves of their own and the root doesn't depend on how the
table is partitioned. An empty table has no root and gives no rows. Other
columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.llm.joins import add_facts
from stockshift.llm.texts import written
from stockshift.operators.evaluation import global_rank

FANOUT = 16
PATH_TYPE = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256, in hex, of the fields, each as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to when it is joined with the siblings of ``path``, level by level."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of ``path``, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _first(at: Column) -> Column:
    """The index of the slot-zero node of a node's run."""
    return at - at % FANOUT


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: slot-zero rows meet their siblings and emit the digest of the run."""
    heads = nodes.filter(F.col("at") % FANOUT == 0).select("tree", F.col("at").alias("first"), "size")
    members = nodes.select("tree", _first(F.col("at")).alias("first"), "at", "digest")
    run = F.sort_array(F.collect_list(F.struct("at", "digest")))
    joined = F.array_join(F.transform(run, lambda node: node["digest"]), "")
    return (
        heads.join(members, ["tree", "first"]).groupBy("tree", "first", "size").agg(joined.alias("joined"))
        .select(
            "tree", (F.col("first") / FANOUT).cast("long").alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"),
            F.when(F.col("size") > 1, F.sha2("joined", 256)).otherwise(F.col("joined")).alias("digest"),
        )
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first; a tree that has only its root left keeps it on later levels."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(written(_parents(levels[-1]), "manifest_level"))
        largest = -(-largest // FANOUT)
    return levels


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their ``path``: the siblings on their own level, then the path of their parent in ``above``."""
    nodes = nodes.withColumn("first", _first(F.col("at")))
    keys = ["tree", "first", "at"]
    own, other = F.col("own.at"), F.col("other.at")
    same_run = (F.col("own.tree") == F.col("other.tree")) & (F.col("own.first") == F.col("other.first"))
    shifted = nodes.alias("own").join(nodes.select(*keys, "digest").alias("other"), same_run & (own != other), "left").select(
        "own.*", F.when(other.isNotNull(), F.struct(other.alias("sibling"), F.col("other.digest").alias("other"))).alias("met")
    )
    side = lambda test: F.array_join(F.transform(F.filter("met", test), lambda x: x["other"]), "")
    step = F.struct(side(lambda x: x["sibling"] < F.col("at")).alias("before"), side(lambda x: x["sibling"] > F.col("at")).alias("after"))
    kept = [c for c in nodes.columns if c not in keys]
    own = (
        shifted.groupBy(*keys).agg(F.sort_array(F.collect_list("met")).alias("met"), *[F.first(c).alias(c) for c in kept])
        .withColumn("own", F.when(F.col("size") > 1, F.array(step)).otherwise(F.array()).cast(PATH_TYPE))
    )
    parents = above.select("tree", (F.col("at") * FANOUT).alias("first"), F.col("path").alias("upper"), "subroot")
    return own.join(parents, ["tree", "first"]).select("tree", "at", *kept, F.concat("own", "upper").alias("path"), "subroot")


def _leaf_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their paths; ``roots`` has each tree's root with the path that continues it and its ``subroot``."""
    found = roots
    for level in reversed(levels[:-1]):
        found = _with_paths(level, found)
    return found


def manifest(records: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """Every row of ``records`` (as the struct ``row``) with its place in the manifest of them all.

    ``leaf`` is the column with the row's digest, see ``record_digest``; rows are
    ordered by ``order`` in the tree of their ``group``. Adds ``path`` (the
    siblings level by level, up to the root), ``subroot`` and ``root``. Columns
    travel with the rows, so leave out long texts.
    """
    # Null comes before all text, also the empty one.
    tree_key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keys = [F.col(c).alias(f"by{i}") for i, c in enumerate(order)]
    # Written first, because ranking reads its input twice, and digests of whole texts are dear.
    leaves = written(records.select(F.struct("*").alias("row"), tree_key.alias("key"), *keys, F.col(leaf).alias("digest")), "manifest_leaves")
    ranked = global_rank(leaves, [F.col("key"), *[F.col(f"by{i}") for i in range(len(order))], F.col("digest")], "rank")
    sizes = written(ranked.groupBy("key").agg(F.min("rank").alias("start"), F.count("*").alias("size")), "manifest_groups")
    trees = global_rank(sizes, [F.col("key")], "tree")
    placed = add_facts(ranked, trees, "key", "size").select("tree", (F.col("rank") - F.col("start")).alias("at"), "size", "digest", "row")

    levels = _levels(written(placed, "manifest_leaves"))
    subroots = levels[-1].select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(sizes.count()).cast("long").alias("size"), "digest"
    )
    upper = _levels(subroots)
    top = upper[-1].first()
    if top is None:
        return records.select(
            F.struct("*").alias("row"), F.array().cast(PATH_TYPE).alias("path"), F.lit("").alias("subroot"), F.lit("").alias("root")
        ).limit(0)
    root_row = upper[-1].select("tree", "at", "digest", F.array().cast(PATH_TYPE).alias("path"), F.col("digest").alias("subroot"))
    continued = _leaf_paths(upper, root_row).select((F.col("at") + 1).alias("tree"), "path", F.col("digest").alias("subroot"))
    roots = levels[-1].join(continued, "tree")
    return _leaf_paths(levels, roots).select("row", "path", "subroot", F.lit(top["digest"]).alias("root"))
