"""Connected components of undirected graphs of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.session import cut_lineage


def connected_groups(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Connected components of an undirected graph, separately for each value of ``keys``.

    ``edges`` has ``keys``, ``src`` and ``dst`` (node ids; a row with
    ``src == dst`` only declares a node; rows with a null id are left out).
    Returns ``keys``, ``node`` and ``group_id``, the smallest node id of the
    node's component.

    Every node points to a parent with a smaller or equal id. A round takes the
    smallest grandparent among a node's neighbours, hands it to the node and to
    the node's parent, and lets every node skip to its grandparent. Trees merge
    and flatten at once, so the rounds grow with the logarithm of the longest
    path; the loop ends when a round changes nothing. Each round starts from
    checkpoints, so a lost executor never replays the loop.
    """
    keys = keys or []
    edges = edges.select(*keys, "src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    turned = edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))
    links = cut_lineage(edges.union(turned).distinct())
    # The first parent is the smallest neighbour; it needs no join.
    parents = links.groupBy(*keys, F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("src")).alias("parent"))
    labels = _with_grandparents(parents, keys)
    seen = _fingerprint(labels, keys)
    while True:
        nearest = (
            links.join(labels.select(*keys, F.col("node").alias("dst"), "grand"), [*keys, "dst"])
            .groupBy(*keys, F.col("src").alias("node"))
            .agg(F.min("grand").alias("nearest"))
        )
        offers = labels.join(nearest, [*keys, "node"]).select(
            *keys,
            F.explode(F.array(
                F.struct(F.col("node").alias("node"), F.least("parent", "grand", "nearest").alias("parent")),
                F.struct(F.col("parent").alias("node"), F.least("grand", "nearest").alias("parent")),
            )).alias("offer"),
        )
        parents = offers.select(*keys, "offer.*").groupBy(*keys, "node").agg(F.min("parent").alias("parent"))
        updated = _with_grandparents(parents, keys)
        before, seen = seen, _fingerprint(updated, keys)
        if before == seen:
            return updated.select(*keys, "node", F.col("grand").alias("group_id"))
        labels = updated


def _with_grandparents(parents: DataFrame, keys: list[str]) -> DataFrame:
    above = parents.select(*keys, F.col("node").alias("parent"), F.col("parent").alias("grand"))
    return cut_lineage(parents.join(above, [*keys, "parent"]).select(*keys, "node", "parent", "grand"))


def _fingerprint(labels: DataFrame, keys: list[str]) -> tuple:
    return tuple(labels.agg(F.bit_xor(F.xxhash64(*keys, "node", "parent", "grand")), F.count("*")).first())
