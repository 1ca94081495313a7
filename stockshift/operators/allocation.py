"""Sharing limited supplies among limited needs, claim by claim in a fixed order.

A claim ships what its donor has left and its receiver still needs, and no more
than it asks for. Claims of one group are settled by a single walk in order when
they fit in one task. Larger groups are narrowed down first, by many tasks: if
``u`` is at least what every claim ships, then what the limits leave after all
earlier claims took ``u`` is at most what a claim ships, and the other way
round. Each round tightens both bounds with one running sum per donor and one
per receiver. Claims that can't ship anything drop out, and a group whose bounds
meet is settled; both leave exactly the walk's result.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockshift.session import cut_lineage

# Claims that one task walks through.
MOST_CLAIMS = 1_000_000


def dealt_out(rows: DataFrame, keys: list[str]) -> GroupedData:
    """``rows`` grouped by ``keys``, with the groups spread over all shuffle partitions.

    For groups that take long for their few bytes. A plan that already holds the
    rows by ``keys`` leaves out another exchange by them, and may have merged its
    partitions by size into a single one; a hash of the keys always gets its own.
    The groups have it as the column ``_deal``.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_deal", F.xxhash64(*keys)).repartition(tasks, "_deal").groupBy("_deal", *keys)


def share_out(
    claims: DataFrame,
    keys: list[str],
    order: list[Column],
    asked: Column,
    supply: str,
    need: str,
    walk: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
    sizes: DataFrame | None = None,
    most: int = MOST_CLAIMS,
) -> DataFrame:
    """The claims that ship something, with their ``units``, in the columns of ``schema``.

    Claims go from ``from_store_id``, which has ``supply`` units, to
    ``to_store_id``, which needs ``need``; groups of equal ``keys`` don't affect
    each other. ``order`` is their total order within a group and ``walk`` settles
    one group in a task. ``sizes`` has ``keys`` and ``n``, the claims of each group
    or more; without it, every group is taken to fit. Groups of over ``most``
    claims are narrowed down.
    """
    large = None if sizes is None else sizes.filter(F.col("n") > most).select(*keys)
    if large is None or large.isEmpty():
        return claims.groupBy(*keys).applyInPandas(walk, schema)
    large = cut_lineage(large)
    claims = cut_lineage(claims)
    start = claims.join(large, keys, "left_semi").withColumn("_asked", F.least(asked, supply, need))
    narrow = start.withColumn("_low", F.lit(0).cast("long")).withColumn("_high", F.col("_asked")).filter("_high > 0")
    while True:
        narrow = cut_lineage(_tighten(narrow, keys, order, supply, need))
        open_claims = F.count_if(F.col("_low") < F.col("_high"))
        groups = cut_lineage(narrow.groupBy(*keys).agg(F.count("*").alias("n"), open_claims.alias("open")))
        if groups.filter((F.col("n") > most) & (F.col("open") > 0)).isEmpty():
            break
    settled = narrow.join(groups.filter("open = 0"), keys, "left_semi").withColumn("units", F.col("_high")).select(*schema.names)
    rest = narrow.join(groups.filter("open > 0"), keys, "left_semi").select(*claims.columns)
    small = claims.join(large, keys, "left_anti").unionByName(rest)
    return small.groupBy(*keys).applyInPandas(walk, schema).unionByName(settled)


def _tighten(claims: DataFrame, keys: list[str], order: list[Column], supply: str, need: str) -> DataFrame:
    """One round: lower bounds from the upper ones, then upper bounds from those."""

    def left_by(bound: str) -> Column:
        def left(limit: str, side: str) -> Column:
            earlier = Window.partitionBy(*keys, side).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
            return F.col(limit) - F.coalesce(F.sum(bound).over(earlier), F.lit(0))

        return F.greatest(F.lit(0), F.least("_asked", left(supply, "from_store_id"), left(need, "to_store_id")))

    return claims.withColumn("_low", left_by("_high")).withColumn("_high", left_by("_low")).filter("_high > 0")
