"""Checks of the inputs that decide whether a rebalancing run can find useful transfers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.operators import analysis
from stockshift.operators.lanes import uncovered_stores

FEWEST_PRODUCTS = 10


def _check(df: DataFrame, name: str, affected: Column) -> DataFrame:
    return df.agg(F.lit(name).alias("check"), F.count_if(affected).alias("affected"), F.count("*").alias("total"))


def _unknown(df: DataFrame, known: DataFrame, key: str, name: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``known``; rows are counted per key before the join."""
    counts = df.groupBy(key).agg(F.count("*").alias("n")).join(known.select(key, F.lit(True).alias("known")).distinct(), key, "left")
    rows = F.coalesce(F.sum("n"), F.lit(0))
    unknown = F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0))
    return counts.agg(F.lit(name).alias("check"), unknown.alias("affected"), rows.alias("total"))


def report(classified: DataFrame, sales: DataFrame, stores: DataFrame, products: DataFrame, lanes: DataFrame) -> DataFrame:
    """One row per check: ``affected`` among ``total``, their share in percent and whether to worry.

    Few transferable products are a warning, and so is any other row found.
    """
    can_move = F.col("excess_stores").isNotNull()
    movable = analysis.transferable_products(classified)
    per_product = classified.select("product_id").distinct().join(movable, "product_id", "left")
    between = lanes.filter("from_store_id <> to_store_id").distinct()
    unusable = F.col("unit_cost").isNull() | F.isnan("unit_cost") | (F.col("unit_cost") <= 0)
    excess, needed = analysis.excess_inventory(classified), analysis.needed_inventory(classified)
    roles = excess.select("store_id", F.lit("donor").alias("role")).union(needed.select("store_id", F.lit("receiver"))).distinct()
    alone = uncovered_stores(excess, needed, lanes).withColumn("alone", F.lit(True))
    checks = [
        _check(per_product, "transferable_products", can_move),
        _unknown(sales, stores, "store_id", "sales_unknown_store"),
        _unknown(sales, products, "product_id", "sales_unknown_product"),
        _unknown(classified, stores, "store_id", "stock_unknown_store"),
        _unknown(classified, products, "product_id", "stock_unknown_product"),
        _check(between, "unusable_lanes", unusable),
        _check(roles.join(alone, ["store_id", "role"], "left"), "uncovered_stores", F.col("alone").isNotNull()),
    ]
    share = F.coalesce(F.try_divide(100.0 * F.col("affected"), F.col("total")), F.lit(0.0))
    few = F.when(F.col("check") == "transferable_products", F.col("affected") < FEWEST_PRODUCTS).otherwise(F.col("affected") > 0)
    return reduce(DataFrame.union, checks).select("check", "affected", "total", share.alias("share_pct"), few.alias("warning"))
