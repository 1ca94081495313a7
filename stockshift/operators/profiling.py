"""Profiles of the raw inputs: one-row summary, equal-width histograms and top stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.functions.columns import nan_to_null, nan_to_zero
from stockshift.operators.analysis import top_k


def dataset_profile(sales: DataFrame, inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts, distinct stores and products sold, date range, revenue, units and stock.

    Each table is reduced to one row by its own aggregate; the four rows are
    cross-joined, which is a join of single rows.
    """
    s = sales.agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_distinct("store_id").alias("sales_stores"),
        F.count_distinct("product_id").alias("sales_products"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum(F.coalesce("revenue", F.lit(0.0))), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(nan_to_zero("quantity")), F.lit(0.0)).alias("total_units"),
    )
    i = inventory.agg(
        F.count(F.lit(1)).alias("inventory_rows"),
        F.coalesce(F.sum(nan_to_zero("current_stock")), F.lit(0.0)).alias("total_stock"),
        F.avg(nan_to_zero("current_stock")).alias("mean_stock"),
    )
    st = stores.agg(F.count(F.lit(1)).alias("store_rows"))
    pr = products.agg(F.count(F.lit(1)).alias("product_rows"))
    return s.crossJoin(i).crossJoin(st).crossJoin(pr).select(
        "sales_rows",
        "inventory_rows",
        "store_rows",
        "product_rows",
        "sales_stores",
        "sales_products",
        "first_date",
        "last_date",
        "total_revenue",
        "total_units",
        "total_stock",
        "mean_stock",
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of a numeric column; null and NaN are left out.

    Bin b covers [lo + (b-1)w, lo + bw) and the last bin also holds the
    maximum; a flat range is widened by 0.5 on each side. Every bin appears,
    empty ones with 0 rows. One pass finds the range, one counts per bin.
    """
    values = df.select(nan_to_null(column).alias("v")).filter(F.col("v").isNotNull())
    rng = values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    rng_b = F.broadcast(rng)
    counts = (
        values.crossJoin(rng_b)
        .select(
            F.least(
                F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)
            ).cast("long").alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").alias("bin")).crossJoin(rng_b)
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def top_stores(df: DataFrame, measure: str, k: int = 10, alias: str | None = None) -> DataFrame:
    """Stores by summed ``measure``, largest first, ties by store id."""
    name = alias or measure
    sums = df.groupBy("store_id").agg(F.sum(measure).alias(name))
    return top_k(sums, [F.col(name).desc(), F.col("store_id").asc()], k)
