"""Validated ingestion of the sales feed and the stock export, with a quarantine for bad rows.

Each job reads with the declared schema (a missing required column stops the
run), tags every row with the reason it fails validation (null when it
passes) and writes both outcomes in one pass as a table partitioned by
``outcome``: ``outcome=clean`` is the normalised table and
``outcome=quarantined`` keeps the rejected rows with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.functions.columns import is_whole, nan_to_null, nan_to_zero
from stockshift.sources.tables import read_table

OUTCOME = "outcome"


def sales_ingest(spark: SparkSession, source: str, target: str, format: str = "parquet") -> DataFrame:
    """Reads the sales feed, normalises it and writes clean and quarantined lines under ``target``.

    A line without a store or product id is quarantined. Null or NaN quantity
    becomes 0 with ``quantity_repaired`` set; null revenue and cost become 0;
    negative quantities (returns) and exact repeats stay as they are.
    """
    raw = read_table(spark, source, "store_sales", format)
    reason = (
        F.when(F.col("store_id").isNull(), F.lit("missing store_id"))
        .when(F.col("product_id").isNull(), F.lit("missing product_id"))
    )
    q = nan_to_null("quantity")
    tagged = raw.select(
        "date",
        "store_id",
        "product_id",
        "quantity",
        nan_to_zero("quantity").alias("quantity_clean"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue_clean"),
        F.coalesce("cost", F.lit(0.0)).alias("cost_clean"),
        "revenue",
        "cost",
        "recorded_at",
        q.isNull().alias("quantity_repaired"),
    ).withColumn("reason", reason)
    tagged = tagged.withColumn(
        OUTCOME, F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    clean = F.col(OUTCOME) == "clean"
    rows = tagged.select(
        "date",
        "store_id",
        "product_id",
        F.when(clean, F.col("quantity_clean")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(clean, F.col("revenue_clean")).otherwise(F.col("revenue")).alias("revenue"),
        F.when(clean, F.col("cost_clean")).otherwise(F.col("cost")).alias("cost"),
        "recorded_at",
        "quantity_repaired",
        "reason",
        OUTCOME,
    )
    rows.write.mode("overwrite").partitionBy(OUTCOME).parquet(target)
    return _outcome(spark, target, "clean").drop("reason")


def inventory_ingest(spark: SparkSession, source: str, target: str, format: str = "parquet") -> DataFrame:
    """Reads the stock export, casts float-written ids to integers and writes clean and quarantined rows.

    A row whose store or product id is not a finite whole number is
    quarantined. The stock column is the first present of ``quantity``,
    ``current_stock``, ``stock_quantity``, ``inventory_level`` (the run fails
    when none is); null or NaN stock becomes 0; negative and fractional stock
    and exact repeats stay.
    """
    raw = read_table(spark, source, "inventory", format)
    reason = (
        F.when(~is_whole("store_id"), F.lit("store_id is not a whole number"))
        .when(~is_whole("product_id"), F.lit("product_id is not a whole number"))
    )
    tagged = raw.withColumn("reason", reason)
    clean = F.col("reason").isNull()
    rows = tagged.select(
        F.when(clean, F.col("store_id").cast("long")).alias("store_id"),
        F.when(clean, F.col("product_id").cast("long")).alias("product_id"),
        F.when(clean, nan_to_zero("current_stock")).otherwise(F.col("current_stock")).alias("current_stock"),
        "last_updated",
        F.col("store_id").alias("raw_store_id"),
        F.col("product_id").alias("raw_product_id"),
        "reason",
        F.when(clean, F.lit("clean")).otherwise(F.lit("quarantined")).alias(OUTCOME),
    )
    rows.write.mode("overwrite").partitionBy(OUTCOME).parquet(target)
    return _outcome(spark, target, "clean").select("store_id", "product_id", "current_stock", "last_updated")


def _outcome(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """Rows of one outcome; the filter on the partition column prunes the other folder."""
    return spark.read.parquet(target).filter(F.col(OUTCOME) == outcome).drop(OUTCOME)


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """The rejected rows of an ingest run with their reasons."""
    return _outcome(spark, target, "quarantined")
