"""Square store x store matrices (distances or costs) as CSV, to and from the long ``lanes`` table.

A matrix has one row per origin store and one column per destination store;
the header's first cell is empty and the others are destination ids. A row is
one array for Spark, so neither the plan nor the driver knows how many stores
there are. The part files of a written matrix, joined in name order, are one CSV
file with a single header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockshift.functions.columns import as_id, nan_to_null


def _matrix_lines(lanes: DataFrame, value: str) -> DataFrame:
    """``at`` (0 for the header, else the row's number) and ``line`` of the matrix of ``value``.

    A row lists only the cells that have a value; the commas between two of them
    follow from their columns.
    """
    stores = lanes.select(F.explode(F.array("from_store_id", "to_store_id")).alias("store_id")).distinct()
    columns = stores.select("store_id", F.row_number().over(Window.orderBy("store_id")).alias("at"))
    cells = (
        lanes.distinct().select("from_store_id", F.col("to_store_id").alias("store_id"), nan_to_null(value).alias("value"))
        .filter(F.col("value").isNotNull()).join(columns, "store_id")
        .groupBy("from_store_id").agg(F.sort_array(F.collect_list(F.struct("at", F.col("value").cast("string").alias("value")))).alias("cells"))
    )
    header = columns.agg(F.sort_array(F.collect_list("store_id")).alias("ids"), F.count("*").alias("width"))
    before = lambda i: F.coalesce(F.when(i > 0, F.get("cells", i - 1)["at"]), F.lit(0))
    filled = F.array_join(F.transform("cells", lambda c, i: F.concat(F.repeat(F.lit(","), (c["at"] - before(i)).cast("int")), c["value"])), "")
    last = F.coalesce(F.try_element_at("cells", F.lit(-1))["at"], F.lit(0))
    rows = columns.join(cells, columns["store_id"] == cells["from_store_id"], "left").crossJoin(F.broadcast(header.select("width"))).select(
        "at", F.concat(F.col("store_id").cast("string"), F.coalesce(filled, F.lit("")), F.repeat(F.lit(","), (F.col("width") - last).cast("int"))).alias("line")
    )
    return header.select(F.lit(0).alias("at"), F.concat(F.lit(","), F.array_join("ids", ",")).alias("line")).union(rows)


def write_matrix(lanes: DataFrame, value: str, path: str) -> str:
    """Writes the ``value`` matrix as CSV part files under ``path``, rows ordered by origin id.

    A cell is empty where the lanes have no row or a null or NaN value.
    """
    _matrix_lines(lanes, value).orderBy("at").select("line").write.mode("overwrite").text(path)
    return path


def read_matrix(spark: SparkSession, path: str, value: str) -> DataFrame:
    """Reads a square matrix into ``(from_store_id, to_store_id, value)``, one row per cell.

    The first column holds origin ids whatever its header, so a line that starts
    with anything else is a header; empty cells become null.
    """
    cells = F.transform(F.split("value", ","), lambda c: F.btrim(c, F.lit(' "\r')))
    lines = spark.read.text(path).filter(F.trim("value") != "").select(cells.alias("cells"))
    origin = as_id(F.get("cells", F.lit(0)))
    header = lines.filter(origin.isNull()).limit(1).select(F.slice("cells", 2, F.size("cells")).alias("ids"))
    rows = lines.filter(origin.isNotNull()).select(origin.alias("from_store_id"), F.slice("cells", 2, F.size("cells")).alias("cells"))
    # One line of the matrix goes to every task; each task holds lines of that length anyway.
    return rows.crossJoin(F.broadcast(header)).select("from_store_id", F.inline(F.arrays_zip("ids", "cells"))).select(
        "from_store_id", as_id(F.col("ids")).alias("to_store_id"), F.col("cells").try_cast("double").alias(value)
    )


def read_lane_matrices(spark: SparkSession, distance_path: str, cost_path: str) -> DataFrame:
    """One lanes table from a distance matrix and a cost matrix; pairs in either are kept."""
    d = read_matrix(spark, distance_path, "distance_km")
    c = read_matrix(spark, cost_path, "unit_cost")
    return d.join(c, ["from_store_id", "to_store_id"], "full_outer").select(
        "from_store_id", "to_store_id", "distance_km", "unit_cost"
    )
