"""Building blocks shared by the query plans: loading a folder of tables and publishing results."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockshift.operators import analysis, planning
from stockshift.operators.lanes import lane_groups
from stockshift.session import cut_lineage, output_path, ship_package
from stockshift.sources.tables import Tables, write_table


def load(spark: SparkSession, tables_dir: str) -> Tables:
    """The folder's input tables; also ships this package to the Python workers once."""
    ship_package(spark)
    return Tables(spark, tables_dir)


def folder_tag(tables_dir: str) -> str:
    """A short stable tag of an input folder; results of different folders never share a path."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def result_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a query over ``tables_dir`` keeps ``parts``: ``<output root>/<folder tag>/<parts>``.

    Tables that are merged into, and the progress of streams, stay at such a path between runs.
    """
    return output_path(spark, folder_tag(tables_dir), *parts)


def new_run(name: str) -> str:
    """A folder of its own for what one query writes; earlier results stay as they are.

    Jobs take the id of their run from the caller instead, who finds their outputs
    under it (``read_output``); running a job again under the same id replaces them.
    """
    return f"{name}/{uuid.uuid4().hex[:12]}"


def publish(tables_dir: str, df: DataFrame, run: str, *parts: str, format: str = "parquet") -> DataFrame:
    """Writes ``df`` into the folder of ``run`` (see ``new_run``) and returns the written table.

    Reading the written files back cuts the lineage: later steps and a lost
    executor start from the table, not from the raw inputs.
    """
    spark = df.sparkSession
    path = result_path(spark, tables_dir, run, *parts)
    write_table(df, path, format=format)
    return spark.read.format(format).load(path)


def read_output(spark: SparkSession, tables_dir: str, run_id: str, *parts: str) -> DataFrame:
    """A table that the run ``run_id`` over ``tables_dir`` wrote, such as ``"plans"`` or ``"impact", "greedy"``."""
    return spark.read.parquet(result_path(spark, tables_dir, run_id, *parts))


def classified(t: Tables, min_days: float = analysis.MIN_DAYS, max_days: float = analysis.MAX_DAYS) -> DataFrame:
    """The classified analysis table of the folder's inventory and sales."""
    return analysis.analyze(t.inventory, t.sales, min_days, max_days)


def classified_once(t: Tables) -> DataFrame:
    """The classified items, checkpointed: one pass over the sales however many plans read them."""
    return cut_lineage(classified(t))


def gaps(t: Tables, c: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    c = classified_once(t) if c is None else c
    return analysis.excess_inventory(c), analysis.needed_inventory(c)


def greedy(t: Tables, max_distance_km: float | None = None) -> DataFrame:
    excess, needed = gaps(t)
    lanes = t.lanes
    return planning.greedy_plan(excess, needed, lanes, max_distance_km, groups=lane_groups(lanes))


def repaired_requests(t: Tables) -> DataFrame:
    excess, needed = gaps(t)
    return planning.repair_plan(t.requests, excess, needed)


def all_priced_plans(t: Tables, c: DataFrame | None = None) -> DataFrame:
    """The greedy plan and every repaired proposal, priced and checkpointed."""
    excess, needed = gaps(t, c)
    lanes = t.lanes
    plan = planning.greedy_plan(excess, needed, lanes, groups=lane_groups(lanes))
    repaired = planning.repair_plan(t.requests, excess, needed)
    return cut_lineage(planning.priced_plans(plan, repaired, lanes))
