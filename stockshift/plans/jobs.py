"""End-to-end rebalancing runs: load and validate, analyse, plan, evaluate and publish.

The caller names a run by its ``run_id``. Everything it writes goes into
``<output root>/<folder tag>/<run_id>/`` and is read back with
``common.read_output``. Running a job again under its id, also after a stop
halfway, replaces its outputs; runs under other ids stay as they are.
Large intermediate tables are written once and read back, which both cuts
lineage and lets later steps start from them if an executor is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.operators import analysis, backtest, evaluation, planning
from stockshift.operators.lanes import lane_groups
from stockshift.plans.common import load, publish, read_output, result_path
from stockshift.plans.evaluation_queries import PRIORITIZED_COLUMNS
from stockshift.plans.rebalance import rebalance, write_run_record
from stockshift.plans.transfer_queries import _greedy_ctes
from stockshift.session import cut_lineage
from stockshift.sources.ingest import inventory_ingest, sales_ingest
from stockshift.sources.tables import Tables


def run_summary(plan: DataFrame, classified: DataFrame, method: str) -> DataFrame:
    """One record: the method, its plan's cost, transfers and units, and the gap counts and units."""
    totals = evaluation.plan_totals(plan).select("total_cost", "transfers", "units")
    gaps = classified.agg(
        F.count_if(F.col("inventory_status") == "Excess").alias("excess_items"),
        F.count_if(F.col("inventory_status") == "Needed").alias("needed_items"),
        F.coalesce(F.sum(F.when(F.col("inventory_status") == "Excess", F.col("excess_units"))), F.lit(0))
        .cast("long")
        .alias("excess_units"),
        F.coalesce(F.sum(F.when(F.col("inventory_status") == "Needed", F.col("needed_units"))), F.lit(0))
        .cast("long")
        .alias("needed_units"),
    )
    return totals.crossJoin(gaps).select(
        F.lit(method).alias("best_method"),
        "total_cost",
        "transfers",
        "units",
        "excess_items",
        "needed_items",
        "excess_units",
        "needed_units",
    )


RUN_SUMMARY_RECORD_SQL = _greedy_ctes() + """
SELECT 'greedy' AS best_method, coalesce((SELECT sum(transport_cost) FROM plan), 0.0) AS total_cost,
       (SELECT count(*) FROM plan) AS transfers, CAST(coalesce((SELECT sum(units) FROM plan), 0) AS BIGINT) AS units,
       (SELECT count(*) FROM classified WHERE inventory_status = 'Excess') AS excess_items,
       (SELECT count(*) FROM classified WHERE inventory_status = 'Needed') AS needed_items,
       CAST(coalesce((SELECT sum(excess_units) FROM classified WHERE inventory_status = 'Excess'), 0) AS BIGINT) AS excess_units,
       CAST(coalesce((SELECT sum(needed_units) FROM classified WHERE inventory_status = 'Needed'), 0) AS BIGINT) AS needed_units"""


def run_summary_record(spark: SparkSession, tables_dir: str, run_id: str = "run_summary") -> DataFrame:
    """Greedy rebalancing summarised as one JSON record with its run time."""
    t = load(spark, tables_dir)
    c = publish(tables_dir, analysis.analyze(t.inventory, t.sales), run_id, "analysis")
    excess, needed = analysis.excess_inventory(c), analysis.needed_inventory(c)
    plan = planning.greedy_plan(excess, needed, t.lanes, groups=lane_groups(t.lanes))
    return write_run_record(run_summary(plan, c, "greedy"), result_path(spark, tables_dir, run_id, "record"))


def _validated(spark: SparkSession, tables_dir: str, run: str) -> tuple[Tables, DataFrame, DataFrame]:
    """Input tables plus the sales and stock as validated by the ingest jobs (quarantine written aside)."""
    t = load(spark, tables_dir)
    sales = sales_ingest(spark, f"{tables_dir}/store_sales.parquet", result_path(spark, tables_dir, run, "ingest", "store_sales"))
    inventory = inventory_ingest(spark, f"{tables_dir}/inventory.parquet", result_path(spark, tables_dir, run, "ingest", "inventory"))
    return t, sales, inventory


REBALANCE_GREEDY_JOB_SQL = _greedy_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY p.transport_cost DESC, p.product_id, p.seq) AS BIGINT) AS priority,
       p.product_id, pr.product_name, p.seq, p.from_store_id, fs.store_name AS from_store_name,
       p.to_store_id, ts.store_name AS to_store_name, p.units, p.distance_km, p.transport_cost
FROM plan p
LEFT JOIN stores fs ON fs.store_id = p.from_store_id
LEFT JOIN stores ts ON ts.store_id = p.to_store_id
LEFT JOIN products pr ON pr.product_id = p.product_id"""

GREEDY_JOB_COLUMNS = [
    "priority",
    "product_id",
    "product_name",
    "seq",
    "from_store_id",
    "from_store_name",
    "to_store_id",
    "to_store_name",
    "units",
    "distance_km",
    "transport_cost",
]


def _greedy_run(t: Tables, tables_dir: str, run_id: str, inventory: DataFrame, sales: DataFrame, groups: DataFrame) -> DataFrame:
    """Analyses and rebalances with the greedy planner; returns the prioritised plan that it wrote."""
    c = publish(tables_dir, analysis.analyze(inventory, sales), run_id, "analysis")
    excess = publish(tables_dir, analysis.excess_inventory(c), run_id, "excess")
    needed = publish(tables_dir, analysis.needed_inventory(c), run_id, "needed")
    rebalance(t, tables_dir, run_id, c, excess, needed, groups, methods=("greedy",), rules=("cheapest",))
    plan = read_output(t.spark, tables_dir, run_id, "plans")
    write_run_record(run_summary(plan, c, "greedy"), result_path(t.spark, tables_dir, run_id, "run_record"))
    return read_output(t.spark, tables_dir, run_id, "prioritized_plan")


def rebalance_greedy_job(spark: SparkSession, tables_dir: str, run_id: str = "rebalance_greedy") -> DataFrame:
    """Greedy rebalancing end to end; returns the prioritised plan for the stores.

    Writes, under ``run_id``: the validated inputs and quarantine, the analysis,
    excess and needed tables, the outputs of ``rebalance`` and the run record.
    """
    t, sales, inventory = _validated(spark, tables_dir, run_id)
    return _greedy_run(t, tables_dir, run_id, inventory, sales, lane_groups(t.lanes)).select(*GREEDY_JOB_COLUMNS)


def rebalance_all_methods_job(
    spark: SparkSession, tables_dir: str, population: int = 50, generations: int = 50, run_id: str = "rebalance_all"
) -> DataFrame:
    """Greedy and evolutionary planning end to end, weighted winner, prioritised winning plan.

    Writes, under ``run_id``, the same tables as the greedy job, for both plans.
    """
    t, sales, inventory = _validated(spark, tables_dir, run_id)
    c = publish(tables_dir, analysis.analyze(inventory, sales), run_id, "analysis")
    excess = publish(tables_dir, analysis.excess_inventory(c), run_id, "excess")
    needed = publish(tables_dir, analysis.needed_inventory(c), run_id, "needed")
    search = {"population": population, "generations": generations}
    rebalance(t, tables_dir, run_id, c, excess, needed, lane_groups(t.lanes), methods=("greedy", "genetic"), search=search)
    return read_output(spark, tables_dir, run_id, "prioritized_plan").select(*PRIORITIZED_COLUMNS)


def weekly_replan_job(
    spark: SparkSession, tables_dir: str, previous_id: str = "weekly_previous", current_id: str = "weekly_current"
) -> DataFrame:
    """Plans as of a week ago and as of now, each a run of its own, and what changed between them.

    The previous run doesn't know the last seven days of sales.
    """
    t = load(spark, tables_dir)
    last = t.sales.agg(F.max("date").alias("last"))
    earlier = t.sales.join(F.broadcast(last), F.col("date") <= F.date_sub("last", 7), "left_semi")
    groups = lane_groups(t.lanes)
    _greedy_run(t, tables_dir, previous_id, t.inventory, earlier, groups)
    _greedy_run(t, tables_dir, current_id, t.inventory, t.sales, groups)
    return evaluation.plan_changes(*[read_output(spark, tables_dir, run, "plans") for run in (previous_id, current_id)])


def weekly_rebalance_replay(spark: SparkSession, tables_dir: str, weeks: int = 4, run_id: str = "weekly_replay") -> DataFrame:
    """What a greedy rebalancing before each of the last ``weeks`` weeks would have cost, and the lost sales it would have prevented.

    Nothing is delivered in between. Writes, under ``run_id``, each week's plan and the stock after it.
    """
    t = load(spark, tables_dir)
    lanes, groups = t.lanes, lane_groups(t.lanes)
    latest = F.lit(t.sales.agg(F.max("date")).first()[0]).cast("date")
    starts = [F.date_sub(latest, 7 * (weeks - i) - 1) for i in range(weeks)]
    sales = publish(tables_dir, backtest.weekly_sales(analysis.daily_sales(t.sales, money=False), starts), run_id, "weekly_sales")
    today = F.greatest("current_stock", F.lit(0.0))
    stock = analysis.current_stock(t.inventory).select(*analysis.PAIR, today.alias("current_stock"), today.alias("unaided_stock"))
    stock = publish(tables_dir, stock, run_id, "stock", "before")
    records = []
    for i, start in enumerate(starts):
        c = cut_lineage(analysis.classify_inventory(backtest.cover_before(stock, sales, i)))
        plan = planning.greedy_plan(analysis.excess_inventory(c), analysis.needed_inventory(c), lanes, groups=groups)
        plan = publish(tables_dir, plan, run_id, "plans", f"week_{i + 1}")
        stock = publish(tables_dir, backtest.sell_week(stock, plan, sales, i), run_id, "stock", f"week_{i + 1}")
        lost = stock.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("lost_units", "lost_units_without")])
        records.append(
            evaluation.plan_totals(plan).crossJoin(lost).select(
                F.lit(i + 1).cast("long").alias("week"), start.alias("week_start"), "transfers", "units",
                F.col("total_cost").alias("transport_cost"), "lost_units", "lost_units_without",
            )
        )
    return reduce(DataFrame.unionByName, records)
