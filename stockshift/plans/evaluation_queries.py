"""Queries that evaluate, compare and choose transfer plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.operators import analysis, evaluation, planning
from stockshift.operators.lanes import lane_groups
from stockshift.plans.common import all_priced_plans, classified, classified_once, load, new_run, publish
from stockshift.plans.transfer_queries import _greedy_ctes, priced_plans_ctes
from stockshift.sources.tables import Tables

# --- the greedy plan's effect -------------------------------------------------


def _post_sql_ctes() -> str:
    return (
        _greedy_ctes()
        + """,
legs AS (
  SELECT store_id, product_id, CAST(sum(uo) AS BIGINT) AS units_out, CAST(sum(ui) AS BIGINT) AS units_in FROM (
    SELECT from_store_id AS store_id, product_id, units AS uo, 0 AS ui FROM plan
    UNION ALL SELECT to_store_id, product_id, 0, units FROM plan) GROUP BY store_id, product_id),
post AS (
  SELECT c.*, CAST(coalesce(l.units_out, 0) AS BIGINT) AS units_out, CAST(coalesce(l.units_in, 0) AS BIGINT) AS units_in,
         c.current_stock - coalesce(l.units_out, 0) + coalesce(l.units_in, 0) AS new_stock
  FROM classified c LEFT JOIN legs l USING (store_id, product_id)),
post2 AS (
  SELECT *, new_stock / avg_daily_sales AS post_days_of_inventory,
         CASE WHEN new_stock / avg_daily_sales < 7 THEN 'Needed'
              WHEN new_stock / avg_daily_sales > 21 AND new_stock > 0 THEN 'Excess'
              ELSE 'Balanced' END AS post_inventory_status
  FROM post)"""
    )


POST_TRANSFER_STOCK_SQL = (
    _post_sql_ctes()
    + "\nSELECT store_id, product_id, current_stock, units_out, units_in, new_stock FROM post2"
)


def _greedy_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    c = classified_once(t)
    plan = planning.greedy_plan(
        analysis.excess_inventory(c), analysis.needed_inventory(c), t.lanes, groups=lane_groups(t.lanes)
    )
    return c, plan


def post_transfer_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per item after the greedy plan ships."""
    t = load(spark, tables_dir)
    items = analysis.current_stock(t.inventory)
    c, plan = _greedy_inputs(t)
    return evaluation.apply_plan(items, plan)


POST_TRANSFER_STATUS_SQL = (
    _post_sql_ctes()
    + """
SELECT store_id, product_id, inventory_status, new_stock, post_days_of_inventory, post_inventory_status FROM post2"""
)


def post_transfer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock status of every item recomputed after the greedy plan ships."""
    c, plan = _greedy_inputs(load(spark, tables_dir))
    return evaluation.post_transfer_status(c, plan).select(
        "store_id", "product_id", "inventory_status", "new_stock", "post_days_of_inventory", "post_inventory_status"
    )


def _kpi_sql(source: str, stock: str, days: str, status: str) -> str:
    return f"""
SELECT count(*) FILTER (WHERE {status} = 'Excess') AS excess_items,
       count(*) FILTER (WHERE {status} = 'Needed') AS needed_items,
       count(*) FILTER (WHERE {status} = 'Balanced') AS balanced_items,
       avg({days}) AS mean_days, stddev_samp({days}) AS std_days,
       CASE WHEN avg({days}) > 0 THEN 365.0 / avg({days}) ELSE 0.0 END AS turnover,
       coalesce(sum({stock} * coalesce(p.cost, 0.0)), 0.0) AS total_value,
       coalesce(sum({stock} * coalesce(p.cost, 0.0)) FILTER (WHERE {status} = 'Excess'), 0.0) AS excess_value
FROM {source} c LEFT JOIN products p USING (product_id)"""


INVENTORY_KPIS_SQL = _greedy_ctes() + _kpi_sql("classified", "current_stock", "days_of_inventory", "inventory_status")


def inventory_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of network stock indicators: status counts, cover mean and spread, turnover, stock values."""
    t = load(spark, tables_dir)
    return evaluation.inventory_kpis(classified(t), t.products)


def _impact_sql() -> str:
    kpis = ["excess_items", "needed_items", "balanced_items", "mean_days", "std_days", "turnover", "total_value", "excess_value"]
    parts = [f"SELECT 'before' AS section, '{m}' AS metric, CAST(b.{m} AS DOUBLE) AS value FROM b" for m in kpis]
    parts += [f"SELECT 'after', '{m}', CAST(a.{m} AS DOUBLE) FROM a" for m in kpis]
    parts += [
        "SELECT 'improvement', 'excess_items_reduction', CAST(b.excess_items - a.excess_items AS DOUBLE) FROM a, b",
        "SELECT 'improvement', 'needed_items_reduction', CAST(b.needed_items - a.needed_items AS DOUBLE) FROM a, b",
        "SELECT 'improvement', 'excess_value_reduction', b.excess_value - a.excess_value FROM a, b",
        "SELECT 'improvement', 'balanced_items_increase', CAST(a.balanced_items - b.balanced_items AS DOUBLE) FROM a, b",
        "SELECT 'improvement', 'turnover_change_pct', CASE WHEN b.turnover > 0 THEN 100.0 * (a.turnover - b.turnover) / b.turnover ELSE 0.0 END FROM a, b",
        "SELECT 'improvement', 'std_reduction_pct', CASE WHEN b.std_days > 0 THEN 100.0 * (b.std_days - a.std_days) / b.std_days ELSE 0.0 END FROM a, b",
        "SELECT 'plan', 'transfers', CAST(count(*) AS DOUBLE) FROM plan",
        "SELECT 'plan', 'units', CAST(coalesce(sum(units), 0) AS DOUBLE) FROM plan",
        "SELECT 'plan', 'total_cost', coalesce(sum(transport_cost), 0.0) FROM plan",
        "SELECT 'plan', 'cost_per_unit', CASE WHEN coalesce(sum(units), 0) = 0 THEN 0.0 ELSE sum(transport_cost) / sum(units) END FROM plan",
    ]
    return (
        _post_sql_ctes()
        + ",\nb AS ("
        + _kpi_sql("post2", "current_stock", "days_of_inventory", "inventory_status")
        + "),\na AS ("
        + _kpi_sql("post2", "new_stock", "post_days_of_inventory", "post_inventory_status")
        + ")\n"
        + "\nUNION ALL ".join(parts)
    )


GREEDY_PLAN_IMPACT_SQL = _impact_sql()


def greedy_impact(t: Tables, c: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(impact, post-transfer analysis) of shipping ``plan``."""
    post = evaluation.post_transfer_status(c, plan)
    return evaluation.plan_impact(post, plan, t.products), post


def greedy_plan_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before, after, improvement and plan metrics of the greedy plan; writes both tables."""
    t = load(spark, tables_dir)
    c, plan = _greedy_inputs(t)
    run = new_run("impact")
    plan = publish(tables_dir, plan, run, "plan")
    post = publish(tables_dir, evaluation.post_transfer_status(c, plan), run, "post_transfer_analysis")
    return publish(tables_dir, evaluation.plan_impact(post, plan, t.products), run, "greedy")


# --- comparing plans -------------------------------------------------------


def _priced(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(classified items, priced plans), both checkpointed once for the comparisons."""
    c = classified_once(t)
    return c, all_priced_plans(t, c)


SUMMARY_CTE = """,
summary AS (
  SELECT plan_name, count(*) AS transfers, CAST(sum(units) AS BIGINT) AS units, sum(transport_cost) AS total_cost,
         sum(transport_cost) / sum(units) AS cost_per_unit, sum(units) / count(*) AS units_per_transfer,
         sum(transport_cost) / count(*) AS cost_per_transfer, avg(distance_km) AS mean_distance_km
  FROM priced GROUP BY plan_name)"""

PLAN_SUMMARY_SQL = priced_plans_ctes() + SUMMARY_CTE + "\nSELECT * FROM summary"


def plan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan: transfers, units, cost, cost per unit, units and cost per transfer, mean distance."""
    return evaluation.plan_summary(_priced(load(spark, tables_dir))[1])


PLAN_STATISTICS_SQL = (
    priced_plans_ctes()
    + """
SELECT plan_name, count(DISTINCT product_id) AS products, count(DISTINCT from_store_id) AS origins,
       count(DISTINCT to_store_id) AS destinations, CAST(min(units) AS BIGINT) AS units_min,
       CAST(max(units) AS BIGINT) AS units_max, avg(units) AS units_mean, min(transport_cost) AS cost_min,
       max(transport_cost) AS cost_max, avg(transport_cost) AS cost_mean,
       quantile_cont(transport_cost, 0.25) AS cost_q1, quantile_cont(transport_cost, 0.5) AS cost_median,
       quantile_cont(transport_cost, 0.75) AS cost_q3
FROM priced GROUP BY plan_name"""
)


def plan_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan: distinct products and stores, unit and cost ranges, exact cost quartiles."""
    return evaluation.plan_statistics(_priced(load(spark, tables_dir))[1])


def approx_plan_cost_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate cost quartiles per plan, for plans too large for exact percentiles."""
    return evaluation.approx_cost_quartiles(_priced(load(spark, tables_dir))[1])


ZERO_COST_TRANSFERS_SQL = (
    priced_plans_ctes()
    + """
SELECT plan_name, request_id, product_id, seq, from_store_id, to_store_id, units, distance_km, transport_cost
FROM priced WHERE transport_cost = 0"""
)


def zero_cost_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced transfers that cost nothing, a sign of a missing or zero lane quote."""
    return evaluation.zero_cost_transfers(_priced(load(spark, tables_dir))[1]).select(*planning.PRICED_COLUMNS)


PLAN_COMPARISON_SQL = (
    priced_plans_ctes()
    + SUMMARY_CTE
    + """
SELECT s.plan_name, s.transfers, s.units, s.total_cost, s.cost_per_unit, s.mean_distance_km,
       i.products_involved, i.stores_involved
FROM summary s JOIN (
  SELECT plan_name, count(DISTINCT product_id) AS products_involved, count(DISTINCT store_id) AS stores_involved
  FROM (SELECT plan_name, product_id, from_store_id AS store_id FROM priced
        UNION ALL SELECT plan_name, product_id, to_store_id FROM priced) GROUP BY plan_name) i USING (plan_name)"""
)


def plan_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans side by side with the products and stores each involves."""
    return evaluation.compare_plans(_priced(load(spark, tables_dir))[1])


GAINS_CTE = """,
plegs AS (
  SELECT plan_name, store_id, product_id, sum(uo) AS units_out, sum(ui) AS units_in FROM (
    SELECT plan_name, from_store_id AS store_id, product_id, units AS uo, 0 AS ui FROM priced
    UNION ALL SELECT plan_name, to_store_id, product_id, 0, units FROM priced) GROUP BY ALL),
gains AS (
  SELECT l.plan_name, CAST(sum(
           CASE WHEN (c.current_stock - l.units_out + l.units_in) / c.avg_daily_sales < 7 THEN 0
                WHEN (c.current_stock - l.units_out + l.units_in) / c.avg_daily_sales > 21
                     AND (c.current_stock - l.units_out + l.units_in) > 0 THEN 0 ELSE 1 END
           - CASE WHEN c.inventory_status = 'Balanced' THEN 1 ELSE 0 END) AS BIGINT) AS delta_balanced
  FROM plegs l JOIN classified c USING (store_id, product_id) GROUP BY l.plan_name)"""

WEIGHTED_CTE = """,
names AS (SELECT 'greedy' AS plan_name UNION SELECT DISTINCT plan_name FROM transfer_requests),
weighted AS (
  SELECT n.plan_name,
         CAST(CASE WHEN s.transfers IS NULL THEN 0 ELSE coalesce(g.delta_balanced, 0) END AS BIGINT) AS delta_balanced,
         CASE WHEN s.transfers IS NULL THEN 0.0 ELSE
           10 + greatest(0, 100 - s.cost_per_unit / 10000) + 2 * coalesce(g.delta_balanced, 0)
              + least(s.units_per_transfer / 10, 20) END AS score
  FROM names n LEFT JOIN summary s USING (plan_name) LEFT JOIN gains g USING (plan_name)),
weighted_best AS (
  SELECT plan_name, delta_balanced, score,
         row_number() OVER (ORDER BY score DESC, plan_name <> 'greedy', plan_name) = 1 AS is_best
  FROM weighted)"""

BEST_PLAN_WEIGHTED_SQL = priced_plans_ctes() + SUMMARY_CTE + GAINS_CTE + WEIGHTED_CTE + "\nSELECT * FROM weighted_best"


def _choice_inputs(t: Tables):
    c, priced = _priced(t)
    summary = evaluation.plan_summary(priced)
    gains = evaluation.balance_gain(c, priced)
    return c, priced, summary, gains


def _plan_names(t: Tables) -> DataFrame:
    spark = t.spark
    return spark.createDataFrame([("greedy",)], "plan_name string").union(
        t.requests.select("plan_name").distinct()
    ).distinct()


def weighted_choice(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(weighted scores with ``is_best``, priced plans)."""
    c, priced, summary, gains = _choice_inputs(t)
    return evaluation.best_plan_weighted(summary, gains, _plan_names(t)), priced


def best_plan_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan scored by cost per unit, balance gained and transfer size; the winner marked."""
    return weighted_choice(load(spark, tables_dir))[0]


COMPOSITE_CTE = """,
composite AS (
  SELECT s.plan_name, s.total_cost, s.transfers, CAST(coalesce(g.delta_balanced, 0) AS BIGINT) AS delta_balanced,
         1.0 / (1 + s.total_cost / 1000) + coalesce(g.delta_balanced, 0) / 100.0 + 1.0 / (1 + s.transfers / 10.0) AS score
  FROM summary s LEFT JOIN gains g USING (plan_name)),
composite_best AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, plan_name <> 'greedy', plan_name) = 1 AS is_best FROM composite)"""

BEST_PLAN_COMPOSITE_SQL = priced_plans_ctes() + SUMMARY_CTE + GAINS_CTE + COMPOSITE_CTE + "\nSELECT * FROM composite_best"


def composite_choice(t: Tables) -> tuple[DataFrame, DataFrame]:
    c, priced, summary, gains = _choice_inputs(t)
    return evaluation.best_plan_composite(summary, gains), c


def best_plan_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans scored by low cost, balance gained and few transfers; the winner marked."""
    return composite_choice(load(spark, tables_dir))[0]


BEST_PLAN_CHEAPEST_SQL = (
    priced_plans_ctes()
    + SUMMARY_CTE
    + """
SELECT plan_name, transfers, units, total_cost FROM summary
ORDER BY total_cost, plan_name <> 'greedy', plan_name LIMIT 1"""
)


def best_plan_cheapest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-empty plan with the lowest total cost."""
    return evaluation.best_plan_cheapest(evaluation.plan_summary(_priced(load(spark, tables_dir))[1]))


def priority_order() -> list:
    """Dearest first; ties by product, seq, origin, destination and request (null first)."""
    return [
        F.col("transport_cost").desc(),
        F.col("product_id").asc(),
        F.col("seq").asc(),
        F.col("from_store_id").asc(),
        F.col("to_store_id").asc(),
        F.col("request_id").asc_nulls_first(),
    ]

PRIORITIZED_TRANSFER_LIST_SQL = (
    priced_plans_ctes()
    + SUMMARY_CTE
    + GAINS_CTE
    + WEIGHTED_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY p.transport_cost DESC, p.product_id, p.seq, p.from_store_id,
                                        p.to_store_id, p.request_id NULLS FIRST) AS BIGINT) AS priority,
       p.plan_name, p.request_id, p.product_id, pr.product_name, p.from_store_id, fs.store_name AS from_store_name,
       p.to_store_id, ts.store_name AS to_store_name, p.units, p.distance_km, p.transport_cost
FROM priced p JOIN weighted_best w ON w.plan_name = p.plan_name AND w.is_best
LEFT JOIN stores fs ON fs.store_id = p.from_store_id
LEFT JOIN stores ts ON ts.store_id = p.to_store_id
LEFT JOIN products pr ON pr.product_id = p.product_id"""
)

PRIORITIZED_COLUMNS = [
    "priority",
    "plan_name",
    "request_id",
    "product_id",
    "product_name",
    "from_store_id",
    "from_store_name",
    "to_store_id",
    "to_store_name",
    "units",
    "distance_km",
    "transport_cost",
]


def prioritized_list(t: Tables, weighted: DataFrame, priced: DataFrame) -> DataFrame:
    """The winning plan's rows, named and numbered 1..n, dearest first."""
    winner = weighted.filter("is_best").select("plan_name")
    rows = priced.join(winner, "plan_name", "left_semi")
    named = planning.name_plan(rows, t.stores, t.products)
    return evaluation.global_rank(named, priority_order()).select(*PRIORITIZED_COLUMNS)


def prioritized_transfer_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted winner as a named work list for the stores; writes it."""
    t = load(spark, tables_dir)
    weighted, priced = weighted_choice(t)
    return publish(tables_dir, prioritized_list(t, weighted, priced), new_run("prioritized_plan"))


EXECUTIVE_SUMMARY_SQL = (
    priced_plans_ctes()
    + SUMMARY_CTE
    + GAINS_CTE
    + COMPOSITE_CTE
    + """,
counts AS (
  SELECT count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products,
         count(*) FILTER (WHERE inventory_status = 'Excess') AS excess_items,
         count(*) FILTER (WHERE inventory_status = 'Needed') AS needed_items,
         count(*) FILTER (WHERE inventory_status = 'Balanced') AS balanced_items, count(*) AS items
  FROM classified)
SELECT stores, products, excess_items, needed_items, balanced_items,
       round(100.0 * excess_items / items, 1) AS excess_pct,
       CASE WHEN (excess_items + needed_items) / items > 0.4 THEN 'HIGH'
            WHEN (excess_items + needed_items) / items > 0.2 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       b.plan_name AS best_plan, b.transfers AS best_transfers, b.total_cost AS best_cost,
       b.delta_balanced AS best_delta_balanced
FROM counts LEFT JOIN (SELECT * FROM composite_best WHERE is_best) b ON TRUE"""
)


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row management summary with the composite winner."""
    t = load(spark, tables_dir)
    composite, c = composite_choice(t)
    return evaluation.executive_summary(c, composite)
