"""Queries that build, repair, price and name transfer plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockshift.operators import evaluation, genetic, least_cost, planning
from stockshift.operators.lanes import lane_groups
from stockshift.plans.common import all_priced_plans, gaps, greedy, load, new_run, publish, repaired_requests
from stockshift.plans.sql import CLASSIFIED_CTES
from stockshift.session import cut_lineage

# Lanes once per pair with NaN as null, usable lanes, donors and receivers.
LANE_CTES = """,
lanes_u AS (
  SELECT DISTINCT from_store_id, to_store_id,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost
  FROM lanes),
excess AS (SELECT store_id, product_id, excess_units FROM classified WHERE inventory_status = 'Excess'),
needed AS (SELECT store_id, product_id, needed_units FROM classified WHERE inventory_status = 'Needed')"""


def _candidates_cte(cap_km: float | None, only: str = "") -> str:
    cap = "" if cap_km is None else f" AND distance_km IS NOT NULL AND distance_km <= {cap_km}"
    return f""",
usable AS (SELECT * FROM lanes_u WHERE unit_cost IS NOT NULL AND unit_cost > 0{cap}),
cands AS (
  SELECT d.product_id, d.store_id AS from_store_id, r.store_id AS to_store_id, d.excess_units, r.needed_units,
         l.distance_km AS raw_distance, coalesce(l.distance_km, 0.0) AS distance_km, l.unit_cost,
         CAST(row_number() OVER (PARTITION BY d.product_id
           ORDER BY r.needed_units DESC, r.store_id, l.distance_km ASC NULLS LAST, d.excess_units DESC, d.store_id)
           AS BIGINT) AS candidate_rank
  FROM excess d JOIN needed r ON d.product_id = r.product_id AND d.store_id <> r.store_id
  JOIN usable l ON l.from_store_id = d.store_id AND l.to_store_id = r.store_id
  WHERE d.excess_units > 0 AND r.needed_units > 0{only})"""


def _greedy_ctes(cap_km: float | None = None, only: str = "") -> str:
    """CTEs ending in ``plan``: the greedy walk as a recursive CTE, one candidate per product per step.

    ``only`` is a further condition on a candidate's donor ``d``, receiver ``r`` and lane ``l``.
    """
    return (
        CLASSIFIED_CTES
        + LANE_CTES
        + _candidates_cte(cap_km, only)
        + """,
walk AS (
  SELECT product_id, CAST(0 AS BIGINT) AS step,
         []::STRUCT(f BIGINT, t BIGINT, u BIGINT, k BIGINT)[] AS shipped
  FROM (SELECT DISTINCT product_id FROM cands)
  UNION ALL
  SELECT w.product_id, w.step + 1,
         list_append(w.shipped, {
           'f': c.from_store_id, 't': c.to_store_id,
           'u': greatest(0, least(
                 c.needed_units - coalesce(list_sum(list_transform(list_filter(w.shipped, lambda x: x.t = c.to_store_id), lambda x: x.u)), 0),
                 c.excess_units - coalesce(list_sum(list_transform(list_filter(w.shipped, lambda x: x.f = c.from_store_id), lambda x: x.u)), 0))),
           'k': c.candidate_rank})
  FROM walk w JOIN cands c ON c.product_id = w.product_id AND c.candidate_rank = w.step + 1),
final_walk AS (
  SELECT product_id, shipped FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY step DESC) AS rn FROM walk) WHERE rn = 1),
shipments AS (
  SELECT product_id, s.f AS from_store_id, s.t AS to_store_id, s.u AS units, s.k AS candidate_rank
  FROM (SELECT product_id, unnest(shipped) AS s FROM final_walk) WHERE s.u > 0),
plan AS (
  SELECT s.product_id,
         CAST(row_number() OVER (PARTITION BY s.product_id ORDER BY s.candidate_rank) AS BIGINT) AS seq,
         s.from_store_id, s.to_store_id, CAST(s.units AS BIGINT) AS units, c.distance_km,
         c.unit_cost * s.units AS transport_cost
  FROM shipments s JOIN cands c ON c.product_id = s.product_id AND c.candidate_rank = s.candidate_rank)"""
    )


PLAN_SELECT = "SELECT product_id, seq, from_store_id, to_store_id, units, distance_km, transport_cost FROM plan"

TRANSFER_CANDIDATES_SQL = (
    CLASSIFIED_CTES
    + LANE_CTES
    + _candidates_cte(None)
    + """
SELECT product_id, from_store_id, to_store_id, excess_units, needed_units, distance_km, unit_cost, candidate_rank
FROM cands"""
)


def transfer_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable donor-receiver pair per product, numbered in the greedy order."""
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    return planning.transfer_candidates(excess, needed, t.lanes).select(*planning.CANDIDATE_COLUMNS)


GREEDY_TRANSFER_PLAN_SQL = _greedy_ctes() + "\n" + PLAN_SELECT
GREEDY_PLAN_CAPPED_SQL = _greedy_ctes(500.0) + "\n" + PLAN_SELECT


def greedy_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greedy plan; writes the plan table."""
    return publish(tables_dir, greedy(load(spark, tables_dir)), new_run("plans"), "greedy").select(*planning.PLAN_COLUMNS)


def greedy_plan_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greedy plan over lanes of at most 500 km."""
    return greedy(load(spark, tables_dir), max_distance_km=500.0).select(*planning.PLAN_COLUMNS)


UNMET_NEED_SQL = (
    _greedy_ctes()
    + """
SELECT n.store_id, n.product_id, n.needed_units, CAST(coalesce(r.received, 0) AS BIGINT) AS received,
       n.needed_units - CAST(coalesce(r.received, 0) AS BIGINT) AS unmet_units
FROM needed n LEFT JOIN (SELECT to_store_id AS store_id, product_id, sum(units) AS received
                         FROM plan GROUP BY ALL) r USING (store_id, product_id)
WHERE n.needed_units > 0 AND n.needed_units > coalesce(r.received, 0)"""
)


def unmet_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivers whose need the greedy plan does not fully cover, with the shortfall."""
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    plan = planning.greedy_plan(excess, needed, t.lanes, groups=lane_groups(t.lanes))
    return planning.unmet_need(needed, plan)


# --- proposed plans ---------------------------------------------------------

REQUESTS_CTE = """
requests AS (SELECT DISTINCT request_id, plan_name, seq, from_store_id, to_store_id, product_id,
                    coalesce(units, 0) AS units, requested_at FROM transfer_requests)"""

REQUEST_PLAN_COSTS_SQL = (
    "WITH "
    + REQUESTS_CTE
    + LANE_CTES.split(",\nexcess AS")[0]
    + """
SELECT r.plan_name, count(*) AS transfers, CAST(sum(r.units) AS BIGINT) AS units,
       sum(r.units * coalesce(l.unit_cost, 1000.0 * l.distance_km, 999999.0)) AS total_cost
FROM requests r LEFT JOIN lanes_u l USING (from_store_id, to_store_id)
GROUP BY r.plan_name"""
)


def request_plan_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each proposed plan's cost as submitted, with fallback prices for unquoted lanes."""
    t = load(spark, tables_dir)
    return planning.request_plan_costs(t.requests, t.lanes)


REQUEST_PLAN_PRICING_SQL = (
    "WITH "
    + REQUESTS_CTE
    + LANE_CTES.split(",\nexcess AS")[0]
    + """
SELECT r.request_id, r.plan_name, r.product_id, r.from_store_id, r.to_store_id, r.units,
       coalesce(l.distance_km, 0.0) AS distance_km,
       r.units * coalesce(l.unit_cost, 1000.0 * coalesce(l.distance_km, 0.0)) AS transport_cost
FROM requests r LEFT JOIN lanes_u l USING (from_store_id, to_store_id)
WHERE r.units > 0 AND r.from_store_id <> r.to_store_id"""
)


def request_plan_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each proposed transfer with positive units between two stores, priced by its lane."""
    t = load(spark, tables_dir)
    return planning.request_plan_pricing(t.requests, t.lanes)


REPAIR_CTES = (
    CLASSIFIED_CTES
    + LANE_CTES
    + ","
    + REQUESTS_CTE
    + """,
req AS (
  SELECT r.*, coalesce(e.excess_units, 0) AS donor_excess, greatest(coalesce(n.needed_units, 0), 0) AS receiver_need,
         row_number() OVER (PARTITION BY r.plan_name, r.product_id ORDER BY r.seq, r.request_id) AS rn
  FROM requests r
  LEFT JOIN excess e ON e.store_id = r.from_store_id AND e.product_id = r.product_id
  LEFT JOIN needed n ON n.store_id = r.to_store_id AND n.product_id = r.product_id),
rwalk AS (
  SELECT DISTINCT plan_name, product_id, CAST(0 AS BIGINT) AS step,
         []::STRUCT(f BIGINT, t BIGINT, u BIGINT, id BIGINT)[] AS shipped
  FROM req
  UNION ALL
  SELECT w.plan_name, w.product_id, w.step + 1,
         list_append(w.shipped, {
           'f': q.from_store_id, 't': q.to_store_id,
           'u': CASE WHEN q.from_store_id = q.to_store_id THEN 0 ELSE greatest(0, least(q.units,
                  q.donor_excess - coalesce(list_sum(list_transform(list_filter(w.shipped, lambda x: x.f = q.from_store_id), lambda x: x.u)), 0),
                  q.receiver_need - coalesce(list_sum(list_transform(list_filter(w.shipped, lambda x: x.t = q.to_store_id), lambda x: x.u)), 0))) END,
           'id': q.request_id})
  FROM rwalk w JOIN req q ON q.plan_name = w.plan_name AND q.product_id = w.product_id AND q.rn = w.step + 1),
rfinal AS (
  SELECT plan_name, product_id, shipped FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_name, product_id ORDER BY step DESC) AS k FROM rwalk) WHERE k = 1),
repaired AS (
  SELECT q.request_id, q.plan_name, q.product_id, q.seq, q.from_store_id, q.to_store_id, CAST(s.u AS BIGINT) AS units
  FROM (SELECT plan_name, product_id, unnest(shipped) AS s FROM rfinal) x
  JOIN requests q ON q.request_id = x.s.id AND q.plan_name = x.plan_name AND q.product_id = x.product_id
  WHERE x.s.u > 0)"""
)

REQUEST_PLAN_REPAIR_SQL = (
    REPAIR_CTES
    + "\nSELECT request_id, plan_name, product_id, seq, from_store_id, to_store_id, units FROM repaired"
)


def request_plan_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each proposed plan capped to what donors can give and receivers need."""
    return repaired_requests(load(spark, tables_dir))


def priced_plans_ctes() -> str:
    """CTEs ending in ``priced``: the greedy plan and the repaired proposals, priced alike."""
    greedy_ctes = _greedy_ctes()
    repair_tail = REPAIR_CTES[len(CLASSIFIED_CTES + LANE_CTES) :]
    return (
        greedy_ctes
        + repair_tail
        + """,
priced AS (
  SELECT 'greedy' AS plan_name, CAST(NULL AS BIGINT) AS request_id, product_id, seq, from_store_id, to_store_id,
         units, distance_km, transport_cost FROM plan
  UNION ALL
  SELECT r.plan_name, r.request_id, r.product_id, r.seq, r.from_store_id, r.to_store_id, r.units,
         coalesce(l.distance_km, 0.0), r.units * coalesce(l.unit_cost, 1000.0 * coalesce(l.distance_km, 0.0))
  FROM repaired r LEFT JOIN lanes_u l USING (from_store_id, to_store_id))"""
    )


PRICED_PLANS_SQL = (
    priced_plans_ctes()
    + "\nSELECT plan_name, request_id, product_id, seq, from_store_id, to_store_id, units, distance_km, transport_cost FROM priced"
)


def priced_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greedy plan and each repaired proposal in one priced table."""
    return all_priced_plans(load(spark, tables_dir)).select(*planning.PRICED_COLUMNS)


NAMED_TRANSFER_PLAN_SQL = (
    _greedy_ctes()
    + """
SELECT p.product_id, p.seq, p.from_store_id, p.to_store_id, p.units, p.distance_km, p.transport_cost,
       fs.store_name AS from_store_name, ts.store_name AS to_store_name, pr.product_name
FROM plan p
LEFT JOIN stores fs ON fs.store_id = p.from_store_id
LEFT JOIN stores ts ON ts.store_id = p.to_store_id
LEFT JOIN products pr ON pr.product_id = p.product_id"""
)


def named_plan(t) -> DataFrame:
    return planning.name_plan(greedy(t), t.stores, t.products)


def named_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greedy plan with store and product names as stored."""
    return named_plan(load(spark, tables_dir)).select(
        *planning.PLAN_COLUMNS, "from_store_name", "to_store_name", "product_name"
    )


def _top_sql(order: str, k: int) -> str:
    return (
        _greedy_ctes()
        + f"""
SELECT CAST(row_number() OVER (ORDER BY {order}, product_id, seq) AS BIGINT) AS rank,
       product_id, seq, from_store_id, to_store_id, units, distance_km, transport_cost
FROM plan ORDER BY rank LIMIT {k}"""
    )


TOP_TRANSFERS_BY_UNITS_SQL = _top_sql("units DESC", 10)
TOP_TRANSFERS_BY_COST_SQL = _top_sql("transport_cost DESC", 5)


def top_transfers_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest transfers of the greedy plan by units."""
    return evaluation.top_transfers(greedy(load(spark, tables_dir)), "units", 10)


def top_transfers_by_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dearest transfers of the greedy plan."""
    return evaluation.top_transfers(greedy(load(spark, tables_dir)), "transport_cost", 5)


# --- evolutionary search -------------------------------------------------------


def genetic_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded evolutionary search per product for a feasible low-cost plan, priced like proposals."""
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    return genetic.genetic_plan(excess, needed, t.lanes, groups=lane_groups(t.lanes))


def genetic_fitness_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and mean fitness per generation and product of the evolutionary search."""
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    return genetic.genetic_history(excess, needed, t.lanes, groups=lane_groups(t.lanes))


def least_cost_transfer_job(spark: SparkSession, tables_dir: str, run_id: str = "least_cost") -> DataFrame:
    """Per product, the cheapest way to ship as much as possible, beside the greedy plan; writes both plans."""
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    groups = cut_lineage(lane_groups(t.lanes))
    plan = publish(tables_dir, least_cost.least_cost_plan(excess, needed, t.lanes, groups), run_id, "plan")
    usual = publish(tables_dir, planning.greedy_plan(excess, needed, t.lanes, groups=groups), run_id, "greedy_plan")
    return least_cost.savings(plan, usual)


def plan_region_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greedy plan per lane-connected store group: need, units shipped, unmet need and cost.

    Lanes only join stores of one region, so the groups are the regions as the
    lanes table sees them; the report shows where rebalancing helps and where
    need stays unmet.
    """
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    groups = cut_lineage(lane_groups(t.lanes))
    plan = planning.greedy_plan(excess, needed, t.lanes, groups=groups)
    return planning.plan_by_group(plan, needed, groups)


BUYING_CTE = """,
buying AS (SELECT product_id, cost FROM products WHERE cost > 0 AND NOT isnan(cost)),
shipped AS (
  SELECT to_store_id AS store_id, product_id, CAST(sum(units) AS BIGINT) AS units, sum(transport_cost) AS cost
  FROM plan GROUP BY ALL)"""

SHIP_OR_BUY_JOB_SQL = (
    _greedy_ctes(only=" AND coalesce(l.unit_cost < (SELECT cost FROM products p WHERE p.product_id = d.product_id AND p.cost > 0 AND NOT isnan(p.cost)), true)")
    + BUYING_CTE
    + """
SELECT n.store_id, n.product_id, n.needed_units, coalesce(s.units, 0) AS shipped_units, coalesce(s.cost, 0.0) AS transport_cost,
       n.needed_units - coalesce(s.units, 0) AS bought_units,
       CASE WHEN n.needed_units = coalesce(s.units, 0) THEN 0.0 ELSE (n.needed_units - coalesce(s.units, 0)) * b.cost END AS purchase_cost
FROM needed n LEFT JOIN shipped s USING (store_id, product_id) LEFT JOIN buying b USING (product_id)
WHERE n.needed_units > 0"""
)


def ship_or_buy_job(spark: SparkSession, tables_dir: str, run_id: str = "ship_or_buy") -> DataFrame:
    """Covers every need by transfers that cost less than buying, and by purchases for the rest; writes both lists."""
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    prices = planning.buying_costs(t.products)
    plan = publish(tables_dir, planning.greedy_plan(excess, needed, t.lanes, groups=lane_groups(t.lanes), most_worth=prices), run_id, "plan")
    covered = planning.purchases(needed, plan, prices)
    return publish(tables_dir, covered, run_id, "purchases")
