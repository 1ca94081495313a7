"""Hand-worked examples and boundary cases of the analysis, tariff, planning and network operators.

All inputs here are small tables made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stockshift.functions.columns import haversine_km
from stockshift.operators import analysis, evaluation, lanes, network, planning

EXCESS = "store_id long, product_id long, excess_units long"
NEEDED = "store_id long, product_id long, needed_units long"
LANES = "from_store_id long, to_store_id long, distance_km double, unit_cost double"


def _worked_example(spark):
    excess = spark.createDataFrame([(1, 5, 20), (2, 6, 15)], EXCESS)
    needed = spark.createDataFrame([(3, 5, 12), (4, 5, 8), (4, 6, 10)], NEEDED)
    km = {(1, 2): 10, (1, 3): 25, (1, 4): 15, (2, 3): 20, (2, 4): 30, (3, 4): 12}
    rows = []
    for (a, b), d in km.items():
        rows += [(a, b, float(d), 100.0 * d), (b, a, float(d), 100.0 * d)]
    rows += [(s, s, 0.0, None) for s in range(1, 5)]
    return excess, needed, spark.createDataFrame(rows, LANES)


def test_worked_example_greedy_plan(spark):
    excess, needed, lane = _worked_example(spark)
    plan = planning.greedy_plan(excess, needed, lane).orderBy("product_id", "seq").collect()
    got = [(r.from_store_id, r.to_store_id, r.product_id, r.units, r.distance_km, r.transport_cost) for r in plan]
    assert got == [
        (1, 3, 5, 12, 25.0, 30000.0),
        (1, 4, 5, 8, 15.0, 12000.0),
        (2, 4, 6, 10, 30.0, 30000.0),
    ]
    assert sum(r.transport_cost for r in plan) == 72000.0


def test_worked_example_unrepaired_and_repaired_costs(spark):
    excess, needed, lane = _worked_example(spark)
    requests = spark.createDataFrame(
        [(1, "p", 1, 1, 4, 5, 20, None), (2, "p", 1, 2, 4, 6, 10, None)],
        "request_id long, plan_name string, seq long, from_store_id long, to_store_id long, "
        "product_id long, units long, requested_at timestamp",
    )
    assert planning.request_plan_costs(requests, lane).first().total_cost == 60000.0
    repaired = planning.repair_plan(requests, excess, needed)
    priced = planning.price_plan(repaired, lane)
    assert sorted((r.product_id, r.units) for r in priced.collect()) == [(5, 8), (6, 10)]
    assert priced.agg(F.sum("transport_cost")).first()[0] == 42000.0


def test_worked_example_scores_and_network(spark):
    excess, needed, lane = _worked_example(spark)
    plan = planning.greedy_plan(excess, needed, lane).withColumn("plan_name", F.lit("greedy"))
    summary = evaluation.plan_summary(plan)
    no_gain = spark.createDataFrame([("greedy", 0)], "plan_name string, delta_balanced long")
    names = spark.createDataFrame([("greedy",)], "plan_name string")
    weighted = evaluation.best_plan_weighted(summary, no_gain, names).first()
    assert weighted.score == pytest.approx(110.76)
    composite = evaluation.best_plan_composite(summary, no_gain).first()
    assert composite.score == pytest.approx(0.782929, abs=1e-6)
    stores = spark.createDataFrame([(i, f"S{i}") for i in range(1, 5)], "store_id long, store_name string")
    products = spark.createDataFrame([(5, "Five"), (6, "Six")], "product_id long, product_name string")
    named = planning.name_plan(plan, stores, products)
    nodes, edges = network.network_nodes(named, stores), network.network_edges(named)
    s = network.network_summary(nodes, edges).first()
    assert (s.nodes, s.edges, s.density, s.mean_degree) == (4, 3, 0.25, 1.5)
    cent = {r.store_id: r.degree_centrality for r in network.degree_centrality(edges, nodes).collect()}
    assert cent == pytest.approx({1: 2 / 3, 2: 1 / 3, 3: 1 / 3, 4: 2 / 3})


def _boundary_inputs(spark):
    d = dt.date
    sales = spark.createDataFrame(
        [
            (d(2024, 1, 1), 1, 1, 2.0), (d(2024, 1, 2), 1, 1, 4.0), (d(2024, 1, 3), 1, 1, 6.0),
            (d(2024, 1, 1), 2, 1, 3.0), (d(2024, 1, 2), 2, 1, 4.0),
            (d(2024, 1, 1), 3, 1, 5.0),
            (d(2024, 1, 3), 4, 1, 5.0),
            (d(2024, 1, 3), 7, 1, 9.0),
        ],
        "date date, store_id long, product_id long, quantity double",
    ).withColumns(
        {
            "revenue": F.lit(1.0),
            "cost": F.lit(0.5),
            "recorded_at": F.to_timestamp(F.date_add("date", 1)),
        }
    )
    inventory = spark.createDataFrame(
        [(float(s), 1.0, float(q), d(2024, 1, 3)) for s, q in [(1, 100), (2, 10), (3, 35), (4, 105), (5, 3), (6, 0)]],
        "store_id double, product_id double, current_stock double, last_updated date",
    )
    return sales, inventory


def test_classification_boundaries(spark):
    sales, inventory = _boundary_inputs(spark)
    c = {r.store_id: r for r in analysis.analyze(inventory, sales).collect()}
    assert sorted(c) == [1, 2, 3, 4, 5, 6]
    expected = {
        1: (4.0, 0, "Excess", 16, 0),
        2: (3.5, 1, "Needed", 0, 14),
        3: (5.0, 2, "Balanced", 0, 0),
        4: (5.0, 0, "Balanced", 0, 0),
        5: (0.01, None, "Excess", 3, 0),
        6: (0.01, None, "Needed", 0, 0),
    }
    for s, (rate, since, status, exc, need) in expected.items():
        r = c[s]
        assert (r.avg_daily_sales, r.days_since_last_sale, r.inventory_status, r.excess_units, r.needed_units) == (
            rate, since, status, exc, need
        ), s
    metrics = {r.store_id: r for r in analysis.sales_metrics(analysis.daily_sales(sales)).collect()}
    assert (metrics[1].quantity_std, metrics[1].quantity_cv) == (2.0, 0.5)
    assert metrics[3].quantity_std == 0.0


def test_velocity_median_interpolates(spark):
    sales, inventory = _boundary_inputs(spark)
    cover = analysis.stock_cover(analysis.current_stock(inventory), sales)
    v = {r.store_id: r for r in analysis.sales_velocity(cover).collect()}
    assert v[1].median_rate == 3.75
    assert {s for s, r in v.items() if r.sales_velocity == "Fast"} == {1, 3, 4}


def test_needed_item_stays_needed_after_receiving_its_units(spark):
    sales, inventory = _boundary_inputs(spark)
    c = analysis.analyze(inventory, sales)
    plan = spark.createDataFrame([(1, 2, 1, 14)], "from_store_id long, to_store_id long, product_id long, units long")
    post = {r.store_id: r for r in evaluation.post_transfer_status(c, plan).collect()}
    assert post[2].new_stock == 24.0 and post[2].post_inventory_status == "Needed"
    assert post[1].new_stock == 86.0


@pytest.mark.parametrize(
    "km,same_city,cost",
    [(10, True, 24000.0), (99, False, 285120.0), (100, False, 240000.0), (499, False, 1197600.0),
     (500, False, 600000.0), (10000, False, 12000000.0)],
)
def test_tariff_bands(spark, km, same_city, cost):
    d = spark.createDataFrame(
        [(1, 2, float(km), "A", "A" if same_city else "B")],
        "from_store_id long, to_store_id long, distance_km double, from_city string, to_city string",
    )
    assert lanes.lane_costs(d).first().unit_cost == pytest.approx(cost)


def test_haversine_one_degree(spark):
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert row.d == pytest.approx(111.194927, abs=1e-6)


def test_store_distances_missing_coordinates_and_symmetry(spark):
    stores = spark.createDataFrame(
        [(1, "a", "X", 10.0, 106.0), (2, "b", "X", 10.5, 106.2), (3, "c", None, None, None)],
        "store_id long, store_name string, city string, latitude double, longitude double",
    )
    d = {(r.from_store_id, r.to_store_id): r.distance_km for r in lanes.store_distances(stores).collect()}
    assert len(d) == 9 and d[(1, 1)] == 0.0 and d[(1, 3)] is None
    assert d[(1, 2)] == d[(2, 1)]


def test_competing_needs(spark):
    excess = spark.createDataFrame([(1, 1, 10), (2, 1, 10), (5, 1, 50)], EXCESS)
    needed = spark.createDataFrame([(3, 1, 12), (4, 1, 9)], NEEDED)
    lane = spark.createDataFrame(
        [(5, 3, 1.0, None), (1, 3, 5.0, 100.0), (2, 3, 8.0, 50.0), (5, 4, 1.0, 0.0), (1, 4, 2.0, 10.0),
         (2, 4, 20.0, 200.0)],
        LANES,
    )
    plan = planning.greedy_plan(excess, needed, lane)
    got = {(r.from_store_id, r.to_store_id): r.units for r in plan.collect()}
    assert got == {(1, 3): 10, (2, 3): 2, (2, 4): 8}
    assert plan.agg(F.sum("transport_cost")).first()[0] == 2700.0
    unmet = planning.unmet_need(needed, plan).collect()
    assert [(r.store_id, r.unmet_units) for r in unmet] == [(4, 1)]


def test_empty_gaps_give_empty_plan_with_schema(spark):
    excess = spark.createDataFrame([], EXCESS)
    needed = spark.createDataFrame([(3, 1, 12)], NEEDED)
    lane = spark.createDataFrame([(1, 3, 5.0, 100.0)], LANES)
    plan = planning.greedy_plan(excess, needed, lane)
    assert plan.count() == 0
    assert plan.columns == planning.PLAN_COLUMNS


def test_same_store_names_stay_distinct_nodes(spark):
    plan = spark.createDataFrame(
        [(1, 1, 1, 2, 3, 10.0, 30.0)],
        "product_id long, seq long, from_store_id long, to_store_id long, units long, distance_km double, "
        "transport_cost double",
    )
    stores = spark.createDataFrame([(1, "Twin"), (2, "Twin")], "store_id long, store_name string")
    products = spark.createDataFrame([(1, "Water & Co")], "product_id long, product_name string")
    nodes = network.network_nodes(planning.name_plan(plan, stores, products), stores)
    assert nodes.count() == 2
    row = {r.store_id: r for r in nodes.collect()}
    assert row[1].products_sent_list == "Water & Co" and row[1].products_received_list == ""


def test_latest_correction_wins_and_nan_counts_as_zero(spark):
    t0 = dt.datetime(2024, 1, 2, 1)
    sales = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), 1, 1, 5.0, 1.0, 1.0, t0),
            (dt.date(2024, 1, 1), 1, 1, 7.0, None, 1.0, t0 + dt.timedelta(days=3)),
            (dt.date(2024, 1, 1), 1, 1, 7.0, None, 1.0, t0 + dt.timedelta(days=3)),
            (dt.date(2024, 1, 2), 1, 1, math.nan, 2.0, 1.0, t0),
        ],
        "date date, store_id long, product_id long, quantity double, revenue double, cost double, recorded_at timestamp",
    )
    daily = {r.date.day: r for r in analysis.daily_sales(sales).collect()}
    assert (daily[1].quantity, daily[1].revenue) == (7.0, 0.0)
    assert daily[2].quantity == 0.0


def test_plan_breakdown_by_lane_group(spark):
    # Two regions: stores 1-3 linked by lanes, stores 7-8 linked by lanes, store 9 with no lane.
    excess = spark.createDataFrame([(1, 1, 10), (7, 1, 2)], EXCESS)
    needed = spark.createDataFrame([(2, 1, 4), (3, 1, 9), (8, 1, 5), (9, 1, 3)], NEEDED)
    rows = [(a, b, 1.0, 10.0) for a in (1, 2, 3) for b in (1, 2, 3) if a != b]
    rows += [(7, 8, 1.0, 10.0), (8, 7, 1.0, 10.0)]
    lane = spark.createDataFrame(rows, LANES)
    groups = lanes.lane_groups(lane)
    plan = planning.greedy_plan(excess, needed, lane, groups=groups)
    got = {r.group_id: r for r in planning.plan_by_group(plan, needed, groups).collect()}
    assert (got[1].stores, got[1].needed_units, got[1].shipped_units, got[1].unmet_units) == (3, 13, 10, 3)
    assert (got[7].stores, got[7].shipped_units, got[7].unmet_units, got[7].total_cost) == (2, 2, 3, 20.0)
    assert (got[9].stores, got[9].receivers, got[9].shipped_units, got[9].unmet_units) == (1, 1, 0, 3)


@pytest.mark.parametrize("share,label", [(0.41, "HIGH"), (0.4, "MEDIUM"), (0.21, "MEDIUM"), (0.2, "LOW"), (0.0, "LOW")])
def test_severity_thresholds(spark, share, label):
    row = spark.createDataFrame([(share,)], "s double").select(evaluation.severity(F.col("s")).alias("x")).first()
    assert row.x == label


def test_lost_sales_of_a_donor_and_of_an_unknown_product(spark):
    # Store 1 gives away 12 of its 20 units of product 5, although it will sell 14; store 2 gets them.
    stock = spark.createDataFrame(
        [(1, 5, 20.0, 8.0), (2, 5, -3.0, 12.0), (3, 6, 7.0, 7.0), (4, 5, 14.0, 14.0)],
        "store_id long, product_id long, current_stock double, new_stock double",
    )
    demand = spark.createDataFrame([(1, 5, 14.0), (2, 5, 28.0), (3, 6, 28.0), (4, 5, 14.0)], "store_id long, product_id long, forecast_units_horizon double")
    products = spark.createDataFrame([(5, 10.0)], "product_id long, price double")
    rows = {r.store_id: tuple(r)[2:] for r in evaluation.lost_sales(demand, stock, products).collect()}
    assert rows == {1: (20.0, 8.0, 0.0, 6.0, -60.0), 2: (0.0, 6.0, 28.0, 16.0, 120.0), 3: (3.5, 3.5, 21.0, 21.0, None)}


def test_summary_of_an_empty_stock_table(spark):
    items = spark.createDataFrame([], "store_id long, product_id long, inventory_status string")
    plans = spark.createDataFrame([], "plan_name string, transfers long, total_cost double, delta_balanced long, is_best boolean")
    row = evaluation.executive_summary(items, plans).first()
    assert (row.stores, row.excess_pct, row.severity, row.best_plan) == (0, None, "LOW", None)
