"""A weekly replay worked out by hand, and on the given tables. The sales and stock of the first test are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockshift.operators import backtest
from stockshift.plans import jobs
from stockshift.plans.common import read_output


def test_a_week_sells_what_a_plan_left_and_loses_the_rest(spark):
    start = dt.date(2026, 6, 8)
    day = lambda k: start + dt.timedelta(days=k)
    # Store 1 sells 2 a day before the week and returns goods in it; store 2 sells 5 a day throughout.
    rows = [(day(-2), 1, 7, 3.0), (day(-1), 1, 7, 1.0), (day(3), 1, 7, -4.0), (day(7), 1, 7, 50.0)]
    rows += [(day(k), 2, 7, 5.0) for k in range(-3, 7)]
    daily = spark.createDataFrame(rows, "date date, store_id long, product_id long, quantity double")
    sales = backtest.weekly_sales(daily, [F.lit(start)])
    assert {r.store_id: (r.rate_0, r.demand_0) for r in sales.collect()} == {1: (2.0, 0.0), 2: (5.0, 35.0)}
    stock = spark.createDataFrame([(1, 7, 60.0, 60.0), (2, 7, 10.0, 10.0), (3, 7, 4.0, 4.0)], "store_id long, product_id long, current_stock double, unaided_stock double")
    cover = {r.store_id: r.days_of_inventory for r in backtest.cover_before(stock, sales, 0).collect()}
    assert cover == {1: 30.0, 2: 2.0, 3: 400.0}
    plan = spark.createDataFrame([(7, 1, 2, 18)], "product_id long, from_store_id long, to_store_id long, units long")
    after = {r.store_id: tuple(r)[2:] for r in backtest.sell_week(stock, plan, sales, 0).collect()}
    assert after == {1: (42.0, 60.0, 0.0, 0.0), 2: (0.0, 0.0, 7.0, 25.0), 3: (4.0, 4.0, 0.0, 0.0)}


def test_replay_of_four_weeks(spark, small):
    weeks = sorted(jobs.weekly_rebalance_replay(spark, small).collect())
    assert [r.week for r in weeks] == [1, 2, 3, 4]
    assert [(b.week_start - a.week_start).days for a, b in zip(weeks, weeks[1:])] == [7, 7, 7]
    for r in weeks:
        plan = read_output(spark, small, "weekly_replay", "plans", f"week_{r.week}")
        assert plan.count() == r.transfers
    assert sum(r.lost_units for r in weeks) <= sum(r.lost_units_without for r in weeks)
