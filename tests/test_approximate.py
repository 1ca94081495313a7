"""Approximate quantile queries return actual values within their rank tolerance."""

from __future__ import annotations

import numpy as np

from stockshift.plans import evaluation_queries, inventory_queries, transfer_queries


def _rank_ok(values: np.ndarray, picked: float, p: float, slack: float) -> bool:
    values = np.sort(values)
    n = len(values)
    ranks = np.flatnonzero(values == picked) + 1
    return len(ranks) > 0 and bool(np.any(np.abs(ranks - p * n) <= slack))


def test_approx_velocity_median_is_an_actual_rate_near_the_middle(spark, medium):
    pdf = inventory_queries.approx_velocity_split(spark, medium).toPandas()
    median = pdf["median_rate"].iloc[0]
    assert (pdf["median_rate"] == median).all()
    assert _rank_ok(pdf["rate"].to_numpy(), median, 0.5, 0.01 * len(pdf))
    fast = pdf["rate"] >= median
    assert ((pdf["sales_velocity"] == "Fast") == fast).all()


def test_approx_cost_quartiles_are_actual_costs_within_tolerance(spark, medium):
    quartiles = evaluation_queries.approx_plan_cost_quartiles(spark, medium).toPandas()
    priced = transfer_queries.priced_plans(spark, medium).toPandas()
    for row in quartiles.itertuples():
        costs = priced.loc[priced["plan_name"] == row.plan_name, "transport_cost"].to_numpy()
        assert row.transfers == len(costs)
        slack = 0.01 * len(costs) + 1
        for p, q in ((0.25, row.cost_q1), (0.5, row.cost_median), (0.75, row.cost_q3)):
            assert _rank_ok(costs, q, p, slack), (row.plan_name, p)
        assert row.cost_q1 <= row.cost_median <= row.cost_q3
