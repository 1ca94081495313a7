"""Donor-receiver pairs: every way to find them agrees, and the greedy plan needs only few of them. Tables are random."""

from __future__ import annotations

import numpy as np
import pandas as pd

from stockshift.operators import kernels, planning
from stockshift.operators.lanes import lane_groups
from tests.test_properties import EXCESS, LANES, NEEDED


def market(spark, seed: int):
    """Stores 0-39 have lanes to nearly all of each other, stores 40-69 to few; store 5 delivers to two stores only."""
    rng = np.random.default_rng(seed)
    dense = [(a, b) for a in range(40) for b in range(40) if a != b and rng.random() < (0.05 if a == 5 else 0.95)]
    sparse = [(a, 40 + (a + step) % 30) for a in range(40, 70) for step in (1, 2, 3)]
    lanes = [(a, b, float(rng.integers(1, 99)), float(rng.integers(1, 9))) for a, b in dense + sparse]
    excess, needed = [], []
    for product in range(6):
        donors = rng.random(70) < (0.2 if product else 0.6)
        for store in range(70):
            (excess if donors[store] else needed).append((store, product, int(rng.integers(1, 8))))
    return [spark.createDataFrame(rows, schema) for rows, schema in ((excess, EXCESS), (needed, NEEDED), (lanes, LANES))]


def test_pairs_by_product_and_by_lane_agree(spark):
    excess, needed, lanes = market(spark, 1)
    columns = ["product_id", "from_store_id", "to_store_id", "excess_units", "needed_units", "distance_km", "unit_cost"]
    by_lane = planning.candidate_pairs(excess, needed, lanes).select(*columns)
    by_product = planning.candidate_pairs(excess, needed, lanes, lane_groups(lanes)).select(*columns)
    assert sorted(by_lane.collect()) == sorted(by_product.collect())


def test_greedy_plan_from_few_pairs_equals_a_walk_through_all(spark):
    for seed in (2, 3):
        excess, needed, lanes = market(spark, seed)
        pairs = planning.candidate_pairs(excess, needed, lanes).toPandas()
        walked = pd.concat(kernels.greedy_scan(rows) for _, rows in pairs.groupby("product_id"))
        plan = planning.greedy_plan(excess, needed, lanes).toPandas()
        key = ["product_id", "from_store_id", "to_store_id", "units"]
        assert sorted(plan[key].itertuples(index=False)) == sorted(walked[key].itertuples(index=False))
        few = planning.candidate_pairs(excess, needed, lanes, lane_groups(lanes), largest_first=True).count()
        assert few < 0.8 * len(pairs)


def test_greedy_plan_lists_no_candidates_for_groups_of_usual_width(spark, monkeypatch):
    """Listed candidates, far more than stores or lanes, would all move between tasks. Only wide groups need them."""
    excess, needed, lanes = market(spark, 6)
    mixed = planning.greedy_plan(excess, needed, lanes, most_claims=1000).collect()
    monkeypatch.setattr(planning, "candidate_pairs", None)
    assert sorted(planning.greedy_plan(excess, needed, lanes).collect()) == sorted(mixed)


def test_products_walked_beside_their_lanes_ship_as_listed_candidates_do():
    rng = np.random.default_rng(7)
    ids = rng.permutation(np.arange(100, 130))
    lanes = pd.DataFrame([(a, b) for a in ids for b in ids if a != b and rng.random() < 0.7], columns=["from_store_id", "to_store_id"])
    lanes["distance_km"] = rng.choice([5.0, 9.0, 20.0, np.nan], len(lanes))
    lanes["unit_cost"] = rng.integers(1, 9, len(lanes)).astype(float)
    items = pd.DataFrame([(s, p, *rng.permutation([0, rng.integers(1, 20)])) for p in range(8) for s in range(100, 133)])
    items.columns = ["store_id", "product_id", "excess_units", "needed_units"]
    items["buying_cost"] = items["product_id"].map(lambda p: 5.0 if p % 2 else np.nan)
    donors = items[items["excess_units"] > 0].drop(columns="needed_units").rename(columns={"store_id": "from_store_id"})
    receivers = items[items["needed_units"] > 0][["store_id", "product_id", "needed_units"]].rename(columns={"store_id": "to_store_id"})
    pairs = donors.merge(receivers, on="product_id").merge(lanes, on=["from_store_id", "to_store_id"])
    pairs = pairs[~(pairs["unit_cost"] >= pairs["buying_cost"])]
    listed = pd.concat([kernels.greedy_scan(rows) for _, rows in pairs.groupby("product_id")], ignore_index=True)
    walked = kernels.greedy_walk(items, lanes)
    assert len(listed) > 50
    pd.testing.assert_frame_equal(walked, listed, check_dtype=False)
