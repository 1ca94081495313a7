"""Nearby stores by grid cell against all pairs, and matrices as other tools write them. Stores are random."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockshift.operators import lanes
from stockshift.sources.matrix import read_matrix

STORES = "store_id long, store_name string, city string, latitude double, longitude double"


@pytest.fixture(scope="module")
def stores(spark):
    """A dense city, stores around the date line and the poles, two at one spot and some without a place."""
    rng = random.Random(9)
    places = [(10 + rng.gauss(0, 0.2), 106 + rng.gauss(0, 0.2)) for _ in range(120)]
    places += [(rng.uniform(-6, 6), rng.choice([-1, 1]) * rng.uniform(176, 180)) for _ in range(40)]
    places += [(rng.choice([-1, 1]) * rng.uniform(85, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(0.0, 0.0), (0.0, 0.0), (None, 5.0), (3.0, float("nan"))]
    rows = [(i, f"s{i}", rng.choice(["A", "B", None]), lat, lon) for i, (lat, lon) in enumerate(places)]
    return spark.createDataFrame([*rows, rows[0]], STORES)


@pytest.fixture(scope="module")
def all_pairs(stores):
    priced = lanes.tariff_lanes(stores.distinct()).filter("from_store_id <> to_store_id AND distance_km <= 500")
    return {(r.from_store_id, r.to_store_id): (r.distance_km, r.unit_cost) for r in priced.filter(~F.isnan("distance_km")).collect()}


def test_nearby_lanes_equal_all_pairs_in_reach(stores, all_pairs):
    found = lanes.nearby_lanes(stores).collect()
    assert len(found) == len(all_pairs) and all_pairs[200, 201] == (0.0, 0.0)
    assert {(r.from_store_id, r.to_store_id): (r.distance_km, r.unit_cost) for r in found} == all_pairs


def test_nearest_unquoted_stores(spark, stores, all_pairs):
    rng = random.Random(1)
    costs = {pair: rng.choice([5.0, 0.0, float("nan"), None]) for pair in all_pairs if rng.random() < 0.7}
    quotes = spark.createDataFrame([(a, b, 1.0, c) for (a, b), c in costs.items()], "from_store_id long, to_store_id long, distance_km double, unit_cost double")
    want = set()
    for store in range(204):
        near = sorted((km, b, cost) for (a, b), (km, cost) in all_pairs.items() if a == store and costs.get((a, b)) != 5.0)
        want |= {(store, rank, b, km, cost) for rank, (km, b, cost) in enumerate(near[:10], 1)}
    assert {tuple(r) for r in lanes.nearest_unquoted(stores, quotes.union(quotes)).collect()} == want


def test_matrix_of_another_tool(spark, tmp_path):
    (tmp_path / "km.csv").write_text('store,"7.0",8,9\r\n"7",0,12.5,\r\n8.0, 12.5 ,,x\r\n')
    cells = {(r.from_store_id, r.to_store_id): r.km for r in read_matrix(spark, str(tmp_path / "km.csv"), "km").collect()}
    assert cells == {(7, 7): 0.0, (7, 8): 12.5, (7, 9): None, (8, 7): 12.5, (8, 8): None, (8, 9): None}
