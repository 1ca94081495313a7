"""Sharing out one large group by many tasks gives the same result as walking it in one. Rows are random."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockshift.operators import planning
from tests.test_properties import EXCESS, LANES, NEEDED, brute_force_repair

REQUESTS = "request_id long, plan_name string, seq long, from_store_id long, to_store_id long, product_id long, units long"


def region(rng, stores: int, scarce: bool):
    """Gaps of a hot and a rare product in one region whose stores all have lanes to each other."""
    excess = [(s, p, rng.randrange(1, 8 if scarce else 60)) for p in (1, 2) for s in range(0, stores, p)]
    needed = [(s, p, rng.randrange(1, 20)) for p in (1, 2) for s in range(stores, 2 * stores, p)]
    lanes = [(a, b, float(rng.randrange(50)), 1.0) for a in range(stores) for b in range(stores, 2 * stores)]
    return excess, needed, lanes


@pytest.mark.parametrize("scarce", [False, True])
def test_greedy_plan_of_a_large_region(spark, scarce):
    excess, needed, lanes = region(random.Random(5), 40, scarce)
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((excess, EXCESS), (needed, NEEDED), (lanes, LANES))]
    whole = planning.greedy_plan(*frames).collect()
    # A product's plan has about 80 transfers, so 200 of its 1,600 candidates are only left after narrowing.
    spread = planning.greedy_plan(*frames, most_claims=200).collect()
    assert whole and sorted(spread) == sorted(whole)


def test_repair_of_a_plan_that_asks_for_one_product_everywhere(spark):
    rng = random.Random(6)
    excess, needed, _ = region(rng, 30, False)
    requests = [
        (i, rng.choice("ab"), rng.randrange(40), rng.randrange(30), rng.randrange(25, 60), rng.choice([1, 1, 1, 2]), rng.choice([None, 0, 3, 9, 40]))
        for i in range(600)
    ]
    r = spark.createDataFrame(requests, REQUESTS).withColumn("requested_at", F.current_timestamp())
    got = planning.repair_plan(r, spark.createDataFrame(excess, EXCESS), spark.createDataFrame(needed, NEEDED), most_claims=10)
    assert sorted((x.request_id, x.units) for x in got.collect()) == brute_force_repair(requests, excess, needed)
