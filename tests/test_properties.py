"""Property tests of the planners and the repair against straightforward brute-force loops.

Gap and lane tables are generated at random for the tests.
"""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockshift.operators import kernels, planning

EXCESS = "store_id long, product_id long, excess_units long"
NEEDED = "store_id long, product_id long, needed_units long"
LANES = "from_store_id long, to_store_id long, distance_km double, unit_cost double"

stores = st.integers(1, 6)
products = st.integers(1, 3)


@st.composite
def problems(draw):
    pairs = draw(st.lists(st.tuples(stores, products), min_size=1, max_size=12, unique=True))
    excess, needed = [], []
    for s, p in pairs:
        if draw(st.booleans()):
            excess.append((s, p, draw(st.integers(-2, 30))))
        else:
            needed.append((s, p, draw(st.integers(-2, 30))))
    lanes = []
    for a in range(1, 7):
        for b in range(1, 7):
            if draw(st.integers(0, 9)) == 0:
                continue
            km = draw(st.one_of(st.none(), st.sampled_from([1.0, 2.0, 5.0, 9.0])))
            cost = draw(st.one_of(st.none(), st.sampled_from([0.0, 10.0, 50.0, 100.0])))
            lanes.append((a, b, km, cost))
    return excess, needed, lanes


def brute_force_greedy(excess, needed, lanes):
    """The greedy walk written as a plain loop over all candidates in rank order."""
    lane = {(a, b): (km, c) for a, b, km, c in lanes}
    cands = []
    for s, p, e in excess:
        for r, q, n in needed:
            if p == q and s != r and e > 0 and n > 0 and (s, r) in lane:
                km, c = lane[(s, r)]
                if c is not None and c > 0:
                    cands.append((p, -n, r, km is None, km or 0.0, -e, s, c))
    cands.sort()
    left_e = {(s, p): e for s, p, e in excess}
    left_n = {(r, q): n for r, q, n in needed}
    out = []
    for p, _, r, _, km, _, s, c in cands:
        u = min(left_e[(s, p)], left_n[(r, p)])
        if u > 0:
            left_e[(s, p)] -= u
            left_n[(r, p)] -= u
            out.append((p, s, r, u, km, c * u))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(problems())
def test_greedy_matches_reference_and_is_feasible(spark, problem):
    excess, needed, lanes = problem
    e = spark.createDataFrame(excess, EXCESS)
    n = spark.createDataFrame(needed, NEEDED)
    lane = spark.createDataFrame(lanes, LANES)
    plan = planning.greedy_plan(e, n, lane).collect()
    got = sorted((r.product_id, r.from_store_id, r.to_store_id, r.units, r.distance_km, r.transport_cost) for r in plan)
    assert got == brute_force_greedy(excess, needed, lanes)
    for r in plan:
        assert r.units > 0 and r.from_store_id != r.to_store_id
    seqs = {}
    for r in plan:
        seqs.setdefault(r.product_id, []).append(r.seq)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in seqs.values())


def test_greedy_does_not_depend_on_partitioning(spark):
    excess = [(s, p, 5 + s) for s in range(1, 8) for p in range(1, 4) if (s + p) % 2]
    needed = [(s, p, 3 + p) for s in range(1, 8) for p in range(1, 4) if not (s + p) % 2]
    lanes = [(a, b, float(abs(a - b)), 10.0 * abs(a - b)) for a in range(1, 8) for b in range(1, 8) if a != b]
    e = spark.createDataFrame(excess, EXCESS)
    n = spark.createDataFrame(needed, NEEDED)
    lane = spark.createDataFrame(lanes, LANES)
    a = sorted(planning.greedy_plan(e, n, lane).collect())
    b = sorted(planning.greedy_plan(e.repartition(5), n.repartition(3), lane.repartition(7)).collect())
    assert a == b


@st.composite
def requests(draw):
    rows = []
    for i in range(draw(st.integers(1, 15))):
        rows.append(
            (i + 1, draw(st.sampled_from(["a", "b"])), draw(st.integers(1, 4)), draw(stores), draw(stores),
             draw(products), draw(st.one_of(st.none(), st.integers(-3, 40))))
        )
    return rows


def brute_force_repair(reqs, excess, needed):
    out = []
    for name in sorted({r[1] for r in reqs}):
        for p in sorted({r[5] for r in reqs}):
            left_e = {s: e for s, q, e in excess if q == p}
            left_n = {s: max(n, 0) for s, q, n in needed if q == p}
            rows = sorted((r for r in reqs if r[1] == name and r[5] == p), key=lambda r: (r[2], r[0]))
            for rid, _, seq, f, t, _, units in rows:
                if f == t:
                    continue
                u = min(units or 0, left_e.get(f, 0), left_n.get(t, 0))
                if u > 0:
                    left_e[f] = left_e.get(f, 0) - u
                    left_n[t] = left_n.get(t, 0) - u
                    out.append((rid, u))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests(), problems())
def test_repair_matches_reference_and_is_idempotent(spark, reqs, problem):
    excess, needed, _ = problem
    schema = (
        "request_id long, plan_name string, seq long, from_store_id long, to_store_id long, product_id long, units long"
    )
    r = spark.createDataFrame(reqs, schema).withColumn("requested_at", F.current_timestamp())
    e = spark.createDataFrame(excess, EXCESS)
    n = spark.createDataFrame(needed, NEEDED)
    repaired = planning.repair_plan(r, e, n)
    got = sorted((x.request_id, x.units) for x in repaired.collect())
    assert got == brute_force_repair(reqs, excess, needed)
    again = planning.repair_plan(repaired.withColumn("requested_at", F.current_timestamp()), e, n)
    assert sorted((x.request_id, x.units) for x in again.collect()) == got


def test_greedy_kernel_handles_exhausted_donors():
    pdf = pd.DataFrame(
        {
            "product_id": [1, 1, 1],
            "from_store_id": [10, 10, 11],
            "to_store_id": [1, 2, 2],
            "excess_units": [5, 5, 4],
            "needed_units": [5, 6, 6],
            "distance_km": [1.0, 1.0, 2.0],
            "unit_cost": [1.0, 1.0, 1.0],
        }
    )
    out = kernels.greedy_scan(pdf)
    # Store 2 needs more, so it is served first and drains donor 10.
    assert list(zip(out.from_store_id, out.to_store_id, out.units)) == [(10, 2, 5), (11, 2, 1)]


def test_repair_of_separate_request_groups(spark):
    # Two disconnected clusters of requests for one product in one plan, plus a chain linking three stores.
    reqs = [
        (1, "p", 1, 1, 2, 1, 5), (2, "p", 2, 3, 2, 1, 5), (3, "p", 3, 3, 4, 1, 9),
        (4, "p", 1, 7, 8, 1, 4), (5, "p", 2, 7, 9, 1, 4), (6, "p", 1, 5, 5, 1, 3),
    ]
    schema = "request_id long, plan_name string, seq long, from_store_id long, to_store_id long, product_id long, units long"
    r = spark.createDataFrame(reqs, schema).withColumn("requested_at", F.current_timestamp())
    e = spark.createDataFrame([(1, 1, 4), (3, 1, 8), (7, 1, 6)], EXCESS)
    n = spark.createDataFrame([(2, 1, 7), (4, 1, 3), (8, 1, 2), (9, 1, 9)], NEEDED)
    repaired = sorted((x.request_id, x.units) for x in planning.repair_plan(r, e, n).collect())
    assert repaired == brute_force_repair(reqs, [(1, 1, 4), (3, 1, 8), (7, 1, 6)], [(2, 1, 7), (4, 1, 3), (8, 1, 2), (9, 1, 9)])


def _union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, a, b in edges:
        ra, rb = find((k, a)), find((k, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(n[1] for n in members) for members in groups.values() for node in members}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(1, 12), st.integers(1, 12)), min_size=1, max_size=25))
def test_connected_groups_match_union_find(spark, edges):
    from stockshift.operators.graphs import connected_groups

    df = spark.createDataFrame(edges, "k string, src long, dst long")
    got = {(r.k, r.node): r.group_id for r in connected_groups(df, ["k"]).collect()}
    assert got == _union_find_groups(edges)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.floats(-10, 10, allow_nan=False)), min_size=1, max_size=60))
def test_global_rank_matches_a_sorted_list(spark, rows):
    from stockshift.operators.evaluation import global_rank

    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k long, v double").repartition(4)
    ranked = global_rank(df, [F.col("v").desc(), F.col("k").asc(), F.col("id").asc()], partitions=3).collect()
    expect = sorted(data, key=lambda r: (-r[2], r[1], r[0]))
    assert [r.id for r in sorted(ranked, key=lambda r: r.priority)] == [r[0] for r in expect]
    assert sorted(r.priority for r in ranked) == list(range(1, len(data) + 1))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=80))
def test_exact_median_matches_the_sorted_middle(spark, values):
    import statistics

    from stockshift.operators.analysis import exact_median

    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    assert exact_median(df, "x", accuracy=50) == statistics.median(values)


def test_repair_along_a_long_chain_of_requests(spark):
    # Each store is asked by its neighbour; store 120 is offered its need twice.
    reqs = [(i, "p", i, i, i + 1, 1, 10) for i in range(1, 130)] + [(500, "p", 500, 121, 120, 1, 10)]
    schema = "request_id long, plan_name string, seq long, from_store_id long, to_store_id long, product_id long, units long"
    r = spark.createDataFrame(reqs, schema).withColumn("requested_at", F.current_timestamp())
    excess, needed = [(119, 1, 10), (121, 1, 10)], [(120, 1, 10)]
    got = planning.repair_plan(r, spark.createDataFrame(excess, EXCESS), spark.createDataFrame(needed, NEEDED)).collect()
    assert [(x.request_id, x.units) for x in got] == [(119, 10)]
