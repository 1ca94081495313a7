"""Transfer planning: candidates, the greedy planner, plan repair and pricing.

Transfers never cross products, lanes have no shared capacity and cost is
linear in units, so every plan decomposes by product. Lanes never join stores
of different regions either, so a product's work splits further by
lane-connected store group. The capacity scans run as grouped pandas kernels over
one such group at a time; ``allocation.share_out`` spreads a group that is too
large for one task over many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockshift.functions.columns import FALLBACK_UNIT_PRICE, fallback_unit_price
from stockshift.operators import kernels
from stockshift.operators.allocation import MOST_CLAIMS, share_out
from stockshift.operators.lanes import LANE_KEY, clean_lanes, lane_groups
from stockshift.session import cut_lineage

# Stores' needs and surpluses, give or take a product's, that one task settles beside a copy of their lanes.
TASK_ITEMS = 200_000

CANDIDATE_COLUMNS = [
    "product_id",
    "from_store_id",
    "to_store_id",
    "excess_units",
    "needed_units",
    "distance_km",
    "unit_cost",
    "candidate_rank",
]

PLAN_COLUMNS = ["product_id", "seq", "from_store_id", "to_store_id", "units", "distance_km", "transport_cost"]

PRICED_COLUMNS = [
    "plan_name",
    "request_id",
    "product_id",
    "seq",
    "from_store_id",
    "to_store_id",
    "units",
    "distance_km",
    "transport_cost",
]


def usable_lanes(lanes: DataFrame, max_distance_km: float | None = None) -> DataFrame:
    """Lanes with a quoted cost above 0 (null and NaN are unusable), optionally within a distance cap."""
    clean = clean_lanes(lanes).filter(F.col("unit_cost").isNotNull() & (F.col("unit_cost") > 0))
    if max_distance_km is not None:
        clean = clean.filter(F.col("distance_km").isNotNull() & (F.col("distance_km") <= max_distance_km))
    return clean


def candidate_pairs(
    excess: DataFrame, needed: DataFrame, lanes: DataFrame, groups: DataFrame | None = None, largest_first: bool = False
) -> DataFrame:
    """Donor-receiver pairs with a lane, before ranking; ``distance_km`` still raw (may be null).

    Donors join their outgoing lanes by store, then receivers by (store,
    product): both are equi-joins on store keys, so no product, however
    popular, gathers its candidates on one task. With ``groups`` (store to lane
    group) the pairs carry their ``group_id``, and a donor with more lanes than
    its product has receivers meets those first and their lanes then.

    ``largest_first`` leaves out pairs that can't ship when largest needs are served
    first, as in the greedy order; it needs ``groups``.
    """
    donors = excess.filter(F.col("excess_units") > 0).select(
        F.col("store_id").alias("from_store_id"), "product_id", "excess_units"
    )
    receivers = needed.filter(F.col("needed_units") > 0).select(
        F.col("store_id").alias("to_store_id"), "product_id", "needed_units"
    )
    lanes = lanes.filter(F.col("from_store_id") != F.col("to_store_id"))
    if groups is None:
        return donors.join(lanes, "from_store_id").join(receivers, ["to_store_id", "product_id"])
    keys = ["product_id", "group_id"]
    receivers = _with_groups(receivers, groups, "to_store_id")
    donors = _with_groups(donors, groups, "from_store_id")
    # A donor without a receiver of the product in its group never meets a lane.
    market = donors.groupBy(*keys).agg(F.count("*").alias("_donors"), F.sum("excess_units").alias("_supply")).join(
        receivers.groupBy(*keys).agg(F.count("*").alias("_receivers"), F.max("needed_units").alias("_largest")), keys
    )
    reach = lanes.groupBy("from_store_id").agg(F.count_distinct("to_store_id").alias("_reached"))
    members = groups.groupBy("group_id").agg(F.count("*").alias("_members"))
    donors = donors.join(market, keys).join(reach, "from_store_id").join(members, "group_id")
    by_product = (F.col("_reached") >= F.col("_receivers")) & (F.col("_donors") * F.col("_receivers") <= MOST_CLAIMS)
    near = donors.filter(by_product)
    if largest_first:
        # A donor with units left has seen every earlier need within its reach met in full,
        # which takes less than the whole supply. At most ``_members - _reached`` needs are out of its reach.
        order = [F.col("needed_units").desc(), F.col("to_store_id")]
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ranked = receivers.withColumn("_earlier", F.coalesce(F.sum("needed_units").over(earlier), F.lit(0)))
        most = F.col("_supply") + (F.col("_members") - F.col("_reached")) * F.col("_largest")
        met = near.join(ranked, keys).filter(F.col("_earlier") < most)
    else:
        met = near.join(receivers, keys)
    few = donors.filter(~by_product).join(lanes, "from_store_id").join(receivers.drop("group_id"), ["to_store_id", "product_id"])
    pair = [*keys, *LANE_KEY, "excess_units", "needed_units"]
    terms = [c for c in lanes.columns if c not in LANE_KEY]
    return met.select(*pair).join(lanes, LANE_KEY).select(*pair, *terms).unionByName(few.select(*pair, *terms))


def _rank_candidates(pairs: DataFrame) -> DataFrame:
    """Numbers a product's candidates in the greedy order without a product-wide sort.

    The order is need descending, receiver id, distance (unknown last), excess
    descending, donor id. A candidate's rank is the number of candidates of the
    receivers ahead of its receiver (a running sum over the product's
    receivers, one row each) plus its position among its receiver's donors.
    """
    within = Window.partitionBy("product_id", "to_store_id").orderBy(*greedy_order()[2:])
    ranked = pairs.withColumn("_within", F.row_number().over(within))
    per_receiver = ranked.groupBy("product_id", "to_store_id", "needed_units").agg(
        F.count(F.lit(1)).alias("_n")
    )
    ahead = Window.partitionBy("product_id").orderBy(
        F.col("needed_units").desc(), F.col("to_store_id").asc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_receiver.select(
        "product_id", "to_store_id", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset")
    )
    return ranked.join(offsets, ["product_id", "to_store_id"]).withColumn(
        "candidate_rank", (F.col("_offset") + F.col("_within")).cast("long")
    )


def transfer_candidates(
    excess: DataFrame, needed: DataFrame, lanes: DataFrame, max_distance_km: float | None = None
) -> DataFrame:
    """All usable donor-receiver pairs per product with their greedy ``candidate_rank``.

    Unknown distance sorts last and is reported as 0.
    """
    # The pairs feed both the per-receiver counts and the ranked rows; writing
    # them once keeps the candidate join from running twice.
    usable = usable_lanes(lanes, max_distance_km)
    pairs = cut_lineage(candidate_pairs(excess, needed, usable, lane_groups(usable)).drop("group_id"))
    ranked = _rank_candidates(pairs)
    return ranked.select(
        "product_id",
        "from_store_id",
        "to_store_id",
        "excess_units",
        "needed_units",
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
        "unit_cost",
        "candidate_rank",
    )


_GREEDY_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("from_store_id", T.LongType()),
        T.StructField("to_store_id", T.LongType()),
        T.StructField("excess_units", T.LongType()),
        T.StructField("needed_units", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("units", T.LongType()),
    ]
)


def greedy_order() -> list:
    """Need descending, receiver id, distance (unknown last), excess descending, donor id."""
    return [
        F.col("needed_units").desc(),
        F.col("to_store_id").asc(),
        F.col("distance_km").asc_nulls_last(),
        F.col("excess_units").desc(),
        F.col("from_store_id").asc(),
    ]


def _with_groups(df: DataFrame, groups: DataFrame, store_col: str) -> DataFrame:
    g = groups.select(F.col("store_id").alias(store_col), "group_id")
    return df.join(g, store_col, "left").withColumn(
        "group_id", F.coalesce("group_id", F.col(store_col))
    )


def _walk_beside_lanes(
    excess: DataFrame, needed: DataFrame, lanes: DataFrame, groups: DataFrame, members: DataFrame, most_worth: DataFrame | None
) -> DataFrame:
    """Greedy shipments of the stores in ``groups``; a group's products are dealt out to tasks, each with a copy of its lanes."""
    none = F.lit(0).cast("long")
    items = excess.filter("excess_units > 0").select("store_id", "product_id", "excess_units", none.alias("needed_units")).unionByName(
        needed.filter("needed_units > 0").select("store_id", "product_id", none.alias("excess_units"), "needed_units")
    )
    items = items.filter(F.col("product_id").isNotNull()).join(groups, "store_id")
    # Copies of lanes stay in proportion to the items, however wide the group.
    share = F.greatest(F.lit(TASK_ITEMS), F.col("members") * F.col("members") / 4)
    parts = F.broadcast(
        items.groupBy("group_id").agg(F.count("*").alias("n")).join(members, "group_id").select("group_id", F.ceil(F.col("n") / share).alias("parts"))
    )
    if most_worth is None:
        items = items.withColumn("buying_cost", F.lit(None).cast("double"))
    else:
        items = items.join(most_worth, "product_id", "left")
    items = items.join(parts, "group_id").withColumn("part", F.expr("pmod(xxhash64(product_id), parts)")).drop("parts")
    between = lanes.filter(F.col("from_store_id") != F.col("to_store_id"))
    copies = between.join(groups.withColumnRenamed("store_id", "from_store_id"), "from_store_id").join(parts, "group_id")
    copies = copies.select(F.col("group_id").alias("lane_group"), F.explode(F.expr("sequence(0, parts - 1)")).alias("lane_part"), *lanes.columns)
    beside = items.groupBy("group_id", "part").cogroup(copies.groupBy("lane_group", "lane_part"))
    return beside.applyInPandas(kernels.greedy_walk, _GREEDY_SCHEMA)


def _walk_candidates(
    excess: DataFrame, needed: DataFrame, lanes: DataFrame, groups: DataFrame, most_worth: DataFrame | None, most_claims: int
) -> DataFrame:
    """Greedy shipments found by listing every candidate, for groups of any width."""
    # What a lane is worth differs by product, so then a donor's reach isn't known beforehand.
    pairs = candidate_pairs(excess, needed, lanes, groups, largest_first=most_worth is None)
    if most_worth is not None:
        cheaper = F.coalesce(F.col("unit_cost") < F.col("buying_cost"), F.lit(True))
        pairs = pairs.join(most_worth, "product_id", "left").filter(cheaper)
    keys = ["product_id", "group_id"]
    pairs = cut_lineage(pairs.select(
        *keys, "from_store_id", "to_store_id", "excess_units", "needed_units", "distance_km", "unit_cost"
    ))
    sizes = pairs.groupBy(*keys).agg(F.count("*").alias("n"))
    return share_out(
        pairs, keys, greedy_order(), F.col("needed_units"), "excess_units", "needed_units",
        kernels.greedy_scan, _GREEDY_SCHEMA, sizes, most_claims,
    )


def greedy_plan(
    excess: DataFrame,
    needed: DataFrame,
    lanes: DataFrame,
    max_distance_km: float | None = None,
    groups: DataFrame | None = None,
    most_worth: DataFrame | None = None,
    most_claims: int = MOST_CLAIMS,
) -> DataFrame:
    """Greedy plan: largest needs first, nearest donors first, partial fills allowed.

    Each candidate in the greedy order ships min(remaining need, remaining
    excess). Products are walked beside the lanes of their lane group, so that
    candidates, of which there are far more than stores or lanes, never move between tasks.
    Groups so wide that a product may have over ``most_claims`` candidates are
    walked candidate by candidate, and where it has, shared out by many tasks. ``seq`` is then the shipment's position in the same
    order within its product, numbered receiver by receiver. ``groups`` maps stores to lane groups
    (``lane_groups(lanes)`` when not given). ``most_worth`` (``product_id``,
    ``buying_cost``) leaves out lanes that cost as much per unit or more.
    """
    if groups is None:
        groups = lane_groups(lanes)
    usable = usable_lanes(lanes, max_distance_km)
    # A group of n stores has fewer than n * n candidates of a product.
    members = groups.groupBy("group_id").agg(F.count("*").alias("members"))
    wide = F.col("members") * F.col("members") > most_claims
    widest = members.agg(F.max("members")).first()[0] or 0
    if widest * widest <= most_claims:
        shipments = _walk_beside_lanes(excess, needed, usable, groups, members, most_worth)
    else:
        narrow = groups.join(members.filter(~wide), "group_id", "left_semi")
        shipments = _walk_beside_lanes(excess, needed, usable, narrow, members, most_worth)
        far = groups.join(members.filter(wide), "group_id", "left_semi")
        excess, needed = [side.join(far, "store_id", "left_semi") for side in (excess, needed)]
        shipments = shipments.unionByName(_walk_candidates(excess, needed, usable, far, most_worth, most_claims))
    return _rank_candidates(cut_lineage(shipments)).select(
        "product_id",
        F.col("candidate_rank").alias("seq"),
        "from_store_id",
        "to_store_id",
        "units",
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
        (F.col("unit_cost") * F.col("units")).alias("transport_cost"),
    )


def buying_costs(products: DataFrame) -> DataFrame:
    """``product_id`` and ``buying_cost`` of the products with a known, positive cost."""
    known = products.filter((F.col("cost") > 0) & ~F.isnan("cost"))
    return known.select("product_id", F.col("cost").alias("buying_cost")).dropDuplicates(["product_id"])


def purchases(needed: DataFrame, plan: DataFrame, prices: DataFrame) -> DataFrame:
    """Per need: what the plan ships and at what cost, and what is left to buy (its cost null where unknown)."""
    shipped = plan.groupBy(F.col("to_store_id").alias("store_id"), "product_id").agg(
        F.sum("units").alias("shipped_units"), F.sum("transport_cost").alias("transport_cost")
    )
    rows = needed.filter("needed_units > 0").join(shipped, ["store_id", "product_id"], "left").join(prices, "product_id", "left")
    bought = F.col("needed_units") - F.coalesce("shipped_units", F.lit(0))
    return rows.select(
        "store_id",
        "product_id",
        "needed_units",
        F.coalesce("shipped_units", F.lit(0)).cast("long").alias("shipped_units"),
        F.coalesce("transport_cost", F.lit(0.0)).alias("transport_cost"),
        bought.alias("bought_units"),
        F.when(bought == 0, 0.0).otherwise(bought * F.col("buying_cost")).alias("purchase_cost"),
    )


def unmet_need(needed: DataFrame, plan: DataFrame) -> DataFrame:
    """Receivers whose need exceeds what the plan delivers, with the shortfall."""
    received = plan.groupBy(F.col("to_store_id").alias("store_id"), "product_id").agg(
        F.sum("units").alias("received")
    )
    return (
        needed.filter(F.col("needed_units") > 0)
        .join(received, ["store_id", "product_id"], "left")
        .select(
            "store_id",
            "product_id",
            "needed_units",
            F.coalesce("received", F.lit(0)).cast("long").alias("received"),
        )
        .withColumn("unmet_units", F.col("needed_units") - F.col("received"))
        .filter(F.col("unmet_units") > 0)
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Proposed transfers with exact repeats once and null units as 0."""
    return requests.distinct().withColumn("units", F.coalesce("units", F.lit(0).cast("long")))


def score_plans(plans: DataFrame, lanes: DataFrame) -> DataFrame:
    """Total cost per ``plan_name`` of any table of transfers, with fallback prices.

    Unit price: the lane's cost when known (0 included), else 1,000 per km,
    else 999,999 per unit. Also counts transfers and units.
    """
    priced = plans.join(clean_lanes(lanes), LANE_KEY, "left")
    price = fallback_unit_price("unit_cost", "distance_km", FALLBACK_UNIT_PRICE)
    return priced.groupBy("plan_name").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("units").cast("long").alias("units"),
        F.sum(F.col("units") * price).alias("total_cost"),
    )


def request_plan_costs(requests: DataFrame, lanes: DataFrame) -> DataFrame:
    """Each proposed plan's cost as submitted (exact repeats once, null units as 0), see ``score_plans``."""
    return score_plans(clean_requests(requests), lanes)


def price_plan(plan: DataFrame, lanes: DataFrame) -> DataFrame:
    """Adds ``distance_km`` (0 if unknown) and ``transport_cost`` (lane cost, else 1,000 per km, times units).

    A transfer with no lane at all is priced at 0.
    """
    base = plan.drop(*[c for c in ("distance_km", "transport_cost") if c in plan.columns])
    joined = base.join(clean_lanes(lanes), LANE_KEY, "left")
    distance = F.coalesce("distance_km", F.lit(0.0))
    return joined.withColumn("distance_km", distance).withColumn(
        "transport_cost",
        F.col("units") * F.coalesce(F.col("unit_cost"), F.lit(1000.0) * F.col("distance_km")),
    ).drop("unit_cost")


def request_plan_pricing(requests: DataFrame, lanes: DataFrame) -> DataFrame:
    kept = clean_requests(requests).filter(
        (F.col("units") > 0) & (F.col("from_store_id") != F.col("to_store_id"))
    )
    return price_plan(kept, lanes).select(
        "request_id",
        "plan_name",
        "product_id",
        "from_store_id",
        "to_store_id",
        "units",
        "distance_km",
        "transport_cost",
    )


_REPAIR_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("from_store_id", T.LongType()),
        T.StructField("to_store_id", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)


def repair_plan(requests: DataFrame, excess: DataFrame, needed: DataFrame, most_claims: int = MOST_CLAIMS) -> DataFrame:
    """Makes each proposed plan feasible, plan by plan and product by product in ``seq`` order.

    Self-transfers are dropped; units are capped by the donor's remaining
    excess and the receiver's remaining need (unknown or non-positive is 0);
    rows left without units are dropped. Repairing the output again changes nothing.

    Requests of one plan and product are walked in one task; a plan that asks for
    one product over ``most_claims`` times is shared out by many.
    """
    donor = excess.select(
        F.col("store_id").alias("from_store_id"),
        "product_id",
        F.col("excess_units").alias("donor_excess"),
    )
    receiver = needed.select(
        F.col("store_id").alias("to_store_id"),
        "product_id",
        F.greatest(F.col("needed_units"), F.lit(0)).alias("receiver_need"),
    )
    keys = ["plan_name", "product_id"]
    reqs = clean_requests(requests).select("request_id", *keys, "seq", "from_store_id", "to_store_id", "units")
    # A request without excess at its donor or need at its receiver ships nothing and takes nothing from others.
    rows = (
        reqs.filter((F.col("units") > 0) & (F.col("from_store_id") != F.col("to_store_id")))
        .join(donor.filter("donor_excess > 0"), ["from_store_id", "product_id"])
        .join(receiver.filter("receiver_need > 0"), ["to_store_id", "product_id"])
    )
    sizes = reqs.groupBy(*keys).agg(F.count("*").alias("n"))
    order = [F.col("seq"), F.col("request_id")]
    return share_out(
        rows, keys, order, F.col("units"), "donor_excess", "receiver_need", kernels.capacity_repair, _REPAIR_SCHEMA, sizes, most_claims
    )


def priced_plans(greedy: DataFrame, repaired: DataFrame, lanes: DataFrame) -> DataFrame:
    """The greedy plan (``plan_name`` 'greedy') and every repaired proposal, priced alike."""
    g = greedy.select(
        F.lit("greedy").alias("plan_name"),
        F.lit(None).cast("long").alias("request_id"),
        "product_id",
        "seq",
        "from_store_id",
        "to_store_id",
        "units",
        "distance_km",
        "transport_cost",
    )
    r = price_plan(repaired, lanes).select(*PRICED_COLUMNS)
    return g.unionByName(r)


def name_plan(plan: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``from_store_name``, ``to_store_name`` and ``product_name`` exactly as stored."""
    names = stores.select("store_id", "store_name").dropDuplicates(["store_id"])
    pnames = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return (
        plan.join(
            names.select(F.col("store_id").alias("from_store_id"), F.col("store_name").alias("from_store_name")),
            "from_store_id",
            "left",
        )
        .join(
            names.select(F.col("store_id").alias("to_store_id"), F.col("store_name").alias("to_store_name")),
            "to_store_id",
            "left",
        )
        .join(pnames, "product_id", "left")
    )


def plan_by_group(plan: DataFrame, needed: DataFrame, groups: DataFrame) -> DataFrame:
    """Per lane-connected store group: stores, receivers, need, shipped units, unmet need, transfers and cost.

    A store with no lane forms a group of its own. Everything is an aggregate
    keyed by group; the group map has one row per store.
    """
    members = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("stores"))
    need = _with_groups(
        needed.filter(F.col("needed_units") > 0).select(F.col("store_id").alias("to_store_id"), "needed_units"),
        groups,
        "to_store_id",
    ).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("receivers"), F.sum("needed_units").cast("long").alias("needed_units")
    )
    shipped = _with_groups(plan, groups, "to_store_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("units").cast("long").alias("shipped_units"),
        F.sum("transport_cost").alias("total_cost"),
    )
    out = need.join(shipped, "group_id", "full_outer").join(members, "group_id", "left")
    return out.select(
        "group_id",
        F.coalesce("stores", F.lit(1)).cast("long").alias("stores"),
        F.coalesce("receivers", F.lit(0)).cast("long").alias("receivers"),
        F.coalesce("needed_units", F.lit(0)).cast("long").alias("needed_units"),
        F.coalesce("shipped_units", F.lit(0)).cast("long").alias("shipped_units"),
        (F.coalesce("needed_units", F.lit(0)) - F.coalesce("shipped_units", F.lit(0))).cast("long").alias("unmet_units"),
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
    )
