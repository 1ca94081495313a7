"""Plan evaluation: stock after shipping, status changes, KPIs, impact, comparison and winner selection.

Plans are applied through their legs (units out of the origin, into the
destination) aggregated per (store, product); only the items a plan touches
are re-classified, so comparing many plans never multiplies the item table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockshift.operators.analysis import MAX_DAYS, MIN_DAYS, PAIR, status_expr
from stockshift.session import cut_lineage

KPI_METRICS = [
    "excess_items",
    "needed_items",
    "balanced_items",
    "mean_days",
    "std_days",
    "turnover",
    "total_value",
    "excess_value",
]


def plan_legs(plan: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Units out and in per (store, product) (and ``keys``, e.g. ``plan_name``)."""
    keys = keys or []
    out_leg = plan.select(
        *keys,
        F.col("from_store_id").alias("store_id"),
        "product_id",
        F.col("units").alias("units_out"),
        F.lit(0).cast("long").alias("units_in"),
    )
    in_leg = plan.select(
        *keys,
        F.col("to_store_id").alias("store_id"),
        "product_id",
        F.lit(0).cast("long").alias("units_out"),
        F.col("units").alias("units_in"),
    )
    return (
        out_leg.unionByName(in_leg)
        .groupBy(*keys, *PAIR)
        .agg(F.sum("units_out").alias("units_out"), F.sum("units_in").alias("units_in"))
    )


def apply_plan(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Stock after the plan ships: stock - units out + units in, with no floor at 0.

    Legs whose (store, product) has no item are ignored.
    """
    legs = plan_legs(plan)
    return (
        items.select(*PAIR, "current_stock")
        .join(legs, PAIR, "left")
        .select(
            *PAIR,
            "current_stock",
            F.coalesce("units_out", F.lit(0)).cast("long").alias("units_out"),
            F.coalesce("units_in", F.lit(0)).cast("long").alias("units_in"),
        )
        .withColumn("new_stock", F.col("current_stock") - F.col("units_out") + F.col("units_in"))
    )


def post_transfer_status(
    classified: DataFrame, plan: DataFrame, min_days: float = MIN_DAYS, max_days: float = MAX_DAYS
) -> DataFrame:
    """Re-classifies each item on its stock after the plan, with the same thresholds and rate."""
    legs = plan_legs(plan)
    joined = classified.join(legs, PAIR, "left")
    new_stock = (
        F.col("current_stock")
        - F.coalesce("units_out", F.lit(0))
        + F.coalesce("units_in", F.lit(0))
    )
    post_days = F.col("new_stock") / F.col("avg_daily_sales")
    return (
        joined.withColumn("new_stock", new_stock.cast("double"))
        .withColumn("post_days_of_inventory", post_days)
        .withColumn(
            "post_inventory_status",
            status_expr(F.col("new_stock"), F.col("post_days_of_inventory"), min_days, max_days),
        )
        .drop("units_out", "units_in")
    )


def _unit_costs(products: DataFrame | None) -> DataFrame | None:
    if products is None:
        return None
    return products.select("product_id", F.col("cost").alias("_unit_cost")).dropDuplicates(["product_id"])


def inventory_kpis(
    classified: DataFrame,
    products: DataFrame | None = None,
    stock: str = "current_stock",
    days: str = "days_of_inventory",
    status: str = "inventory_status",
) -> DataFrame:
    """One row of network indicators over the items.

    Counts per status; mean and sample std of cover; ``turnover = 365 / mean``
    (0 when the mean is not positive); stock value at the product's unit cost
    and the value of the Excess items' whole stock. Without products the
    values are unit counts; an unknown product or null cost adds 0.
    """
    costs = _unit_costs(products)
    df = classified
    if costs is not None:
        df = df.join(costs, "product_id", "left")
        value = F.col(stock) * F.coalesce(F.col("_unit_cost"), F.lit(0.0))
    else:
        value = F.col(stock)
    agg = df.agg(
        F.count_if(F.col(status) == "Excess").alias("excess_items"),
        F.count_if(F.col(status) == "Needed").alias("needed_items"),
        F.count_if(F.col(status) == "Balanced").alias("balanced_items"),
        F.avg(days).alias("mean_days"),
        F.stddev_samp(days).alias("std_days"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum(F.when(F.col(status) == "Excess", value)), F.lit(0.0)).alias("excess_value"),
    )
    return agg.withColumn(
        "turnover",
        F.when(F.col("mean_days") > 0, F.lit(365.0) / F.col("mean_days")).otherwise(F.lit(0.0)),
    ).select(*KPI_METRICS)


def plan_totals(plan: DataFrame) -> DataFrame:
    """One row: transfers, units, total cost and cost per unit (0 when no units)."""
    return plan.agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("transport_cost"), F.lit(0.0)).alias("total_cost"),
    ).withColumn(
        "cost_per_unit",
        F.when(F.col("units") == 0, F.lit(0.0)).otherwise(F.col("total_cost") / F.col("units")),
    )


def _pct_change(after: Column, before: Column, sign: int = 1) -> Column:
    return F.when(before > 0, F.lit(100.0) * sign * (after - before) / before).otherwise(F.lit(0.0))


def plan_impact(post: DataFrame, plan: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """26 metrics as ``(section, metric, value)``: before, after, improvement and plan.

    ``post`` is ``post_transfer_status`` output. Each section is a one-row
    aggregate; the rows are joined side by side and unpivoted.
    """
    before = inventory_kpis(post, products).select(*[F.col(m).alias(f"b_{m}") for m in KPI_METRICS])
    after = inventory_kpis(
        post, products, stock="new_stock", days="post_days_of_inventory", status="post_inventory_status"
    ).select(*[F.col(m).alias(f"a_{m}") for m in KPI_METRICS])
    totals = plan_totals(plan).select(*[F.col(c).alias(f"p_{c}") for c in ["transfers", "units", "total_cost", "cost_per_unit"]])
    wide = before.crossJoin(after).crossJoin(totals)
    b, a = (lambda m: F.col(f"b_{m}")), (lambda m: F.col(f"a_{m}"))
    metrics: list[tuple[str, str, Column]] = []
    metrics += [("before", m, b(m)) for m in KPI_METRICS]
    metrics += [("after", m, a(m)) for m in KPI_METRICS]
    metrics += [
        ("improvement", "excess_items_reduction", b("excess_items") - a("excess_items")),
        ("improvement", "needed_items_reduction", b("needed_items") - a("needed_items")),
        ("improvement", "excess_value_reduction", b("excess_value") - a("excess_value")),
        ("improvement", "balanced_items_increase", a("balanced_items") - b("balanced_items")),
        ("improvement", "turnover_change_pct", _pct_change(a("turnover"), b("turnover"))),
        ("improvement", "std_reduction_pct", _pct_change(a("std_days"), b("std_days"), sign=-1)),
    ]
    metrics += [("plan", c, F.col(f"p_{c}")) for c in ["transfers", "units", "total_cost", "cost_per_unit"]]
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("section"), F.lit(m).alias("metric"), v.cast("double").alias("value"))
            for s, m, v in metrics
        ]
    )
    return wide.select(F.inline(rows))


def plan_summary(priced: DataFrame) -> DataFrame:
    """Per plan: transfers, units, cost, cost per unit, units and cost per transfer, mean distance."""
    return (
        priced.groupBy("plan_name")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("units").cast("long").alias("units"),
            F.sum("transport_cost").alias("total_cost"),
            F.avg("distance_km").alias("mean_distance_km"),
        )
        .select(
            "plan_name",
            "transfers",
            "units",
            "total_cost",
            F.expr("try_divide(total_cost, units)").alias("cost_per_unit"),
            (F.col("units") / F.col("transfers")).alias("units_per_transfer"),
            (F.col("total_cost") / F.col("transfers")).alias("cost_per_transfer"),
            "mean_distance_km",
        )
    )


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``group`` with linear interpolation (position p x (n - 1)).

    Rows are ranked by (group, value) with the distributed ``global_rank``; a
    group's offset (the rows of earlier groups) turns that into a rank inside
    the group. Only the rows at the wanted positions are kept and
    interpolated, so no group's values are gathered in one task. Returns one
    row per group with columns ``q0, q1, ...`` in the order of ``probs``.
    """
    rows = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = global_rank(rows, [F.col("_g").asc(), F.col("_v").asc()], name="_r")
    sizes = ranked.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.min("_r").alias("_first"))
    wanted = sizes.select(
        "_g",
        "_n",
        "_first",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_q"), (F.lit(p) * (F.col("_n") - 1)).alias("_pos"))
                    for i, p in enumerate(probs)
                ]
            )
        ),
    ).select(
        "_g",
        "_q",
        "_pos",
        (F.col("_first") + F.floor("_pos")).cast("long").alias("_lo"),
        (F.col("_first") + F.ceil("_pos")).cast("long").alias("_hi"),
    )
    at = ranked.select("_g", "_r", "_v")
    lo = at.select("_g", F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = at.select("_g", F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    picked = wanted.join(lo, ["_g", "_lo"]).join(hi, ["_g", "_hi"]).select(
        "_g",
        "_q",
        (F.col("_vlo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_vhi") - F.col("_vlo"))).alias("_x"),
    )
    return picked.groupBy(F.col("_g").alias(group)).pivot("_q", list(range(len(probs)))).agg(F.first("_x")).select(
        group, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]
    )


def plan_statistics(priced: DataFrame) -> DataFrame:
    """Per plan: distinct products and stores; min, max, mean of units and cost; exact cost quartiles."""
    quartiles = grouped_quantiles(priced, "plan_name", "transport_cost", [0.25, 0.5, 0.75])
    stats = priced.groupBy("plan_name").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("from_store_id").alias("origins"),
        F.count_distinct("to_store_id").alias("destinations"),
        F.min("units").cast("long").alias("units_min"),
        F.max("units").cast("long").alias("units_max"),
        F.avg("units").alias("units_mean"),
        F.min("transport_cost").alias("cost_min"),
        F.max("transport_cost").alias("cost_max"),
        F.avg("transport_cost").alias("cost_mean"),
    )
    return stats.join(quartiles, "plan_name", "left").select(
        "plan_name",
        "products",
        "origins",
        "destinations",
        "units_min",
        "units_max",
        "units_mean",
        "cost_min",
        "cost_max",
        "cost_mean",
        F.col("q0").alias("cost_q1"),
        F.col("q1").alias("cost_median"),
        F.col("q2").alias("cost_q3"),
    )


def approx_cost_quartiles(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per plan: exact row count and approximate cost quartiles (actual costs within n/accuracy ranks)."""
    q = F.percentile_approx("transport_cost", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("plan_name").agg(F.count(F.lit(1)).alias("transfers"), q.alias("_q")).select(
        "plan_name",
        "transfers",
        F.col("_q")[0].alias("cost_q1"),
        F.col("_q")[1].alias("cost_median"),
        F.col("_q")[2].alias("cost_q3"),
    )


def zero_cost_transfers(priced: DataFrame) -> DataFrame:
    return priced.filter(F.col("transport_cost") == 0)


def compare_plans(priced: DataFrame, timings: DataFrame | None = None) -> DataFrame:
    """Summary figures with the number of products and of stores (origins and destinations) per plan.

    ``timings`` (``plan_name``, ``run_seconds``), when given, adds each planner's run time.
    """
    involved = priced.select(
        "plan_name", "product_id", F.explode(F.array("from_store_id", "to_store_id")).alias("store_id")
    ).groupBy("plan_name").agg(
        F.count_distinct("product_id").alias("products_involved"),
        F.count_distinct("store_id").alias("stores_involved"),
    )
    out = plan_summary(priced).join(involved, "plan_name").select(
        "plan_name",
        "transfers",
        "units",
        "total_cost",
        "cost_per_unit",
        "mean_distance_km",
        "products_involved",
        "stores_involved",
    )
    if timings is not None:
        out = out.join(timings.select("plan_name", "run_seconds"), "plan_name", "left")
    return out


def balance_gain(classified: DataFrame, plans: DataFrame, min_days=MIN_DAYS, max_days=MAX_DAYS) -> DataFrame:
    """Per plan: Balanced items after shipping it minus before.

    Only the items a plan touches can change status, so the plans' legs are
    joined to the items they name and nothing else is re-classified.
    """
    legs = plan_legs(plans, keys=["plan_name"])
    touched = legs.join(
        classified.select(*PAIR, "current_stock", "avg_daily_sales", "inventory_status"), PAIR
    )
    new_stock = F.col("current_stock") - F.col("units_out") + F.col("units_in")
    after = status_expr(new_stock, new_stock / F.col("avg_daily_sales"), min_days, max_days)
    delta = (after == "Balanced").cast("long") - (F.col("inventory_status") == "Balanced").cast("long")
    return touched.groupBy("plan_name").agg(F.sum(delta).cast("long").alias("delta_balanced"))


def severity(share: Column) -> Column:
    """``HIGH`` when more than 40% of items are out of balance, ``MEDIUM`` above 20%, else ``LOW``."""
    return F.when(share > 0.4, F.lit("HIGH")).when(share > 0.2, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def _mark_best(df: DataFrame, score: str = "score") -> DataFrame:
    """``is_best`` on the highest score; ties go to 'greedy', then the smaller plan name.

    The window spans one row per plan, a handful of rows.
    """
    w = Window.orderBy(
        F.col(score).desc(), (F.col("plan_name") != "greedy").cast("int"), F.col("plan_name")
    )
    return df.withColumn("is_best", F.row_number().over(w) == 1)


def best_plan_weighted(summary: DataFrame, gains: DataFrame, plan_names: DataFrame) -> DataFrame:
    """Weighted score: 10 + max(0, 100 - cost/unit / 10000) + 2 x balance gain + min(units/transfer / 10, 20).

    A plan without rows scores 0 with a gain of 0.
    """
    scored = (
        plan_names.join(summary, "plan_name", "left")
        .join(gains, "plan_name", "left")
        .withColumn(
            "delta_balanced",
            F.when(F.col("transfers").isNull(), F.lit(0)).otherwise(F.coalesce("delta_balanced", F.lit(0))).cast("long"),
        )
    )
    score = (
        F.lit(10.0)
        + F.greatest(F.lit(0.0), F.lit(100.0) - F.col("cost_per_unit") / 10000.0)
        + 2.0 * F.col("delta_balanced")
        + F.least(F.col("units_per_transfer") / 10.0, F.lit(20.0))
    )
    scored = scored.withColumn(
        "score", F.when(F.col("transfers").isNull(), F.lit(0.0)).otherwise(score)
    )
    return _mark_best(scored.select("plan_name", "delta_balanced", "score"))


def best_plan_composite(summary: DataFrame, gains: DataFrame) -> DataFrame:
    """Composite score 1/(1 + cost/1000) + gain/100 + 1/(1 + transfers/10) among plans with rows."""
    scored = summary.join(gains, "plan_name", "left").withColumn(
        "delta_balanced", F.coalesce("delta_balanced", F.lit(0)).cast("long")
    )
    score = (
        F.lit(1.0) / (1.0 + F.col("total_cost") / 1000.0)
        + F.col("delta_balanced") / 100.0
        + F.lit(1.0) / (1.0 + F.col("transfers") / 10.0)
    )
    return _mark_best(
        scored.select("plan_name", "total_cost", "transfers", "delta_balanced", score.alias("score"))
    )


def best_plan_cheapest(summary: DataFrame) -> DataFrame:
    """The non-empty plan with the lowest total cost; ties to 'greedy', then the smaller name."""
    return (
        summary.orderBy(
            F.col("total_cost").asc(), (F.col("plan_name") != "greedy").cast("int"), F.col("plan_name")
        )
        .limit(1)
        .select("plan_name", "transfers", "units", "total_cost")
    )


def executive_summary(classified: DataFrame, composite: DataFrame) -> DataFrame:
    """One row: size of the network, items per status, how severe the imbalance is, and the composite winner, if any."""
    counts = classified.agg(
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.col("inventory_status") == "Excess").alias("excess_items"),
        F.count_if(F.col("inventory_status") == "Needed").alias("needed_items"),
        F.count_if(F.col("inventory_status") == "Balanced").alias("balanced_items"),
        F.count(F.lit(1)).alias("items"),
    )
    # Without items there is no share, and nothing is out of balance.
    share = F.try_divide(F.col("excess_items") + F.col("needed_items"), "items")
    best = composite.filter("is_best").select(
        F.col("plan_name").alias("best_plan"),
        F.col("transfers").alias("best_transfers"),
        F.col("total_cost").alias("best_cost"),
        F.col("delta_balanced").alias("best_delta_balanced"),
    )
    return counts.join(best, how="left").select(
        "stores",
        "products",
        "excess_items",
        "needed_items",
        "balanced_items",
        F.round(F.try_divide(F.lit(100.0) * F.col("excess_items"), "items"), 1).alias("excess_pct"),
        severity(share).alias("severity"),
        "best_plan",
        "best_transfers",
        "best_cost",
        "best_delta_balanced",
    )


def lost_sales(demand: DataFrame, stock: DataFrame, products: DataFrame, horizon: int = 14) -> DataFrame:
    """Items that run out within ``horizon`` days, before or after a plan ships, and what the plan saves.

    ``demand`` has the ``forecast_units_horizon`` of each item and ``stock`` its
    ``current_stock`` and ``new_stock`` (see ``apply_plan``); negative stock is
    none. ``saved_revenue`` is negative where a donor gives away what it would
    have sold, and null for an unknown product.
    """
    prices = products.select("product_id", "price").dropDuplicates(["product_id"])
    items = stock.join(demand.filter("forecast_units_horizon > 0"), ["store_id", "product_id"]).join(prices, "product_id", "left")
    wanted = F.col("forecast_units_horizon")
    for column, suffix in (("current_stock", ""), ("new_stock", "_after")):
        on_hand = F.greatest(F.col(column), F.lit(0.0))
        missing = wanted - on_hand
        items = items.withColumn(f"lost_units{suffix}", F.when(missing < 1e-6, 0.0).otherwise(missing))
        items = items.withColumn(f"days_left{suffix}", on_hand / (wanted / horizon))
    return items.filter("lost_units > 0 OR lost_units_after > 0").select(
        "store_id", "product_id", "days_left", "days_left_after", "lost_units", "lost_units_after",
        ((F.col("lost_units") - F.col("lost_units_after")) * F.col("price")).alias("saved_revenue"),
    )


def plan_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per product, origin and destination: the units in both plans and whether the transfer is new, dropped, changed or the same."""
    keys = ["product_id", "from_store_id", "to_store_id"]
    units = lambda plan, name: plan.groupBy(*keys).agg(F.sum("units").alias(name))
    both = units(previous, "previous_units").join(units(current, "current_units"), keys, "full_outer")
    before, now = F.col("previous_units"), F.col("current_units")
    change = F.when(before.isNull(), "added").when(now.isNull(), "dropped").when(before != now, "changed").otherwise("same")
    return both.withColumn("change", change).fillna(0, ["previous_units", "current_units"])


def global_rank(df: DataFrame, order: list[Column], name: str = "priority", partitions: int | None = None) -> DataFrame:
    """Numbers all rows 1..n by ``order`` without moving them into one task.

    Rows are range-partitioned on the order and sorted within each partition;
    each partition's row count becomes an offset (one row per partition), and
    a row's rank is its partition's offset plus its position inside it. The
    order must be total (end with key columns) for the ranks to be unique.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # The id's lower 33 bits are the row's position within its partition. The
    # tagged rows are checkpointed so that counting and numbering see the same
    # partitioning even if a task is re-run.
    tagged = cut_lineage(tagged.withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name), *df.columns
    )


def top_transfers(plan: DataFrame, by: str = "units", k: int = 10) -> DataFrame:
    """The ``k`` largest transfers by ``by`` (units or transport_cost), ties by product and seq, ranked 1..k."""
    from stockshift.operators.analysis import top_k

    return top_k(plan, [F.col(by).desc(), F.col("product_id").asc(), F.col("seq").asc()], k)


def prioritized_plan(plan: DataFrame, stores: DataFrame, products: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """The plan with store and product names, numbered 1..n as ``priority`` (dearest first by default).

    The numbering is a distributed rank (``global_rank``), never a single-task sort.
    """
    from stockshift.operators.planning import name_plan

    order = order or [F.col("transport_cost").desc(), F.col("product_id").asc(), F.col("seq").asc()]
    return global_rank(name_plan(plan, stores, products), order)
