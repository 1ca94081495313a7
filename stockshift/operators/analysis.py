"""Sales and inventory analysis: daily sales, stock cover, velocity and classification.

All operators here are joins and hash aggregates keyed by ``(store_id, product_id)``;
the partial (map-side) aggregate runs before every shuffle, and the sales
aggregate and the stock aggregate hash-partition on the same keys so their join
needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockshift.functions.columns import as_id, nan_to_zero, trunc_long
from stockshift.session import cut_lineage

PAIR = ["store_id", "product_id"]
DAY_KEY = ["date", "store_id", "product_id"]

# Rate used when a pair's mean daily sales is zero or it never sold.
ZERO_RATE = 0.01
MIN_DAYS = 7
MAX_DAYS = 21

STATUSES = ["Excess", "Needed", "Balanced"]

# Sales lines that one task sorts, give or take a pair.
TASK_LINES = 500_000


def _max_struct(*cols: Column) -> Column:
    return F.max(F.struct(*cols))


def by_pair(sales: DataFrame, task_lines: int = TASK_LINES) -> DataFrame:
    """The lines dealt out by (store, product), in as many tasks as their number asks for.

    Lines compress so well that partitions sized by their bytes hold millions of
    them, and a task's memory would grow with the table.
    """
    tasks = -(-sales.count() // task_lines)
    return sales.repartition(tasks, *PAIR) if tasks > 1 else sales.repartition(*PAIR)


def daily_sales(sales: DataFrame, money: bool = True) -> DataFrame:
    """One row per (date, store_id, product_id): the line with the latest ``recorded_at``.

    A correction line repeats the key with a later load time and replaces the
    earlier one; on a tie the largest quantity wins. Null or NaN quantity and
    null revenue or cost count as 0. Written as a max over an ordered struct.
    ``money=False`` leaves revenue and cost out of the shuffle and the result.
    """
    amounts = ["revenue", "cost"] if money else []
    # Keys are nearly unique (repeats and corrections are rare), so a map-side
    # partial aggregate saves little; shuffling the lines once by (store,
    # product) instead lets this aggregate and every later per-pair aggregate
    # and join reuse that partitioning without another exchange. Grouped by pair
    # first, the days come out in the order that windows over a pair need.
    latest = by_pair(sales).groupBy(*PAIR, "date").agg(
        _max_struct(
            F.col("recorded_at"),
            nan_to_zero("quantity").alias("quantity"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in amounts],
        ).alias("r")
    )
    return latest.select(*DAY_KEY, *[f"r.{c}" for c in ("quantity", *amounts, "recorded_at")])


def current_stock(inventory: DataFrame) -> DataFrame:
    """One item per (store_id, product_id): stock of the latest count, largest on a tie.

    Ids written as floats are cast to integers; null or NaN stock counts as 0.
    ``snapshot_rows`` counts the pair's input rows, repeats included.
    """
    latest = (
        inventory.select(
            as_id("store_id").alias("store_id"),
            as_id("product_id").alias("product_id"),
            nan_to_zero("current_stock").alias("current_stock"),
            F.col("last_updated"),
        )
        .groupBy(*PAIR)
        .agg(
            _max_struct(F.col("last_updated"), F.col("current_stock")).alias("r"),
            F.count(F.lit(1)).alias("snapshot_rows"),
        )
    )
    return latest.select(
        *PAIR,
        F.col("r.current_stock").alias("current_stock"),
        F.col("r.last_updated").alias("last_updated"),
        "snapshot_rows",
    )


def enrich(daily: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Adds the store's ``city`` and the product's ``category`` as stored; unknown ids give null.

    Both dimensions are one row per id, so the joins never multiply rows.
    """
    cities = stores.select("store_id", "city").dropDuplicates(["store_id"])
    categories = products.select("product_id", "category").dropDuplicates(["product_id"])
    return daily.join(cities, "store_id", "left").join(categories, "product_id", "left")


def sales_metrics(daily: DataFrame) -> DataFrame:
    """Per pair: quantity sum, mean, sample std (0 for one row), count and cv; revenue sum and mean."""
    agg = daily.groupBy(*PAIR).agg(
        F.sum("quantity").alias("quantity_sum"),
        F.avg("quantity").alias("quantity_mean"),
        F.coalesce(F.stddev_samp("quantity"), F.lit(0.0)).alias("quantity_std"),
        F.count(F.lit(1)).alias("quantity_count"),
        F.sum("revenue").alias("revenue_sum"),
        F.avg("revenue").alias("revenue_mean"),
    )
    return agg.withColumn(
        "quantity_cv",
        F.when(F.col("quantity_mean") == 0, F.lit(0.0)).otherwise(
            F.col("quantity_std") / F.col("quantity_mean")
        ),
    )


def _latest_date(df: DataFrame, column: str = "date") -> DataFrame:
    """A one-row frame with the latest date of ``df``; joined with a broadcast cross join."""
    return df.agg(F.max(column).alias("_latest_date"))


def sales_recency(sales: DataFrame) -> DataFrame:
    """Last sale date per pair and the days from it to the latest date in the data (not today)."""
    last = sales.groupBy(*PAIR).agg(F.max("date").alias("last_sale_date"))
    return last.crossJoin(F.broadcast(_latest_date(sales))).select(
        *PAIR,
        "last_sale_date",
        F.datediff("_latest_date", "last_sale_date").cast("long").alias("days_since_last_sale"),
    )


def daily_rate(mean: Column) -> Column:
    m = F.coalesce(mean, F.lit(0.0))
    return F.when(m == 0, F.lit(ZERO_RATE)).otherwise(m)


def stock_cover(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Days of stock cover per item: stock / mean daily-sales quantity (0.01 when 0 or unsold).

    Items without sales keep zero metrics and null recency; pairs sold but not
    stocked are absent. The latest date comes from the raw ``sales`` lines, so
    only the daily figures need a shuffle of them.
    """
    stats = daily_sales(sales, money=False).groupBy(*PAIR).agg(
        F.sum("quantity").alias("quantity_sum"),
        F.count(F.lit(1)).alias("quantity_count"),
        F.avg("quantity").alias("quantity_mean"),
        F.max("date").alias("last_sale_date"),
    )
    joined = (
        items.select(*PAIR, "current_stock")
        .join(stats, PAIR, "left")
        .crossJoin(F.broadcast(_latest_date(sales)))
    )
    rate = daily_rate(F.col("quantity_mean"))
    return joined.select(
        *PAIR,
        "current_stock",
        F.coalesce("quantity_sum", F.lit(0.0)).alias("quantity_sum"),
        F.coalesce("quantity_count", F.lit(0).cast("long")).alias("quantity_count"),
        "last_sale_date",
        F.datediff("_latest_date", "last_sale_date").cast("long").alias("days_since_last_sale"),
        rate.alias("avg_daily_sales"),
        (F.col("current_stock") / rate).alias("days_of_inventory"),
    )


def exact_median(df: DataFrame, column: str, accuracy: int = 100_000, checkpoint: bool = True) -> float | None:
    """The exact median of a numeric column (mean of the two middle values for an even count).

    No task ever holds the whole column. One pass counts the values and finds
    an approximate bracket around the middle ranks; a second pass counts the
    values below the bracket as one row and the values inside it (about
    6 n / accuracy rows, ties collapsed to one row per value), and ranks those
    rows in one small window. If the bracket misses the middle ranks it is
    widened and the second pass repeated. The column is checkpointed first so
    the passes read it, not its lineage (``checkpoint=False`` when ``df`` is
    already a written table). Returns None when there are no values.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if checkpoint:
        values = cut_lineage(values)
    margin = 3.0 / accuracy
    while True:
        lo_p, hi_p = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
        head = values.agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [lo_p, hi_p], accuracy).alias("b")
        ).first()
        n = head["n"]
        if n == 0:
            return None
        k1, k2 = (n - 1) // 2, n // 2
        lo = head["b"][0] if lo_p > 0.0 else None
        hi = head["b"][1] if hi_p < 1.0 else None
        window = values if hi is None else values.filter(F.col("v") <= hi)
        # Values below the bracket collapse into one row with a null key, ranked first.
        key = F.col("v") if lo is None else F.when(F.col("v") >= lo, F.col("v"))
        counts = window.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("c"))
        upto = F.sum("c").over(Window.orderBy(F.col("k").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
        ranked = counts.select("k", upto.alias("upto"))
        # ``upto`` counts the values <= k; the value at 0-based rank r is the first k with upto > r.
        picks = ranked.agg(
            F.min(F.when(F.col("upto") > k1, F.col("k"))).alias("a"),
            F.min(F.when(F.col("upto") > k2, F.col("k"))).alias("b"),
            F.coalesce(F.max(F.when(F.col("k").isNull(), F.col("upto"))), F.lit(0)).alias("below"),
            F.max("upto").alias("top"),
        ).first()
        if picks["below"] <= k1 and picks["top"] > k2 and picks["a"] is not None and picks["b"] is not None:
            return (picks["a"] + picks["b"]) / 2.0
        margin *= 4


def sales_velocity(cover: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """``Fast`` when an item's rate is at or above the median rate over all items, else ``Slow``.

    The exact median interpolates between the two middle values and is found
    without gathering the rates in one task (``exact_median``).
    ``approximate=True`` uses ``percentile_approx`` instead, which returns an
    actual rate within ``n / accuracy`` ranks of the middle in one pass.
    """
    rates = cover.select(*PAIR, F.col("avg_daily_sales").alias("rate"))
    if not approximate:
        rates = cut_lineage(rates)
    if approximate:
        median = rates.agg(F.percentile_approx("rate", 0.5, accuracy).alias("median_rate"))
    else:
        value = exact_median(rates, "rate", checkpoint=False)
        median = cover.sparkSession.createDataFrame([(value,)], "median_rate double")
    return rates.crossJoin(F.broadcast(median)).select(
        *PAIR,
        "rate",
        "median_rate",
        F.when(F.col("rate") >= F.col("median_rate"), F.lit("Fast"))
        .otherwise(F.lit("Slow"))
        .alias("sales_velocity"),
    )


def status_expr(stock: Column, days: Column, min_days: float, max_days: float) -> Column:
    """``Needed`` below ``min_days`` of cover; ``Excess`` above ``max_days`` with stock; else ``Balanced``."""
    return (
        F.when(days < min_days, F.lit("Needed"))
        .when((days > max_days) & (stock > 0), F.lit("Excess"))
        .otherwise(F.lit("Balanced"))
    )


def classify_inventory(cover: DataFrame, min_days: float = MIN_DAYS, max_days: float = MAX_DAYS) -> DataFrame:
    """Adds ``inventory_status`` and the units above or below target.

    ``excess_units = trunc(stock - trunc(max_days * rate))`` for Excess rows and
    ``needed_units = trunc(min_days * rate - stock)`` for Needed rows, each 0
    elsewhere; a Needed row may need 0 or even negative units.
    """
    if min_days > max_days:
        raise ValueError("min_days must not exceed max_days")
    stock, rate, days = F.col("current_stock"), F.col("avg_daily_sales"), F.col("days_of_inventory")
    status = status_expr(stock, days, min_days, max_days)
    return cover.withColumn("inventory_status", status).withColumns(
        {
            "excess_units": F.when(
                F.col("inventory_status") == "Excess",
                trunc_long(stock - trunc_long(F.lit(float(max_days)) * rate)),
            ).otherwise(F.lit(0).cast("long")),
            "needed_units": F.when(
                F.col("inventory_status") == "Needed",
                trunc_long(F.lit(float(min_days)) * rate - stock),
            ).otherwise(F.lit(0).cast("long")),
        }
    )


def analyze(inventory: DataFrame, sales: DataFrame, min_days=MIN_DAYS, max_days=MAX_DAYS) -> DataFrame:
    """Raw inventory and sales to the classified analysis table (one row per item)."""
    return classify_inventory(stock_cover(current_stock(inventory), sales), min_days, max_days)


def excess_inventory(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("inventory_status") == "Excess").select(*PAIR, "excess_units")


def needed_inventory(classified: DataFrame) -> DataFrame:
    """Needed rows, including those that need 0 or fewer units."""
    return classified.filter(F.col("inventory_status") == "Needed").select(*PAIR, "needed_units")


def imbalance_summary(classified: DataFrame) -> DataFrame:
    s = classified.agg(
        F.count_if(F.col("inventory_status") == "Excess").alias("excess_items"),
        F.count_if(F.col("inventory_status") == "Needed").alias("needed_items"),
        F.count_if(F.col("inventory_status") == "Balanced").alias("balanced_items"),
        F.coalesce(F.sum("excess_units"), F.lit(0)).cast("long").alias("total_excess_units"),
        F.coalesce(F.sum("needed_units"), F.lit(0)).cast("long").alias("total_needed_units"),
    )
    return s.withColumn(
        "excess_to_needed_ratio",
        F.when(F.col("total_needed_units") == 0, F.lit(0.0)).otherwise(
            F.col("total_excess_units") / F.col("total_needed_units")
        ),
    )


def status_breakdown(classified: DataFrame, by: str) -> DataFrame:
    """Zero-filled item counts per status for each value of ``by``; null keys are left out.

    Conditional counts instead of ``pivot`` keep it one aggregate with known columns.
    """
    return (
        classified.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            *[
                F.count_if(F.col("inventory_status") == s).alias(s.lower())
                for s in STATUSES
            ]
        )
    )


def status_distribution(classified: DataFrame) -> DataFrame:
    counts = classified.groupBy("inventory_status").agg(F.count(F.lit(1)).alias("items"))
    total = counts.agg(F.sum("items").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "inventory_status", "items", (F.lit(100.0) * F.col("items") / F.col("_total")).alias("pct")
    )


def product_imbalance(classified: DataFrame) -> DataFrame:
    """Per product: units and store counts on each side; ``unit_ratio`` null when nothing is needed."""
    agg = classified.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("inventory_status") == "Excess", F.col("excess_units"))), F.lit(0))
        .cast("long")
        .alias("excess_units"),
        F.coalesce(F.sum(F.when(F.col("inventory_status") == "Needed", F.col("needed_units"))), F.lit(0))
        .cast("long")
        .alias("needed_units"),
        F.count_if(F.col("inventory_status") == "Excess").alias("excess_stores"),
        F.count_if(F.col("inventory_status") == "Needed").alias("needed_stores"),
    )
    return agg.withColumn(
        "unit_ratio",
        F.when(F.col("needed_units") == 0, F.lit(None).cast("double")).otherwise(
            F.col("excess_units") / F.col("needed_units")
        ),
    )


def transferable_products(classified: DataFrame) -> DataFrame:
    """Products in excess at one store and needed at another."""
    return (
        product_imbalance(classified)
        .filter((F.col("excess_stores") > 0) & (F.col("needed_stores") > 0))
        .select("product_id", "excess_stores", "needed_stores")
    )


def balanced_product_shortlist(classified: DataFrame, k: int = 5) -> DataFrame:
    """Products with ratio in [1, 3] and at least 100 excess units, closest to ratio 2 (top ``k``)."""
    cand = product_imbalance(classified).filter(
        (F.col("needed_units") > 0)
        & (F.col("excess_units") >= 100)
        & F.col("unit_ratio").between(1.0, 3.0)
    )
    return top_k(
        cand.select("product_id", "excess_units", "needed_units", "unit_ratio"),
        [F.abs(F.col("unit_ratio") - 2.0).asc(), F.col("product_id").asc()],
        k,
    )


def problem_stores(classified: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the most Excess or Needed items."""
    counts = (
        classified.filter(F.col("inventory_status").isin("Excess", "Needed"))
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("unbalanced_items"))
    )
    return top_k(counts, [F.col("unbalanced_items").desc(), F.col("store_id").asc()], k)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with ``rank`` 1..k in front.

    ``orderBy().limit()`` is planned as TakeOrderedAndProject: each task keeps its
    own top ``k`` and only those reach the final merge, so no task ever holds
    more than ``k`` rows per partition. The rank is numbered over those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("long").alias("rank"), *df.columns)


def arrival_delay(sales: DataFrame) -> DataFrame:
    """Lines per number of days between the business day and loading (UTC), and the percentage arrived by then.

    Lines sent twice count once. There is one row per delay, so the running total is small.
    """
    loaded_day = F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000))
    delays = sales.distinct().groupBy((loaded_day - F.unix_date("date")).cast("long").alias("delay_days")).agg(F.count("*").alias("lines"))
    so_far = F.sum("lines").over(Window.orderBy("delay_days"))
    return delays.select("delay_days", "lines", (100.0 * so_far / F.sum("lines").over(Window.partitionBy())).alias("arrived_pct"))
