"""Stock rules and weekly transfers tried out on sales that have already happened.

Both start from one row per store and product with its sales before and within
each tested period, so the sales are shuffled once however many periods there are.
Today's stock stands in for the stock before the tested days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.operators.analysis import MAX_DAYS, MIN_DAYS, PAIR, daily_rate, status_expr
from stockshift.operators.evaluation import plan_legs

# Quantities and days that differ by less count as equal.
TOLERANCE = 1e-6


def _sold(when: Column) -> Column:
    return F.coalesce(F.sum(F.when(when, F.col("quantity"))), F.lit(0.0))


def rule_backtest(items: DataFrame, daily: DataFrame, min_days: float = MIN_DAYS, max_days: float = MAX_DAYS) -> DataFrame:
    """How often Needed items ran out and Excess items stayed overstocked, for two measures of daily sales.

    The last ``max_days`` days of ``daily`` are held back. ``sales_day`` rates an item by
    its mean over the days that it sold on, ``calendar_day`` by its mean over all days of
    the history. ``ran_out`` counts items whose sales of the first ``min_days`` held-back
    days exceed their stock, ``left_over`` those with stock above all held-back sales.
    """
    latest = F.lit(daily.agg(F.max("date")).first()[0]).cast("date")
    past = F.col("date") <= F.date_sub(latest, int(max_days))
    span = daily.filter(past).agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("n_days"))
    sales = daily.groupBy(*PAIR).agg(
        F.avg(F.when(past, F.col("quantity"))).alias("sales_day"),
        F.sum(F.when(past, F.col("quantity"))).alias("past_quantity"),
        _sold(~past & (F.col("date") <= F.date_sub(latest, int(max_days - min_days)))).alias("first_sold"),
        _sold(~past).alias("sold"),
    )
    bases = F.array(*[
        F.struct(F.lit(name).alias("rate_basis"), daily_rate(rate).alias("rate"))
        for name, rate in (("sales_day", F.col("sales_day")), ("calendar_day", F.col("past_quantity") / F.col("n_days")))
    ])
    stock, days = F.col("current_stock"), F.col("current_stock") / F.col("rate")
    above = lambda one, other: one - other >= TOLERANCE
    return (
        items.select(*PAIR, "current_stock").join(sales, PAIR, "left").crossJoin(F.broadcast(span))
        .select("current_stock", F.coalesce("first_sold", F.lit(0.0)).alias("first_sold"), F.coalesce("sold", F.lit(0.0)).alias("sold"), F.inline(bases))
        .groupBy("rate_basis", status_expr(stock, days, min_days - TOLERANCE, max_days + TOLERANCE).alias("inventory_status"))
        .agg(
            F.count("*").alias("items"),
            F.count_if(above(F.col("first_sold"), F.greatest(stock, F.lit(0.0)))).alias("ran_out"),
            F.count_if((stock >= TOLERANCE) & above(stock, F.col("sold"))).alias("left_over"),
        )
    )


def weekly_sales(daily: DataFrame, starts: list[Column]) -> DataFrame:
    """Per store and product, for week i from ``starts[i]``: ``rate_i``, its mean daily sales before, and ``demand_i`` in it."""
    date = F.col("date")
    columns = []
    for i, start in enumerate(starts):
        columns.append(F.avg(F.when(date < start, F.col("quantity"))).alias(f"rate_{i}"))
        columns.append(F.greatest(_sold((date >= start) & (date < F.date_add(start, 7))), F.lit(0.0)).alias(f"demand_{i}"))
    return daily.groupBy(*PAIR).agg(*columns)


def cover_before(stock: DataFrame, sales: DataFrame, week: int) -> DataFrame:
    """Days of cover at the start of a week, from the ``current_stock`` then left."""
    rate = daily_rate(F.col(f"rate_{week}"))
    return stock.join(sales, PAIR, "left").select(
        *PAIR, "current_stock", rate.alias("avg_daily_sales"), (F.col("current_stock") / rate).alias("days_of_inventory")
    )


def sell_week(stock: DataFrame, plan: DataFrame, sales: DataFrame, week: int) -> DataFrame:
    """Stock and lost sales after a week that begins with ``plan``, and the same had nothing ever been shipped (``unaided_stock``)."""
    shipped = F.coalesce(F.col("units_in") - F.col("units_out"), F.lit(0))
    demand = F.coalesce(F.col(f"demand_{week}"), F.lit(0.0))
    left = lambda at_hand: F.round(F.greatest(at_hand - demand, F.lit(0.0)), 6)
    lost = lambda at_hand: F.greatest(demand - at_hand, F.lit(0.0))
    at_hand = F.col("current_stock") + shipped
    return stock.join(plan_legs(plan), PAIR, "left").join(sales, PAIR, "left").select(
        *PAIR,
        left(at_hand).alias("current_stock"),
        left(F.col("unaided_stock")).alias("unaided_stock"),
        lost(at_hand).alias("lost_units"),
        lost(F.col("unaided_stock")).alias("lost_units_without"),
    )
