"""Declared schemas of the input tables and of the tables the library writes."""

from __future__ import annotations

from pyspark.sql import types as T

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

STORE_SALES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# The stock export writes integer ids as floats, so they are read as doubles.
INVENTORY_RAW = T.StructType(
    [
        T.StructField("store_id", T.DoubleType()),
        T.StructField("product_id", T.DoubleType()),
        T.StructField("current_stock", T.DoubleType()),
        T.StructField("last_updated", T.DateType()),
    ]
)

LANES = T.StructType(
    [
        T.StructField("from_store_id", T.LongType()),
        T.StructField("to_store_id", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
    ]
)

DEMAND_SIGNALS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("promo", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
    ]
)

HOLIDAY_CALENDAR = T.StructType(
    [T.StructField("ds", T.DateType()), T.StructField("holiday", T.StringType())]
)

TRANSFER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("from_store_id", T.LongType()),
        T.StructField("to_store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PLAN = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("from_store_id", T.LongType()),
        T.StructField("to_store_id", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("transport_cost", T.DoubleType()),
    ]
)

# Schemas of the tables `read_table` reads by name: the inputs and a saved plan.
TABLES = {
    "stores": STORES,
    "products": PRODUCTS,
    "store_sales": STORE_SALES,
    "inventory": INVENTORY_RAW,
    "lanes": LANES,
    "demand_signals": DEMAND_SIGNALS,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "transfer_requests": TRANSFER_REQUESTS,
    "plan": PLAN,
}

# Columns a table must carry; a missing one fails the run.
REQUIRED = {
    "stores": ["store_id"],
    "products": ["product_id"],
    "store_sales": ["date", "store_id", "product_id", "quantity", "recorded_at"],
    "inventory": ["store_id", "product_id", "last_updated"],
    "lanes": ["from_store_id", "to_store_id", "unit_cost"],
    "demand_signals": ["date", "store_id", "product_id"],
    "holiday_calendar": ["ds", "holiday"],
    "transfer_requests": ["request_id", "plan_name", "from_store_id", "to_store_id", "product_id"],
    "plan": ["from_store_id", "to_store_id", "product_id", "units"],
}

# Names under which a stock export may carry its stock column, in order of preference.
STOCK_COLUMN_ALIASES = ["quantity", "current_stock", "stock_quantity", "inventory_level"]
