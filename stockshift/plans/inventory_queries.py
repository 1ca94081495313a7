"""Queries over sales and stock: cover, velocity, classification, breakdowns and profiles.

Each query takes a session and the folder holding the input tables and
returns a DataFrame. ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockshift.operators import analysis, backtest, profiling, readiness
from stockshift.plans.common import classified, classified_once, load, new_run, publish
from stockshift.plans.sql import with_classified, with_daily
from stockshift.session import cut_lineage

# --- daily sales -------------------------------------------------------------

SALES_ENRICHMENT_SQL = with_daily(
    """
SELECT d.date, d.store_id, d.product_id, d.quantity, s.city, p.category
FROM daily d LEFT JOIN stores s USING (store_id) LEFT JOIN products p USING (product_id)"""
)


def sales_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily sale with its store's city and product's category."""
    t = load(spark, tables_dir)
    daily = analysis.daily_sales(t.sales)
    return analysis.enrich(daily, t.stores, t.products).select(
        "date", "store_id", "product_id", "quantity", "city", "category"
    )


PAIR_SALES_METRICS_SQL = with_daily(
    """
SELECT store_id, product_id, sum(quantity) AS quantity_sum, avg(quantity) AS quantity_mean,
       coalesce(stddev_samp(quantity), 0.0) AS quantity_std, count(*) AS quantity_count,
       sum(revenue) AS revenue_sum, avg(revenue) AS revenue_mean,
       CASE WHEN avg(quantity) = 0 THEN 0.0 ELSE coalesce(stddev_samp(quantity), 0.0) / avg(quantity) END AS quantity_cv
FROM daily GROUP BY store_id, product_id"""
)


def pair_sales_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and product: quantity sum, mean, sample deviation, count and variation, revenue sum and mean."""
    t = load(spark, tables_dir)
    return analysis.sales_metrics(analysis.daily_sales(t.sales)).select(
        "store_id",
        "product_id",
        "quantity_sum",
        "quantity_mean",
        "quantity_std",
        "quantity_count",
        "revenue_sum",
        "revenue_mean",
        "quantity_cv",
    )


SALES_RECENCY_SQL = """
SELECT store_id, product_id, max(date) AS last_sale_date,
       CAST(date_diff('day', max(date), (SELECT max(date) FROM store_sales)) AS BIGINT) AS days_since_last_sale
FROM store_sales GROUP BY store_id, product_id"""


def sales_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and product: the last sale date and the days from it to the latest date in the sales."""
    return analysis.sales_recency(load(spark, tables_dir).sales)


def _cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    return analysis.stock_cover(analysis.current_stock(t.inventory), t.sales)


STOCK_COVER_SQL = with_classified(
    """
SELECT store_id, product_id, current_stock, quantity_sum, quantity_count, last_sale_date,
       days_since_last_sale, avg_daily_sales, days_of_inventory
FROM classified"""
)


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of stock cover per stocked store-product pair."""
    return _cover(spark, tables_dir)


SALES_VELOCITY_SQL = with_classified(
    """
SELECT store_id, product_id, avg_daily_sales AS rate, m.median_rate,
       CASE WHEN avg_daily_sales >= m.median_rate THEN 'Fast' ELSE 'Slow' END AS sales_velocity
FROM classified, (SELECT quantile_cont(avg_daily_sales, 0.5) AS median_rate FROM classified) m"""
)


def sales_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast or Slow per stocked pair against the exact median sales rate over all pairs."""
    return analysis.sales_velocity(_cover(spark, tables_dir))


def approx_velocity_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast/Slow against an approximate median, for item counts too large for an exact one."""
    return analysis.sales_velocity(_cover(spark, tables_dir), approximate=True)


# --- classification ----------------------------------------------------------

INVENTORY_CLASSIFICATION_SQL = with_classified(
    """
SELECT store_id, product_id, current_stock, avg_daily_sales, days_of_inventory, inventory_status,
       excess_units, needed_units
FROM classified"""
)


def inventory_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifies every stocked pair and writes the analysis table."""
    analysed = publish(tables_dir, classified(load(spark, tables_dir)), new_run("analysis"))
    return analysed.select(
        "store_id",
        "product_id",
        "current_stock",
        "avg_daily_sales",
        "days_of_inventory",
        "inventory_status",
        "excess_units",
        "needed_units",
    )


EXCESS_INVENTORY_SQL = with_classified(
    "SELECT store_id, product_id, excess_units FROM classified WHERE inventory_status = 'Excess'"
)


def excess_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs above 21 days of cover with their excess units; writes the excess table."""
    return publish(tables_dir, analysis.excess_inventory(classified(load(spark, tables_dir))), new_run("excess"))


NEEDED_INVENTORY_SQL = with_classified(
    "SELECT store_id, product_id, needed_units FROM classified WHERE inventory_status = 'Needed'"
)


def needed_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs under 7 days of cover with the units to reach 7 days; writes the needed table."""
    return publish(tables_dir, analysis.needed_inventory(classified(load(spark, tables_dir))), new_run("needed"))


IMBALANCE_SUMMARY_SQL = with_classified(
    """
SELECT count(*) FILTER (WHERE inventory_status = 'Excess') AS excess_items,
       count(*) FILTER (WHERE inventory_status = 'Needed') AS needed_items,
       count(*) FILTER (WHERE inventory_status = 'Balanced') AS balanced_items,
       CAST(coalesce(sum(excess_units), 0) AS BIGINT) AS total_excess_units,
       CAST(coalesce(sum(needed_units), 0) AS BIGINT) AS total_needed_units,
       CASE WHEN coalesce(sum(needed_units), 0) = 0 THEN 0.0
            ELSE CAST(sum(excess_units) AS DOUBLE) / CAST(sum(needed_units) AS DOUBLE) END AS excess_to_needed_ratio
FROM classified"""
)


def imbalance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: items per status, total excess and needed units and their ratio."""
    return analysis.imbalance_summary(classified(load(spark, tables_dir)))


def _status_by(by: str, dim_table: str, dim_key: str) -> str:
    return with_classified(
        f"""
SELECT d.{by},
       count(*) FILTER (WHERE inventory_status = 'Excess') AS excess,
       count(*) FILTER (WHERE inventory_status = 'Needed') AS needed,
       count(*) FILTER (WHERE inventory_status = 'Balanced') AS balanced
FROM classified c JOIN {dim_table} d ON c.{dim_key} = d.{dim_key}
WHERE d.{by} IS NOT NULL GROUP BY d.{by}"""
    )


STATUS_BY_CATEGORY_SQL = _status_by("category", "products", "product_id")
STATUS_BY_CITY_SQL = _status_by("city", "stores", "store_id")
STATUS_BY_STORE_SQL = with_classified(
    """
SELECT store_id,
       count(*) FILTER (WHERE inventory_status = 'Excess') AS excess,
       count(*) FILTER (WHERE inventory_status = 'Needed') AS needed,
       count(*) FILTER (WHERE inventory_status = 'Balanced') AS balanced
FROM classified GROUP BY store_id"""
)


def status_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled status counts per product category, categories exactly as stored."""
    t = load(spark, tables_dir)
    cats = t.products.select("product_id", "category").dropDuplicates(["product_id"])
    return analysis.status_breakdown(classified(t).join(cats, "product_id"), "category")


def status_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled status counts per store city, cities exactly as stored."""
    t = load(spark, tables_dir)
    cities = t.stores.select("store_id", "city").dropDuplicates(["store_id"])
    return analysis.status_breakdown(classified(t).join(cities, "store_id"), "city")


def status_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled status counts per store."""
    return analysis.status_breakdown(classified(load(spark, tables_dir)), "store_id")


STATUS_DISTRIBUTION_SQL = with_classified(
    """
SELECT inventory_status, count(*) AS items, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM classified GROUP BY inventory_status"""
)


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and their percentage per stock status."""
    return analysis.status_distribution(classified(load(spark, tables_dir)))


PRODUCT_IMBALANCE_SQL = with_classified(
    """
SELECT product_id,
       CAST(coalesce(sum(excess_units) FILTER (WHERE inventory_status = 'Excess'), 0) AS BIGINT) AS excess_units,
       CAST(coalesce(sum(needed_units) FILTER (WHERE inventory_status = 'Needed'), 0) AS BIGINT) AS needed_units,
       count(*) FILTER (WHERE inventory_status = 'Excess') AS excess_stores,
       count(*) FILTER (WHERE inventory_status = 'Needed') AS needed_stores,
       CASE WHEN coalesce(sum(needed_units) FILTER (WHERE inventory_status = 'Needed'), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(excess_units) FILTER (WHERE inventory_status = 'Excess'), 0) AS DOUBLE)
               / CAST(sum(needed_units) FILTER (WHERE inventory_status = 'Needed') AS DOUBLE) END AS unit_ratio
FROM classified GROUP BY product_id"""
)


def product_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: excess and needed units, store counts on each side and their unit ratio."""
    return analysis.product_imbalance(classified(load(spark, tables_dir)))


TRANSFERABLE_PRODUCTS_SQL = with_classified(
    """
SELECT product_id,
       count(*) FILTER (WHERE inventory_status = 'Excess') AS excess_stores,
       count(*) FILTER (WHERE inventory_status = 'Needed') AS needed_stores
FROM classified GROUP BY product_id
HAVING count(*) FILTER (WHERE inventory_status = 'Excess') > 0
   AND count(*) FILTER (WHERE inventory_status = 'Needed') > 0"""
)


def transferable_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in excess at one store and needed at another."""
    return analysis.transferable_products(classified(load(spark, tables_dir)))


BALANCED_PRODUCT_SHORTLIST_SQL = with_classified(
    """, pi AS (
SELECT product_id,
       CAST(coalesce(sum(excess_units) FILTER (WHERE inventory_status = 'Excess'), 0) AS BIGINT) AS excess_units,
       CAST(coalesce(sum(needed_units) FILTER (WHERE inventory_status = 'Needed'), 0) AS BIGINT) AS needed_units
FROM classified GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY abs(ratio - 2), product_id) AS BIGINT) AS rank,
       product_id, excess_units, needed_units, ratio AS unit_ratio
FROM (SELECT *, CAST(excess_units AS DOUBLE) / CAST(needed_units AS DOUBLE) AS ratio FROM pi
      WHERE needed_units > 0 AND excess_units >= 100) q
WHERE ratio BETWEEN 1 AND 3
ORDER BY rank LIMIT 5"""
)


def balanced_product_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with an excess-to-need ratio in [1, 3] closest to 2 (at least 100 excess units)."""
    return analysis.balanced_product_shortlist(classified(load(spark, tables_dir)))


PROBLEM_STORES_SQL = with_classified(
    """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, store_id) AS BIGINT) AS rank,
       store_id, count(*) AS unbalanced_items
FROM classified WHERE inventory_status IN ('Excess', 'Needed')
GROUP BY store_id ORDER BY rank LIMIT 10"""
)


def problem_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stores with the most items out of balance."""
    return analysis.problem_stores(classified(load(spark, tables_dir)))


# --- profiles ----------------------------------------------------------------

DATASET_PROFILE_SQL = """
SELECT s.sales_rows, i.inventory_rows, st.store_rows, p.product_rows, s.sales_stores, s.sales_products,
       s.first_date, s.last_date, s.total_revenue, s.total_units, i.total_stock, i.mean_stock
FROM (SELECT count(*) AS sales_rows, count(DISTINCT store_id) AS sales_stores,
             count(DISTINCT product_id) AS sales_products, min(date) AS first_date, max(date) AS last_date,
             coalesce(sum(coalesce(revenue, 0.0)), 0.0) AS total_revenue,
             coalesce(sum(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END), 0.0) AS total_units
      FROM store_sales) s,
     (SELECT count(*) AS inventory_rows,
             coalesce(sum(CASE WHEN current_stock IS NULL OR isnan(current_stock) THEN 0.0 ELSE current_stock END), 0.0) AS total_stock,
             avg(CASE WHEN current_stock IS NULL OR isnan(current_stock) THEN 0.0 ELSE current_stock END) AS mean_stock
      FROM inventory) i,
     (SELECT count(*) AS store_rows FROM stores) st,
     (SELECT count(*) AS product_rows FROM products) p"""


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the raw inputs: row counts, stores and products sold, dates, revenue, units, stock."""
    t = load(spark, tables_dir)
    return profiling.dataset_profile(t.sales, t.inventory, t.stores, t.products)


def _histogram_sql(table: str, column: str) -> str:
    return f"""
WITH v AS (SELECT {column} AS v FROM {table} WHERE {column} IS NOT NULL AND NOT isnan({column})),
r0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
rw AS (SELECT lo, hi, (hi - lo) / 30.0 AS w FROM r),
b AS (SELECT CAST(least(floor((v - lo) / w) + 1, 30) AS BIGINT) AS bin FROM v, rw),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin)
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM (SELECT CAST(range AS BIGINT) AS bin FROM range(1, 31)) g CROSS JOIN rw LEFT JOIN c ON c.bin = g.bin"""


QUANTITY_HISTOGRAM_SQL = _histogram_sql("store_sales", "quantity")
STOCK_HISTOGRAM_SQL = _histogram_sql("inventory", "current_stock")


def quantity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of sales quantities in 30 bins."""
    return profiling.histogram(load(spark, tables_dir).sales, "quantity", 30)


def stock_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of stock levels in 30 bins."""
    return profiling.histogram(load(spark, tables_dir).inventory, "current_stock", 30)


TOP_STORES_BY_SALES_SQL = with_daily(
    """
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, store_id) AS BIGINT) AS rank,
       store_id, sum(quantity) AS units
FROM daily GROUP BY store_id ORDER BY rank LIMIT 10"""
)


def top_stores_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stores with the most units sold."""
    daily = analysis.daily_sales(load(spark, tables_dir).sales)
    return profiling.top_stores(daily, "quantity", 10, alias="units")


RUN_READINESS_REPORT_SQL = with_classified(
    """,
known AS (SELECT DISTINCT * FROM lanes WHERE from_store_id <> to_store_id),
roles AS (
  SELECT DISTINCT store_id, CASE inventory_status WHEN 'Excess' THEN 'donor' ELSE 'receiver' END AS role
  FROM classified WHERE inventory_status <> 'Balanced'),
checks AS (
  SELECT 'transferable_products' AS "check",
         (SELECT count(*) FROM (SELECT product_id FROM classified GROUP BY product_id
           HAVING bool_or(inventory_status = 'Excess') AND bool_or(inventory_status = 'Needed'))) AS affected,
         (SELECT count(DISTINCT product_id) FROM classified) AS total
  UNION ALL SELECT 'sales_unknown_store', count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM stores)), count(*) FROM store_sales
  UNION ALL SELECT 'sales_unknown_product', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)), count(*) FROM store_sales
  UNION ALL SELECT 'stock_unknown_store', count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM stores)), count(*) FROM classified
  UNION ALL SELECT 'stock_unknown_product', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)), count(*) FROM classified
  UNION ALL SELECT 'unusable_lanes', count(*) FILTER (WHERE unit_cost IS NULL OR isnan(unit_cost) OR unit_cost <= 0), count(*) FROM known
  UNION ALL SELECT 'uncovered_stores',
         count(*) FILTER (WHERE CASE role WHEN 'donor' THEN store_id NOT IN (SELECT from_store_id FROM lanes)
                                ELSE store_id NOT IN (SELECT to_store_id FROM lanes) END), count(*) FROM roles)
SELECT "check", affected, total, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * affected / total END AS share_pct,
       CASE "check" WHEN 'transferable_products' THEN affected < 10 ELSE affected > 0 END AS warning
FROM checks"""
)


def run_readiness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven checks of the inputs before a run: ids, lanes, uncovered stores and products that can be transferred."""
    t = load(spark, tables_dir)
    return readiness.report(classified_once(t), t.sales, t.stores, t.products, t.lanes)


# --- checks on past sales ----------------------------------------------------

STOCK_RULE_BACKTEST_SQL = with_classified(
    """,
latest AS (SELECT max(date) AS day FROM daily),
history AS (SELECT d.* FROM daily d, latest WHERE d.date <= latest.day - 21),
rates AS (
  SELECT store_id, product_id, avg(quantity) AS sales_day, sum(quantity) AS quantity FROM history GROUP BY store_id, product_id),
held AS (
  SELECT store_id, product_id, sum(quantity) AS sold, sum(CASE WHEN d.date <= latest.day - 14 THEN quantity ELSE 0 END) AS first_sold
  FROM daily d, latest WHERE d.date > latest.day - 21 GROUP BY store_id, product_id),
rated AS (
  SELECT i.current_stock AS stock, b.rate_basis, coalesce(h.sold, 0) AS sold, coalesce(h.first_sold, 0) AS first_sold,
         coalesce(nullif(CASE b.rate_basis WHEN 'sales_day' THEN r.sales_day
           ELSE r.quantity / (SELECT date_diff('day', min(date), max(date)) + 1 FROM history) END, 0), 0.01) AS rate
  FROM items i LEFT JOIN rates r USING (store_id, product_id) LEFT JOIN held h USING (store_id, product_id)
  CROSS JOIN (VALUES ('sales_day'), ('calendar_day')) b(rate_basis))
SELECT rate_basis,
       CASE WHEN stock / rate < 7 - 1e-6 THEN 'Needed' WHEN stock / rate > 21 + 1e-6 AND stock > 0 THEN 'Excess' ELSE 'Balanced' END AS inventory_status,
       count(*) AS items,
       count(*) FILTER (first_sold - greatest(stock, 0) >= 1e-6) AS ran_out,
       count(*) FILTER (stock >= 1e-6 AND stock - sold >= 1e-6) AS left_over
FROM rated GROUP BY ALL"""
)


def stock_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether items called Needed ran out in the last three weeks and items called Excess stayed overstocked."""
    t = load(spark, tables_dir)
    daily = cut_lineage(analysis.daily_sales(t.sales, money=False))
    return backtest.rule_backtest(analysis.current_stock(t.inventory), daily)
