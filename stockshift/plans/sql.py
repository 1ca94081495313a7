"""Reference SQL (DuckDB dialect) that states what the queries return.

The queries themselves are Spark DataFrame plans; these statements are a
second, independent formulation over the same tables registered as views
under their own names, used by the test-suite to check the Spark results.
Shared steps are common table expressions composed below.
"""

from __future__ import annotations

# One row per (date, store, product): the latest load wins, then the largest quantity.
DAILY_SALES_CTE = """
daily AS (
  SELECT date, store_id, product_id, quantity, revenue, cost, recorded_at FROM (
    SELECT date, store_id, product_id,
           CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS quantity,
           coalesce(revenue, 0.0) AS revenue, coalesce(cost, 0.0) AS cost, recorded_at,
           row_number() OVER (PARTITION BY date, store_id, product_id
             ORDER BY recorded_at DESC,
                      CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END DESC,
                      coalesce(revenue, 0.0) DESC, coalesce(cost, 0.0) DESC) AS rn
    FROM store_sales) WHERE rn = 1)"""

# One item per (store, product) of inventory: the latest count, the largest on a tie.
ITEMS_CTE = """
items AS (
  SELECT store_id, product_id, current_stock, last_updated, snapshot_rows FROM (
    SELECT CAST(store_id AS BIGINT) AS store_id, CAST(product_id AS BIGINT) AS product_id,
           CASE WHEN current_stock IS NULL OR isnan(current_stock) THEN 0.0 ELSE current_stock END AS current_stock,
           last_updated,
           count(*) OVER (PARTITION BY CAST(store_id AS BIGINT), CAST(product_id AS BIGINT)) AS snapshot_rows,
           row_number() OVER (PARTITION BY CAST(store_id AS BIGINT), CAST(product_id AS BIGINT)
             ORDER BY last_updated DESC,
                      CASE WHEN current_stock IS NULL OR isnan(current_stock) THEN 0.0 ELSE current_stock END DESC) AS rn
    FROM inventory) WHERE rn = 1)"""

COVER_CTE = """
pair_stats AS (
  SELECT store_id, product_id, sum(quantity) AS quantity_sum, count(*) AS quantity_count,
         avg(quantity) AS quantity_mean, max(date) AS last_sale_date
  FROM daily GROUP BY store_id, product_id),
cover AS (
  SELECT i.store_id, i.product_id, i.current_stock,
         coalesce(s.quantity_sum, 0.0) AS quantity_sum,
         CAST(coalesce(s.quantity_count, 0) AS BIGINT) AS quantity_count,
         s.last_sale_date,
         CAST(date_diff('day', s.last_sale_date, (SELECT max(date) FROM daily)) AS BIGINT) AS days_since_last_sale,
         CASE WHEN coalesce(s.quantity_mean, 0.0) = 0 THEN 0.01 ELSE s.quantity_mean END AS avg_daily_sales
  FROM items i LEFT JOIN pair_stats s USING (store_id, product_id)),
classified AS (
  SELECT *, current_stock / avg_daily_sales AS days_of_inventory,
         CASE WHEN current_stock / avg_daily_sales < 7 THEN 'Needed'
              WHEN current_stock / avg_daily_sales > 21 AND current_stock > 0 THEN 'Excess'
              ELSE 'Balanced' END AS inventory_status,
         CASE WHEN current_stock / avg_daily_sales >= 7 AND current_stock / avg_daily_sales > 21 AND current_stock > 0
              THEN CAST(trunc(current_stock - trunc(21 * avg_daily_sales)) AS BIGINT) ELSE 0 END AS excess_units,
         CASE WHEN current_stock / avg_daily_sales < 7
              THEN CAST(trunc(7 * avg_daily_sales - current_stock) AS BIGINT) ELSE 0 END AS needed_units
  FROM cover)"""

CLASSIFIED_CTES = "WITH RECURSIVE " + ",".join([DAILY_SALES_CTE, ITEMS_CTE, COVER_CTE])


def with_classified(body: str) -> str:
    """A statement over the classified items (``daily``, ``items``, ``cover``, ``classified``)."""
    return CLASSIFIED_CTES + "\n" + body


def with_daily(body: str) -> str:
    return "WITH " + DAILY_SALES_CTE + "\n" + body
