"""Queries over store locations and transport lanes: distances, tariffs, audits and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.operators import lanes as lane_ops
from stockshift.plans.common import gaps, load, new_run, publish, result_path
from stockshift.plans.sql import with_classified
from stockshift.sources.matrix import read_lane_matrices, write_matrix

PAIRS_CTE = """
WITH hav AS (
  SELECT f.store_id AS from_store_id, t.store_id AS to_store_id, f.city AS from_city, t.city AS to_city,
         pow(sin(radians(t.latitude - f.latitude) / 2), 2)
           + cos(radians(f.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - f.longitude) / 2), 2) AS a
  FROM stores f CROSS JOIN stores t),
pairs AS (
  SELECT from_store_id, to_store_id, from_city, to_city,
         CASE WHEN from_store_id = to_store_id THEN 0.0
              ELSE 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) END AS distance_km
  FROM hav)"""

STORE_DISTANCES_SQL = PAIRS_CTE + "\nSELECT from_store_id, to_store_id, distance_km FROM pairs"


def store_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance for every ordered pair of stores."""
    return lane_ops.store_distances(load(spark, tables_dir).stores)


def _tariff_sql(source: str) -> str:
    return f"""
SELECT from_store_id, to_store_id, distance_km,
       CASE WHEN from_store_id = to_store_id OR distance_km IS NULL THEN NULL
            ELSE 2000 * distance_km
                 * CASE WHEN from_city IS NOT NULL AND to_city IS NOT NULL AND from_city = to_city THEN 1.0 ELSE 1.2 END
                 * CASE WHEN distance_km < 100 THEN 1.2 WHEN distance_km < 500 THEN 1.0 ELSE 0.5 END END AS unit_cost
FROM {source}"""


TARIFF_LANE_COSTS_SQL = PAIRS_CTE + _tariff_sql("pairs")


def tariff_lane_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store pair priced by the tariff; writes the lanes table."""
    return publish(tables_dir, lane_ops.tariff_lanes(load(spark, tables_dir).stores), new_run("lanes"), "tariff")


ROAD_LANE_COSTS_SQL = """
WITH lanes_u AS (
  SELECT DISTINCT from_store_id, to_store_id,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost
  FROM lanes),
l AS (
  SELECT l.*, f.city AS from_city, t.city AS to_city FROM lanes_u l
  LEFT JOIN stores f ON f.store_id = l.from_store_id LEFT JOIN stores t ON t.store_id = l.to_store_id)
SELECT from_store_id, to_store_id, distance_km,
       CASE WHEN from_store_id = to_store_id OR distance_km IS NULL THEN NULL
            ELSE 2000 * distance_km
                 * CASE WHEN from_city IS NOT NULL AND to_city IS NOT NULL AND from_city = to_city THEN 1.0 ELSE 1.2 END
                 * CASE WHEN distance_km < 100 THEN 1.2 WHEN distance_km < 500 THEN 1.0 ELSE 0.5 END END AS tariff_cost,
       unit_cost AS quoted_cost
FROM l"""


def road_lane_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quoted lane's road distance priced by the tariff, beside the carrier's quote."""
    t = load(spark, tables_dir)
    return lane_ops.road_lane_costs(t.lanes, t.stores)


LANES_U_CTE = """
WITH lanes_u AS (
  SELECT DISTINCT from_store_id, to_store_id,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost
  FROM lanes),
ids AS (SELECT from_store_id AS store_id FROM lanes_u UNION SELECT to_store_id FROM lanes_u),
pairs AS (
  SELECT f.store_id AS from_store_id, t.store_id AS to_store_id,
         (SELECT count(*) FROM lanes_u l WHERE l.from_store_id = f.store_id AND l.to_store_id = t.store_id) AS row_count,
         (SELECT count(*) FROM lanes_u l WHERE l.from_store_id = f.store_id AND l.to_store_id = t.store_id
                                           AND l.unit_cost IS NOT NULL) AS cost_count
  FROM ids f CROSS JOIN ids t)"""

LANE_AUDIT_SQL = (
    LANES_U_CTE
    + """
SELECT count(*) AS pairs, count(*) FILTER (WHERE cost_count = 0) AS missing_total,
       count(*) FILTER (WHERE cost_count = 0 AND from_store_id = to_store_id) AS missing_diagonal,
       count(*) FILTER (WHERE cost_count = 0 AND from_store_id <> to_store_id) AS missing_off_diagonal,
       count(*) FILTER (WHERE cost_count = 0 AND from_store_id <> to_store_id) = 0 AS only_diagonal
FROM pairs"""
)


def lane_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing lane costs over the full matrix of lane store ids."""
    return lane_ops.lane_audit(load(spark, tables_dir).lanes)


MISSING_LANE_PAIRS_SQL = (
    LANES_U_CTE
    + """
SELECT from_store_id, to_store_id, CASE WHEN row_count = 0 THEN 'no_row' ELSE 'no_cost' END AS reason
FROM pairs WHERE from_store_id <> to_store_id AND cost_count = 0"""
)


def missing_lane_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Off-diagonal store pairs of the lane matrix without a lane row or without a cost."""
    return lane_ops.missing_lane_pairs(load(spark, tables_dir).lanes)


LANE_STATISTICS_SQL = """
WITH lanes_u AS (
  SELECT DISTINCT from_store_id, to_store_id,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost
  FROM lanes)
SELECT count(unit_cost) AS cost_count, min(unit_cost) AS cost_min, max(unit_cost) AS cost_max,
       avg(unit_cost) AS cost_mean, quantile_cont(unit_cost, 0.5) AS cost_median,
       avg(distance_km) AS distance_mean, max(distance_km) AS distance_max
FROM lanes_u"""


def lane_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and median of quoted costs; mean and maximum distance."""
    return lane_ops.lane_statistics(load(spark, tables_dir).lanes)


UNCOVERED_STORES_SQL = with_classified(
    """
SELECT DISTINCT store_id, 'donor' AS role FROM classified
WHERE inventory_status = 'Excess' AND store_id NOT IN (SELECT from_store_id FROM lanes)
UNION ALL
SELECT DISTINCT store_id, 'receiver' FROM classified
WHERE inventory_status = 'Needed' AND store_id NOT IN (SELECT to_store_id FROM lanes)"""
)


def uncovered_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors without an outgoing lane and receivers without an incoming one."""
    t = load(spark, tables_dir)
    excess, needed = gaps(t)
    return lane_ops.uncovered_stores(excess, needed, t.lanes)


def lane_matrix_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes distance and cost matrices of the lanes; returns the lines of the cost matrix."""
    lanes = load(spark, tables_dir).lanes
    write_matrix(lanes, "distance_km", result_path(spark, tables_dir, new_run("matrices"), "distance"))
    cost_path = write_matrix(lanes, "unit_cost", result_path(spark, tables_dir, new_run("matrices"), "cost"))
    return spark.read.text(cost_path)


LANE_MATRIX_IMPORT_SQL = """
WITH lanes_u AS (
  SELECT DISTINCT from_store_id, to_store_id,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost
  FROM lanes),
ids AS (SELECT from_store_id AS store_id FROM lanes_u UNION SELECT to_store_id FROM lanes_u)
SELECT f.store_id AS from_store_id, t.store_id AS to_store_id, l.distance_km, l.unit_cost
FROM ids f CROSS JOIN ids t
LEFT JOIN lanes_u l ON l.from_store_id = f.store_id AND l.to_store_id = t.store_id"""


def lane_matrix_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the two lane matrices, reads them back and returns one long lanes table."""
    lanes = load(spark, tables_dir).lanes
    d = write_matrix(lanes, "distance_km", result_path(spark, tables_dir, new_run("matrices"), "import_distance"))
    c = write_matrix(lanes, "unit_cost", result_path(spark, tables_dir, new_run("matrices"), "import_cost"))
    return read_lane_matrices(spark, d, c)


LANE_QUOTE_OUTLIERS_SQL = f"""
WITH quoted AS ({ROAD_LANE_COSTS_SQL}),
rated AS (
  SELECT *, quoted_cost / tariff_cost AS ratio FROM quoted
  WHERE quoted_cost IS NOT NULL AND tariff_cost > 0 AND NOT isnan(tariff_cost))
SELECT from_store_id, to_store_id, distance_km, tariff_cost, quoted_cost, ratio,
       CASE WHEN ratio > 1 THEN 'high' ELSE 'low' END AS direction
FROM rated WHERE ratio > 1.25 + 1e-9 OR ratio < 0.8 - 1e-9"""


def lane_quote_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted lanes priced over 1.25 times the tariff of their road distance, or under its inverse."""
    t = load(spark, tables_dir)
    return lane_ops.quote_outliers(lane_ops.road_lane_costs(t.lanes, t.stores))


STORE_CITY_CLEANUP_SQL = """
WITH spelled AS (SELECT store_id, city, nullif(trim(city), '') AS trimmed FROM stores),
counted AS (SELECT lower(trimmed) AS place, trimmed, count(*) AS n FROM spelled WHERE trimmed IS NOT NULL GROUP BY ALL),
agreed AS (
  SELECT place, trimmed AS clean_city FROM counted
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY n DESC, trimmed) = 1)
SELECT s.store_id, s.city, a.clean_city, s.city IS DISTINCT FROM a.clean_city AS changed
FROM spelled s LEFT JOIN agreed a ON a.place = lower(s.trimmed)"""


def store_city_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's city in the spelling that most stores of the city use; writes the stores table with it."""
    stores = load(spark, tables_dir).stores
    cleaned = lane_ops.agreed_cities(stores)
    clean = cleaned.select("store_id", F.col("clean_city").alias("city"))
    publish(tables_dir, stores.drop("city").join(clean, "store_id"), new_run("clean_stores"))
    return cleaned


NEARBY_LANE_COSTS_SQL = f"""
SELECT * FROM ({TARIFF_LANE_COSTS_SQL}) WHERE from_store_id <> to_store_id AND distance_km <= 500"""


def nearby_lane_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of stores within 500 km of each other, priced by the tariff."""
    return lane_ops.nearby_lanes(load(spark, tables_dir).stores)


LANE_QUOTE_REQUESTS_SQL = f"""
WITH near AS ({NEARBY_LANE_COSTS_SQL}),
quoted AS (SELECT DISTINCT from_store_id, to_store_id FROM lanes WHERE unit_cost > 0 AND NOT isnan(unit_cost))
SELECT from_store_id, row_number() OVER (PARTITION BY from_store_id ORDER BY distance_km, to_store_id) AS rank,
       to_store_id, distance_km, unit_cost AS expected_cost
FROM near ANTI JOIN quoted USING (from_store_id, to_store_id)
QUALIFY rank <= 10"""


def lane_quote_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest stores of each store that no carrier has quoted a usable price for, with the tariff price."""
    t = load(spark, tables_dir)
    return lane_ops.nearest_unquoted(t.stores, t.lanes)
