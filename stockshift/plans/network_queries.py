"""Queries over the transfer network of a plan, and its GraphML export and reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.operators import network, planning
from stockshift.plans.common import load, new_run, publish, result_path
from stockshift.plans.transfer_queries import _greedy_ctes, named_plan
from stockshift.session import cut_lineage
from stockshift.sources.graphml import read_graphml, write_graphml
from stockshift.sources.tables import Tables, write_table

NAMED_CTE = """,
named AS (
  SELECT p.*, pr.product_name FROM plan p LEFT JOIN products pr ON pr.product_id = p.product_id)"""

EDGES_CTE = """,
edges AS (
  SELECT e.from_store_id, e.to_store_id, e.units_transferred, e.number_of_products,
         coalesce(l.product_list, '') AS product_list, e.total_transport_cost, e.avg_distance_km,
         e.units_transferred AS weight
  FROM (SELECT from_store_id, to_store_id, CAST(sum(units) AS BIGINT) AS units_transferred,
               count(DISTINCT product_id) AS number_of_products, round(sum(transport_cost), 2) AS total_transport_cost,
               round(avg(distance_km), 2) AS avg_distance_km
        FROM named GROUP BY from_store_id, to_store_id) e
  LEFT JOIN (SELECT from_store_id, to_store_id, string_agg(product_name, ', ' ORDER BY product_name) AS product_list
             FROM (SELECT DISTINCT from_store_id, to_store_id, product_id, product_name FROM named
                   WHERE product_name IS NOT NULL) GROUP BY ALL) l USING (from_store_id, to_store_id))"""

NODES_CTE = """,
legs AS (
  SELECT from_store_id AS store_id, 'out' AS dir, units, product_id, product_name FROM named
  UNION ALL SELECT to_store_id, 'in', units, product_id, product_name FROM named),
lists AS (
  SELECT store_id,
         coalesce(string_agg(product_name, ', ' ORDER BY product_name) FILTER (WHERE dir = 'out'), '') AS products_sent_list,
         coalesce(string_agg(product_name, ', ' ORDER BY product_name) FILTER (WHERE dir = 'in'), '') AS products_received_list
  FROM (SELECT DISTINCT store_id, dir, product_id, product_name FROM legs WHERE product_name IS NOT NULL) GROUP BY store_id),
nodes AS (
  SELECT g.store_id, s.store_name, g.total_units_in, g.total_units_out, g.total_units_in + g.total_units_out AS total_units,
         g.products_sent_count, g.products_received_count,
         coalesce(l.products_sent_list, '') AS products_sent_list,
         coalesce(l.products_received_list, '') AS products_received_list
  FROM (SELECT store_id,
               CAST(coalesce(sum(units) FILTER (WHERE dir = 'in'), 0) AS BIGINT) AS total_units_in,
               CAST(coalesce(sum(units) FILTER (WHERE dir = 'out'), 0) AS BIGINT) AS total_units_out,
               count(DISTINCT product_id) FILTER (WHERE dir = 'out') AS products_sent_count,
               count(DISTINCT product_id) FILTER (WHERE dir = 'in') AS products_received_count
        FROM legs GROUP BY store_id) g
  LEFT JOIN lists l USING (store_id) LEFT JOIN stores s USING (store_id))"""

NETWORK_CTES = _greedy_ctes() + NAMED_CTE + EDGES_CTE + NODES_CTE


def _network(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the greedy plan's network; the named plan is checkpointed once."""
    named = cut_lineage(named_plan(t))
    return network.network_nodes(named, t.stores), network.network_edges(named)


def written_network(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the greedy plan's network, checkpointed for readers that go over them several times."""
    nodes, edges = _network(t)
    return cut_lineage(nodes), cut_lineage(edges)


NETWORK_EDGES_SQL = NETWORK_CTES + "\nSELECT * FROM edges"


def network_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed store-to-store edges of the greedy plan with units, products, cost and distance."""
    t = load(spark, tables_dir)
    return network.network_edges(named_plan(t))


NETWORK_NODES_SQL = NETWORK_CTES + "\nSELECT * FROM nodes"


def network_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores of the greedy plan's network with units in and out and the products they move."""
    t = load(spark, tables_dir)
    return network.network_nodes(named_plan(t), t.stores)


SUMMARY_CTE = """,
summary AS (
  SELECT n.nodes, m.edges,
         CASE WHEN n.nodes <= 1 THEN 0.0 ELSE m.edges / (n.nodes * (n.nodes - 1.0)) END AS density,
         CASE WHEN n.nodes = 0 THEN 0.0 ELSE 2.0 * m.edges / n.nodes END AS mean_degree,
         coalesce(m.mean_units, 0.0) AS mean_units_per_edge, CAST(coalesce(m.total_units, 0) AS BIGINT) AS total_units
  FROM (SELECT count(*) AS nodes FROM nodes) n,
       (SELECT count(*) AS edges, avg(units_transferred) AS mean_units, sum(units_transferred) AS total_units FROM edges) m)"""

NETWORK_SUMMARY_SQL = NETWORK_CTES + SUMMARY_CTE + "\nSELECT * FROM summary"


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes, edges, density, mean degree and units per edge of the greedy plan's network."""
    nodes, edges = _network(load(spark, tables_dir))
    return network.network_summary(nodes, edges)


TOP_NETWORK_STORES_SQL = (
    NETWORK_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY total_units DESC, store_id) AS BIGINT) AS rank,
       store_id, store_name, total_units, total_units_out, total_units_in
FROM nodes ORDER BY rank LIMIT 10"""
)


def top_network_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stores moving the most units in the greedy plan."""
    nodes, _ = _network(load(spark, tables_dir))
    return network.top_network_stores(nodes, 10)


TOP_ROUTES_SQL = (
    NETWORK_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY units_transferred DESC, from_store_id, to_store_id) AS BIGINT) AS rank,
       from_store_id, to_store_id, units_transferred, number_of_products
FROM edges ORDER BY rank LIMIT 15"""
)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen routes carrying the most units in the greedy plan."""
    _, edges = _network(load(spark, tables_dir))
    return network.top_routes(edges, 15)


STORE_NET_FLOW_SQL = (
    NETWORK_CTES
    + """
SELECT store_id, total_units_in - total_units_out AS net_flow,
       CASE WHEN total_units_in < total_units_out THEN 'Supplier'
            WHEN total_units_in > total_units_out THEN 'Receiver' ELSE 'Balanced' END AS flow_role
FROM nodes"""
)


def store_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units each store gains or gives in the greedy plan, labelled supplier, receiver or balanced."""
    nodes, _ = _network(load(spark, tables_dir))
    return network.net_flow(nodes)


HUBS_CTE = """,
deg AS (
  SELECT store_id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree FROM (
    SELECT from_store_id AS store_id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT to_store_id, 1, 0 FROM edges)
  GROUP BY store_id),
hubs AS (
  SELECT CAST(row_number() OVER (ORDER BY centrality DESC, store_id) AS BIGINT) AS rank,
         store_id, in_degree, out_degree, centrality AS degree_centrality
  FROM (SELECT d.*, CASE WHEN n.n <= 1 THEN 0.0 ELSE (in_degree + out_degree) / (n.n - 1.0) END AS centrality
        FROM deg d, (SELECT count(*) AS n FROM nodes) n)
  ORDER BY rank LIMIT 10)"""

HUB_STORES_SQL = NETWORK_CTES + HUBS_CTE + "\nSELECT * FROM hubs"


def hub_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hub stores of the greedy plan's network by degree centrality."""
    nodes, edges = _network(load(spark, tables_dir))
    return network.hub_stores(edges, nodes, 10)


HUB_SUBGRAPH_SQL = (
    NETWORK_CTES
    + HUBS_CTE
    + """
SELECT e.from_store_id, e.to_store_id, e.units_transferred,
       e.from_store_id IN (SELECT store_id FROM hubs) AS from_is_hub,
       e.to_store_id IN (SELECT store_id FROM hubs) AS to_is_hub
FROM edges e
WHERE e.from_store_id IN (SELECT store_id FROM hubs) OR e.to_store_id IN (SELECT store_id FROM hubs)"""
)


def hub_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the greedy plan's network with a hub at either end."""
    nodes, edges = _network(load(spark, tables_dir))
    return network.hub_subgraph(edges, network.hub_stores(edges, nodes, 10))


HUB_SUBGRAPH_STORES_SQL = (
    NETWORK_CTES
    + HUBS_CTE
    + """,
map_edges AS (
  SELECT * FROM edges
  WHERE from_store_id IN (SELECT store_id FROM hubs) OR to_store_id IN (SELECT store_id FROM hubs))
SELECT store_id, store_name, total_units_in, total_units_out, total_units, store_id IN (SELECT store_id FROM hubs) AS is_hub
FROM nodes WHERE store_id IN (SELECT from_store_id FROM map_edges UNION SELECT to_store_id FROM map_edges)"""
)


def hub_subgraph_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hub of the greedy plan's network and every store that trades with one, with its whole trade."""
    nodes, edges = _network(load(spark, tables_dir))
    hubs = cut_lineage(network.hub_stores(edges, nodes, 10))
    return network.hub_map_stores(network.hub_subgraph(edges, hubs), nodes, hubs)


ROUTE_FLOW_INTENSITY_SQL = (
    NETWORK_CTES
    + """
SELECT from_store_id, to_store_id, units_transferred,
       CASE WHEN r.hi = r.lo THEN NULL ELSE (units_transferred - r.lo) / (r.hi - r.lo) END AS minmax_scaled,
       units_transferred / r.hi AS share_of_max
FROM edges, (SELECT CAST(min(units_transferred) AS DOUBLE) AS lo, CAST(max(units_transferred) AS DOUBLE) AS hi FROM edges) r"""
)


def route_flow_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's units scaled to [0, 1], for the weight of its line on a network map."""
    _, edges = _network(load(spark, tables_dir))
    return network.flow_intensity(edges, "units_transferred", ("from_store_id", "to_store_id"))


FLOW_INTENSITY_SQL = (
    NETWORK_CTES
    + """
SELECT store_id, total_units,
       CASE WHEN r.hi = r.lo THEN NULL ELSE (total_units - r.lo) / (r.hi - r.lo) END AS minmax_scaled,
       CASE WHEN r.hi = 0 THEN NULL ELSE total_units / r.hi END AS share_of_max
FROM nodes, (SELECT CAST(min(total_units) AS DOUBLE) AS lo, CAST(max(total_units) AS DOUBLE) AS hi FROM nodes) r"""
)


def flow_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's transfer volume scaled to [0, 1] by min-max and as a share of the largest."""
    nodes, _ = _network(load(spark, tables_dir))
    return network.flow_intensity(nodes, "total_units")


# --- GraphML --------------------------------------------------------------------


def _request_network(t: Tables, plan_name: str) -> tuple[DataFrame, DataFrame]:
    """Network of one proposed plan as submitted: positive units, no self-transfers, priced."""
    rows = planning.request_plan_pricing(t.requests, t.lanes).filter(F.col("plan_name") == plan_name)
    named = planning.name_plan(rows, t.stores, t.products)
    return network.network_nodes(named, t.stores), network.network_edges(named)


def graphml_export(spark: SparkSession, tables_dir: str, plan_name: str = "legacy_tool") -> DataFrame:
    """Writes a proposed plan's network as one GraphML document; returns its lines with their part file."""
    t = load(spark, tables_dir)
    nodes, edges = _request_network(t, plan_name)
    path = write_graphml(nodes, edges, result_path(spark, tables_dir, new_run("graphml"), "export"))
    return spark.read.text(path).select(F.input_file_name().alias("part_file"), "value")


GRAPHML_RELOAD_SQL = """
WITH lanes_u AS (
  SELECT DISTINCT from_store_id, to_store_id,
         CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost
  FROM lanes),
r AS (SELECT DISTINCT * FROM transfer_requests),
p AS (
  SELECT r.from_store_id, r.to_store_id, r.product_id, r.units, coalesce(l.distance_km, 0.0) AS distance_km,
         r.units * coalesce(l.unit_cost, 1000.0 * l.distance_km, 0.0) AS transport_cost
  FROM r LEFT JOIN lanes_u l USING (from_store_id, to_store_id)
  WHERE r.plan_name = 'legacy_tool' AND r.units > 0 AND r.from_store_id <> r.to_store_id)
SELECT from_store_id, to_store_id, CAST(sum(units) AS BIGINT) AS units_transferred,
       count(DISTINCT product_id) AS number_of_products, round(sum(transport_cost), 2) AS total_transport_cost,
       round(avg(distance_km), 2) AS avg_distance_km
FROM p GROUP BY from_store_id, to_store_id"""


def graphml_reload(spark: SparkSession, tables_dir: str, plan_name: str = "legacy_tool") -> DataFrame:
    """Writes a proposed plan's network as GraphML, reads the files back and returns the typed edge table."""
    t = load(spark, tables_dir)
    nodes, edges = _request_network(t, plan_name)
    path = write_graphml(nodes, edges, result_path(spark, tables_dir, new_run("graphml"), "reload"))
    _, back = read_graphml(spark, path)
    return back.select(
        F.col("source").cast("long").alias("from_store_id"),
        F.col("target").cast("long").alias("to_store_id"),
        "units_transferred",
        "number_of_products",
        "total_transport_cost",
        "avg_distance_km",
    )


TRANSFER_NETWORK_JOB_SQL = NETWORK_CTES + SUMMARY_CTE + "\nSELECT * FROM summary"


def transfer_network_job(spark: SparkSession, tables_dir: str, run_id: str = "network") -> DataFrame:
    """Builds the chosen (greedy) plan's network, writes nodes, edges, GraphML, summary and rankings."""
    t = load(spark, tables_dir)
    named = publish(tables_dir, named_plan(t), run_id, "named_plan")
    nodes = publish(tables_dir, network.network_nodes(named, t.stores), run_id, "nodes")
    edges = publish(tables_dir, network.network_edges(named), run_id, "edges")
    write_graphml(nodes, edges, result_path(spark, tables_dir, run_id, "graphml"))
    summary = publish(tables_dir, network.network_summary(nodes, edges), run_id, "summary")
    write_table(network.top_network_stores(nodes, 10), result_path(spark, tables_dir, run_id, "top_stores"))
    write_table(network.top_routes(edges, 15), result_path(spark, tables_dir, run_id, "top_routes"))
    return summary
