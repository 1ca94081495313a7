"""The transfer network of a plan: edges, nodes, summary, rankings, hubs and flow.

Stores are nodes keyed by id (two stores with the same name stay two nodes);
every figure is an aggregate over the plan's rows, so the network is never
materialised as an object in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.operators.analysis import top_k

EDGE = ["from_store_id", "to_store_id"]


def _name_list(products: Column) -> Column:
    """Sorted (by code point) names of a set of (product_id, product_name) structs, null names left out."""
    names = F.transform(F.filter(products, lambda p: p["product_name"].isNotNull()), lambda p: p["product_name"])
    return F.array_join(F.sort_array(names), ", ")


def network_edges(named_plan: DataFrame) -> DataFrame:
    """One row per directed store pair: units (also ``weight``), products, product names, cost, mean distance.

    Cost and distance are rounded to 2 decimals.
    """
    return (
        named_plan.groupBy(*EDGE)
        .agg(
            F.sum("units").cast("long").alias("units_transferred"),
            F.count_distinct("product_id").alias("number_of_products"),
            F.collect_set(F.struct("product_id", "product_name")).alias("_products"),
            F.sum("transport_cost").alias("_cost"),
            F.avg("distance_km").alias("_dist"),
        )
        .select(
            *EDGE,
            "units_transferred",
            "number_of_products",
            _name_list(F.col("_products")).alias("product_list"),
            F.round("_cost", 2).alias("total_transport_cost"),
            F.round("_dist", 2).alias("avg_distance_km"),
            F.col("units_transferred").alias("weight"),
        )
    )


def network_nodes(named_plan: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per store that sends or receives: units in and out, products sent and received."""
    product = F.struct("product_id", "product_name")
    legs = named_plan.select(
        F.col("from_store_id").alias("store_id"), F.lit("out").alias("dir"), "units", "product_id", product.alias("p")
    ).unionByName(
        named_plan.select(
            F.col("to_store_id").alias("store_id"), F.lit("in").alias("dir"), "units", "product_id", product.alias("p")
        )
    )
    out, inn = F.col("dir") == "out", F.col("dir") == "in"
    agg = legs.groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(inn, F.col("units"))), F.lit(0)).cast("long").alias("total_units_in"),
        F.coalesce(F.sum(F.when(out, F.col("units"))), F.lit(0)).cast("long").alias("total_units_out"),
        F.count_distinct(F.when(out, F.col("product_id"))).alias("products_sent_count"),
        F.count_distinct(F.when(inn, F.col("product_id"))).alias("products_received_count"),
        F.collect_set(F.when(out, F.col("p"))).alias("_sent"),
        F.collect_set(F.when(inn, F.col("p"))).alias("_received"),
    )
    names = stores.select("store_id", "store_name").dropDuplicates(["store_id"])
    return agg.join(names, "store_id", "left").select(
        "store_id",
        "store_name",
        "total_units_in",
        "total_units_out",
        (F.col("total_units_in") + F.col("total_units_out")).alias("total_units"),
        "products_sent_count",
        "products_received_count",
        _name_list(F.col("_sent")).alias("products_sent_list"),
        _name_list(F.col("_received")).alias("products_received_list"),
    )


def network_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes, edges, density m / (n(n-1)), mean degree 2m / n, mean and total units per edge."""
    n = nodes.agg(F.count(F.lit(1)).alias("nodes"))
    m = edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(F.avg("units_transferred"), F.lit(0.0)).alias("mean_units_per_edge"),
        F.coalesce(F.sum("units_transferred"), F.lit(0)).cast("long").alias("total_units"),
    )
    return n.crossJoin(m).select(
        "nodes",
        "edges",
        F.when(F.col("nodes") <= 1, F.lit(0.0))
        .otherwise(F.col("edges") / (F.col("nodes") * (F.col("nodes") - 1)))
        .alias("density"),
        F.when(F.col("nodes") == 0, F.lit(0.0)).otherwise(2.0 * F.col("edges") / F.col("nodes")).alias("mean_degree"),
        "mean_units_per_edge",
        "total_units",
    )


def top_network_stores(nodes: DataFrame, k: int = 10, by: str = "total_units") -> DataFrame:
    cols = ["store_id", "store_name", "total_units", "total_units_out", "total_units_in"]
    return top_k(nodes.select(*cols), [F.col(by).desc(), F.col("store_id").asc()], k)


def top_routes(edges: DataFrame, k: int = 15) -> DataFrame:
    cols = [*EDGE, "units_transferred", "number_of_products"]
    return top_k(
        edges.select(*cols),
        [F.col("units_transferred").desc(), F.col("from_store_id").asc(), F.col("to_store_id").asc()],
        k,
    )


def net_flow(nodes: DataFrame) -> DataFrame:
    flow = F.col("total_units_in") - F.col("total_units_out")
    return nodes.select(
        "store_id",
        flow.alias("net_flow"),
        F.when(flow < 0, F.lit("Supplier")).when(flow > 0, F.lit("Receiver")).otherwise(F.lit("Balanced")).alias("flow_role"),
    )


def degree_centrality(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """In- and out-degree per store and (in + out) / (n - 1), 0 when n <= 1."""
    ends = edges.select(F.col("from_store_id").alias("store_id"), F.lit(0).alias("i"), F.lit(1).alias("o")).unionByName(
        edges.select(F.col("to_store_id").alias("store_id"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    )
    deg = ends.groupBy("store_id").agg(
        F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree")
    )
    n = nodes.agg(F.count(F.lit(1)).alias("_n"))
    return deg.crossJoin(F.broadcast(n)).select(
        "store_id",
        "in_degree",
        "out_degree",
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise((F.col("in_degree") + F.col("out_degree")) / (F.col("_n") - 1))
        .alias("degree_centrality"),
    )


def hub_stores(edges: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    return top_k(
        degree_centrality(edges, nodes), [F.col("degree_centrality").desc(), F.col("store_id").asc()], k
    )


def hub_subgraph(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Edges with a hub at either end, flagged by which end is a hub (hubs are at most ``k`` rows)."""
    h = F.broadcast(hubs.select("store_id").distinct())
    return (
        edges.join(h.select(F.col("store_id").alias("from_store_id"), F.lit(True).alias("from_is_hub")), "from_store_id", "left")
        .join(h.select(F.col("store_id").alias("to_store_id"), F.lit(True).alias("to_is_hub")), "to_store_id", "left")
        .select(
            *EDGE,
            "units_transferred",
            F.coalesce("from_is_hub", F.lit(False)).alias("from_is_hub"),
            F.coalesce("to_is_hub", F.lit(False)).alias("to_is_hub"),
        )
        .filter(F.col("from_is_hub") | F.col("to_is_hub"))
    )


def hub_map_stores(subgraph: DataFrame, nodes: DataFrame, hubs: DataFrame) -> DataFrame:
    """The stores at either end of ``hub_subgraph``'s edges with their units, flagged ``is_hub`` (hubs are at most ``k`` rows)."""
    ends = subgraph.select(F.explode(F.array("from_store_id", "to_store_id")).alias("store_id")).distinct()
    flags = F.broadcast(hubs.select("store_id", F.lit(True).alias("hub")))
    units = ["total_units_in", "total_units_out", "total_units"]
    return nodes.select("store_id", "store_name", *units).join(ends, "store_id", "left_semi").join(flags, "store_id", "left").select(
        "store_id", "store_name", *units, F.coalesce("hub", F.lit(False)).alias("is_hub")
    )


def flow_intensity(df: DataFrame, value: str = "total_units", keys: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """``value`` of each row (a store or a route, named by ``keys``) scaled to [0, 1]: min-max (null when flat) and as a share of the maximum (null when 0)."""
    rng = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return df.crossJoin(F.broadcast(rng)).select(
        *keys,
        value,
        F.when(F.col("_hi") == F.col("_lo"), F.lit(None).cast("double"))
        .otherwise((F.col(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .alias("minmax_scaled"),
        F.when(F.col("_hi") == 0, F.lit(None).cast("double")).otherwise(F.col(value) / F.col("_hi")).alias("share_of_max"),
    )
