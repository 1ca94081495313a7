"""Store distances, lane tariffs, lane audits and lane-connected store groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockshift.functions.columns import EARTH_RADIUS_KM, haversine_km, nan_to_null, tariff_unit_cost
from stockshift.operators.graphs import connected_groups
from stockshift.session import cut_lineage

LANE_KEY = ["from_store_id", "to_store_id"]

def clean_lanes(lanes: DataFrame) -> DataFrame:
    """Lanes with exact repeats once and NaN distance or cost turned into null."""
    return lanes.distinct().select(
        *LANE_KEY,
        nan_to_null("distance_km").alias("distance_km"),
        nan_to_null("unit_cost").alias("unit_cost"),
    )


def _stores_side(stores: DataFrame, prefix: str) -> DataFrame:
    return stores.select(
        F.col("store_id").alias(f"{prefix}_store_id"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_lon"),
        F.col("city").alias(f"{prefix}_city"),
    )


def store_distances(stores: DataFrame, with_cities: bool = False) -> DataFrame:
    """Great-circle distance for every ordered pair of stores, 0 on the diagonal.

    The output has n^2 rows by definition.
    """
    left = _stores_side(stores, "from")
    right = _stores_side(stores, "to")
    pairs = left.crossJoin(right)
    diagonal = F.col("from_store_id") == F.col("to_store_id")
    dist = F.when(diagonal, F.lit(0.0)).otherwise(
        haversine_km("from_lat", "from_lon", "to_lat", "to_lon")
    )
    cols = [*LANE_KEY, dist.alias("distance_km")]
    if with_cities:
        cols += ["from_city", "to_city"]
    return pairs.select(*cols)


def lane_costs(distances: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Tariff ``unit_cost`` for a distance table; null on the diagonal and for unknown distances.

    ``distances`` carries ``from_city``/``to_city`` already, or ``stores``
    supplies them by id (unknown stores count as different cities).
    """
    if "from_city" not in distances.columns:
        cities = stores.select("store_id", "city").dropDuplicates(["store_id"])
        distances = distances.join(
            cities.select(F.col("store_id").alias("from_store_id"), F.col("city").alias("from_city")),
            "from_store_id",
            "left",
        ).join(
            cities.select(F.col("store_id").alias("to_store_id"), F.col("city").alias("to_city")),
            "to_store_id",
            "left",
        )
    diagonal = F.col("from_store_id") == F.col("to_store_id")
    return distances.withColumn(
        "unit_cost", tariff_unit_cost("distance_km", "from_city", "to_city", diagonal)
    )


def tariff_lanes(stores: DataFrame) -> DataFrame:
    """The lanes table priced by the tariff from store locations and cities."""
    return lane_costs(store_distances(stores, with_cities=True)).select(
        *LANE_KEY, "distance_km", "unit_cost"
    )


# Longest lane that carriers serve by road.
MOST_KM = 500.0


def _located(stores: DataFrame) -> DataFrame:
    """Stores with known coordinates, each once."""
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    return stores.select("store_id", "latitude", "longitude", "city").filter(known("latitude") & known("longitude")).distinct()


def _cells(prefix: str, side_km: float) -> Column:
    """The cube of ``side_km`` that a store lies in, with the globe's centre as origin.

    A straight line through the globe is shorter than the way around it, so
    stores within ``side_km`` of each other are in the same or touching cubes,
    also across the date line and at the poles.
    """
    lat, lon = F.radians(f"{prefix}_lat"), F.radians(f"{prefix}_lon")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # The tiny margin makes up for rounding.
    return F.struct(*[F.floor(v * EARTH_RADIUS_KM / (side_km * 1.000001)).alias(k) for k, v in place.items()])


def _pairs_within(origins: DataFrame, stores: DataFrame, most_km: float) -> DataFrame:
    """Ordered pairs of different stores up to ``most_km`` apart, priced by the tariff; both inputs come from ``_located``."""
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    around = lambda axis: F.transform(steps, lambda d: F.col(f"cell.{axis}") + d)
    left = _stores_side(origins, "from").withColumn("cell", _cells("from", most_km))
    for axis in "xyz":
        left = left.withColumn(f"_{axis}", F.explode(around(axis)))
    right = _stores_side(stores, "to").withColumn("cell", _cells("to", most_km)).select("*", *[F.col(f"cell.{a}").alias(f"_{a}") for a in "xyz"])
    met = left.drop("cell").join(right.drop("cell"), ["_x", "_y", "_z"]).filter("from_store_id <> to_store_id")
    apart = met.withColumn("distance_km", haversine_km("from_lat", "from_lon", "to_lat", "to_lon")).filter(F.col("distance_km") <= most_km)
    return lane_costs(apart).select(*LANE_KEY, "distance_km", "unit_cost")


def nearby_lanes(stores: DataFrame, most_km: float = MOST_KM) -> DataFrame:
    """The tariff's lanes between different stores up to ``most_km`` apart, found by grid cell instead of by comparing all stores."""
    located = _located(stores)
    return _pairs_within(located, located, most_km)


def nearest_unquoted(stores: DataFrame, lanes: DataFrame, most: int = 10, most_km: float = MOST_KM) -> DataFrame:
    """Each store's ``most`` nearest stores within ``most_km`` without a usable quote, with the tariff's ``expected_cost``.

    The search widens from a few kilometres: a store that has found enough is
    done, because nobody further away can be nearer. Only stores with few
    neighbours are compared with everybody in reach.
    """
    located = _located(stores)
    quoted = lanes.filter((F.col("unit_cost") > 0) & ~F.isnan("unit_cost")).select(*LANE_KEY).distinct()
    nearest = Window.partitionBy("from_store_id").orderBy("distance_km", "to_store_id")
    waiting, done = located, []
    for reach in (most_km / 64, most_km / 8, most_km):
        found = _pairs_within(waiting, located, reach).join(quoted, LANE_KEY, "left_anti").withColumn("rank", F.row_number().over(nearest))
        found = cut_lineage(found.filter(F.col("rank") <= most))
        full = found.filter(F.col("rank") == most).select("from_store_id")
        done.append(found if reach == most_km else found.join(full, "from_store_id", "left_semi"))
        waiting = waiting.join(full, waiting["store_id"] == full["from_store_id"], "left_anti")
    return reduce(DataFrame.union, done).select(
        "from_store_id", F.col("rank").cast("long").alias("rank"), "to_store_id", "distance_km", F.col("unit_cost").alias("expected_cost")
    )


def road_lane_costs(lanes: DataFrame, stores: DataFrame) -> DataFrame:
    """Tariff price of each quoted lane's road distance beside the carrier's quote."""
    quoted = clean_lanes(lanes).withColumnRenamed("unit_cost", "quoted_cost")
    return lane_costs(quoted, stores).select(
        *LANE_KEY, "distance_km", F.col("unit_cost").alias("tariff_cost"), "quoted_cost"
    )


def quote_outliers(priced: DataFrame, factor: float = 1.25) -> DataFrame:
    """Lanes of ``road_lane_costs`` whose quote departs from the tariff by more than ``factor`` either way.

    Lanes without a quote or a positive tariff price have no ratio and are left out.
    """
    margin = 1e-9
    ratio = F.when((F.col("tariff_cost") > 0) & ~F.isnan("tariff_cost"), F.col("quoted_cost") / F.col("tariff_cost"))
    direction = F.when(F.col("ratio") > factor + margin, "high").when(F.col("ratio") < 1 / factor - margin, "low")
    return priced.withColumn("ratio", ratio).withColumn("direction", direction).filter(F.col("direction").isNotNull())


def agreed_cities(stores: DataFrame) -> DataFrame:
    """``store_id``, ``city``, ``clean_city`` and ``changed``: the spelling that most stores of a city use.

    Names that differ in case or outer spaces only mean one city; ties go to the
    first spelling by code point. A blank name has no spelling.
    """
    named = stores.select("store_id", "city", F.nullif(F.trim("city"), F.lit("")).alias("spelling"))
    place = F.lower("spelling").alias("place")
    counts = named.filter(F.col("spelling").isNotNull()).groupBy(place, "spelling").agg(F.count("*").alias("n"))
    agreed = counts.groupBy("place").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best"))
    return named.withColumn("place", place).join(agreed, "place", "left").select(
        "store_id", "city", F.col("best.spelling").alias("clean_city"), (~F.col("city").eqNullSafe(F.col("best.spelling"))).alias("changed")
    )


def _lane_ids(lanes: DataFrame) -> DataFrame:
    return (
        lanes.select(F.col("from_store_id").alias("store_id"))
        .union(lanes.select(F.col("to_store_id").alias("store_id")))
        .distinct()
    )


def lane_audit(lanes: DataFrame) -> DataFrame:
    """Missing costs over the n x n matrix of the store ids in ``lanes``.

    Counted without enumerating the matrix: missing = n^2 minus the distinct
    pairs with a known cost (0 counts as known).
    """
    clean = clean_lanes(lanes)
    n = _lane_ids(clean).agg(F.count(F.lit(1)).alias("n"))
    known = (
        clean.filter(F.col("unit_cost").isNotNull())
        .select(*LANE_KEY)
        .distinct()
        .agg(
            F.count(F.lit(1)).alias("known"),
            F.count_if(F.col("from_store_id") == F.col("to_store_id")).alias("known_diag"),
        )
    )
    row = n.crossJoin(known)
    pairs = F.col("n") * F.col("n")
    missing_diag = F.col("n") - F.col("known_diag")
    missing_total = pairs - F.col("known")
    return row.select(
        pairs.cast("long").alias("pairs"),
        missing_total.cast("long").alias("missing_total"),
        missing_diag.cast("long").alias("missing_diagonal"),
        (missing_total - missing_diag).cast("long").alias("missing_off_diagonal"),
        ((missing_total - missing_diag) == 0).alias("only_diagonal"),
    )


def missing_lane_pairs(lanes: DataFrame) -> DataFrame:
    """Off-diagonal pairs of lane store ids with no row (``no_row``) or no cost (``no_cost``)."""
    clean = clean_lanes(lanes)
    ids = _lane_ids(clean)
    pairs = ids.select(F.col("store_id").alias("from_store_id")).crossJoin(
        ids.select(F.col("store_id").alias("to_store_id"))
    ).filter(F.col("from_store_id") != F.col("to_store_id"))
    per_pair = clean.groupBy(*LANE_KEY).agg(
        F.max(F.col("unit_cost").isNotNull().cast("int")).alias("has_cost")
    )
    return (
        pairs.join(per_pair, LANE_KEY, "left")
        .filter(F.col("has_cost").isNull() | (F.col("has_cost") == 0))
        .select(
            *LANE_KEY,
            F.when(F.col("has_cost").isNull(), F.lit("no_row")).otherwise(F.lit("no_cost")).alias("reason"),
        )
    )


def lane_statistics(lanes: DataFrame) -> DataFrame:
    """Count, min, max, mean and exact median of known costs; mean and max distance."""
    from stockshift.operators.analysis import exact_median

    clean = clean_lanes(lanes)
    median = clean.sparkSession.createDataFrame([(exact_median(clean, "unit_cost"),)], "cost_median double")
    stats = clean.agg(
        F.count("unit_cost").alias("cost_count"),
        F.min("unit_cost").alias("cost_min"),
        F.max("unit_cost").alias("cost_max"),
        F.avg("unit_cost").alias("cost_mean"),
        F.avg("distance_km").alias("distance_mean"),
        F.max("distance_km").alias("distance_max"),
    )
    return stats.crossJoin(median).select(
        "cost_count", "cost_min", "cost_max", "cost_mean", "cost_median", "distance_mean", "distance_max"
    )


def uncovered_stores(excess: DataFrame, needed: DataFrame, lanes: DataFrame) -> DataFrame:
    """Donors with no outgoing lane and receivers with no incoming lane."""
    origins = lanes.select(F.col("from_store_id").alias("store_id")).distinct()
    targets = lanes.select(F.col("to_store_id").alias("store_id")).distinct()
    donors = excess.select("store_id").distinct().join(origins, "store_id", "left_anti")
    receivers = needed.select("store_id").distinct().join(targets, "store_id", "left_anti")
    return donors.withColumn("role", F.lit("donor")).unionByName(
        receivers.withColumn("role", F.lit("receiver"))
    )


def lane_groups(lanes: DataFrame) -> DataFrame:
    """Connected groups of stores linked by any lane: ``store_id -> group_id`` (the smallest id).

    Transfers only happen inside a group, which lets planning split a
    product's work by group.
    """
    edges = lanes.select(F.col("from_store_id").alias("src"), F.col("to_store_id").alias("dst"))
    return connected_groups(edges).select(F.col("node").alias("store_id"), "group_id")
