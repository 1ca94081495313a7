"""Scalar column functions: cleaning, truncation, great-circle distance and the lane tariff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The chain's transport tariff: VND per unit and km, a surcharge between
# different cities, and distance bands (strict upper bounds in km) whose factor
# applies to the whole distance.
TARIFF_BASE_PER_KM = 2000.0
TARIFF_OTHER_CITY_FACTOR = 1.2
TARIFF_BANDS = [(100.0, 1.2), (500.0, 1.0)]
TARIFF_LONG_HAUL_FACTOR = 0.5

# Fallback unit prices when a lane has no usable quote: per km, and per unit
# when the distance is unknown too.
FALLBACK_PRICE_PER_KM = 1000.0
FALLBACK_UNIT_PRICE = 999_999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that later null tests and aggregates treat it as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nan_to_zero(c: Column | str) -> Column:
    """Null or NaN becomes 0.0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def as_id(c: Column | str) -> Column:
    """An integer id from a value that may have been written as a float (``100123.0``); NaN or text gives null."""
    return _col(c).try_cast("double").try_cast("long")


def is_whole(c: Column | str) -> Column:
    """True for finite whole numbers; false for null, NaN, infinities and fractions."""
    c = _col(c).cast("double")
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (F.abs(c) < F.lit(9.0e18))
        & (c == F.floor(c))
    )


def trunc_long(c: Column | str) -> Column:
    """Truncation toward zero, as a long."""
    return _col(c).cast("long")


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6,371 km.

    ``a`` is capped at 1 with ``when`` rather than ``least``, because ``least``
    skips nulls and would turn a missing coordinate into a distance.
    """
    lat1, lon1, lat2, lon2 = (F.radians(_col(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(
        F.sin((lon2 - lon1) / 2), 2
    )
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def band_factor(distance_km: Column | str) -> Column:
    d = _col(distance_km)
    expr = F.when(d < TARIFF_BANDS[0][0], F.lit(TARIFF_BANDS[0][1]))
    for bound, factor in TARIFF_BANDS[1:]:
        expr = expr.when(d < bound, F.lit(factor))
    return expr.otherwise(F.lit(TARIFF_LONG_HAUL_FACTOR))


def tariff_unit_cost(distance_km, from_city, to_city, diagonal: Column) -> Column:
    """Tariff price per unit shipped; null on the diagonal and for unknown distances.

    The city factor is 1.0 only when both cities are known and equal exactly as stored.
    """
    d = _col(distance_km)
    same_city = _col(from_city).isNotNull() & _col(to_city).isNotNull() & (
        _col(from_city) == _col(to_city)
    )
    city_factor = F.when(same_city, F.lit(1.0)).otherwise(F.lit(TARIFF_OTHER_CITY_FACTOR))
    cost = F.lit(TARIFF_BASE_PER_KM) * d * city_factor * band_factor(d)
    return F.when(diagonal | d.isNull(), F.lit(None).cast("double")).otherwise(cost)


def fallback_unit_price(unit_cost: Column | str, distance_km: Column | str, last_resort) -> Column:
    """Quoted cost when known, else 1,000 per km when the distance is known, else ``last_resort``."""
    return F.coalesce(
        nan_to_null(unit_cost),
        F.lit(FALLBACK_PRICE_PER_KM) * _col(distance_km),
        F.lit(last_resort).cast("double"),
    )
