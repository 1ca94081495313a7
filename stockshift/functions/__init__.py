"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from stockshift.functions.columns import (
    EARTH_RADIUS_KM,
    as_id,
    band_factor,
    haversine_km,
    nan_to_null,
    nan_to_zero,
    tariff_unit_cost,
    trunc_long,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "as_id",
    "band_factor",
    "haversine_km",
    "nan_to_null",
    "nan_to_zero",
    "tariff_unit_cost",
    "trunc_long",
]
