"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy when it holds over this fraction of all rows, so there are at most as many heavy keys.
HEAVY_KEYS = 1000


def add_facts(rows: DataFrame, facts: DataFrame, key: str, weight: str) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has one row per ``key``; null where it has none.

    ``weight`` is a column of ``facts`` saying how many of ``rows`` hold the key.
    Facts of heavy keys, at most ``HEAVY_KEYS`` rows, are broadcast, so that no
    task receives all rows of such a key; the others meet in a shuffle. Both
    inputs are read more than once and should come from written tables. Null
    keys are never matched.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    is_heavy = F.col(weight) * HEAVY_KEYS > total
    heavy, light = F.broadcast(facts.filter(is_heavy)), facts.filter(~is_heavy)
    found = rows.join(heavy, key)
    others = rows.join(heavy.select(key), key, "left_anti").join(light, key, "left")
    return found.unionByName(others)
