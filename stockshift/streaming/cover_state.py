"""Sales totals per store and product, kept in the state of a stream.

Each pair's state holds its latest line per recent day and the totals of the
days before. A day leaves the state ``KEPT_DAYS`` after it, counted to the pair's
newest load, and is handed on as settled. A line for a settled day comes too late
for the state; it is handed on as well, and meets the settled day when the totals
are read. So a micro-batch only touches the pairs it has lines of, the state of
a pair stays small, and no line is lost however late it is.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

KEPT_DAYS = 60
TOTALS, SETTLED, LATE = "totals", "settled", "late"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

_STATE = "settled_to int, settled_sum double, settled_count long, days array<int>, loads array<long>, quantities array<double>"
# Rows of kind 'totals' have the last three columns, the others the three before.
CHANGES = (
    "kind string, store_id long, product_id long, day int, loaded long, quantity double, "
    "quantity_sum double, quantity_count long, last_day int"
)
_Change = Row(*[c.split()[0] for c in CHANGES.split(", ")])
_DAY_MICROS = 86_400_000_000


class PairTotals(StatefulProcessor):
    """Folds the sales lines of one pair into its state and reports what changed."""

    def __init__(self, kept_days: int = KEPT_DAYS):
        self.kept_days = kept_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("pair", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        old = self.state.get() if self.state.exists() else (None, 0.0, 0, [], [], [])
        settled_to, total, count = old[:3]
        days = dict(zip(old[3], zip(old[4], old[5])))
        for _, _, day, loaded, quantity in rows:
            if settled_to is not None and day < settled_to and day not in days:
                yield _Change(LATE, *key, day, loaded, quantity, None, None, None)
            else:
                days[day] = max(days.get(day, (loaded, quantity)), (loaded, quantity))
        last_day = max(days) if days else None
        if days:
            newest = max(loaded for loaded, _ in days.values()) // _DAY_MICROS
            settled_to = max(newest - self.kept_days, settled_to if settled_to is not None else newest - self.kept_days)
        for day in [d for d in days if d < settled_to and d != last_day]:
            loaded, quantity = days.pop(day)
            total, count = total + quantity, count + 1
            yield _Change(SETTLED, *key, day, loaded, quantity, None, None, None)
        # The last day stays, however old, because the totals report it.
        self.state.update((settled_to, total, count, list(days), [x[0] for x in days.values()], [x[1] for x in days.values()]))
        yield _Change(TOTALS, *key, None, None, None, total + sum(x[1] for x in days.values()), count + len(days), last_day)

    def close(self) -> None:
        pass


def total_changes(lines: DataFrame, kept_days: int = KEPT_DAYS) -> DataFrame:
    """A stream of ``CHANGES`` from a stream of ``store_id``, ``product_id``, ``day``, ``loaded`` and ``quantity``."""
    return lines.groupBy("store_id", "product_id").transformWithState(PairTotals(kept_days), CHANGES, "Update", "None")


def with_late_lines(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` corrected by the lines that came too late for the state, compared with their settled days."""
    keys = ["store_id", "product_id", "day"]
    line = F.max(F.struct("loaded", "quantity"))
    late = changes.filter(F.col("kind") == LATE).groupBy(*keys).agg(line.alias("late"))
    if late.isEmpty():
        return totals
    settled = changes.filter(F.col("kind") == SETTLED).groupBy(*keys).agg(line.alias("settled"))
    final = F.greatest("late", "settled")["quantity"]
    added = late.join(settled, keys, "left").groupBy("store_id", "product_id").agg(
        F.sum(final - F.coalesce("settled.quantity", F.lit(0.0))).alias("more"), F.count_if(F.col("settled").isNull()).alias("days"),
        F.max("day").alias("late_day"),
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return totals.join(added, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", plus("quantity_sum", "more").alias("quantity_sum"), plus("quantity_count", "days").alias("quantity_count"),
        F.greatest("last_day", "late_day").alias("last_day"),
    )
