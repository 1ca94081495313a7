"""Mixing sources to target weights: every document is taken a whole number of times.

A source's share of the corpus follows its weight, but no source is stretched
beyond ``MOST_REPEATS`` times its size; what that cuts off goes to the others by
weight. Target over size gives the copies a document should get on average. The
whole part is taken as it is; the fraction is settled by pivotal rounding: two
documents trade probability, word for word, until one of them is in or out, so
a source's words stay at its target while every document keeps its expectation.

The trades run in a tree: blocks of about ``FAN`` documents settle all but one
member, the leftovers of ``FAN`` blocks form a block of the next level, and at
most one document per source is left to chance. All of it is DataFrame work.

Nulls, empties and repeats: a null text has size 0 and is never taken; a null
source is a source of its own, last in order; rows equal in id, source and size
are settled together, once. The draw depends on ids and sizes only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockshift.llm.texts import WORD_PATTERN, table, written

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
FAN = 64


def text_size(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: ``rank`` (by code point, null last), ``source_size``, ``target`` and ``n_units``.

    With sources ordered by how soon they reach their limit, the level per unit
    of weight that uses up all words is the largest of the levels found by
    treating ever more sources as full. There is one row per source here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    cycle = F.array(*[F.lit(w) for w in weights])
    sources = sizes.groupBy("source").agg(
        F.coalesce(F.sum(F.col("size") * F.col("n_rows")), F.lit(0)).alias("source_size"), F.count_if(F.col("size") > 0).alias("n_units")
    )
    ranked = sources.withColumn("rank", F.row_number().over(order)).select(
        "*", F.get(cycle, F.pmod(F.col("rank") - 1, F.lit(len(weights)))).alias("weight"), (F.col("source_size") * most_repeats).alias("limit")
    )
    everything = Window.partitionBy()
    full_before = F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
    level = F.max("level").over(everything)
    return levels.select(
        "source", "rank", "source_size", "n_units", F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target")
    )


def _chance(*keys: Column) -> Column:
    """A number from 0 up to 1 that only depends on ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _with_share(unit: Column, share: Column) -> Column:
    return F.struct(unit["key"].alias("key"), unit["doc"].alias("doc"), unit["words"].alias("words"), share.alias("share"))


def _trade(one: Column, other: Column) -> Column:
    """The two units after one trade of words between them; at least one share is then 0 or 1."""
    room, stock = (1 - one["share"]) * one["words"], one["share"] * one["words"]
    other_room, other_stock = (1 - other["share"]) * other["words"], other["share"] * other["words"]
    up, down = F.least(room, other_stock), F.least(stock, other_room)
    rises = _chance(one["key"], other["key"]) * (up + down) < down
    return F.when(rises, F.struct(
        _with_share(one, F.when(room <= other_stock, 1.0).otherwise(one["share"] + up / one["words"])).alias("one"),
        _with_share(other, F.when(other_stock <= room, 0.0).otherwise(other["share"] - up / other["words"])).alias("other"),
    )).otherwise(F.struct(
        _with_share(one, F.when(stock <= other_room, 0.0).otherwise(one["share"] - down / one["words"])).alias("one"),
        _with_share(other, F.when(other_room <= stock, 1.0).otherwise(other["share"] + down / other["words"])).alias("other"),
    ))


def _settle(units: Column, unit_type: str) -> Column:
    """``done`` (units with share 0 or 1) and ``rest`` (the one still between, or null) of an ordered block."""
    between = lambda u: (u["share"] > 0) & (u["share"] < 1)

    def step(state: Column, unit: Column) -> Column:
        traded = _bind(_trade(state["rest"], unit), lambda t: F.struct(
            F.concat(state["done"], F.filter(F.array(t["one"], t["other"]), lambda u: ~between(u))).alias("done"),
            F.element_at(F.filter(F.array(t["one"], t["other"], F.lit(None).cast(unit_type)), lambda u: u.isNull() | between(u)), 1).alias("rest"),
        ))
        return F.when(state["rest"].isNull(), F.struct(state["done"].alias("done"), unit.alias("rest"))).otherwise(traded)

    empty = F.struct(F.array().cast(f"array<{unit_type}>").alias("done"), F.lit(None).cast(unit_type).alias("rest"))
    return F.aggregate(units, empty, step)


def round_shares(units: DataFrame, fan: int = FAN) -> DataFrame:
    """Settles ``units`` (``rank``, ``n_units``, ``key``, ``doc``, ``words``, ``share`` between 0 and 1) within each rank.

    Returns ``doc`` and ``taken`` (0 or 1) for every unit.
    """
    unit_type = units.select(F.struct("key", "doc", "words", "share").alias("u")).schema["u"].dataType.simpleString()
    blocks = lambda n: F.ceil(n / F.lit(fan)).cast("long")
    level = units.select("rank", blocks(F.col("n_units")).alias("blocks"), F.struct("key", "doc", "words", "share").alias("unit"))
    level = level.withColumn("block", F.pmod(F.col("unit.key"), F.col("blocks")))
    widest = units.agg(F.max("n_units")).first()[0] or 0
    settled = []
    while widest > 0:
        folded = written(
            level.groupBy("rank", "blocks", "block")
            .agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select("rank", "blocks", "block", _settle(F.col("units"), unit_type).alias("found")),
            "mixing",
        )
        settled.append(folded.select(F.explode("found.done").alias("unit")).select("unit.doc", F.col("unit.share").cast("int").alias("taken")))
        left = folded.filter(F.col("found.rest").isNotNull())
        level = left.select(
            "rank", blocks(F.col("blocks")).alias("blocks"), F.col("found.rest").alias("unit"), F.floor(F.col("block") / fan).alias("block")
        )
        widest = 0 if widest <= fan else -(-widest // fan)
    last = level.select("unit.doc", (_chance(F.col("unit.key")) < F.col("unit.share")).cast("int").alias("taken"))
    for part in settled:
        last = last.union(part)
    return last


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How often each distinct (``doc_id``, ``source``, ``size``) is taken: ``copies``, with ``n_rows``, ``source_size`` and ``target``."""
    units = written(
        documents.select("doc_id", "source", text_size(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")),
        "sizes",
    )
    targets = written(source_targets(units, weights, most_repeats), "targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = units.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).select(
        "rank", "n_units", F.struct("doc_id", "source", "size", "n_rows", "source_size", "target").alias("doc"),
        F.xxhash64("doc_id", "size").alias("key"), (F.col("size") * F.col("n_rows")).cast("double").alias("words"),
        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("share"),
    )
    open_units = (F.col("share") > 0) & (F.col("words") > 0)
    shared = round_shares(rated.filter(open_units).withColumn("doc", F.struct("doc", "whole")).drop("whole"))
    settled = shared.select("doc.doc.*", (F.col("doc.whole") + F.col("taken")).alias("copies"))
    return settled.union(rated.filter(~open_units).select("doc.*", F.when(F.col("words") > 0, F.col("whole")).otherwise(0).alias("copies")))


def repeat_documents(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """``documents`` with each row as many times as ``copies``, the result of ``mix``, says."""
    sized = documents.select(F.struct("*").alias("row"), "doc_id", "source", text_size(documents["text"]).alias("size"))
    wanted = copies.filter("copies > 0").select(*[F.col(c).alias(f"own_{c}") for c in ("doc_id", "source", "size")], "copies")
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in ("doc_id", "source", "size")]
    return sized.join(wanted, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes from it."""
    return mix(table(spark, tables_dir, "documents")).select(
        F.explode(F.array_repeat(F.struct("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")), F.col("n_rows").cast("int"))).alias("row")
    ).select("row.*")
