"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are turned into integers and cut into blocks of consecutive ids. A block
is a small forward index: its vectors, and the highest and lowest value of every
component. For a query, these extremes bound what any vector of the block can
score. Blocks are visited from the highest bound down, and a query is finished
once the next bound lies below its k-th best score, so results are exact.

Each task holds the blocks of one range of ids and reads the queries in packs;
the best of each range are merged per query. Vectors of different length never meet.

Nulls, empties and repeats: vectors that are null or hold a null, NaN or infinite
component take no part; an id with several vectors keeps the smallest; a query is
never its own result; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockshift.llm.texts import table, written

SCALE = 1024
BLOCK = 512
RANGE_VECTORS = 100_000
QUERY_STEP = 100
TOP = 10


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the ids with a complete vector, one row each."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", finite)
    return embeddings.filter(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``part``, ``width``, ``ids`` and ``values`` of blocks of up to ``size`` vectors, in the order of the rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            widths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                values = batch.column("embedding").take(pa.array(own)).flatten().to_numpy(zero_copy_only=False)
                values = np.floor(SCALE * values.astype(np.float64).reshape(len(own), width))
                cuts = range(0, len(own), size)
                rows = [(part, width, ids[own[i : i + size]].astype(np.int64).tobytes(), values[i : i + size].tobytes()) for i in cuts]
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["part", "width", "ids", "values"])

    return vectors.mapInArrow(cut, "part long, width long, ids binary, values binary")


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; beyond what doubles hold exactly, by whole-number arithmetic."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1)
    if largest < 1 << 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(vectors).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


class RangeIndex:
    """The blocks of one range of ids, all of one vector length."""

    def __init__(self, blocks: list[tuple[np.ndarray, np.ndarray]]):
        self.blocks = blocks
        self.highs = np.array([values.max(axis=0, initial=-np.inf) for _, values in blocks])
        self.lows = np.array([values.min(axis=0, initial=np.inf) for _, values in blocks])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query positions, vector ids and scores of each query's ``k`` best."""
        bounds = np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        found = [np.zeros(0, np.int64)] * 3
        kth = np.full(len(ids), -np.inf)
        for step in range(len(self.blocks)):
            block = order[:, step]
            # An equal bound may still hide a tie with a smaller id.
            open_queries = np.flatnonzero(bounds[np.arange(len(ids)), block] >= kth)
            if not len(open_queries):
                break
            for b in np.unique(block[open_queries]):
                own = open_queries[block[open_queries] == b]
                vec_ids, values = self.blocks[b]
                scores = inner_products(queries[own], values)
                rows, columns = np.nonzero((scores >= kth[own, None]) & (vec_ids[None, :] != ids[own, None]))
                fresh = own[rows], vec_ids[columns], scores[rows, columns]
                found = [np.concatenate(pair) for pair in zip(found, fresh)]
            at, vec, score = found
            best = np.lexsort((vec, -score, at))
            at, vec, score = at[best], vec[best], score[best]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            found = [x[rank < k] for x in (at, vec, score)]
            last = rank == k - 1
            kth[at[last]] = score[last]
        return tuple(found)


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best partners of every vector with ``is_query``."""
    vectors = written(vectors, "vectors")
    spark = vectors.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // RANGE_VECTORS))
    ranges = _blocks(vectors.repartitionByRange(parts, "vec_id").sortWithinPartitions("vec_id"), BLOCK)
    packs = _blocks(vectors.filter(is_query), BLOCK).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, list] = {}
        indexes: dict[int, RangeIndex] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                values = np.frombuffer(row["values"]).reshape(len(ids), row["width"])
                if not row["asks"]:
                    blocks.setdefault(row["width"], []).append((ids, values))
                elif row["width"] in blocks:
                    # All blocks of a range come before the first query.
                    if row["width"] not in indexes:
                        indexes[row["width"]] = RangeIndex(blocks[row["width"]])
                    at, vec_ids, scores = indexes[row["width"]].search(ids, values, k)
                    yield pa.record_batch([ids[at], vec_ids, scores], ["query_id", "vec_id", "score"])

    rows = ranges.withColumn("asks", F.lit(False)).union(packs.select("part", "width", "ids", "values", F.lit(True)))
    placed = rows.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("asks")
    found = placed.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth id, over all vectors."""
    return top_products(whole_vectors(table(spark, tables_dir, "embeddings")), F.col("vec_id") % QUERY_STEP == 0)
