"""Near-duplicate documents: HyperMinHash sketches, banded candidates, exact confirmation.

A text's set is its distinct five-word shingles, in lower case; a text of fewer
words is one shingle. Two documents are linked when their sets have a Jaccard
similarity of at least ``percent``, and linked documents form groups.

1. Each set becomes 64 registers, one per bucket of hash space. A register
   keeps the leading-zero count and ten mantissa bits of the bucket's smallest
   hash. Equal sets collapse into one class, so copies are never paired.
2. A few registers make a band; classes that agree in a band meet in its bucket.
   Each bucket compares its members with one centre, the member with the most
   company overall, so a bucket of any size costs one pass.
3. A pair whose estimated similarity, corrected for chance register collisions,
   comes near the threshold is confirmed on the full sets.
4. Members that no centre linked to the rest are described by how they differ from
   their centre. Two of them can only be linked if they share about half of these
   differences, so they meet on the rarest ones (see ``late_pairs``).

Bands are as long as they can be while a pair at the threshold is missed with a
probability of at most 1e-5: four registers for 85 percent, three for 80.

Nulls, empties and repeats: a text without words, or null, has an empty set and
is linked with nothing. Rows that share an id are one document in the links; the
result still has a row for each. Rows without an id take part in no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockshift.llm.texts import slices, split_words, table, word_codes, written
from stockshift.operators.graphs import connected_groups

SHINGLE = 5
SIMILARITY_PERCENT = 85
REGISTERS = 64
MOST_MISSED = 1e-5
_EMPTY = 0xFFFF
_MANTISSA_BITS = 10


def band_size(percent: int) -> int:
    """How many registers a band may have so that pairs at the threshold meet in one of the bands."""
    missed = lambda size: (1 - (percent / 100) ** size) ** (REGISTERS // size)
    return max((size for size in range(1, REGISTERS + 1) if missed(size) <= MOST_MISSED), default=1)


def least_estimate(percent: int) -> float:
    """The threshold less four standard deviations of an estimate from 64 registers, in full hundredths."""
    return (percent - math.ceil(4 * math.sqrt(percent * (100 - percent) / REGISTERS))) / 100


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and sorted distinct 64-bit shingle hashes of every text."""
    offsets, words = split_words(texts, lower=True)
    codes, distinct = word_codes(words)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    word = _mix(hashes)[codes]
    counts = np.diff(offsets)
    n = len(counts)
    # Shingles are numbered by their first word; a short text has one, over the words that it has.
    shingles = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(n), shingles)
    first = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + offsets[:-1][row]
    padded = np.concatenate([word, np.zeros(SHINGLE, np.uint64)])
    values = np.minimum(counts, SHINGLE)[row].astype(np.uint64)
    for k in range(SHINGLE):
        values = _mix(values * np.uint64(0x9E3779B97F4A7C15) + np.where(k < counts[row], padded[first + k], np.uint64(0)))
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    sizes = np.bincount(row[new], minlength=n)
    return np.concatenate(([0], np.cumsum(sizes))), values[new]


def registers(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One row of 64 registers per set; 65535 marks an empty bucket.

    Values are sorted within a set and their top bits name the bucket, so the
    first value of a bucket is its smallest.
    """
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    bucket = (values >> np.uint64(58)).astype(np.int64)
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (bucket[1:] != bucket[:-1])
    low = ((values[first] & np.uint64((1 << 58) - 1)) >> np.uint64(5)).astype(np.float64)
    part, exponent = np.frexp(low)
    zeros = np.minimum(53 - exponent, 62)
    mantissa = np.maximum((part - 0.5) * (2 << _MANTISSA_BITS), 0).astype(np.int64)
    found = np.full((n, REGISTERS), _EMPTY, np.uint16)
    found[row[first], bucket[first]] = (zeros << _MANTISSA_BITS) | mantissa
    return found


def bands(found: np.ndarray, size: int) -> np.ndarray:
    """One row of band keys per set, each over ``size`` registers whose empty buckets borrow a filled one's value.

    An empty bucket asks the others in an order of its own, the same for every
    set, which keeps the chance that two sets agree equal to their similarity.
    """
    filled = found.astype(np.int64)
    orders = np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)
    needy = np.flatnonzero((found == _EMPTY).any(axis=1) & (found != _EMPTY).any(axis=1))
    for step in range(REGISTERS):
        rows, columns = np.nonzero(filled[needy] == _EMPTY)
        if not len(rows):
            break
        source = orders[columns, step]
        value = found[needy[rows], source].astype(np.int64)
        filled[needy[rows], columns] = np.where(value == _EMPTY, _EMPTY, value + ((source + 1) << 16))
    n = REGISTERS // size
    keys = np.zeros((len(found), n), np.uint64) + np.arange(n, dtype=np.uint64)
    for k in range(size):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + filled[:, k : n * size : size].astype(np.uint64))
    return keys.view(np.int64)


def _marks(found: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Per set, its filled registers as numbers that name bucket and value, and the filled buckets as bits."""
    filled = found != _EMPTY
    numbers = (found.astype(np.int32) + (np.arange(REGISTERS, dtype=np.int32) << 16))[filled]
    ends = np.concatenate(([0], np.cumsum(filled.sum(axis=1)))).astype(np.int32)
    bits = (filled * (np.uint64(1) << np.arange(REGISTERS, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)
    return pa.ListArray.from_arrays(ends, numbers), pa.array(bits.view(np.int64))


def similar(percent: int, one: str = "", other: str = "other_") -> Column:
    """Whether the registers of two sketches, columns with these prefixes, let the pair reach the threshold.

    The estimate is the share of registers that agree, less what agrees by chance:
    independent minima share their leading-zero count with probability 1/3 and
    their mantissa with 2^-10.
    """
    chance = 1 / 3 / (1 << _MANTISSA_BITS)
    used = F.bit_count(F.col(f"{one}filled").bitwiseOR(F.col(f"{other}filled")))
    agree = F.size(F.array_intersect(f"{one}marks", f"{other}marks"))
    return (agree / used - chance) / (1 - chance) >= least_estimate(percent)


def sketches(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set, its registers and its band keys."""
    size = band_size(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            offsets, values = shingle_sets(part.column("text"))
            sizes = np.diff(offsets)
            sums = [np.concatenate(([np.uint64(0)], np.cumsum(_mix(values ^ np.uint64(salt)), dtype=np.uint64))) for salt in (1, 2)]
            prints = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
            found = registers(offsets, values)
            keys = bands(found, size)
            key_lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(sizes), *map(pa.array, prints), *_marks(found), key_lists],
                ["doc_id", "n_shingles", "print_a", "print_b", "marks", "filled", "bands"],
            )

    kept = documents.select("doc_id", "text")
    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles long, print_a long, print_b long, marks array<int>, filled long, bands array<long>"
    )


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose estimated similarity is near the threshold or above it."""
    sides = [classes.select(F.col("rep").alias(k), F.col("marks").alias(f"{k}_marks"), F.col("filled").alias(f"{k}_filled")) for k in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").filter(similar(percent, "a_", "b_")).select("a", "b")


def _shingles(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b`` and more) with the sorted shingle hashes of both, as ``left`` and ``right``."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            offsets, values = shingle_sets(part.column("text"))
            data = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets * 8), pa.py_buffer(values)])
            yield pa.record_batch([part.column("doc_id"), data.cast(pa.binary())], ["doc_id", "hashes"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    sets = written(texts.mapInArrow(full_sets, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, hashes binary"), "shingles")
    sides = [sets.select(F.col("doc_id").alias(k), F.col("hashes").alias(name)) for k, name in (("a", "left"), ("b", "right"))]
    return pairs.join(sides[0], "a").join(sides[1], "b").select(*pairs.columns, "left", "right")


def _hashes(side: pa.Scalar) -> np.ndarray:
    return np.frombuffer(side.as_buffer(), np.uint64)


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = _hashes(left), _hashes(right)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _shingles(pairs, documents).mapInArrow(compare, pairs.schema)


def _ordered(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def linked_pairs(documents: DataFrame, classes: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links (``a``, ``b``) between class representatives that join every group of similar classes."""
    members = classes.select("rep", F.explode("bands").alias("band"))
    sizes = written(members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"), "bucket_sizes")
    crowded = written(members.join(sizes, "band"), "buckets")
    # The text that others were copied from agrees with most of them in most bands, so it sits in the fullest buckets.
    fame = written(crowded.groupBy("rep").agg(F.sum("size").alias("fame")), "fame")
    known = crowded.join(fame, "rep")
    centres = written(known.groupBy("band").agg(F.max_by("rep", F.struct("fame", -F.col("rep"))).alias("centre")), "centres")
    met = written(crowded.join(centres, "band").filter(F.col("rep") != F.col("centre")).select("rep", "centre").distinct(), "met")
    tested = written(met.select(*_ordered("rep", "centre")).distinct(), "pairs")
    links = written(_confirmed(written(_likely(tested, classes, percent), "likely"), documents, percent), "links")

    groups = connected_groups(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return links.union(_confirmed(written(late_pairs(met, groups, documents, percent), "late_pairs"), documents, percent))


def late_pairs(met: DataFrame, groups: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different ``groups`` that may be linked, among documents that ``met`` the same centre.

    Let x lack r shingles of the centre C and have a others: w(x) = 100 r + percent a.
    Then x and C are linked if w(x) <= (100 - percent) |C|, and x and y are linked
    if they share at least (w(x) + w(y) - (100 - percent) |C|) / (100 + percent)
    differences from C. One of two documents in different groups isn't linked with C,
    so the other shares more than w / (100 + percent) of its differences, about half.
    With differences in one order, the rarest first, the first one that both share
    must leave enough of them behind it. Frequent differences seldom do.
    """
    named = groups.select(F.col("node").alias("rep"), F.col("group_id").alias("group"))
    known = met.join(named, "rep", "left").join(named.select(F.col("rep").alias("centre"), F.col("group").alias("centre_group")), "centre", "left")
    known = written(
        known.select("rep", "centre", F.coalesce("group", "rep").alias("group"), F.coalesce("centre_group", "centre").alias("centre_group")), "grouped"
    )
    unsettled = known.groupBy("centre").agg(F.count("*").alias("n"), F.bool_or(F.col("group") != F.col("centre_group")).alias("apart")).filter("apart and n > 1")
    members = written(
        known.join(unsettled, "centre", "left_semi").select(F.col("rep").alias("a"), F.col("centre").alias("b"), "group", (F.col("group") != F.col("centre_group")).alias("apart")),
        "unsettled",
    )
    found = written(differences(members, documents, percent), "differences")

    key = ["centre", "shingle"]
    holders = (
        found.groupBy(*key, "group").agg(F.count("*").alias("n"))
        .groupBy(*key).agg(F.sum("n").alias("holders"), F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("n_groups"))
    )
    rarest_first = Window.partitionBy("centre", "rep").orderBy("holders", "shingle")
    # How many differences a pair can share if this is its first common one.
    left = F.col("n_differences") - F.row_number().over(rarest_first) + 1
    ranked = found.join(holders, key).select("*", left.alias("left")).filter("n_groups > 1")
    gain = 100 + percent
    ranked = written(
        ranked.select(
            *key, "rep", "group", "weight", "slack", "left", (F.col("group") == F.col("main")).alias("in_main"),
            (gain * F.col("left") > F.col("weight")).alias("shares_half"),
            (F.col("apart") & (gain * F.col("left") >= F.col("weight") - F.col("slack"))).alias("open"),
        ).filter("shares_half or open"),
        "ranked",
    )
    # Most holders of a difference may be one group already; its members needn't meet each other.
    one = ranked.filter("shares_half").withColumn("turn", F.when(F.col("in_main"), 2).otherwise(1))
    turns = F.when(F.col("in_main"), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))
    other = ranked.filter("open").select(
        *key, F.explode(turns).alias("turn"), *[F.col(c).alias(f"other_{c}") for c in ("rep", "group", "weight", "left", "shares_half")]
    )
    enough = gain * F.least("left", "other_left") >= F.col("weight") + F.col("other_weight") - F.col("slack")
    twice = F.col("open") & F.col("other_shares_half") & (F.col("rep") > F.col("other_rep"))
    return one.join(other, [*key, "turn"]).filter((F.col("group") != F.col("other_group")) & enough & ~twice).select(*_ordered("rep", "other_rep")).distinct()


def differences(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """A row per ``shingle`` that only one of a document (``a``) and its centre (``b``) has.

    ``weight`` is the document's w and ``slack`` what a document linked with the
    centre may weigh at most (see ``late_pairs``).
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "left"):
                lists, weights, slacks = [], [], []
                for x, centre in zip(map(_hashes, part.column("left")), map(_hashes, part.column("right"))):
                    lists.append(np.setxor1d(x, centre, assume_unique=True))
                    added = (len(lists[-1]) + len(x) - len(centre)) // 2
                    weights.append(100 * (len(lists[-1]) - added) + percent * added)
                    slacks.append((100 - percent) * len(centre))
                sizes = np.array([len(x) for x in lists])
                row = pa.array(np.repeat(np.arange(len(lists)), sizes))
                facts = [part.column("b"), part.column("a"), part.column("group"), part.column("apart"), *map(pa.array, (sizes, weights, slacks))]
                yield pa.record_batch([*[c.take(row) for c in facts], pa.array(np.concatenate(lists).view(np.int64))], names)

    names = ["centre", "rep", "group", "apart", "n_differences", "weight", "slack", "shingle"]
    id_type = members.schema["a"].dataType.simpleString()
    return _shingles(members, documents).mapInArrow(
        differ, f"centre {id_type}, rep {id_type}, group {id_type}, apart boolean, n_differences long, weight long, slack long, shingle long"
    )


def duplicate_groups(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the document's group) and ``kept`` for every row."""
    found = written(sketches(documents, percent), "sketches")
    key = ["n_shingles", "print_a", "print_b"]
    classes = written(
        found.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy(*key).agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("marks", "filled", "bands")]),
        "classes",
    )
    links = linked_pairs(documents, classes, percent)
    groups = connected_groups(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = written(
        classes.select(*key, "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(*key, F.coalesce("group_id", "rep").alias("component_id")),
        "components",
    )
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", *key).join(labels, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group and whether it is the one that a deduplicated corpus keeps."""
    return duplicate_groups(table(spark, tables_dir, "documents"))


def keep_one_of_each(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``documents``, all columns, without near-duplicates: the smallest id of each group stays, once.

    Rows without an id can't be told apart and all stay.
    """
    kept = written(duplicate_groups(documents, percent).filter("kept").select("doc_id").distinct(), "kept")
    # The join leaves equal ids side by side, so dropping repeated ones needs no further shuffle.
    unique = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.select(documents.columns).union(documents.filter(F.col("doc_id").isNull()))
