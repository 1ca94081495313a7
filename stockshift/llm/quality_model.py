"""Quality classifier: a regularised quadratic discriminant over document statistics.

Every text is reduced to a short vector of transformed statistics (length, word
shape, character classes, repetition). Each class gets a mean and a covariance
shrunk towards the pooled one; a document's score compares its log-densities
under the two classes, from Mahalanobis distances solved with the Cholesky
factors computed once per model. The model is fitted on all labelled rows from
sums that Spark aggregates, so nothing but those sums reaches the driver.

Nulls, empties and repeats: a null text is an empty one and is scored like any
other; repeated rows are scored one by one; a document with several labels
takes the smallest; rows without an id or label don't train. With fewer than
two labelled documents of a class the score is the share of the other class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.llm.texts import id_remainder, slices, split_words, table, text_bytes, word_codes, written

GOOD_SCORE = 0.7
SHRINKAGE = 0.1
# Divides the log-density difference: the statistics aren't quite Gaussian, so raw densities are overconfident.
TEMPERATURE = 4.0

_LOWER, _UPPER, _DIGIT, _SENTENCE, _SYMBOL, _SPACE, _LINE, _OTHER = range(8)
_CLASSES = np.full(256, _SYMBOL, np.int64)
_CLASSES[128:] = _OTHER
_CLASSES[: 33] = _SPACE
_CLASSES[10] = _LINE
_CLASSES[[ord(c) for c in ".,;:?'\"-()"]] = _SENTENCE
_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_CLASSES[ord("a") : ord("z") + 1] = _LOWER

STATISTICS = [
    "log_words", "log_word_bytes", "upper", "digit", "sentence", "symbol", "line_ends", "non_ascii",
    "distinct_words", "repeated_neighbours", "short_words",
]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares enter as square roots, which evens out their spread."""
    n = len(texts)
    starts, joined = text_bytes(texts)
    sizes = np.diff(starts)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, sizes) + _CLASSES[joined], minlength=8 * n).reshape(n, 8)
    offsets, words = split_words(texts)
    n_words = np.diff(offsets)
    row = np.repeat(np.arange(n), n_words)
    codes, distinct = word_codes(words)
    word_bytes = pc.binary_length(distinct).to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0)
    pairs = np.unique(row * max(len(distinct), 1) + codes) // max(len(distinct), 1)
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    some = np.maximum(n_words, 1)
    count = lambda rows: np.bincount(rows, minlength=n) / some
    total = np.maximum(sizes, 1)
    share = lambda kind: np.sqrt(kinds[:, kind] / total)
    return np.column_stack([
        np.log1p(n_words), np.log1p(np.bincount(row, word_bytes, minlength=n) / some),
        share(_UPPER), share(_DIGIT), share(_SENTENCE), share(_SYMBOL), np.sqrt(kinds[:, _LINE] / some), share(_OTHER),
        count(pairs), np.sqrt(count(row[same])), count(row[word_bytes <= 3]),
    ])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (array of doubles in the order of ``STATISTICS``) for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            stats = text_statistics(part.column("text"))
            values = pa.ListArray.from_arrays(np.arange(0, stats.size + 1, len(STATISTICS), dtype=np.int32), stats.ravel())
            yield pa.record_batch([part.column("doc_id"), values], ["doc_id", "stats"])

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(measure, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Class means, Cholesky factors of the shrunk covariances and their log-determinants, for labels 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    log_odds: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher where label 1 is likelier."""
        density = []
        for mean, factor, log_det in zip(self.means, self.factors, self.log_dets):
            solved = np.linalg.solve(factor, (stats - mean).T)
            density.append(-0.5 * (np.square(solved).sum(axis=0) + log_det))
        margin = (density[1] - density[0]) / TEMPERATURE + self.log_odds if density else np.full(len(stats), self.log_odds)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit(stats: DataFrame, labels: DataFrame, label: str = "quality", shrinkage: float = SHRINKAGE) -> QualityModel:
    """The discriminant of ``labels[label]`` from the rows of ``stats`` that have a label.

    Each task sums counts, vectors and outer products per class; Spark adds
    them up entry by entry, and the driver reads two small matrices.
    """
    d = len(STATISTICS)
    known = labels.groupBy("doc_id").agg(F.min(label).alias("label")).filter(F.col("label").isin(0, 1))
    rows = stats.join(known, "doc_id").select(F.col("label").cast("int").alias("label"), "stats")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            y = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                sums[k] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        entry = np.arange(sums.size)
        yield pa.record_batch([pa.array(entry), pa.array(sums.ravel())], ["entry", "value"])

    totals = np.zeros(2 * (1 + d + d * d))
    for r in rows.mapInArrow(add_up, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).collect():
        totals[r["entry"]] = r["value"]
    counts, means, scatters = [], [], []
    for own in totals.reshape(2, -1):
        n = own[0]
        mean = own[1 : 1 + d] / max(n, 1)
        counts.append(n)
        means.append(mean)
        scatters.append(own[1 + d :].reshape(d, d) - n * np.outer(mean, mean))
    log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if min(counts) < 2:
        return QualityModel(np.zeros((0, d)), np.zeros((0, d, d)), np.zeros(0), log_odds)
    pooled = (scatters[0] + scatters[1]) / sum(counts)
    ridge = np.eye(d) * max(np.trace(pooled) / d, 1e-6) * 1e-3
    factors = [np.linalg.cholesky((1 - shrinkage) * s / n + shrinkage * pooled + ridge) for s, n in zip(scatters, counts)]
    log_dets = [2 * np.log(np.diag(f)).sum() for f in factors]
    return QualityModel(np.array(means), np.array(factors), np.array(log_dets), log_odds)


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``stats``."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return stats.mapInArrow(rate, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float = GOOD_SCORE) -> DataFrame:
    """The rows of ``documents``, all columns, whose text scores at least ``least``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(model.score(text_statistics(part.column("text"))) >= least))

    return documents.mapInArrow(choose, documents.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of three quarters of the documents; the rest is held out to measure the model."""
    return labels.filter(id_remainder(F.col("doc_id"), 4) != 2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7).

    A quarter of the documents, chosen by a checksum of the id, is held out of training.
    """
    stats = written(document_statistics(table(spark, tables_dir, "documents")), "statistics")
    model = fit(stats, training_labels(table(spark, tables_dir, "labels")))
    return score(stats, model).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
