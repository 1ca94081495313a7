"""Toxic passages: stretches of text whose words speak for the toxic class.

Insults are inflected and compounded, so the tokens are word beginnings of 3 to
10 letters. A token's score is the log-odds of its rate in toxic and clean
training texts, under a Dirichlet prior shared out by the size of the classes, so
that an unseen token scores 0; a text counts a word once, however often it repeats
it. A word takes the score of its most telling beginning. A linear
scan finds all maximal-scoring stretches of a text. How high such a stretch
gets by chance follows an extreme-value law in the text's length; with log-odds
scores its rate is 1, and its scale is fitted to the clean training texts. A
document's score places its best passage on that law against a fitted bar.

Words without a clearly toxic beginning share one slightly negative score, so the
model is a short list. It is fitted on at most ``FIT_DOCUMENTS`` labelled rows per
class, picked by a checksum of their id, which also bounds the list; everything is
scored. Where a class has more labelled rows, each one picked stands for several when
the bar is set, so the bar doesn't depend on that limit.

Nulls, empties and repeats: a text without words, or null, has no passage and
scores low; repeated rows are scored one by one; a document with several labels
takes the largest; rows without an id or label don't train.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.llm.texts import id_remainder, slices, split_words, table, word_codes, written

FIT_DOCUMENTS = 20_000
TOKEN_LETTERS = range(3, 11)
PRIOR_TEXTS = 2.0
LEAST_Z = 4.0
LEAST_ODDS = 1.5
LEAST_DRIFT = -0.01
TOXIC_SCORE = 0.5
_TRIMMED = ".,;:!?\"'()[]{}#*$%&|<>"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row offsets, word codes and distinct words, in lower case and without punctuation around them."""
    offsets, words = split_words(texts, lower=True)
    codes, distinct = word_codes(words)
    recoded, plain = word_codes(pc.ascii_trim(distinct, _TRIMMED))
    return offsets, recoded[codes], plain


def beginnings(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """For each token length, the positions of the words that are long enough, and their beginnings."""
    letters = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in TOKEN_LETTERS:
        at = np.flatnonzero(letters >= n)
        yield at, pc.utf8_slice_codeunits(words.take(pa.array(at)), 0, n)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic tokens from the most telling one down with their scores, the score of any other word, and the fitted scale and bar of passage scores."""

    tokens: list[str]
    scores: np.ndarray
    other: float
    scale: float = 1.0
    bar: float = 5.0

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Number of words per text, and its passages as (first word, end, score)."""
        offsets, codes, distinct = plain_words(texts)
        none = len(self.tokens)
        found = np.full(len(distinct), none)
        for at, tokens in beginnings(distinct):
            listed = pc.fill_null(pc.index_in(tokens, pa.array(self.tokens, tokens.type)), none).to_numpy(zero_copy_only=False)
            found[at] = np.minimum(found[at], listed)
        at = found[codes]
        hits = np.flatnonzero(at < none)
        cuts = np.searchsorted(hits, offsets)
        rows = []
        for start, a, b in zip(offsets, cuts, cuts[1:]):
            places = (hits[a:b] - start).tolist()
            rows.append(maximal_segments(places, self.scores[at[hits[a:b]]].tolist(), self.other) if places else [])
        return np.diff(offsets), rows

    def evidence(self, n_words: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Minus the log of how many passages scoring ``best`` a clean text of ``n_words`` has by chance."""
        return best - np.log(self.scale * np.maximum(n_words, 1))

    def score(self, n_words: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Between 0 and 1, 0.5 at the fitted bar."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(n_words, best) - self.bar, -500, 500)))


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text with ``scores`` at ``places`` and ``other`` (below 0) elsewhere.

    Open segments wait on a stack with the running total before and after them.
    A new one swallows earlier ones while that makes the whole score more than
    any of its beginnings or ends.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, previous = 0.0, 0
    for place, score in zip(places, scores):
        before = total + (place - previous) * other
        total, previous = before + score, place + 1
        first, low = place, before
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= low:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            first, low = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, place + 1, low, total))
    return [(first, end, high - low) for first, end, low, high in stack]


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int = FIT_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents per class; that bound makes the broadcast safe."""
    known = labels.groupBy("doc_id").agg(F.max(label).alias("label")).filter(F.col("doc_id").isNotNull())
    parts = [known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id").select("text", "label").distinct()


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", most: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Word scores, and the extreme-value scale and bar, from the labelled part of ``documents``."""
    sample = written(training_sample(documents, labels, label, most), "toxic_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            offsets, codes, distinct = plain_words(part.column("text"))
            row = np.repeat(np.arange(len(part)), np.diff(offsets))
            once = np.unique(row * max(len(distinct), 1) + codes)
            row, word = np.divmod(once, max(len(distinct), 1))
            toxic = part.column("label").to_numpy(zero_copy_only=False)[row] == 1
            clean_texts, toxic_texts = (np.bincount(word[side], minlength=len(distinct)) for side in (~toxic, toxic))
            for at, tokens in beginnings(distinct):
                yield pa.record_batch([tokens, pa.array(clean_texts[at]), pa.array(toxic_texts[at])], ["token", "clean", "toxic"])

    counts = written(
        sample.mapInArrow(count, "token string, clean long, toxic long").groupBy("token")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "token_counts",
    )
    totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    clean, toxic = (float(x or 0) for x in totals)
    if not clean or not toxic:
        return ToxicityModel([], np.zeros(0), LEAST_DRIFT)
    in_toxic, in_clean = (F.col(c) + PRIOR_TEXTS * n / (clean + toxic) for c, n in (("toxic", toxic), ("clean", clean)))
    odds = F.log(in_toxic / toxic) - F.log(in_clean / clean)
    listed = (
        counts.select("*", odds.alias("odds"), F.sqrt(1 / in_toxic + 1 / in_clean).alias("error"))
        .filter((F.col("odds") >= LEAST_Z * F.col("error")) & (F.col("odds") >= LEAST_ODDS))
        .orderBy(F.desc(F.col("odds") - 2 * F.col("error")), "token").collect()
    )
    # Beginnings of one word overlap; the most common one stands for how much of a text the list covers.
    rest = [1 - max((r[c] for r in listed), default=0) / n for c, n in (("toxic", toxic), ("clean", clean))]
    other = min(float(np.log(rest[0] / rest[1])), LEAST_DRIFT)
    return calibrate(ToxicityModel([r["token"] for r in listed], np.array([r["odds"] for r in listed]), other), sample, class_weights(labels, label, most))


def class_weights(labels: DataFrame, label: str, most: int) -> tuple[float, float]:
    """How many labelled documents each one picked stands for, clean and toxic."""
    sizes = dict(labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max(label).alias("label")).groupBy("label").count().collect())
    return tuple(max(sizes.get(k, 0) / most, 1.0) for k in (0, 1))


def best_bar(evidence: np.ndarray, toxic: np.ndarray, weights: tuple[float, float]) -> float:
    """The bar between clean and toxic texts that errs least, each error counted with the weight of its class."""
    order = np.argsort(evidence, kind="stable")
    values, toxic = evidence[order], toxic[order]
    # Errors when the first k texts count as clean; ties can't be split.
    missed = np.concatenate(([0], np.cumsum(toxic * weights[1])))
    flagged = np.concatenate((np.cumsum((~toxic * weights[0])[::-1])[::-1], [0]))
    errors = missed + flagged
    errors[1:-1] = np.where(values[1:] == values[:-1], np.inf, errors[1:-1])
    best = int(np.argmin(errors))
    edges = np.concatenate(([values[0] - 2], values, [values[-1] + 2]))
    return float((edges[best] + edges[best + 1]) / 2)


def calibrate(model: ToxicityModel, sample: DataFrame, weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """The model with the scale of its clean passages and the bar that splits the labelled ``sample`` best."""
    rated = sample.mapInArrow(_rater(model, "label"), "label int, n_words long, best double, n_passages int").toPandas()
    clean = rated[rated.label == 0]
    # Maximum likelihood for an extreme-value law of rate 1 whose scale grows with the text.
    scale = len(clean) / float((np.maximum(clean.n_words, 1) * np.exp(-clean.best)).sum())
    fitted = ToxicityModel(model.tokens, model.scores, model.other, scale)
    evidence = fitted.evidence(rated.n_words.to_numpy(), rated.best.to_numpy())
    return ToxicityModel(model.tokens, model.scores, model.other, scale, best_bar(evidence, (rated.label == 1).to_numpy(), weights))


def _rater(model: ToxicityModel, kept: str):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n_words, passages = model.passages(part.column("text"))
            best = [max((score for _, _, score in row), default=0.0) for row in passages]
            yield pa.record_batch(
                [part.column(kept), pa.array(n_words), pa.array(best, pa.float64()), pa.array(map(len, passages), pa.int32())],
                [kept, "n_words", "best", "n_passages"],
            )

    return rate


def toxic_passages(documents: DataFrame, model: ToxicityModel, least_evidence: float | None = None) -> DataFrame:
    """Every passage whose evidence reaches the bar: ``doc_id``, ``first_word``, ``end_word`` and ``evidence``."""
    bar = model.bar if least_evidence is None else least_evidence

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n_words, passages = model.passages(part.column("text"))
            rows = [(i, a, b, float(model.evidence(n_words[i], s))) for i, row in enumerate(passages) for a, b, s in row]
            rows = [r for r in rows if r[3] >= bar]
            at, first, end, evidence = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(at, pa.int64())), pa.array(first, pa.int64()), pa.array(end, pa.int64()), pa.array(evidence, pa.float64())],
                ["doc_id", "first_word", "end_word", "evidence"],
            )

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(find, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, first_word long, end_word long, evidence double")


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``n_passages`` for every row."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rater(model, "doc_id")(batches):
            scores = model.score(*(batch.column(c).to_numpy() for c in ("n_words", "best")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), batch.column("n_passages")], ["doc_id", "score", "n_passages"])

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(rate, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, score double, n_passages int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.5) and ``n_passages``.

    A fifth of the documents, chosen by a checksum of the id, is held out of training.
    """
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(id_remainder(F.col("doc_id"), 5) != 0)
    return score(documents, fit(documents, labels)).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "n_passages",
    )
