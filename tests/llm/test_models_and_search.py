"""Language model, toxicity and vector search against plain versions of themselves."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from stockshift.llm import language_model, toxic_passages, vector_search
from tests.llm.rows import WORD, documents, none_of, odd_documents, sentence
from pyspark.sql import functions as F


def plain_scores(rows):
    texts = [(i, [*WORD.findall((t or "").lower()), None], train) for i, t, train in rows]
    grams, histories = Counter(), Counter()

    def steps(tokens):
        padded = ["start", "start", *tokens]
        return [[(w,), (v, w), (u, v, w)] for u, v, w in zip(padded, padded[1:], tokens)]

    for _, tokens, train in texts:
        for found in steps(tokens) if train else []:
            grams.update(found)
            histories.update(g[:-1] for g in found)
    words = {g: c for g, c in grams.items() if len(g) == 1}
    n, types = sum(words.values()), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    shares = {}

    def probability(found, left_out=0):
        p = (grams[found[0]] - left_out - discount) / n if grams[found[0]] > left_out else discount * types / n
        for gram in found[1:]:
            seen = histories[gram[:-1]] - left_out
            fall = shares.get((len(gram), seen.bit_length()), 0.99)
            if seen:
                p = (1 - fall) * (grams[gram] - left_out) / seen + fall * p
        return p

    # The share of shorter histories for each history length and power of two of its visits.
    for length in (2, 3):
        gains = Counter()
        for found in [f for _, t, train in texts if train for f in steps(t)]:
            gram = found[length - 1]
            seen = histories[gram[:-1]] - 1
            for share in language_model.SHARES:
                gains[seen.bit_length(), share] += math.log10((1 - share) * (grams[gram] - 1) / max(seen, 1) + share * probability(found[: length - 1], 1))
        best = {k: max((g, s) for (at, s), g in gains.items() if at == k)[1] for k, _ in gains}
        shares |= {(length, k): s for k, s in best.items()}
    step = lambda found: math.log10(probability(found))

    return sorted(
        (-1 if i is None else i, len(t), sum((x,) in words for x in t), n, sum(math.log10((words.get((x,), 0) + 1) / (n + types + 1)) for x in t), sum(map(step, steps(t))))
        for i, t, _ in texts
    )


def test_probabilities_after_any_history_add_up_to_one():
    automaton = language_model.BackoffAutomaton(n_tokens=10, n_types=4, n_once=1, n_twice=1)
    automaton.failures = [np.full(64, 0.3), np.full(64, 0.6)]
    # Four known words and, last, all unseen ones together, after a history seen 5 times and a longer one seen twice.
    found = [np.array(c) for c in ([4, 3, 2, 1, 0], [3, 0, 2, 0, 0], [1, 0, 1, 0, 0])]
    assert math.isclose(automaton.steps(found, [np.full(5, 5), np.full(5, 2)]).sum(), 1)


def test_language_model_matches_a_plain_one(spark):
    rng = random.Random(8)
    texts = [" ".join(f"V{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(60))) for _ in range(200)]
    df = documents(spark, texts).union(odd_documents(spark)).select("doc_id", "text", (F.coalesce(F.col("doc_id"), F.lit(1)) % 4 != 0).alias("train"))
    got = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in language_model.score_texts(df.repartition(5)).collect())
    want = plain_scores([tuple(r) for r in df.collect()])
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4:] for g in got], [w[4:] for w in want])


def test_language_model_without_training_or_rows(spark):
    df = documents(spark, ["a b", None]).select("doc_id", "text", F.lit(False).alias("train"))
    assert [tuple(r)[1:] for r in sorted(language_model.score_texts(df).collect())] == [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)]
    assert language_model.score_texts(none_of(df)).count() == 0


def test_maximal_segments_by_definition():
    rng = random.Random(9)

    def by_definition(scores, offset=0):
        """The best segment, shortest first, and the same left and right of it."""
        best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i = -best[2]
        j = i - best[1]
        return [*by_definition(scores[:i], offset), (offset + i, offset + j), *by_definition(scores[j:], offset + j)]

    for _ in range(300):
        places = sorted(rng.sample(range(14), rng.randrange(1, 8)))
        hits = [rng.choice([1.37, 2.11, 3.53]) for _ in places]
        scores = [-0.97] * 14
        for place, hit in zip(places, hits):
            scores[place] = hit
        assert [s[:2] for s in toxic_passages.maximal_segments(places, hits, -0.97)] == by_definition(scores)


def test_toxicity_of_unseen_and_odd_texts(spark):
    rng = random.Random(10)
    # "blarg" and "fropp" stand for insults.
    texts, toxic = [], []
    for i in range(400):
        words = sentence(rng, rng.randrange(20, 120)).split()
        toxic.append(int(i % 4 == 0))
        for k in range(3 * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(["Blarg,", "blarger", "fropp!", "froppish"]) if k else "blarg")
        texts.append(" ".join(words))
    df = documents(spark, texts)
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxic_passages.fit(df, labels.filter("doc_id % 5 != 0"))
    scores = {r.doc_id: r.score for r in toxic_passages.score(df, model).collect()}
    right = [(scores[i] >= toxic_passages.TOXIC_SCORE) == bool(toxic[i]) for i in range(0, 400, 5)]
    assert np.mean(right) > 0.97
    found = toxic_passages.toxic_passages(df, model).collect()
    assert found and all("blarg" in " ".join(texts[r.doc_id].split()[r.first_word : r.end_word]).lower() or "fropp" in texts[r.doc_id] for r in found)
    for m in (model, toxic_passages.fit(df, none_of(labels)), toxic_passages.fit(none_of(df), labels)):
        rows = toxic_passages.score(odd_documents(spark), m).collect()
        assert len(rows) == odd_documents(spark).count() and all(0 <= r.score < 0.5 for r in rows)


def test_bar_counts_errors_by_the_size_of_their_class(spark):
    rng = np.random.default_rng(14)
    for weights in ((1.0, 1.0), (8.0, 1.0), (1.0, 3.5)):
        evidence, toxic = rng.integers(0, 30, 60).astype(float), rng.random(60) < 0.4
        errors = lambda bar: sum(weights[int(t)] for e, t in zip(evidence, toxic) if (e >= bar) != t)
        assert math.isclose(errors(toxic_passages.best_bar(evidence, toxic, weights)), min(errors(b + 0.5) for b in range(-2, 31)))
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)] + [(None, 1), (0, 0)], "doc_id long, toxic int")
    assert toxic_passages.class_weights(labels, "toxic", 50) == (18.0, 2.0)
    assert toxic_passages.class_weights(none_of(labels), "toxic", 50) == (1.0, 1.0)


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(1500, 8)).astype(np.float32)
    vectors[700:1000] = vectors[5]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5100, [None] * 8, 0), (5200, [float("nan")] * 8, 0), (5300, [float("inf")] * 8, 0), (5400, [1.0, 2.0], 0), (5500, [3.0, 1.0], 0), (None, [1.0] * 8, 0), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score long")
    got = vector_search.top_products(vector_search.whole_vectors(df), F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    want = []
    for q in range(0, 1500, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    product = 1024 * 3072 + 2048 * 1024
    want += [(5400, 1, 5500, product), (5500, 1, 5400, product)]
    assert sorted(map(tuple, got)) == want
    assert vector_search.top_products(vector_search.whole_vectors(none_of(df)), F.lit(True)).count() == 0


def test_products_beyond_double_precision_stay_exact():
    q, v = np.array([[2.0**40 + 1, 3.0]]), np.array([[2.0**20 + 1, 1.0]])
    assert vector_search.inner_products(q, v).tolist() == [[(2**40 + 1) * (2**20 + 1) + 3]]
