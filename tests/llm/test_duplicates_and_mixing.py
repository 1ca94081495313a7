"""Near-duplicate groups against all pairs of sets, and source mixing against its targets."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from stockshift.llm import near_duplicates, source_mixing
from tests.llm.rows import WORD, documents, none_of, odd_documents, sentence


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(rows, percent=85):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, x in sets:
        for j, y in sets:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


def altered(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = sentence(rng, rng.randrange(5, 250))
        texts += [base, base.upper().lower(), *[altered(rng, base, rng.randrange(0, 5)) for _ in range(6)]]
    # A chain: neighbours are similar, its ends are not.
    link = sentence(rng, 300)
    for _ in range(10):
        texts.append(link := altered(rng, link, 3))
    rng.shuffle(texts)
    df = documents(spark, texts)
    got = near_duplicates.duplicate_groups(df).collect()
    want = groups_by_all_pairs(enumerate(texts))
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == want[r.doc_id]) and r.n_shingles == len(shingles(texts[r.doc_id])) for r in got)


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(60):
        # Each changed word takes five shingles from both texts: similarities from 0.74 to 0.9.
        words = sentence(rng, 204, words=10**6).split()
        texts.append(" ".join(words))
        for at in range(10, 10 + 8 * rng.randrange(2, 7), 8):
            words[at] = "changed"
        texts.append(" ".join(words))
    between = [100 * len(x & y) / len(x | y) for x, y in zip(map(shingles, texts[::2]), map(shingles, texts[1::2]))]
    assert any(80 <= s < 85 for s in between) and any(s < 80 for s in between)
    df = documents(spark, texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert {r.doc_id for r in kept.collect()} == set(groups_by_all_pairs(enumerate(texts), 80).values())


def test_duplicates_among_odd_rows(spark):
    df = odd_documents(spark)
    rows = near_duplicates.duplicate_groups(df).collect()
    assert len(rows) == df.count()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == groups_by_all_pairs([(r.doc_id, r.text) for r in df.collect()])
    kept = near_duplicates.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 5, 7, 8, 9]
    assert kept.filter("doc_id is null").count() == 2
    assert near_duplicates.duplicate_groups(none_of(df)).count() == 0


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    sources = ["a"] * 200 + ["b"] * 10 + ["ß"] * 60 + [None] * 40
    df = documents(spark, [sentence(rng, rng.randrange(1, 80)) for _ in sources], sources)
    rows = source_mixing.mix(df).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    total = sum(sizes.values())
    # "b" is too small for its weight of 2 and stops at three times its size; a, ß and no source weigh 1, 3 and 1.
    assert targets["b"] == 3 * sizes["b"]
    share = (total - targets["b"]) / 5
    expected = {"a": share, "ß": min(3 * share, 3 * sizes["ß"]), None: share}
    if expected["ß"] == 3 * sizes["ß"]:
        expected["a"] = expected[None] = (total - targets["b"] - expected["ß"]) / 2
    for source, target in expected.items():
        assert abs(targets[source] - min(target, 3 * sizes[source])) < 1e-6
        assert abs(taken[source] - targets[source]) <= 80
    again = source_mixing.mix(df.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}
    repeated = source_mixing.repeat_documents(df, source_mixing.mix(df))
    assert repeated.columns == df.columns and repeated.count() == sum(r.copies for r in rows)


def test_rounding_keeps_expectations(spark):
    units = spark.range(4000).select(
        F.lit(1).alias("rank"), F.lit(4000).cast("long").alias("n_units"), F.xxhash64("id").alias("key"), F.col("id").alias("doc"),
        (1 + F.col("id") % 50).cast("double").alias("words"), F.lit(0.3).cast("double").alias("share"),
    )
    rows = source_mixing.round_shares(units).collect()
    assert len(rows) == 4000 and {r.taken for r in rows} == {0, 1}
    words = sum((1 + r.doc % 50) * r.taken for r in rows)
    assert abs(words - 0.3 * sum(1 + i % 50 for i in range(4000))) <= 50
    small = [r.taken for r in rows if r.doc % 50 < 10]
    assert abs(sum(small) / len(small) - 0.3) < 0.06


def test_mixing_of_odd_rows(spark):
    df = odd_documents(spark)
    rows = source_mixing.mix(df).collect()
    assert sum(r.n_rows for r in rows) == df.count()
    assert all(r.copies == 0 for r in rows if r.size == 0)
    assert source_mixing.mix(none_of(df)).count() == 0
