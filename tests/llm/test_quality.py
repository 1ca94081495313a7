"""The quality rules against a plain count, and the quality classifier on texts it hasn't seen."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from stockshift.llm import quality_model, quality_rules
from tests.llm.rows import PROSE, WORD, documents, none_of, odd_documents, sentence


def counted(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randrange(60), words=6) for _ in range(60)]
    texts += ["a|b <c> #d\na|b <c> #d\n\n \n", "\x0bé ü\x0c ß", "\x1ca b\x85c", "p q r s t " * 3, "a b c d e"]
    df = documents(spark, texts).union(odd_documents(spark))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in quality_rules.judge(df).select("row.text", *[f"found.{c}" for c in names]).collect():
        assert tuple(r)[1:] == counted(r.text), r.text


def test_rules_keep_prose_and_drop_junk(spark):
    junk = [PROSE.replace(" ", " %%% "), "zq xv kj " * 20, " ".join(f"w{i}" for i in range(50)), "too short"]
    df = documents(spark, [PROSE, *junk])
    kept = quality_rules.keep_good(df)
    assert kept.columns == df.columns
    assert [r.doc_id for r in kept.collect()] == [0]
    assert quality_rules.keep_good(none_of(df)).count() == 0


def test_stop_words_count_however_they_are_written(spark):
    rng = random.Random(13)
    # Made-up words around the few function words.
    filler = sentence(rng, 70, words=10**6)
    clean = [f"The {filler} pas.", f"(des) {filler} «und»,", "Ou thention eron thetic er ontionea, erti ndern haha lor."]
    df = documents(spark, [*clean, filler, f"{filler} THE AND OF Y"])
    assert sorted(r.doc_id for r in quality_rules.keep_good(df).collect()) == [0, 1, 2]


def labelled(spark):
    rng = random.Random(2)
    good = [f"{sentence(rng, rng.randrange(30, 90))}. And so on, he said." for _ in range(150)]
    bad = [" ".join(f"{w.upper()}$$" for w in sentence(rng, rng.randrange(30, 90)).split()) for _ in range(150)]
    df = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (7, None), (5, 1)], "doc_id long, quality int")
    return df, labels


def test_classifier_tells_held_out_texts_apart(spark):
    df, labels = labelled(spark)
    model = quality_model.fit(quality_model.document_statistics(df), labels.filter("doc_id % 3 != 0"))
    scores = {r.doc_id: r.score for r in quality_model.score(quality_model.document_statistics(df), model).collect()}
    right = [(scores[i] >= quality_model.GOOD_SCORE) == (i < 150) for i in range(0, 300, 3)]
    assert np.mean(right) > 0.97
    kept = quality_model.keep_good(df, model)
    assert kept.columns == df.columns and kept.count() == sum(s >= quality_model.GOOD_SCORE for s in scores.values())


def test_pipeline_learns_from_documents_that_earlier_stages_dropped(spark, tmp_path):
    df, labels = labelled(spark)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    labels.filter("doc_id < 290").write.parquet(str(tmp_path / "labels.parquet"))
    left = df.filter("doc_id < 150 or doc_id >= 290")
    kept = [r.doc_id for r in corpus_pipeline.apply_quality_model(spark, left, str(tmp_path)).collect()]
    assert len(kept) > 140 and max(kept) < 150


def test_pipeline_without_labels_keeps_all(spark, tmp_path):
    df, labels = labelled(spark)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    none_of(labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.apply_quality_model(spark, df, str(tmp_path)).count() == 300


def test_classifier_scores_every_odd_row(spark):
    df, labels = labelled(spark)
    odd = quality_model.document_statistics(odd_documents(spark))
    for known in (labels, none_of(labels)):
        model = quality_model.fit(quality_model.document_statistics(df), known)
        rows = quality_model.score(odd, model).collect()
        assert len(rows) == odd_documents(spark).count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_model.score(quality_model.document_statistics(none_of(df)), model).count() == 0


def test_clean_texts_in_languages_without_listed_words_stay(spark):
    russian = "Утром корабль вышел из гавани, и команда махала всем нам с палубы, пока он поворачивал к открытому морю. "
    polish = "Rano statek wypłynął z portu, a załoga machała do nas z pokładu, gdy skręcał na otwarte morze i nie było już widać lądu. "
    made_up = " ".join(f"zorp{i} quix{i}" for i in range(40))
    texts = ["".join(f"{text}{i} " for i, text in enumerate([sentence] * 4)) for sentence in (russian, polish)]
    lists = quality_rules.judge(documents(spark, [*texts, made_up])).orderBy("row.doc_id").select("broken").collect()
    assert ["stop_words" in r.broken for r in lists] == [False, False, True]
