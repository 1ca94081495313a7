"""Rows that the tests of the text operators share. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, source string, score double, row string"

PROSE = "The ship left the harbour in the morning and the crew waved to all of us from the deck as it turned to the sea."
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", PROSE, PROSE, "long " * 20_000, "naïve café 日本語 🙂 <|endoftext|>", "x" * 50_000]


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """A row per text, numbered from 0, with extra columns whose names operators use themselves."""
    rows = [(i, t, sources[i] if sources else "web", 0.5, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, long and repeated texts, a repeated row and rows without an id or source."""
    rows = [(i, t, None if i % 3 == 0 else "web", None, "kept") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, PROSE, None, None, None), (None, None, None, None, None)], DOCUMENT)


def none_of(df: DataFrame) -> DataFrame:
    return df.limit(0)
