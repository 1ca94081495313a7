"""Shared text handling: words, batches of bounded size and tables written between steps.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.session import run_path, ship_package

GAP_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Text bytes handled at once in a Python worker; one longer text is handled alone.
SLICE_BYTES = 2 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder; also ships this package to the Python workers once."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared output folder under a name of its own and read back.

    Steps that read a frame twice start from the files, and so does a lost executor.
    """
    path = run_path(df.sparkSession, "text", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str) -> str:
    """A public tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % divisor


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds at most ``most`` bytes of ``column``, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Row offsets and all words of ``texts`` in order; row ``i`` has words ``offsets[i]:offsets[i + 1]``."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=offsets[1:])
    # A text that starts or ends with white space has an empty part there.
    full = pc.greater(pc.binary_length(words), 0)
    if pc.all(full).as_py() is False:
        kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
        words, offsets = words.filter(full), kept[offsets]
    return offsets, words


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's position in the list of distinct words, and that list."""
    coded = pc.dictionary_encode(words)
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets into the joined UTF-8 bytes of ``texts``, and those bytes."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return (offsets - offsets[0]).astype(np.int64), joined
