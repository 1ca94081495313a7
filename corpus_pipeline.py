"""From raw documents to training-ready piece ids, in five stages.

Each stage takes (spark, docs, tables_dir), where ``docs`` has the columns of the
``documents`` table, and returns what it lets through with the same columns; the
last one returns the encoded documents. ``run`` applies them in order, writing
each result to shared storage, where the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockshift.llm import near_duplicates, quality_model, quality_rules, sentence_pieces, source_mixing
from stockshift.llm.texts import table, tokenizer_path, written
from stockshift.session import ship_package

# Documents that share this much of their five-word shingles count as copies of one another.
COPY_PERCENT = 80


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a rule on length, symbols, stop words or repetition."""
    return quality_rules.keep_good(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a classifier, fitted on all labelled documents of ``tables_dir``, scores as poor.

    Without labelled documents of both classes nothing tells good from poor, and all stay.
    """
    labels = table(spark, tables_dir, "labels")
    model = quality_model.fit(quality_model.document_statistics(table(spark, tables_dir, "documents")), labels)
    return quality_model.keep_good(docs, model) if len(model.means) else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    ship_package(spark)
    return near_duplicates.keep_one_of_each(docs, COPY_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target sizes."""
    return source_mixing.repeat_documents(docs, source_mixing.mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with the text they decode to."""
    ship_package(spark)
    return sentence_pieces.encode_documents(docs, tokenizer_path(sentence_pieces.PIECE_BPE_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
