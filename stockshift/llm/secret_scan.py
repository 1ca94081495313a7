"""Secrets in texts, told apart from examples by who else has them.

Patterns find candidates in whole texts. Their values are hashed, and the hashes
counted over the whole corpus by repository and owner: a value that many owners
have comes from documentation or sample code, one that only its owner has and
that looks random may still open a door. Long random strings without any marker
are reported only in that case. The values themselves never leave the scan.

Nulls, repeats and ties: a null text is an empty one; a null owner or repository
counts as one of its own; repeated rows are reported each, and count once per
repository. An empty table gives no rows. Other columns pass through.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockshift.llm.joins import add_facts
from stockshift.llm.texts import slices, table, written

# Kinds in the order in which spans that start together are listed.
ASSIGN, ACCESS, HEX, UNMARKED = KINDS = ("assign", "access", "hex", "unmarked")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
PATTERNS = {ACCESS: re.compile("AKIA[A-Z0-9]{16,}"), HEX: re.compile("[0-9a-f]{24,}"), UNMARKED: re.compile("[A-Za-z0-9]{20,}")}
LEAST_ASSIGNED = 6
# A text without a match has no candidates. Arrow searches it much faster than Python does.
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z0-9]{20}"

# A random-looking value has this many characters, different ones, digits and letters at least.
RANDOM_CHARS, RANDOM_DIFFERENT, RANDOM_DIGITS, RANDOM_LETTERS = 16, 8, 3, 3
# Values of more owners than this are examples; a second owner may be a mirror.
MOST_OWNERS = 2

_CANDIDATES = pa.list_(pa.struct([
    ("start", pa.int64()), ("place", pa.int32()), ("end", pa.int64()), ("value", pa.binary()), ("random", pa.bool_()),
]))
_CANDIDATES_SQL = "array<struct<start:bigint,place:int,end:bigint,value:binary,random:boolean>>"


def looks_random(value: str) -> bool:
    digits = sum(c.isdigit() for c in value)
    letters = sum(c.isalpha() for c in value)
    return len(value) >= RANDOM_CHARS and digits >= RANDOM_DIGITS and letters >= RANDOM_LETTERS and len(set(value)) >= RANDOM_DIFFERENT


def candidates(text: str) -> list[dict]:
    """The candidates of one text in order, positions in characters, with a digest for each value."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    for kind in (ACCESS, HEX):
        found += [(m.start(), KINDS.index(kind), m.end(), m[0]) for m in PATTERNS[kind].finditer(text)]
    # The stretches that marked candidates cover, in order and apart from each other.
    starts, ends = [], []
    for start, _, end, _ in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for m in PATTERNS[UNMARKED].finditer(text):
        following = bisect_right(ends, m.start())
        if looks_random(m[0]) and (following == len(ends) or starts[following] >= m.end()):
            found.append((m.start(), KINDS.index(UNMARKED), m.end(), m[0]))
    return [
        {"start": start, "place": place, "end": end, "value": hashlib.sha256(value.encode()).digest()[:16], "random": looks_random(value)}
        for start, place, end, value in sorted(found)
    ]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        texts = pc.fill_null(part.column("text"), "")
        hinted = pc.match_substring_regex(texts, HINT).to_pylist()
        found = [candidates(texts[i].as_py()) if hint else [] for i, hint in enumerate(hinted)]
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, _CANDIDATES)], ["row", "found"])


def value_spread(found: DataFrame) -> DataFrame:
    """Per value: how many owners and repositories have it, and its ``n`` occurrences.

    Occurrences are added up by repository, then by owner, before values are
    counted, so a value that is everywhere never gathers in one task.
    """
    return (
        found.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
        .groupBy("value", "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
        .groupBy("value").agg(F.sum("n").alias("n"), F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories"))
    )


def find_secrets(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """Every row (as the struct ``row``, without its text) with its ``secrets``, in order of their start.

    A secret has its ``kind``, ``start`` and ``end``, the number of owners and
    repositories with the same value, and whether it is ``live``: it looks random
    and no more than ``MOST_OWNERS`` owners have it. Unmarked strings that aren't
    live are left out.
    """
    others = [documents[c] for c in documents.columns if c != "text"]
    texts = documents.select(F.struct(*others).alias("row"), "text")
    scanned = texts.mapInArrow(_scan, T.StructType([texts.schema["row"], T.StructField("found", T.DataType.fromDDL(_CANDIDATES_SQL))]))
    # The numbers are written with the rows, so they stay the same when a task runs again.
    rows = written(scanned.withColumn("number", F.monotonically_increasing_id()), "secret_candidates")
    found = written(
        rows.select("number", F.col(f"row.`{owner}`").alias("owner"), F.col(f"row.`{repository}`").alias("repository"), F.inline("found")),
        "secret_values",
    )
    spread = written(value_spread(found), "secret_spread")
    judged = add_facts(found, spread, "value", "n").withColumn("live", F.col("random") & (F.col("n_owners") <= MOST_OWNERS))
    secret = F.struct("start", "place", "end", F.element_at(F.array(*map(F.lit, KINDS)), F.col("place") + 1).alias("kind"), "n_owners", "n_repositories", "live")
    secrets = (
        judged.filter(F.col("live") | (F.col("place") != KINDS.index(UNMARKED)))
        .groupBy("number").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    )
    return rows.join(secrets, "number", "left").select("row", F.coalesce("secrets", F.array()).alias("secrets"))


def listed_spans(secrets: Column) -> Column:
    """The secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of each document, with sources as owners and their documents as repositories."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    secrets = F.col("secrets")
    marked = F.filter(secrets, lambda s: s["kind"] != UNMARKED)
    counted = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
    live = F.filter(secrets, lambda s: s["live"])
    return find_secrets(documents, "source", "doc_id").select(
        "row.doc_id",
        *[counted(kind).alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)],
        F.sha2(listed_spans(marked), 256).alias("base_sha256"),
        listed_spans(secrets).alias("spans"),
        listed_spans(live).alias("live_spans"),
    )
