"""The manifest against a plain recursive construction, with odd rows, groups of many sizes and altered rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from stockshift.llm import merkle_manifest as mm
from tests.llm.rows import documents, none_of, odd_documents


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields) -> str:
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def build(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``leaves`` and each one's siblings, bottom up."""
    proofs, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for r in runs:
            run = nodes[r : r + 16]
            for slot in range(len(run)):
                for i in members[r + slot]:
                    proofs[i] += run[:slot] + run[slot + 1 :]
        members = [sum(members[r : r + 16], []) for r in runs]
        nodes = [sha(*nodes[r : r + 16]) for r in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, digest of all siblings) of (doc_id, source, leaf) rows."""
    groups = defaultdict(list)
    for doc_id, source, leaf in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf, doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: build([x[2] for x in sorted(groups[s], key=lambda x: x[:3])]) for s in names}
    root, upper = build([trees[s][0] for s in names])
    return [
        (doc_id, leaf, trees[s][0], root, sha(*proof, *upper[names.index(s)]))
        for s in names
        for (_, _, leaf, doc_id), proof in zip(sorted(groups[s], key=lambda x: x[:3]), trees[s][1])
    ]


def proofs(df):
    records = df.select("*", mm.record_digest(*map(F.col, ("doc_id", "text", "source"))).alias("leaf"))
    return mm.manifest(records.drop("text"), "source", ["doc_id"], "leaf")


def check(df):
    rows = proofs(df).select("row.doc_id", "row.leaf", "subroot", "root", mm.proof_digest(F.col("path")), mm.folded_root(F.col("row.leaf"), F.col("path"))).collect()
    want = expected([(r.doc_id, r.source, leaf_of(r.doc_id, r.text, r.source)) for r in df.collect()])
    order = lambda x: tuple(str(v) for v in x)
    assert sorted([tuple(r)[:5] for r in rows], key=order) == sorted(want, key=order)
    assert all(r[5] == r[3] for r in rows)


def test_groups_of_many_sizes(spark):
    rng = random.Random(1)
    sizes = {"hot": 600, "a": 1, "b": 16, "c": 17, "é": 33, "": 2, None: 5}
    sources = [s for s, n in sizes.items() for _ in range(n)] + [f"s{i}" for i in range(20)]
    rng.shuffle(sources)
    check(documents(spark, [f"text {i % 50}" for i in range(len(sources))], sources))


def test_odd_rows_single_rows_and_empty_table(spark):
    check(odd_documents(spark))
    check(documents(spark, ["alone"]))
    assert proofs(none_of(documents(spark, ["x"]))).collect() == []


def test_altered_row_no_longer_leads_to_the_root(spark):
    """The altered leaf is made up for the test."""
    found = proofs(documents(spark, [f"text {i}" for i in range(40)]))
    folded = found.select("root", mm.folded_root(F.sha2(F.concat("row.leaf", F.lit("altered")), 256), F.col("path")).alias("folded"))
    assert folded.filter("root = folded").count() == 0
