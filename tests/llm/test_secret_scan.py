"""Secret scanning against plain pattern matching and plain sets. All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

from stockshift.llm import secret_scan
from tests.llm.rows import none_of, odd_documents

SCHEMA = "doc_id long, text string, owner string, repository string, value string, number int"
KEY = "AKIA" + "ABCD1234EFGH5678"
HEX = "0123456789abcdef" * 2


def scan(df):
    found = secret_scan.find_secrets(df, "owner", "repository").select("row.doc_id", "secrets").collect()
    return {r.doc_id: [(s.kind, s.start, s.end, s.n_owners, s.n_repositories, s.live) for s in r.secrets] for r in found}


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA)


def test_copied_values_are_examples_and_owned_ones_live(spark):
    own = "q7Rz81LmPw0Xc93Vb5Nt"
    rows = [(f'é token = "{HEX}"', f"owner{i}", "docs") for i in range(4)]
    rows += [(f"key {own} here", "owner1", r) for r in "aab"] + [(f"id {HEX.upper()}", f"owner{i}", None) for i in range(3)]
    got = scan(frame(spark, rows))
    assert got[0] == [("assign", 2, 43, 4, 4, False), ("hex", 11, 43, 4, 4, False)]
    assert got[4] == [("unmarked", 4, 24, 1, 2, True)]
    # An unmarked string that three owners have isn't reported.
    assert got[7] == []


def plain_spans(text: str) -> list[tuple]:
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_marked_spans_match_plain_patterns(spark):
    rng = random.Random(2)
    parts = ["token", "PassWd", "api_key", "APIKEY", "ſecret", "Key", "=", ": ", ' "', "'", " ", "\n", "é🙂", "abc", "abcdef", KEY, "AKIA", HEX, "0a", "secret:", "x-y.z"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)]
    got = scan(frame(spark, [(t, "a", "b") for t in texts]))
    for i, text in enumerate(texts):
        assert [s[:3] for s in got[i] if s[0] != "unmarked"] == plain_spans(text), text


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    rows = secret_scan.find_secrets(odd, "source", "doc_id").collect()
    assert len(rows) == odd.count() and not any(r.secrets for r in rows)
    assert secret_scan.find_secrets(none_of(odd), "source", "doc_id").collect() == []
