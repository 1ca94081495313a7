"""The conversation trie against a plain dictionary of all prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from stockshift.llm.conversation_trie import prefix_trie
from tests.llm.rows import WORD

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node long"


def frame(spark, conversations: dict):
    """A row per turn, with extra columns whose names the operator uses itself."""
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def expected(conversations: dict) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        path = tuple((r or "", t or "") for r, t in turns)
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for p, convs in members.items():
        own = (len(convs) - 1) * len(WORD.findall(p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += own
    sha = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(c), len(p), min(members[p[:-1]]) if p else -1, len(c), children[p], leaves[p], saved[p], sha(ends[p])) for p, c in members.items()
    )


def found(turns, ids=None) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(turns, ids).collect())


def test_random_conversations(spark):
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "assistant"]), " ".join(["word"] * rng.choice([1, 1, 1, 2, 3])))
    conversations = {c: [say() for _ in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 13]))] for c in range(250)}
    for c in range(250, 400):
        source = conversations[rng.randrange(c)]
        conversations[c] = source[: rng.randrange(1, len(source) + 1)] + [say() for _ in range(rng.randrange(4))]
    conversations[400] = [say() for _ in range(150)]
    conversations |= {c: conversations[400][:140] for c in range(401, 405)}
    assert found(frame(spark, conversations)) == expected(conversations)


def test_odd_turns_and_conversations_without_turns(spark):
    odd = {5: [(None, None)], 3: [("", "")], 9: [("user", "a b"), ("user", "a b")], 7: [("user", "a b")], 2: [("user", "long " * 50_000)], 11: []}
    turns = frame(spark, odd).union(spark.createDataFrame([(None, 0, "user", "nobody's", "x", 1)], SCHEMA))
    assert found(turns, spark.createDataFrame([(c,) for c in [*odd, 11, None]], "conv_id long")) == expected(odd)


def test_null_turns_come_first(spark):
    rows = [(1, 4, "user", "second", "", 0), (1, None, "user", "first", "", 0), (2, 0, "user", "first", "", 0)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected({1: [("user", "first"), ("user", "second")], 2: [("user", "first")]})


def test_no_conversations(spark):
    assert found(frame(spark, {1: [("user", "a")]}).limit(0)) == []
