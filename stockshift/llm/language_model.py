"""Language-model scores: a weighted backoff automaton over words, learned from the corpus itself.

Tokens are a text's words in lower case and one end mark. A state of the automaton
is a history of two words, one word or none (the root); its arcs are the words that
the training texts continue it with. Any other word takes the state's failure arc to
the next shorter history, down to the root, which leaves a discount to unseen words.
One pass over a text carries the state along and adds up log-probabilities.

An arc weighs the relative frequency of its word, less a share that goes to the
failure arc, plus what the failure arc would have given, so that the probabilities
after any history add up to 1. The share depends on how often training visited the
history, and is the one that best predicts the training tokens when each is left out
of the counts.

The automaton grows with the corpus and never sits in one place. Texts are cut
into blocks, and a block asks for the counts of its own words, word pairs and triples:
their hashes go to buckets of hash space, which add up all blocks' counts and
answer each block. A block then holds just the part of the automaton that its
texts can reach. Hashes of pairs and triples keep 48 bits, word hashes 64.

Nulls, empties and repeats: a null text is an empty one, which scores as an end
mark; repeated rows are all counted and scored; rows without an id are scored.
Without any training text every probability is 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.llm.texts import id_remainder, slices, split_words, table, word_codes, written

BLOCK_BYTES = 8 << 20
BUCKET_TOKENS = 1_000_000
_END, _START = np.uint64(1), np.uint64(2)
_WORDS, _PAIRS, _TRIPLES = 0, 1, 2
_COUNTS = ["words", "pairs", "triples"]
# Shares of a failure arc to choose from.
SHARES = np.array([0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99])
_COUNT_CLASSES = 64


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes; small numbers leave their high planes empty."""
    import zstandard

    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(dtype).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _continued(state: np.ndarray, state_keys: np.ndarray, tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the distinct (state, word) combinations, and their hashes."""
    both, at = np.unique(state.astype(np.int64) * len(words) + tokens, return_inverse=True)
    state, word = np.divmod(both, len(words))
    mixed = (state_keys[state] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[word] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return at, (mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(0xFFFF)


class Block:
    """The tokens of some texts as positions in the sorted hashes of their distinct words."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray):
        self.words, self.tokens, self.sizes = words, tokens, sizes
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        self.starts = np.cumsum(sizes) - sizes

    def before(self, values: np.ndarray, first: int) -> np.ndarray:
        """The value of the token before each one; ``first`` where a text begins."""
        moved = np.roll(values, 1)
        moved[self.starts] = first
        return moved

    def histories(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For single words, pairs and triples: their hashes, and which of them ends at each token."""
        pair, pair_keys = _continued(self.before(self.tokens, len(self.words)), np.append(self.words, _START), self.tokens, self.words)
        triple, triple_keys = _continued(self.before(pair, len(pair_keys)), np.append(pair_keys, _START), self.tokens, self.words)
        return [(self.words, self.tokens), (pair_keys, pair), (triple_keys, triple)]

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Block:
        offsets, words = split_words(texts, lower=True)
        codes, distinct = word_codes(words)
        hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.zeros(0, np.uint64)
        keys, place = np.unique(np.append(hashes, _END), return_inverse=True)
        sizes = np.diff(offsets) + 1
        tokens = np.full(len(codes) + len(sizes), place[-1])
        inside = np.ones(len(tokens), bool)
        inside[np.cumsum(sizes) - 1] = False
        tokens[inside] = place[:-1][codes]
        return cls(keys, tokens, sizes)


def _cut(documents: DataFrame) -> DataFrame:
    """One row per block with its documents' ids, whether they train, and their tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in slices(batches, most=BLOCK_BYTES):
            block = Block.of_texts(part.column("text"))
            row = [[number], [part.column("doc_id")], [part.column("train")], [len(block.tokens)]]
            blobs = [[_pack_sorted(block.words)], [pack(block.tokens.astype(np.uint32))], [pack(block.sizes.astype(np.uint32))]]
            types = [pa.int64(), pa.list_(part.column("doc_id").type), pa.list_(pa.bool_()), pa.int64(), *[pa.binary()] * 3]
            names = ["block", "doc_ids", "train", "n_tokens", "words", "tokens", "sizes"]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(row + blobs, types)], names)
            number += 1

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        cut, f"block long, doc_ids array<{id_type}>, train array<boolean>, n_tokens long, words binary, tokens binary, sizes binary"
    )


def _opened(row: dict) -> Block:
    return Block(_unpack_sorted(row["words"]), unpack(row["tokens"], np.uint32).astype(np.int64), unpack(row["sizes"], np.uint32).astype(np.int64))


def _edges(n_buckets: int) -> np.ndarray:
    return np.array([i * (1 << 64) // n_buckets for i in range(1, n_buckets)], np.uint64)


def _asked(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Each block's hashes with their training counts, dealt out to the buckets of hash space."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _opened(row)
                trains = np.array(row["train"])[block.row]
                rows = []
                for kind, (keys, at) in enumerate(block.histories()):
                    counts = np.bincount(at[trains], minlength=len(keys)).astype(np.uint32)
                    order = np.argsort(keys, kind="stable")
                    keys, counts = keys[order], counts[order]
                    cuts = [0, *np.searchsorted(keys, _edges(n_buckets)), len(keys)]
                    rows += [
                        (b, row["block"], kind, _pack_sorted(keys[i:j]), pack(counts[i:j])) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i
                    ]
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "block", "kind", "keys", "counts"])

    return blocks.select("block", "train", "words", "tokens", "sizes").mapInArrow(
        ask, "bucket long, block long, kind long, keys binary, counts binary"
    )


def _answered(asked: DataFrame) -> DataFrame:
    """Corpus-wide counts for every question, with each bucket's number of words seen at all, once and twice."""

    def answer(asked: pa.Table) -> pa.Table:
        found = []
        for kind in (_WORDS, _PAIRS, _TRIPLES):
            rows = [r for r in asked.to_pylist() if r["kind"] == kind]
            if not rows:
                continue
            keys = [_unpack_sorted(r["keys"]) for r in rows]
            counts = np.concatenate([unpack(r["counts"], np.uint32) for r in rows])
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(at, counts, minlength=len(distinct)).astype(np.uint64)
            seen = [int((totals > 0).sum()), int((totals == 1).sum()), int((totals == 2).sum()), int(totals.sum())]
            cuts = np.cumsum([0, *map(len, keys)])
            for i, r in enumerate(rows):
                own = seen if kind == _WORDS and i == 0 else [0] * 4
                found.append((r["block"], r["bucket"], kind, pack(totals[at[cuts[i] : cuts[i + 1]]]), *own))
        return pa.table([pa.array(c) for c in zip(*found)], ["block", "bucket", "kind", "totals", "n_types", "n_once", "n_twice", "n_tokens"])

    return asked.groupBy("bucket").applyInArrow(
        answer, "block long, bucket long, kind long, totals binary, n_types long, n_once long, n_twice long, n_tokens long"
    )


def _reached(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with the corpus-wide counts of the word, pair and triple that end at each token."""

    def join(texts: pa.Table, counts: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        block = _opened(row)
        parts = sorted(counts.to_pylist(), key=lambda r: r["bucket"])
        found = []
        for kind, (keys, at) in enumerate(block.histories()):
            totals = np.empty(len(keys), np.uint64)
            totals[np.argsort(keys, kind="stable")] = np.concatenate([unpack(r["totals"], np.uint64) for r in parts if r["kind"] == kind])
            found.append(totals[at])
        return pa.table(
            [*[texts.column(c) for c in ("doc_ids", "train", "sizes")], *[pa.array([pack(x)]) for x in found]],
            ["doc_ids", "train", "sizes", *_COUNTS],
        )

    return (
        blocks.select("block", "doc_ids", "train", "words", "tokens", "sizes").groupBy("block")
        .cogroup(answers.select("block", "bucket", "kind", "totals").groupBy("block"))
        .applyInArrow(
            join,
            f"doc_ids {blocks.schema['doc_ids'].dataType.simpleString()}, train array<boolean>, sizes binary, "
            "words binary, pairs binary, triples binary",
        )
    )


def visited(block: Block, found: list[np.ndarray]) -> list[np.ndarray]:
    """How often training visited the one-word and the two-word history before each token.

    A history is followed once each time it occurs. Texts start as often as they end,
    and a text's last token has the end mark's count.
    """
    ends = found[_WORDS][block.starts + block.sizes - 1][0] if len(block.sizes) else 0
    return [block.before(found[_WORDS], ends), block.before(found[_PAIRS], ends)]


def count_class(counts: np.ndarray) -> np.ndarray:
    """Counts by their power of two; 0 and 1 have classes of their own."""
    return np.frexp(counts.astype(np.float64))[1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block, list[np.ndarray]]]:
    """The rows of ``_reached`` with their text sizes and counts unpacked."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            sizes = unpack(row["sizes"].as_py(), np.uint32).astype(np.int64)
            yield row, Block(np.zeros(0, np.uint64), np.zeros(0, np.int64), sizes), [unpack(row[c].as_py(), np.uint64).astype(np.int64) for c in _COUNTS]


class BackoffAutomaton:
    """The failure arcs' shares, by history length and class of visits, and the root's discount; counts give the arcs."""

    def __init__(self, n_tokens: int, n_types: int, n_once: int, n_twice: int):
        self.failures: list[np.ndarray] = []
        self.n_tokens = n_tokens
        self.discount = n_once / (n_once + 2 * n_twice) if n_once and n_twice else 0.5
        self.unseen = self.discount * n_types / n_tokens if n_tokens else 1.0

    def steps(self, found: list[np.ndarray], histories: list[np.ndarray]) -> np.ndarray:
        """Each token's probability, from the root's arc up to the longest history that training visited."""
        reached = np.where(found[_WORDS] > 0, (found[_WORDS] - self.discount) / max(self.n_tokens, 1), self.unseen)
        for seen, history, shares in zip(found[1:], histories, self.failures):
            fall = shares[count_class(history)]
            # A word without an arc has a count of 0 and is left with the failure arc.
            reached = (1 - fall) * seen / np.maximum(history, 1) + fall * reached
        return reached

    def walk(self, block: Block, found: list[np.ndarray]) -> np.ndarray:
        """Log10-probability of each text."""
        return np.bincount(block.row, np.log10(self.steps(found, visited(block, found))), minlength=len(block.sizes))

    def fit_failures(self, reached: DataFrame) -> None:
        """Chooses the shares of the next longer histories, given those of the shorter ones."""
        order = len(self.failures)

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, block, found in _counted(batches):
                trains = np.array(row["train"].as_py())[block.row]
                # What the other tokens of the corpus say about each one.
                histories = [x[trains] - 1 for x in visited(block, found)]
                found = [x[trains] - 1 for x in found]
                shorter, classes = self.steps(found, histories), count_class(histories[order])
                own = found[order + 1] / np.maximum(histories[order], 1)
                gains = [np.bincount(classes, np.log10((1 - s) * own + s * shorter), minlength=_COUNT_CLASSES).astype(float) for s in SHARES]
                at = np.arange(_COUNT_CLASSES * len(SHARES))
                yield pa.record_batch([pa.array(at % _COUNT_CLASSES), pa.array(at // _COUNT_CLASSES), pa.array(np.concatenate(gains))], ["class", "share", "gain"])

        rated = reached.mapInArrow(rate, "class long, share long, gain double").groupBy("class", "share").agg(F.sum("gain").alias("gain"))
        shares = np.full(_COUNT_CLASSES, SHARES[-1])
        for visits, best in rated.filter("gain < 0").groupBy("class").agg(F.max_by("share", "gain")).collect():
            shares[visits] = SHARES[best]
        shares[0] = 1
        self.failures.append(shares)


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores every row of ``documents`` (``doc_id``, ``text``, ``train``) by the automaton of the rows that train.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10-probability with single words and one
    added to every count) and ``score``.
    """
    blocks = written(_cut(documents), "token_blocks")
    spark = documents.sparkSession
    n_all = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_all // BUCKET_TOKENS))
    answers = written(_answered(_asked(blocks, n_buckets)), "token_counts")
    n_types, n_once, n_twice, n_tokens = (x or 0 for x in answers.agg(*[F.sum(c) for c in ("n_types", "n_once", "n_twice", "n_tokens")]).first())
    reached = written(_reached(blocks, answers), "reached")
    automaton = BackoffAutomaton(n_tokens, n_types, n_once, n_twice)
    for _ in (_PAIRS, _TRIPLES):
        automaton.fit_failures(reached)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, found in _counted(batches):
            total = lambda values: np.bincount(block.row, values, minlength=len(block.sizes))
            words = found[_WORDS]
            yield pa.record_batch(
                [
                    row["doc_ids"].values, pa.array(block.sizes), pa.array(total(words > 0).astype(np.int64)), pa.array(np.full(len(block.sizes), n_tokens)),
                    pa.array(total(np.log10((words + 1) / (n_tokens + n_types + 1)))), pa.array(automaton.walk(block, found)),
                ],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return reached.select("doc_ids", "sizes", *_COUNTS).mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10-probability under a model of the corpus, beside a plain word-count baseline.

    A seventh of the documents, chosen by a checksum of the id, is held out of training.
    """
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = score_texts(table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
