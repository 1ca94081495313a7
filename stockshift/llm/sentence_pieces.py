"""SentencePiece encoding and decoding of a corpus, word by word over shared prefixes.

A text becomes marked words (white space turned into a mark in front of them);
pieces never reach across a mark, so a word is encoded once for all texts of a
batch. The distinct new words are sorted, which lines them up as a depth-first walk
of their trie: each word keeps the forward state of the prefix that it shares
with the word before it, and only its remaining characters are worked out.

The forward state of a prefix is its best path's last piece. For a unigram model
that is the piece with the highest sum of scores. A byte-pair model has no such
sum; there, a path is the model's encoding exactly when every two neighbours
would stay apart if they were merged on their own, and each prefix has one such
last piece. Whether two pieces stay apart shows when their merges are undone one
by one. Both give the ids that the library gives.

Nulls, empties and repeats: a null or empty text has no pieces and decodes to an
empty text; characters without a piece become byte pieces where the model has
them, else the unknown piece; repeated rows are encoded like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockshift.llm.texts import slices, table, tokenizer_path

PIECE_BPE_FILE = "piece_bpe_32k.model"
MARK = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _BYTE = 1, 6


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece model file; remembers the words it has met.

    A word or pair of pieces takes up to about 200 bytes, so both memories together stay below 150 MB.
    """

    MOST_WORDS = 400_000
    LONGEST_WORD = 40
    MOST_PAIRS = 300_000

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        with open(path, "rb") as file:
            model = proto.ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        self.by_merges = model.trainer_spec.model_type == _BPE
        self.scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        if not plain or not (self.by_merges or model.trainer_spec.model_type == _UNIGRAM):
            raise ValueError(f"{path}: only unigram and byte-pair models that leave texts as they are can be used")
        if any(MARK in p.lstrip(MARK) for p in self.scores):
            raise ValueError(f"{path}: a piece reaches across words")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.byte_ids = [self.ids_of_byte(model, b) for b in range(256)]
        self.unknown = model.trainer_spec.unk_id
        self.texts = [p.piece.encode() if p.type == _NORMAL else b"" for p in model.pieces]
        for byte, i in enumerate(self.byte_ids):
            if i is not None:
                self.texts[i] = bytes([byte])
        # How long the pieces are that end in the same three characters, longest first.
        self.lengths: dict[str, list[int]] = {}
        for size, end in sorted({(len(p), p[-3:]) for p in self.scores if len(p) > 2}, reverse=True):
            self.lengths.setdefault(end, []).append(size)
        for sizes in self.lengths.values():
            sizes += 2, 1
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.apart: dict[str, bool] = {}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def ids_of_byte(model, byte: int) -> int | None:
        name = f"<0x{byte:02X}>"
        return next((i for i, p in enumerate(model.pieces[:1000]) if p.type == _BYTE and p.piece == name), None)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that ``piece`` is merged from last; None if merging its characters doesn't lead to it."""
        if piece not in self.halves:
            parts, last = list(piece), None
            while len(parts) > 1:
                scores = [self.scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
                best = max(range(len(scores)), key=lambda i: (scores[i], -i))
                if scores[best] == -float("inf"):
                    break
                last = (parts[best], parts[best + 1])
                parts[best : best + 2] = ["".join(last)]
            self.halves[piece] = last if len(parts) == 1 else None
        return self.halves[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left + right`` ends with these two pieces.

        Merges happen from the best score down, leftmost first. Undoing the later
        one of the two pieces' last merges gives the neighbours before it; they must
        not have had a better merge across the boundary.
        """
        if len(right) > 1 and not self._halves(right):
            return False
        if not left:
            return True
        limit, first_wins = -float("inf"), False
        while True:
            across = self.scores.get(left + right)
            if across is not None and (across > limit or first_wins and across == limit):
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            left_score = self.scores[left] if len(left) > 1 else float("inf")
            right_score = self.scores[right] if len(right) > 1 else float("inf")
            if left_score < right_score:
                limit, first_wins, left = left_score, False, self._halves(left)[1]
            else:
                limit, first_wins, right = right_score, True, self._halves(right)[0]

    def paths(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted ``words``."""
        before, last, total = "", [""], [0.0]
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], total[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                piece, score = self._last_piece(word, end, last, total)
                last.append(piece)
                total.append(score)
            before, end, path = word, len(word), []
            while end:
                path.append(last[end])
                end -= len(last[end])
            yield path[::-1]

    def _last_piece(self, word: str, end: int, last: list[str], total: list[float]) -> tuple[str, float]:
        best, best_score = word[end - 1], -float("inf")
        for size in self.lengths.get(word[max(0, end - 3) : end], (2, 1)):
            start = end - size
            if start < 0:
                continue
            piece = word[start:end]
            score = self.scores.get(piece)
            if score is None:
                if size > 1:
                    continue
                score = self.unknown_score
            if self.by_merges:
                pair = f"{last[start]} {piece}"
                apart = self.apart.get(pair)
                if apart is None:
                    if len(self.apart) >= self.MOST_PAIRS:
                        self.apart.clear()
                    apart = self.apart[pair] = self._stay_apart(last[start], piece)
                if apart:
                    return piece, 0.0
            elif total[start] + score > best_score:
                best, best_score = piece, total[start] + score
        return best, best_score

    def _ids(self, pieces: list[str]) -> list[int]:
        ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                own = [self.byte_ids[b] for b in piece.encode()]
                ids += own if None not in own else [self.unknown]
        return ids

    def encode_packed(self, texts: list[str | None]) -> list[bytes]:
        """The piece ids of each text, four bytes each."""
        split = [re.findall(" *[^ ]+| +", " " + t.replace(MARK, " ")) if t else [] for t in texts]
        wanted = set().union(*split)
        if len(self.words) + len(wanted) > self.MOST_WORDS:
            self.words = {w: self.words[w] for w in wanted & self.words.keys()}
        words = sorted(w for w in wanted if w not in self.words)
        # The mark sorts unlike the space, but keeps shared beginnings together.
        paths = self.paths([w.replace(" ", MARK) for w in words])
        new = {w: np.array(self._ids(path), np.int32).tobytes() for w, path in zip(words, paths)}
        self.words |= new
        known = self.words.__getitem__
        packed = [b"".join(map(known, parts)) for parts in split]
        for word in new:
            if len(word) > self.LONGEST_WORD or len(self.words) > self.MOST_WORDS:
                del self.words[word]
        return packed

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The piece ids of each text."""
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.encode_packed(texts)]

    def forget(self) -> None:
        """Drops the remembered words and pairs."""
        self.words, self.apart = {}, {}

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")[1:]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The codec of this Python process, loaded once for all its tasks."""
    return PieceCodec(path)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``decoded`` (the text read back from the ids) for every row."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for part in slices(batches):
            packed = codec.encode_packed(part.column("text").to_pylist())
            ids = np.frombuffer(b"".join(packed), np.int32)
            ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
            texts = (codec.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:]))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.record_batch(
                [part.column("doc_id"), lists, pa.array(texts, pa.string())],
                ["doc_id", "piece_ids", "decoded"],
            )
        # The process stays for other work, which needs the room more than the next task needs old words.
        codec.forget()

    kept = documents.select("doc_id", "text")
    return kept.mapInArrow(code, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and its text decoded from them."""
    return encode_documents(table(spark, tables_dir, "documents"), tokenizer_path(PIECE_BPE_FILE))
