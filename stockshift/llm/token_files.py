"""Token ids of a corpus in files that open at any document.

A file holds documents in ascending id order, each as a zstandard frame of its
own with a content checksum. After the frames follow two skippable frames: one
with the document ids, and the seek table of the zstandard seekable format
(compressed and decompressed size per frame). A reader loads the end of a file,
then decompresses only the frames it was asked for; any zstandard tool can
decompress the whole file.

Ids are little-endian, two bytes each when the vocabulary allows, else four.

Nulls, empties and repeats: a null text is an empty one, whose document holds
just the end id. Documents without an id come first. Rows that repeat an id
follow each other, ordered by content.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockshift.llm.texts import slices, table, tokenizer_path, written
from stockshift.session import run_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
END_ID = 2
# Text that goes into one file on average; more files are written where there are more shuffle partitions.
FILE_TEXT_BYTES = 1 << 30
# Numbers of the zstandard format: skippable frame, its variant for seek tables, and the seek table's last word.
_SKIPPABLE, _SEEK_FRAME, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)


class TextEncoder:
    """Encodes texts word by word, remembering the ids of words it has met.

    A byte-level tokenizer never joins text across a space that precedes a
    visible character, so a text is its first word followed by words with a
    space before them, each encoded on its own. Texts with one of the tokenizer's
    added tokens, such as an end-of-text mark, are encoded whole.
    """

    MOST_WORDS = 1_200_000
    AT_ONCE = 200

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)
        # The byte-level alphabet writes a space as this letter.
        self.begins[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of ``words`` behind a space, many in one text; each begins at a token with a space in front."""
        odd = [w for w in words if " " in w]
        self.words.update((w, ids.tobytes()) for w, ids in zip(odd, self._ids([" " + w for w in odd])))
        plain = [w for w in words if " " not in w]
        groups = [plain[i : i + self.AT_ONCE] for i in range(0, len(plain), self.AT_ONCE)]
        width = self.dtype.itemsize
        for group, ids in zip(groups, self._ids([" " + " ".join(g) for g in groups])):
            cuts = [*(np.flatnonzero(self.begins[ids]) * width).tolist(), len(ids) * width]
            self.words.update(zip(group, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes."""
        parts = [[t] if self.added.search(t) else re.split(r" (?=\S)", t) for t in (t or "" for t in texts)]
        heads = self._ids([p.pop(0) for p in parts])
        wanted = set().union(*parts)
        if len(self.words) + len(wanted) > self.MOST_WORDS:
            self.words = {w: self.words[w] for w in wanted & self.words.keys()}
        self._learn([w for w in wanted if w not in self.words])
        known = self.words.__getitem__
        return [head.tobytes() + b"".join(map(known, p)) for head, p in zip(heads, parts)]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    return TextEncoder(path)


def _seek_table(sizes: list[int], raw_sizes: list[int]) -> bytes:
    entries = np.column_stack([sizes, raw_sizes]).astype("<u4").tobytes()
    return struct.pack("<II", _SEEK_FRAME, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, _SEEK_END)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Writes the corpus under ``folder``; returns one row per file: ``shard``, ``path``, ``n_documents``, ``n_tokens``.

    Texts are encoded and compressed where they are read; only the frames are
    shuffled. A file is written under a name of its own and renamed at the end,
    so a task that runs again replaces its file by an equal one.
    """
    kept = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_bytes = kept.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // FILE_TEXT_BYTES))
    cuts = kept.select(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5])).first()[0] or []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        for part in slices(batches):
            ids = [x + end for x in encoder.encode(part.column("text").to_pylist())]
            doc_ids = pc.fill_null(part.column("doc_id"), _NO_ID)
            shard = np.searchsorted(cuts, doc_ids.to_numpy(zero_copy_only=False)).astype(np.int32)
            n_bytes = np.array([len(x) for x in ids])
            yield pa.record_batch(
                [pa.array(shard), doc_ids, pa.array(n_bytes // encoder.dtype.itemsize), pa.array(n_bytes), pa.array(map(packer.compress, ids))],
                ["shard", "doc_id", "n_tokens", "n_bytes", "frame"],
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, sizes, raw_sizes, n_tokens, out = [], [], [], 0, None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/part-{shard:05d}.tokens.zst"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                fs, name = FileSystem.from_uri(path)
                fs.create_dir(name.rpartition("/")[0], recursive=True)
                own = f"{name}.{uuid.uuid4().hex}"
                out = fs.open_output_stream(own)
            frames = batch.column("frame").to_pylist()
            out.write(b"".join(frames))
            doc_ids.append(batch.column("doc_id").to_numpy())
            sizes += map(len, frames)
            raw_sizes += batch.column("n_bytes").to_pylist()
            n_tokens += pc.sum(batch.column("n_tokens")).as_py()
        if out is None:
            return
        n_documents = len(sizes)
        ids = np.concatenate(doc_ids).astype("<i8").tobytes()
        width = sum(raw_sizes) // n_tokens
        out.write(struct.pack("<III", _SKIPPABLE, len(ids) + 4, width) + ids + _seek_table([*sizes, len(ids) + 12], [*raw_sizes, 0]))
        out.close()
        fs.move(own, name)
        yield pa.record_batch([[shard], [path], [n_documents], [n_tokens]], ["shard", "path", "n_documents", "n_tokens"])

    manifest = "shard long, path string, n_documents long, n_tokens long"
    frames = kept.mapInArrow(encode, "shard int, doc_id long, n_tokens long, n_bytes long, frame binary")
    ordered = frames.repartitionById(shards, "shard").sortWithinPartitions("doc_id", "n_tokens", "frame")
    return ordered.select("doc_id", "n_tokens", "n_bytes", "frame").mapInArrow(write, manifest)


class TokenFile:
    """A token file opened for reading: ``doc_ids`` (None where a document has none), and its documents by position."""

    def __init__(self, path: str):
        import zstandard

        fs, name = FileSystem.from_uri(path)
        self.file = fs.open_input_file(name)
        self.unpacker = zstandard.ZstdDecompressor()
        end = self.file.size()
        n, _, last = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if last != _SEEK_END:
            raise ValueError(f"{path} has no seek table at its end")
        table_size = 8 * n
        sizes = np.frombuffer(self.file.read_at(table_size, end - 9 - table_size), "<u4").reshape(-1, 2)[:, 0]
        self.starts = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        index = self.file.read_at(int(sizes[-1]), int(self.starts[-2]))
        self.dtype = np.dtype(f"<u{struct.unpack('<I', index[8:12])[0]}")
        self.doc_ids = [None if i == _NO_ID else i for i in np.frombuffer(index, "<i8", offset=12).tolist()]

    def read(self, first: int, count: int = 1) -> list[np.ndarray]:
        """The ids of ``count`` documents from position ``first``; each frame's checksum is verified."""
        begin = int(self.starts[first])
        data = self.file.read_at(int(self.starts[first + count]) - begin, begin)
        cuts = self.starts[first : first + count + 1] - begin
        return [np.frombuffer(self.unpacker.decompress(data[a:b]), self.dtype) for a, b in zip(cuts, cuts[1:])]


def read_token_files(files: DataFrame, at_once: int = 256) -> DataFrame:
    """Every document of the ``files`` that ``write_token_files`` lists.

    Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                tokens = TokenFile(path)
                for first in range(0, len(tokens.doc_ids), at_once):
                    doc_ids = tokens.doc_ids[first : first + at_once]
                    ids = tokens.read(first, len(doc_ids))
                    sizes = np.array([len(x) for x in ids])
                    ends = start + np.cumsum(sizes)
                    sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
                    yield pa.record_batch(
                        [pa.array(doc_ids, pa.int64()), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    start = int(ends[-1])

    # One row per file, so this window is small whatever the corpus holds.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    placed = files.select("shard", "path", before.alias("start"))
    shards = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = placed.repartitionById(shards, F.col("shard").cast("int")).select("path", "start")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents as token files and returns where each one lies, read back from the files."""
    folder = run_path(spark, "text", "tokens")
    files = write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_path(BYTE_BPE_FILE))
    return read_token_files(written(files, "token_manifest"))
