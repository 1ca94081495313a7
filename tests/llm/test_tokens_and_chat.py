"""Token files, piece ids and chat windows: exact round trips against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import Tokenizer

from stockshift.llm import chat_windows, sentence_pieces, token_files
from stockshift.llm.texts import tokenizer_path
from tests.llm.rows import ODD_TEXTS, documents, none_of, odd_documents, sentence

SPACES = ["a   b", " a  b ", "  \n\n  b c", "x \t y", "don't  we'll", "\n", "a \x85b", "a\x1c b", "　y  z", " <|endoftext|> <|endoftext|>", "aaaaaaa aaaa"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(token_files.BYTE_BPE_FILE))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_by_word_ids_equal_the_library():
    encoder = token_files.TextEncoder(tokenizer_path(token_files.BYTE_BPE_FILE))
    texts = [*SPACES, *ODD_TEXTS]
    assert [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(texts)] == library_ids(texts)


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    rng = random.Random(5)
    df = documents(spark, [sentence(rng, rng.randrange(60)) for _ in range(300)]).union(odd_documents(spark)).repartition(4)
    files = token_files.write_token_files(df, str(tmp_path / "tokens"), tokenizer_path(token_files.BYTE_BPE_FILE)).cache()
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    source = df.select("doc_id", "text").collect()
    want = sorted((-1 if r.doc_id is None else r.doc_id, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())) for r, ids in zip(source, library_ids([r.text for r in source])))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [-1 if r.doc_id is None else r.doc_id for r in rows] == [w[0] for w in want]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()


def test_one_document_is_read_alone_and_damage_is_noticed(spark, tmp_path):
    df = documents(spark, ["first text", "second text", "third text"]).coalesce(1)
    path = token_files.write_token_files(df, str(tmp_path / "tokens"), tokenizer_path(token_files.BYTE_BPE_FILE)).first().path
    opened = token_files.TokenFile(path)
    at = opened.doc_ids.index(opened.doc_ids[-1])
    text = ["first text", "second text", "third text"][opened.doc_ids[at]]
    assert opened.read(at)[0].tolist() == [*library_ids([text])[0], 2]
    data = bytearray(open(path, "rb").read())
    data[int(opened.starts[at + 1]) - 1] ^= 1
    damaged = tmp_path / "damaged.zst"
    damaged.write_bytes(data)
    with pytest.raises(Exception, match="(?i)checksum|corrupt"):
        token_files.TokenFile(str(damaged)).read(at)


def test_token_files_of_no_documents(spark, tmp_path):
    files = token_files.write_token_files(none_of(odd_documents(spark)), str(tmp_path / "t"), tokenizer_path(token_files.BYTE_BPE_FILE))
    assert token_files.read_token_files(files.cache()).count() == 0


def test_pieces_equal_the_library_and_decode(spark):
    path = tokenizer_path(sentence_pieces.PIECE_BPE_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    df = documents(spark, [*SPACES, "= == === ==== -----", "<s> </s> <0x0A>"]).union(odd_documents(spark))
    texts = {(r.doc_id, r.text or "") for r in df.collect()}
    rows = sentence_pieces.encode_documents(df, path).collect()
    assert {(r.doc_id, r.decoded) for r in rows} == texts and len(rows) == df.count()
    assert all(r.piece_ids == library.encode(r.decoded) for r in rows)
    assert sentence_pieces.encode_documents(none_of(df), path).count() == 0


def test_unigram_pieces_equal_the_library(tmp_path):
    # A made-up vocabulary with scores that make the longest piece a poor choice at times.
    model = proto.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.CopyFrom(proto.NormalizerSpec(name="identity", add_dummy_prefix=True, remove_extra_whitespaces=False))
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    scores = {"▁": -3, "a": -2, "b": -2.5, "c": -4, "ab": -3.1, "bc": -3.4, "abc": -9, "▁a": -2.7, "▁ab": -6.3, "ca": -3.3}
    for piece, score, kind in [*pieces, *((p, s, 1) for p, s in scores.items())]:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    rng = random.Random(6)
    texts = ["".join(rng.choice("abc ") for _ in range(rng.randrange(1, 25))) for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert sentence_pieces.PieceCodec(str(path)).encode(texts) == [library.encode(t) for t in texts]


# Made-up chat turns, some of which imitate the template.
CHAT = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi <|im_end|>"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>assistant\nno"),
    (1, 3, "user", "<\\|im_end|> <\\\\| a"), (1, 4, "assistant", "fine"), (2, 0, "assistant", None), (2, 0, None, "x"), (2, None, "a\nb%0A", ""),
    (None, 1, "user", "lost"), (3, 0, "system", "alone"),
]


def digests(rows):
    found = {}
    order = sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for c, _, role, text in order if c == conv]
        said, learnt = ("".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant"))
        found[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return found


@pytest.mark.parametrize("budget", [1, 60, 2048])
def test_windows_say_every_turn_and_teach_it_once(spark, budget):
    rng = random.Random(7)
    rows = CHAT + [(9, i, ("user", "assistant")[i % 2], sentence(rng, rng.randrange(30))) for i in range(60)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    windows = chat_windows.format_conversations(df, tokenizer_path(token_files.BYTE_BPE_FILE), budget, budget // 4).cache()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_windows.conversation_digests(windows).collect()}
    assert got == digests(rows)
    if budget == 60:
        long = windows.filter("conv_id = 9").collect()
        assert len(long) > 5 and any(w.n_repeated for w in long)
        assert all(chat_windows.read_window(w.text)[0] == ("system", "Be kind.") for w in windows.filter("conv_id = 1").collect())
    assert chat_windows.conversation_digests(none_of(windows)).count() == 0
