"""Chat formatting: conversations cut into training windows of a token budget.

Turns are never split. Prefix sums of the turns' token counts tell how many turns
fit. Every window begins with the conversation's system turn, if it has one,
repeats a limited number of earlier turns as context, and goes on with new ones.
Only the new assistant turns count for the loss, so each target is learnt once.

The template marks a turn as ``<|im_start|>role\\ntext<|im_end|>\\n``. Where a text
holds the start of a control string, a backslash goes between its two characters;
reading takes it out again, so a text can say anything and never ends its turn.

Nulls, empties and repeats: a null text or role is an empty one; repeated rows are
turns of their own; turns with equal numbers follow role and text. A turn larger
than the budget gets a window of its own. Rows without an id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.llm.texts import slices
from stockshift.llm.token_files import text_encoder

BUDGET = 2048
HISTORY = 512
START, END = "<|im_start|>", "<|im_end|>\n"
# Tokens that the marks and the role add to a turn.
TURN_MARKS = 6


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    """``text`` without ``<|``: one more backslash between the two characters, however many there are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def spans(turns: Iterator[Turn], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple[list[Turn], int]]:
    """Windows over a conversation: their turns, and how many at the start only repeat earlier ones.

    Only the turns of the open window are held, however long the conversation is.
    """
    system: list[Turn] = []
    recent: list[Turn] = []
    sums, repeated, windows = [0], 0, 0
    for number, turn in enumerate(turns):
        if number == 0 and turn.role == "system":
            system = [turn]
            continue
        room = budget - sum(t.tokens for t in system) - turn.tokens
        if repeated < len(recent) and sums[-1] > room:
            yield system + recent, repeated + (len(system) if windows else 0)
            windows += 1
            # The latest turns that fit both the history and the room left; their sums start over.
            first = bisect_left(sums, sums[-1] - max(min(history, room), 0))
            recent, sums = recent[first:], [x - sums[first] for x in sums[first:]]
            repeated = len(recent)
        recent.append(turn)
        sums.append(sums[-1] + turn.tokens)
    if system or recent:
        yield system + recent, repeated + (len(system) if windows else 0)


def format_window(turns: list[Turn], n_repeated: int) -> tuple[str, list[int], list[int]]:
    """The window's text, and where its targets (new assistant texts) start and end, in characters."""
    parts, starts, ends, at = [], [], [], 0
    for i, turn in enumerate(turns):
        head, text = f"{START}{_escape_role(turn.role)}\n", escape(turn.text)
        if turn.role == "assistant" and i >= n_repeated:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(text))
        parts += head, text, END
        at += len(head) + len(text) + len(END)
    return "".join(parts), starts, ends


def read_window(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    turns = (part.removeprefix(START).split("\n", 1) for part in text.split(END)[:-1])
    return [(_unescape_role(role), unescape(said)) for role, said in turns]


def _by_conversation(batches: Iterator[pa.RecordBatch], rows) -> Iterator[tuple[int | None, Iterator]]:
    return groupby((row for batch in batches for row in rows(batch)), key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``most``."""
    while chunk := list(islice(rows, most)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


def format_conversations(conversations: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """All windows of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Per window: ``conv_id``, ``window`` (from 0), ``n_repeated`` turns at its start, ``text``, and ``loss_starts`` and ``loss_ends``.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)

        def turns(batch: pa.RecordBatch) -> Iterator[tuple]:
            ids, roles, texts = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            for conv_id, role, text, tokens in zip(ids, roles, texts, encoder.encode(texts)):
                yield conv_id, Turn(role or "", text or "", len(tokens) // encoder.dtype.itemsize + TURN_MARKS)

        def windows() -> Iterator[tuple]:
            for conv_id, rows in _by_conversation(slices(batches), turns):
                for window, (shown, n_repeated) in enumerate(spans((turn for _, turn in rows), budget, history)):
                    text, starts, ends = format_window(shown, n_repeated)
                    yield conv_id, window, n_repeated, text, starts, ends

        offsets = pa.list_(pa.int32())
        names = {"conv_id": pa.int64(), "window": pa.int32(), "n_repeated": pa.int32(), "text": pa.string(), "loss_starts": offsets, "loss_ends": offsets}
        yield from _in_batches(windows(), pa.schema(names))

    kept = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = kept.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(form, "conv_id long, window int, n_repeated int, text string, loss_starts array<int>, loss_ends array<int>")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the formatted windows say, per conversation: proof that nothing got lost or learnt twice.

    ``n_turns`` and ``turns_sha256`` cover every turn once (role, line end, text,
    line end); ``loss_chars`` and ``loss_sha256`` the text under the loss mask;
    ``formatted_chars`` and ``n_windows`` the output itself.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            return zip(*(batch.column(c).to_pylist() for c in ("conv_id", "n_repeated", "text", "loss_starts", "loss_ends")))

        def digests() -> Iterator[tuple]:
            for conv_id, own in _by_conversation(slices(batches), rows):
                said, learnt = hashlib.sha256(), hashlib.sha256()
                n_turns = n_learnt = n_chars = n_windows = 0
                for _, n_repeated, text, starts, ends in own:
                    for role, words in read_window(text)[n_repeated:]:
                        said.update(f"{role}\n{words}\n".encode())
                        n_turns += 1
                    for start, end in zip(starts, ends):
                        target = unescape(text[start:end])
                        learnt.update(target.encode())
                        n_learnt += len(target)
                    n_chars += len(text)
                    n_windows += 1
                yield conv_id, n_turns, said.hexdigest(), n_learnt, learnt.hexdigest(), n_chars, n_windows

        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield from _in_batches(digests(), pa.schema(list(zip(columns, types))))

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long",
    )
