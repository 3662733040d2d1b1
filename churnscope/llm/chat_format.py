"""Write conversations as training text that says which parts to learn from.

A template declares the marks around the turns of each role, which role may follow which,
and whose text is learned. A finite-state machine walks through the turns of a conversation,
checks their order and writes each turn as segments of text with a loss flag. Marks that
occur inside a text are escaped, so the turns can be read back from the written text alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"  # the state before the first turn; all other states are the role of the last turn
ROWS = 1000  # rows that a task hands on at once


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, order and learned roles of a chat format.

    ``turns`` gives each role its opening and closing mark. Any other role is written by its
    name: ``named`` holds the marks before the name, between name and text, and after the text.
    Every mark starts with a character that stands nowhere else in any mark, and none is the
    start of another, so that marks and the texts between them never run into each other.
    """

    turns: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]
    follows: Mapping[str, tuple[str, ...]]
    last: tuple[str, ...]
    learned: tuple[str, ...]

    def __post_init__(self) -> None:
        inner = "".join(mark[1:] for mark in self.marks)
        clash = any(a != b and b.startswith(a) for a in self.marks for b in self.marks)
        if clash or len(set(self.marks)) < 2 * len(self.turns) + 3 or "\\" in "".join(self.marks) or any(mark[0] in inner for mark in self.marks):
            raise ValueError("marks must differ, begin with a character of their own, hold no backslash and not begin with one another")

    @cached_property
    def marks(self) -> list[str]:
        return [mark for pair in self.turns.values() for mark in pair] + list(self.named)

    @cached_property
    def mark_pattern(self) -> re.Pattern[str]:
        return re.compile("|".join(re.escape(mark) for mark in self.marks))

    @cached_property
    def lookalike(self) -> re.Pattern[str]:
        """The first character of a mark, where the rest follows after any number of backslashes."""
        return re.compile("|".join(f"{re.escape(mark[0])}(?=\\\\*{re.escape(mark[1:])})" for mark in self.marks))

    @cached_property
    def escaped(self) -> re.Pattern[str]:
        return re.compile("|".join(f"(?<={re.escape(mark[0])})\\\\(?=\\\\*{re.escape(mark[1:])})" for mark in self.marks))

    def escape(self, text: str) -> str:
        """The text with one more backslash in everything that looks like a mark."""
        return self.lookalike.sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub("", text)

    def write(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of a turn, each with its loss flag."""
        written = (self.escape(text), role in self.learned)
        if role in self.turns:
            return [(self.turns[role][0], False), written, (self.turns[role][1], False)]
        return [(self.named[0], False), (self.escape(role), False), (self.named[1], False), written, (self.named[2], False)]

    def read(self, segments: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str, str, int]]:
        """(role, text, learned text, written length) of each turn, from the marks in the written text."""
        openers, closers = {pair[0]: role for role, pair in self.turns.items()}, {pair[1] for pair in self.turns.values()} | {self.named[2]}
        role, text, learned, size = "", [], [], 0
        for segment, loss in segments:
            size += len(segment)
            at = 0
            for mark in [*self.mark_pattern.finditer(segment), None]:
                between = self.unescape(segment[at : mark.start() if mark else len(segment)])
                text.append(between)
                if loss:
                    learned.append(between)
                if mark is None:
                    break
                at = mark.end()
                if mark[0] in closers:
                    yield role, "".join(text), "".join(learned), size
                    size = 0
                role = openers.get(mark[0], "".join(text) if mark[0] == self.named[1] else "")
                text, learned = [], []


INSTRUCTIONS = ChatTemplate(
    turns={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[REPLY]", "</s>")},
    named=("[ROLE]", "[TEXT]", "[/TEXT]"),
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("assistant",),
    learned=("assistant",),
)


def conversation_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """The rows of sorted batches, each with whether it begins a conversation."""
    before: object = ...
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv_id"] != before, row
            before = row["conv_id"]


def batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of a stream of rows, so that no task holds more than ``ROWS`` of them."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def id_type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def arrow_schema(df: DataFrame, **columns: pa.DataType) -> pa.Schema:
    """An Arrow schema that starts with the conversation id of ``df``."""
    ids = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema({"conv_id": ids[id_type(df)], **columns})


def format_turns(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """(conv_id, segment, text, loss, in_order): the written text of each conversation, cut into segments.

    ``conversations`` has conv_id (a whole number or a string), turn, role and text. Joined in
    the order of ``segment``, from 0, the texts are the whole conversation. ``loss`` marks what
    is learned. ``in_order`` is false where the role may not follow the one before; such turns
    are written all the same. Null texts and roles count as empty. Rows without a turn come
    last; rows with the same turn are ordered by role and text, repeated ones stay. Rows without
    conv_id form one conversation.

    The rows of a conversation pass through one task as a sorted stream, so memory does not
    grow with its length, and leave it in order: a pass over partitions can go on from there.
    """
    schema = arrow_schema(conversations, segment=pa.int64(), text=pa.string(), loss=pa.bool_(), in_order=pa.bool_())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        state, number = START, 0
        for begins, row in conversation_runs(batches):
            if begins:
                state, number = START, 0
            role = row["role"] or ""
            in_order = role in template.follows.get(state, ())
            for text, loss in template.write(role, row["text"] or ""):
                yield {"conv_id": row["conv_id"], "segment": number, "text": text, "loss": loss, "in_order": in_order}
                number += 1
            state = role

    placed = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    placed = placed.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return placed.mapInArrow(
        lambda batches: batched(segments(batches), schema), f"conv_id {id_type(conversations)}, segment long, text string, loss boolean, in_order boolean"
    )


def in_segment_order(segments: DataFrame) -> DataFrame:
    """Written segments from a stored table, placed as ``format_turns`` returns them."""
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")


def read_turns(segments: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """(conv_id, turn, role, text, learned, written_chars): the turns read from written text, in order.

    ``segments`` comes from ``format_turns`` or ``in_segment_order``. Roles and turns are told
    by the marks in the text alone. ``learned`` is the text under the loss mask.
    """
    schema = arrow_schema(segments, turn=pa.int64(), role=pa.string(), text=pa.string(), learned=pa.string(), written_chars=pa.int64())

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current = {}

        def written() -> Iterator[tuple[str, bool]]:
            for begins, row in conversation_runs(batches):
                if begins:
                    current.update(conv_id=row["conv_id"], turn=0)
                yield row["text"], row["loss"]

        for role, text, learned, chars in template.read(written()):
            yield {**current, "role": role, "text": text, "learned": learned, "written_chars": chars}
            current["turn"] += 1

    return segments.select("conv_id", "text", "loss").mapInArrow(
        lambda batches: batched(turns(batches), schema), f"conv_id {id_type(segments)}, turn long, role string, text string, learned string, written_chars long"
    )


def conversation_digests(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Write all conversations, read them back and return one row of counts and digests for each.

    ``turns_sha256`` covers role, newline, text, newline of every turn, ``loss_sha256`` the learned
    text. ``well_formed`` says whether the roles follow the order of the template to its end.
    """
    schema = arrow_schema(
        conversations, n_turns=pa.int64(), turns_sha256=pa.string(), loss_chars=pa.int64(), loss_sha256=pa.string(), formatted_chars=pa.int64(), well_formed=pa.bool_()
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, state = None, START

        def finished() -> dict:
            return held | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest(), "well_formed": held["well_formed"] and state in template.last}

        for begins, row in conversation_runs(batches):
            if begins:
                if held:
                    yield finished()
                held = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "well_formed": True}
                turns, loss, state = hashlib.sha256(), hashlib.sha256(), START
            turns.update(f"{row['role']}\n{row['text']}\n".encode())
            loss.update(row["learned"].encode())
            held["n_turns"] += 1
            held["loss_chars"] += len(row["learned"])
            held["formatted_chars"] += row["written_chars"]
            held["well_formed"] &= row["role"] in template.follows.get(state, ())
            state = row["role"]
        if held:
            yield finished()

    return read_turns(format_turns(conversations, template), template).mapInArrow(
        lambda batches: batched(digests(batches), schema),
        f"conv_id {id_type(conversations)}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, well_formed boolean",
    )
