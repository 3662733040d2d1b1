"""Chat formatting: whatever is written can be read back from the written text. All turns here are made up."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnscope.llm import chat_format
from churnscope.llm.chat_format import INSTRUCTIONS, ChatTemplate

PARTS = [*INSTRUCTIONS.marks, *(mark[1:] for mark in INSTRUCTIONS.marks), "[", "<", "\\", "\\\\", "\n", "é", "a"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=20)
ROLES = st.sampled_from(["system", "user", "assistant", "tool", ""]) | TEXTS


@given(st.lists(st.tuples(ROLES, TEXTS), max_size=6))
def test_written_turns_read_back_unchanged(turns):
    segments = [segment for role, text in turns for segment in INSTRUCTIONS.write(role, text)]
    whole = "".join(text for text, _ in segments)
    assert [(role, text) for role, text, _, _ in INSTRUCTIONS.read([(whole, False)])] == turns
    read = list(INSTRUCTIONS.read(segments))
    assert [learned for *_, learned, _ in read] == [text if role == "assistant" else "" for role, text in turns]
    assert sum(size for *_, size in read) == len(whole)


def test_ambiguous_marks_are_refused():
    for marks in (("[A]", "[A]"), ("[A", "[A]"), ("<<A>>", "</A>"), ("[\\A]", "[B]")):
        with pytest.raises(ValueError):
            ChatTemplate(turns={"user": marks}, named=("[X]", "[Y]", "[Z]"), follows={}, last=(), learned=())


def test_odd_conversations(spark):
    rows = [
        (1, 1, "assistant", "Hello </s>", "x"), (1, 0, "user", "Hi [/INST]", "x"), (2, 0, "assistant", None, "x"), (2, 1, None, "no role", "x"),
        (3, 0, "user", "twice", "x"), (3, 0, "user", "twice", "x"), (4, None, "assistant", "last", "x"), (4, 5, "user", "", "x"),
        (None, 0, "user", "no id", "x"), (5, 0, "tool", "[TEXT]" + "long " * 50_000, "x"), (2**60 + 1, 0, "system", "alone", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss string")
    turns = {}
    for r in chat_format.read_turns(chat_format.format_turns(table)).collect():
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text, r.learned))
    assert turns == {
        1: [(0, "user", "Hi [/INST]", ""), (1, "assistant", "Hello </s>", "Hello </s>")], 2: [(0, "assistant", "", ""), (1, "", "no role", "")],
        3: [(0, "user", "twice", ""), (1, "user", "twice", "")], 4: [(0, "user", "", ""), (1, "assistant", "last", "last")],
        None: [(0, "user", "no id", "")], 5: [(0, "tool", rows[9][3], "")], 2**60 + 1: [(0, "system", "alone", "")],
    }
    digests = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    assert {k for k, r in digests.items() if r.well_formed} == {1, 4}
    for key, read in turns.items():
        learned = "".join(t[3] for t in read)
        assert digests[key].turns_sha256 == hashlib.sha256("".join(f"{t[1]}\n{t[2]}\n" for t in read).encode()).hexdigest()
        assert (digests[key].n_turns, digests[key].loss_chars, digests[key].loss_sha256) == (len(read), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.conversation_digests(table.where("false")).count() == 0


def test_roles_out_of_order_are_marked(spark):
    roles = ["user", "user", "assistant", "system", "user", "assistant"]
    table = spark.createDataFrame([("c", k, role, "t") for k, role in enumerate(roles)], "conv_id string, turn int, role string, text string")
    segments = chat_format.format_turns(table)
    firsts = segments.where("segment % 3 = 0").orderBy("segment").collect()
    assert [r.in_order for r in firsts] == [True, False, True, False, True, True]
    stored = segments.repartition(5, "segment")
    assert [r.role for r in chat_format.read_turns(chat_format.in_segment_order(stored)).orderBy("turn").collect()] == roles
