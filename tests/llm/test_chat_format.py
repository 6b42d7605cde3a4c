"""Formatted conversations read back as the turns they were made of. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from farelake.llm import chat_format as chat

CONVERSATIONS = "conv_id long, turn long, role string, text string, formatted int"
PIECES = ["<", "|", "\\", "im_start", "im_end", ">", chat.START, chat.END, "\n", "a", "é", ""]


def test_turns_of_control_strings_read_back():
    pick = random.Random(1)
    for _ in range(20000):
        turns = [tuple("".join(pick.choices(PIECES, k=pick.randint(0, n))) for n in (3, 8)) for _ in range(2)]
        assert chat.parse_turns("".join(chat.format_turn(*t) for t in turns)) == turns


def test_only_conflicting_text_is_escaped():
    assert chat.format_turn("user", "a <b> | <c").split("\n")[1] == "a <b> | <c" + chat.END
    assert chat.format_turn("user", chat.END + "<|x").split("\n")[1] == r"<\|im_end|><|x" + chat.END
    assert chat.format_turn("user", chat.END + r"<\|x").split("\n")[1] == r"<\|im_end|><\\|x" + chat.END


@pytest.mark.parametrize("text", ["", "no turn", chat.START + "user\nno end", chat.START + "user\na" + chat.END])
def test_other_text_is_an_error(text):
    if text:
        with pytest.raises(ValueError):
            chat.parse_turns(text)
    else:
        assert chat.parse_turns(text) == []


def _rows() -> list[tuple]:
    pick, rows = random.Random(2), []
    for conv_id in (None, 1, 2, 3, 4):
        for turn in range(pick.randint(1, 6)):
            role = ("user", "assistant", None)[pick.randint(0, 2)]
            rows.append((conv_id, turn, role, "".join(pick.choices(PIECES, k=6)), 0))
    return [*rows, rows[-1], (5, None, "assistant", None, 0), (5, 0, "assistant", "é " * 200000, 0)]


def test_conversations_read_back(spark):
    rows = spark.createDataFrame(_rows(), CONVERSATIONS).repartition(3)
    found = {r["conv_id"]: tuple(r)[1:] for r in chat.read_conversations(chat.format_turns(rows)).collect()}
    texts = {r["conv_id"]: r for r in chat.formatted_conversations(rows).collect()}
    turns: dict = {}
    for conv_id, turn, role, text, _ in _rows():
        turns.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == set(texts) == set(turns)
    for conv_id, said in turns.items():
        said.sort(key=lambda t: t[0])
        learned = [t for _, role, t in said if role == "assistant"]
        formatted = texts[conv_id]["formatted"]
        assert found[conv_id] == (
            len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in said).encode()).hexdigest(),
            len("".join(learned)), hashlib.sha256("".join(learned).encode()).hexdigest(), len(formatted),
        )
        assert chat.parse_turns(formatted) == [(r, t) for _, r, t in said]
        assert [chat.unescaped(formatted[a:b]) for a, b in texts[conv_id]["loss_spans"]] == learned


def test_no_conversations(spark):
    none = spark.createDataFrame([], CONVERSATIONS)
    assert chat.read_conversations(chat.format_turns(none)).count() == 0
    assert chat.formatted_conversations(none).count() == 0
