"""Conversations as training text that provably reads back as the same turns.

Every turn becomes::

    <|im_start|>role
    text<|im_end|>

A text that holds such a control string would end its turn early. So each rendered turn is parsed
again, and when the parser does not return the same role and text, the conflicting parts are
escaped and the turn is rendered anew: first only whole control strings, then, where that is
ambiguous, everything that looks like an escape. Most texts stay as they are.

An escape puts a backslash between ``<`` and ``|``; where backslashes stand there already it adds
one more. The parser removes one, so no text is lost. In roles, backslashes and line ends are escaped too.

Turns are rendered row by row without a shuffle. A formatted conversation is its turns in order;
:func:`read_conversations` streams them, so that a conversation of any length never has to fit in memory.

Defined results: null roles and texts count as empty; rows are ordered by turn, nulls first, and
within a turn by their rendered text; a repeated row is a turn of its own; rows without a conversation id form one
conversation; no rows give an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Ship this module's code inside the serialized functions, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, END = "<|im_start|>", "<|im_end|>"
# The role whose texts a model is trained to write.
LEARNED_ROLE = "assistant"

CONTROL_STRING = re.compile(r"<()(?=\|im_(?:start|end)\|>)")
ANY_OPENING = re.compile(r"<(\\*)(?=\|)")
ESCAPED_OPENING = re.compile(r"<\\(\\*\|)")


def escaped(text: str, opening: re.Pattern[str]) -> str:
    return opening.sub(r"<\1\\", text)


def unescaped(text: str) -> str:
    return ESCAPED_OPENING.sub(r"<\1", text)


def _role_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"), ANY_OPENING)


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of the turns of a formatted text. Text that does not follow the grammar is an error."""
    turns, at = [], 0
    while at < len(formatted):
        line_end = formatted.find("\n", at)
        stop = formatted.find(END, line_end + 1)
        after = stop + len(END)
        if not formatted.startswith(START, at) or line_end < 0 or stop < 0 or formatted[after : after + 1] != "\n":
            raise ValueError(f"no turn at character {at}")
        text = formatted[line_end + 1 : stop]
        if START in text:
            raise ValueError(f"a turn starts within the turn at character {at}")
        turns.append((_role(formatted[at + len(START) : line_end]), unescaped(text)))
        at = after + 1
    return turns


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return parse_turns(formatted) == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> str:
    """The rendered turn, with as little escaped as it takes to read back the same."""
    head = f"{START}{_role_line(role)}\n"
    formatted = f"{head}{text}{END}\n"
    for opening in (CONTROL_STRING, ANY_OPENING):
        if _reads_back(formatted, role, text):
            return formatted
        formatted = f"{head}{escaped(text, opening)}{END}\n"
    if not _reads_back(formatted, role, text):
        raise ValueError("a turn does not read back the same")
    return formatted


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_stop``: every row as a rendered turn.

    The last two bound the characters of ``formatted`` under the loss mask; both are null in
    turns that a model is not trained to write.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            formatted = [format_turn(r or "", t or "") for r, t in zip(roles, texts)]
            learned = [r == LEARNED_ROLE for r in roles]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"), batch.column("turn"), pa.array(formatted, pa.string()),
                    pa.array([f.index("\n") + 1 if l else None for f, l in zip(formatted, learned)], pa.int32()),
                    pa.array([len(f) - len(END) - 1 if l else None for f, l in zip(formatted, learned)], pa.int32()),
                ],
                ["conv_id", "turn", "formatted", "loss_start", "loss_stop"],
            )

    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(render, "conv_id long, turn long, formatted string, loss_start int, loss_stop int")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one training text per conversation, which has to fit in a row."""
    order = Window.partitionBy("conv_id").orderBy("turn", "formatted")
    length = F.char_length("formatted")
    turns = format_turns(conversations).withColumn("offset", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length)
    turn = F.struct("offset", "formatted", (F.col("offset") + F.col("loss_start")).alias("start"), (F.col("offset") + F.col("loss_stop")).alias("stop"))
    learned = F.filter("turns", lambda t: t["start"].isNotNull())
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id",
        F.concat_ws("", F.col("turns.formatted")).alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"], t["stop"])).alias("loss_spans"),
    )


class _Summary:
    """What has been read of one conversation so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.all_turns, self.learned = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, loss_start: int | None, loss_stop: int | None) -> None:
        self.chars += len(formatted)
        for role, text in parse_turns(formatted):
            self.turns += 1
            self.all_turns.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            learned = unescaped(formatted[loss_start:loss_stop])
            self.loss_chars += len(learned)
            self.learned.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


SUMMARY_TYPES = {
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
    "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
}


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when parsed: its turns and the text to learn, as digests.

    Takes the rows of :func:`format_turns`. The turns of a conversation pass through one task in
    order, a batch at a time.
    """

    def batch_of(summaries: list[_Summary]) -> pa.RecordBatch:
        columns = zip(*[s.row() for s in summaries]) if summaries else [[]] * len(SUMMARY_TYPES)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SUMMARY_TYPES.values())], list(SUMMARY_TYPES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or current.conv_id != conv_id:
                    done += [current] if current else []
                    current = _Summary(conv_id)
                current.read(*turn)
            yield batch_of(done)
        if current:
            yield batch_of([current])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_stop").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
