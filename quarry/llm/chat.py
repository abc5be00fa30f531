"""Formatting of conversations for training, with the spans a loss is computed on.

A template is a black box: a function from a list of (role, text) turns to one string.  The
turns of a conversation are found in its output by rendering successive prefixes and
comparing consecutive outputs, so any template works without knowing its markers, and a
template that changes earlier turns when a new one arrives is detected.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat models read as control marks; none of them appears in a formatted text.
CONTROL = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
# The first character of every control string, also of overlapping ones.
_STARTS = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_MARKED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END) + "\n", re.DOTALL)

FORMATTED = ("conv_id bigint, role string, formatted string, loss_start int, loss_end int, rewrites_history boolean")
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, and every backslash doubled."""
    return _STARTS.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn marked with its role, its text and an end mark."""
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}\n" for role, text in turns)


marked_turns.look_back = 1  # it never changes a turn once the next one is there


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` was given."""
    return [(unescape(role), unescape(text)) for role, text in _MARKED.findall(formatted)]


def shared_start(a: str, b: str) -> int:
    """Length of the longest common start of two strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a.startswith(b[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def locate_turn(template: Template, earlier: list[Turn], turn: Turn) -> tuple[str, int, int, bool]:
    """(output added by ``turn``, start and end of its text in that output, history rewritten).

    The added output is what follows the part that the outputs with and without the turn
    share.  The text is found by rendering the turn with two other texts: what all three
    outputs share before and after is the template's own.
    """
    before = template(earlier) if earlier else ""
    after = template([*earlier, turn])
    shared = len(before) if after.startswith(before) else shared_start(before, after)
    one, other = (template([*earlier, (turn[0], mark)]) for mark in ("a", "b"))
    head, tail = shared_start(one, other), shared_start(one[::-1], other[::-1])
    return after[shared:], max(0, head - shared), len(after) - tail - shared, shared < len(before)


def format_conversations(turns: DataFrame, template: Template = marked_turns, loss_role: str = "assistant") -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text), ordered within a conversation.

    ``formatted`` is what the turn adds to its conversation's output; ``loss_start`` and
    ``loss_end`` bound the text of ``loss_role`` turns in it and are equal for other turns.
    ``rewrites_history`` marks turns at which the template changed earlier output.

    Turns are ordered by number, then role, then text, so ties and repeated rows have a fixed
    order.  Null roles and texts are empty, rows without conv_id form one conversation, other
    columns are ignored, and an empty table gives an empty result.  A conversation is streamed
    through one task.  The template is given all turns so far, which takes time that grows with
    the square of their number; one with an attribute ``look_back`` is given only that many
    earlier turns, so that it takes linear time and the conversation's length is not limited.
    """
    look_back = getattr(template, "look_back", None)

    def run(batches):
        current, earlier = object(), deque(maxlen=look_back)
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    current = conv_id
                    earlier.clear()
                added, start, end, rewrites = locate_turn(template, list(earlier), (role, text))
                earlier.append((role, text))
                rows.append((conv_id, role, added, start, end if role == loss_role else start, rewrites))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
    names = [part.split()[0] for part in FORMATTED.split(", ")]
    empty = F.lit("")
    ordered = (turns.select(F.col("conv_id").cast("bigint"), F.col("turn"), F.coalesce("role", empty).alias("role"),
                            F.coalesce("text", empty).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from the output of the default template.

    ``formatted`` must come straight from :func:`format_conversations`, whose row order it
    relies on.  ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss spans.
    """

    def run(batches):
        state: Digest | None = None
        for batch in batches:
            done = []
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state.conv_id != conv_id:
                    done += [state.row()] if state else []
                    state = Digest(conv_id)
                state.add(text, start, end)
            yield from _batch(done)
        if state:
            yield from _batch([state.row()])

    return formatted.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, DIGESTS)


class Digest:
    """Running counts and digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        learned = unescape(formatted[start:end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode("utf-8", "surrogatepass"))
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                              names=[part.split()[0] for part in DIGESTS.split(", ")])
