"""Conversations formatted as training windows with a loss mask.

A conversation longer than the token budget is told in several windows, cut
between turns where the prefix sum of turn tokens would pass the budget. Every
window opens with the system turn and the latest turns before it, up to a limit;
these are context only. The loss covers the text of each assistant turn once, in
the window that brings it first.

A turn is written as ``### role``, a line with its text and a line ``</turn>``.
Both marks start a line, so a control string inside a text is told apart by one
more backslash before it, which reading removes again.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .tokens import encoding, share_vocabulary

CONTROL = re.compile(r"(?<!\\)(?=\\*(?:### |</turn>))")
ESCAPED = re.compile(r"(?<!\\)\\(?=\\*(?:### |</turn>))")
TURN = re.compile(r"### ([^\n]*)\n(.*?)\n</turn>\n", re.S)
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
ROWS = 256


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """``text`` with one more backslash before each control string."""
    return CONTROL.sub(r"\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub("", text)


def format_turn(turn: Turn, escaped: str | None = None) -> str:
    """The turn as written; ``escaped`` is its escaped text, if known."""
    role = turn.role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"### {role}\n{escape(turn.text) if escaped is None else escaped}\n</turn>\n"


def read_turns(text: str) -> Iterator[tuple[Turn, int]]:
    """The turns of a window, each with the position where its text starts."""
    for m in TURN.finditer(text):
        role = re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], m[1])
        yield Turn(role, unescape(m[2])), m.start(2)


class Window(NamedTuple):
    """Formatted turns; the first ``repeated`` are context, and ``loss`` has (start, end) positions of learned text."""

    text: str
    repeated: int
    loss: list[tuple[int, int]]


def _window(context: list[tuple[Turn, str]], new: list[tuple[Turn, str]]) -> Window:
    at, loss = sum(len(written) for _, written in context), []
    for turn, written in new:
        if turn.role == "assistant":
            loss.append((at + written.index("\n") + 1, at + len(written) - len("\n</turn>\n")))
        at += len(written)
    return Window("".join(written for _, written in context + new), len(context), loss)


def turn_windows(turns: Iterable[Turn], count, budget: int, history: int, history_share: float = 0.25) -> Iterator[Window]:
    """Windows of at most ``budget`` tokens, as ``count`` counts them.

    At most ``history`` turns are repeated, with at most ``history_share`` of the
    budget. A turn is never cut: one that exceeds the budget alone, or together
    with the system turn, gets a window of its own. Turns are read one at a time,
    so memory doesn't grow with the length of the conversation.
    """
    written = ((turn, format_turn(turn)) for turn in turns)
    return written_windows(((turn, text, count(text)) for turn, text in written), budget, history, history_share)


def written_windows(turns: Iterable[tuple[Turn, str, int]], budget: int, history: int, history_share: float = 0.25) -> Iterator[Window]:
    """``turn_windows`` of turns that come with their written form and its tokens."""
    system: list[tuple[Turn, str]] = []
    context: list[tuple[Turn, str]] = []
    new: list[tuple[Turn, str]] = []
    latest: deque[tuple[tuple[Turn, str], int]] = deque(maxlen=history)
    # Prefix sums of tokens: up to the turn at hand, and where the open window begins, with its context counted in.
    upto = since = system_tokens = 0
    for turn, written, size in turns:
        item = turn, written
        if new and upto + size - since > budget:
            yield _window(context, new)
            context, new, since = list(system), [], upto - system_tokens
            room = min(history_share * budget, budget - system_tokens - size)
            for earlier, tokens in reversed(latest):
                if tokens > room or earlier in system:
                    break
                context.insert(len(system), earlier)
                room, since = room - tokens, since - tokens
        if turn.role == "system" and not system:
            system, system_tokens = [item], size
        new.append(item)
        latest.append((item, size))
        upto += size
    if new:
        yield _window(context, new)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def format_conversations(conversations: DataFrame, budget: int = 1024, history: int = 2, ranks_path: str | None = None,
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(id, window, text, repeated, loss): the windows of each conversation, numbered from 0.

    ``loss`` lists the spans of ``text`` to learn, in code points. Turns are in
    the order of their number, null first, then of role and text; repeated rows
    are turns of their own. A null role or text counts as empty, and rows without
    an id form one conversation. The windows of a conversation follow each
    other in one partition. Other columns are ignored.
    """
    vocabulary = share_vocabulary(conversations.sparkSession, ranks_path)

    @F.pandas_udf("escaped string, tokens long")
    def measure(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        encode = encoding(vocabulary.value).encode_ordinary
        escaped = [escape(t) for t in texts]
        tokens = [len(encode(format_turn(Turn(r, t), e))) for r, t, e in zip(roles, texts, escaped)]
        return pd.DataFrame({"escaped": [None if e == t else e for e, t in zip(escaped, texts)], "tokens": tokens})

    # A conversation is put together by one task, so its turns are escaped and tokenised before they are gathered.
    rows = conversations.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("measured", measure("role", "text")).select(
        "id", "turn", "role", "text", "measured.*").repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()), ("loss", SPANS)])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(r: dict) -> tuple[Turn, str, int]:
            turn = Turn(r["role"], r["text"])
            return turn, format_turn(turn, r["escaped"] or r["text"]), r["tokens"]

        return _batches(((id_, k, w.text, w.repeated, [{"start": a, "end": b} for a, b in w.loss])
                         for id_, turns in groupby(_rows(batches), lambda r: r["id"])
                         for k, w in enumerate(written_windows(map(written, turns), budget, history))), schema)

    spans = "array<struct<start: long, end: long>>"
    return rows.mapInArrow(windows, f"id {kind.simpleString()}, window long, text string, repeated long, loss {spans}").withColumnRenamed("id", id_col)


def conversation_digests(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation say when read back, as counts and SHA-256 digests.

    (id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_windows).
    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` the text under the loss mask. ``windows`` must come straight
    from ``format_conversations``, as a conversation's windows are read in order.
    """
    kind = windows.schema[id_col].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])

    def digest(id_, rows: Iterator[dict]) -> tuple:
        turns, loss = sha256(), sha256()
        n_turns = loss_chars = formatted = n_windows = 0
        for row in rows:
            n_windows, formatted = n_windows + 1, formatted + len(row["text"])
            for k, (turn, _) in enumerate(read_turns(row["text"])):
                if k >= row["repeated"]:
                    n_turns += 1
                    turns.update(f"{turn.role}\n{turn.text}\n".encode("utf-8", "surrogatepass"))
            for span in row["loss"]:
                learned = unescape(row["text"][span["start"]:span["end"]])
                loss_chars += len(learned)
                loss.update(learned.encode("utf-8", "surrogatepass"))
        return id_, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted, n_windows

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(id_, rows) for id_, rows in groupby(_rows(batches), lambda r: r["id"])), schema)

    return windows.select(F.col(id_col).alias("id"), "text", "repeated", "loss").mapInArrow(
        digests, f"id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, n_windows long").withColumnRenamed("id", id_col)
