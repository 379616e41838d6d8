"""Format conversations as training windows within a token budget.

A turn is written as ``### role: text</turn>`` and a line feed.  Where a text
itself holds ``###``, ``</turn>`` or a backslash, a backslash goes before it,
so the marks are unambiguous and every text can be read back as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import materialize
from cinerank.llm.words import count_texts, text_slices, tokenizer_memo

#: Turns of one block are summed, and cut into windows, by one task; every block begins a window.
BLOCK_TURNS = 1024

_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.DOTALL)
#: What is escaped in a role besides the marks of a text.
_ROLE_MARKS = "|:"

WINDOW_SCHEMA = (
    "conv_id long, window long, n_repeated int, n_tokens long, text string, loss_spans array<struct<start:int,end:int>>"
)


def _marks(more: str = "") -> str:
    return rf"(\\|###|</turn>{more})"


def escape(text: str, more: str = "") -> str:
    """Put a backslash before every mark inside a text."""
    return re.sub(_marks(more), r"\\\1", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def _turns_with_sums(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number the turns of each conversation, count their tokens as written, and sum them up to each.

    Sums run inside blocks of turn numbers first and over the blocks of a
    conversation next, so that a conversation of any length is spread out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            role, text = (
                pc.replace_substring_regex(batch.column(name), _marks(more), r"\\\1")
                for name, more in (("role", _ROLE_MARKS), ("text", ""))
            )
            written = pc.binary_join_element_wise("### ", role, ": ", text, "</turn>\n", "")
            tokens = count_texts(written, tokenizer_memo(tokenizer_file))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens)], names=[*batch.schema.names, "tokens"])

    clean = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    counted = materialize(
        clean.mapInArrow(count, "conv_id long, turn long, role string, text string, tokens long").withColumn(
            "block", F.floor(F.col("turn") / BLOCK_TURNS)
        ),
        "chat-turns",
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        counted.groupBy("conv_id", "block")
        .agg(F.count("*").alias("rows"), F.sum("tokens").alias("sum"))
        .select(
            "conv_id",
            "block",
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        )
    )
    return (
        counted.withColumns({"n": F.count("*").over(inside), "upto": F.sum("tokens").over(inside)})
        .join(blocks, ["conv_id", "block"])
        .select(
            "conv_id",
            "role",
            "text",
            "tokens",
            (F.col("n") + F.col("rows_before")).alias("at"),
            (F.col("upto") + F.col("sum_before")).alias("upto"),
        )
    )


def _spans(blocks: DataFrame, budget: int, history: int) -> DataFrame:
    """Cut blocks of turns into windows by jumping along the prefix sums of their tokens.

    ``blocks`` holds ``conv_id, block, room`` and ``turns``, a sorted array of ``at,
    upto, tokens``.  A window takes turns while they fit into ``room`` beside the
    repeated ones, and one at least; the first window of a conversation repeats
    nothing and has the whole budget.

    Returns ``conv_id, block, spans``, an array of ``first, next, before,
    until``: a window's first turn, that of the next window, and the tokens of
    the conversation before and up to the end of the window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns")
            at, upto, tokens = (turns.flatten().field(name).to_numpy() for name in ("at", "upto", "tokens"))
            bounds = turns.offsets.to_numpy() - turns.offsets[0].as_py()
            found = []
            for room, begin, end in zip(batch.column("room").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                spans, start, last = [], begin, begin
                while start < end:
                    before = upto[start] - tokens[start]
                    # What the window before hands on; unknown, and taken as all of it, where a block begins.
                    earlier = before - upto[last:start] + tokens[last:start]
                    again = earlier[earlier <= history].max(initial=0) if start > begin else history
                    limit = before + (budget if at[start] == 1 else room - again)
                    stop = max(start + 1, begin + np.searchsorted(upto[begin:end], limit, side="right"))
                    spans.append((at[start], at[stop - 1] + 1, before, upto[stop - 1]))
                    last, start = start, stop
                found.append([dict(zip(("first", "next", "before", "until"), map(int, x), strict=True)) for x in spans])
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "next", "before", "until")]))
            columns = [batch.column("conv_id"), batch.column("block"), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "block", "spans"])

    span = "struct<first:long,next:long,before:long,until:long>"
    return blocks.mapInArrow(cut, f"conv_id long, block long, spans array<{span}>")


def format_windows(turns: DataFrame, tokenizer_file: str, budget: int = 1024, history: int = 128) -> DataFrame:
    """Cut conversations into windows of whole turns and format them.

    ``turns`` holds ``conv_id, turn, role, text``, one row per turn.  Prefix
    sums of the turns' tokens, counted as they are written, decide where windows
    begin.  Later windows begin with the conversation's system turn, if its
    first turn is one, and with the last turns of the window before, up to
    ``history`` tokens and as far as the budget allows.  So a window exceeds ``budget`` only
    where a single new turn does so with the system turn.  The repeated turns are
    outside the loss mask; new assistant texts are inside, so each is learned once.

    Returns ``conv_id, window, n_repeated, n_tokens, text, loss_spans``; a
    window is named by the number of its first new turn, from 1, and spans are code point
    positions in ``text``.  Null roles and texts count as empty and a null turn
    number comes first; repeated rows are turns of their own.  Rows without a
    ``conv_id`` belong to no conversation and are left out; an empty table
    gives no windows.
    """
    summed = materialize(_turns_with_sums(turns, tokenizer_file), "chat-sums")
    system = summed.where((F.col("at") == 1) & (F.col("role") == "system"))
    fixed = system.select("conv_id", F.col("tokens").alias("system_tokens"))
    block = F.floor((F.col("at") - 1) / BLOCK_TURNS).alias("block")
    blocks = (
        summed.groupBy("conv_id", block)
        .agg(F.array_sort(F.collect_list(F.struct("at", "upto", "tokens"))).alias("turns"))
        .join(fixed, "conv_id", "left")
        .select("conv_id", "block", "turns", (budget - F.coalesce("system_tokens", F.lit(0))).alias("room"))
    )
    spans = materialize(_spans(blocks, budget, history), "chat-spans")
    own = F.element_at(F.filter("spans", lambda x: x["first"] <= F.col("at")), -1)
    placed = (
        summed.withColumn("block", block)
        .join(spans, ["conv_id", "block"])
        .select("conv_id", "at", "role", "text", "tokens", "upto", own.alias("span"))
        .select("*", F.col("span.first").alias("window"))
    )
    later = (
        spans.select("conv_id", F.inline("spans"))
        .where("first > 1")
        .join(fixed, "conv_id", "left")
        .select(
            "conv_id",
            F.col("first").alias("window"),
            (budget - F.coalesce("system_tokens", F.lit(0)) - F.col("until") + F.col("before")).alias("left_over"),
        )
    )
    turn = F.struct("at", "role", "text", "tokens", F.lit(False).alias("repeated"))
    again = F.struct("at", "role", "text", "tokens", F.lit(True).alias("repeated"))
    to_end = F.col("span.until") - F.col("upto") + F.col("tokens")
    recent = (
        placed.where((to_end <= history) & ((F.col("at") > 1) | (F.col("role") != "system")))
        .select("conv_id", F.col("span.next").alias("window"), to_end.alias("to_end"), again.alias("turn"))
        .join(later, ["conv_id", "window"])
        .where("to_end <= left_over")
        .select("conv_id", "window", "turn")
    )
    instructions = system.join(later, "conv_id").select("conv_id", "window", again.alias("turn"))
    windows = (
        placed.select("conv_id", "window", turn.alias("turn"))
        .unionByName(recent)
        .unionByName(instructions)
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                parts, spans, size = [], [], 0
                for t in row["turns"]:
                    head, text = f"### {escape(t['role'], _ROLE_MARKS)}: ", escape(t["text"])
                    if t["role"] == "assistant" and not t["repeated"]:
                        spans.append({"start": size + len(head), "end": size + len(head) + len(text)})
                    parts += [head, text, "</turn>\n"]
                    size += len(head) + len(text) + len(parts[-1])
                rows.append(
                    {
                        "conv_id": row["conv_id"],
                        "window": row["window"],
                        "n_repeated": sum(t["repeated"] for t in row["turns"]),
                        "n_tokens": sum(t["tokens"] for t in row["turns"]),
                        "text": "".join(parts),
                        "loss_spans": spans,
                    }
                )
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            names = ["conv_id", "window", "n_repeated", "n_tokens", "text", "loss_spans"]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(zip(names, [*kinds, spans], strict=True)))

    return windows.mapInArrow(write, WINDOW_SCHEMA)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back and digest each conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: the turns without repetition as role, line feed, text,
    line feed; the texts under the loss mask; and the length of all windows.
    Windows stream through in order, so a long conversation is never held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, loss, counts = None, None, None, [0, 0, 0]

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {
                    "conv_id": [now],
                    "n_turns": [counts[0]],
                    "turns_sha256": [turns.hexdigest()],
                    "loss_chars": [counts[1]],
                    "loss_sha256": [loss.hexdigest()],
                    "formatted_chars": [counts[2]],
                }
            )

        for batch in batches:
            done = []
            for window in batch.to_pylist():
                if turns is None or window["conv_id"] != now:
                    if turns is not None:
                        done.append(row())
                    now, turns, loss, counts = window["conv_id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                text = window["text"]
                for role, said in read_turns(text)[window["n_repeated"] :]:
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in window["loss_spans"]:
                    said = unescape(text[span["start"] : span["end"]])
                    loss.update(said.encode())
                    counts[1] += len(said)
                counts[2] += len(text)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if turns is not None:
            yield row()

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(digest, schema)


def formatted_digests(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations, write the windows, and digest what is read back from them."""
    return conversation_digests(materialize(format_windows(turns, tokenizer_file), "chat-windows"))
