"""Drop lines that many documents repeat, with an index of sorted runs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import WHITE_SPACE, ascii_lower, id_and_text, materialize

#: Runs of one level that are merged into one of the next level.
RUNS_PER_LEVEL = 3


class LineIndex:
    """Levels of sorted runs of line hashes, each with the document that holds the line.

    A hash is in one run at most.  Runs are written once and never changed;
    when a level has ``RUNS_PER_LEVEL`` of them they are merged into one run
    of the next level, so a batch meets few runs however many came before.
    """

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Take the hashes of a batch that no run has yet; the largest id of the batch holds each."""
        new = lines.groupBy("line_hash").agg(F.max("doc_id").alias("holder"))
        for run in self.runs():
            new = new.join(run.hint("merge"), "line_hash", "left_anti")
        self.levels[0].append(materialize(new.sortWithinPartitions("line_hash"), "line-run"))
        for level, runs in enumerate(self.levels):
            if len(runs) >= RUNS_PER_LEVEL:
                merged = reduce(DataFrame.unionByName, runs).repartitionByRange("line_hash")
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(materialize(merged.sortWithinPartitions("line_hash"), "line-run"))
                self.levels[level] = []


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep each widely repeated line only in the largest document id that has it.

    Lines are compared without surrounding white space and with A-Z
    lower-cased.  A line of at least ``min_chars`` code points that occurs in
    at least ``min_docs`` documents loses all its occurrences, except those in
    the document with the largest id.  Documents enter the index in
    ``batches`` from the largest ids down, so the first batch with a line has
    its holder.

    Returns ``doc_id, n_lines, n_dropped, text``, one row per input row:
    ``n_lines`` counts the lines before dropping, ``text`` joins the others.
    A null or empty text is one empty line.  Ids are expected to be unique.
    """
    texts = id_and_text(docs, id_col, text_col)
    key = ascii_lower(F.trim(F.col("line"), F.lit(WHITE_SPACE)))
    lines = materialize(
        texts.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .select("doc_id", "at", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select(F.unhex(F.md5("key")).alias("line_hash"), "doc_id", "at"),
        "line-hashes",
    )
    once = lines.select("line_hash", "doc_id").distinct()
    common = once.groupBy("line_hash").count().where(F.col("count") >= min_docs).select("line_hash")
    repeated = materialize(lines.join(common, "line_hash"), "repeated-lines")

    index = LineIndex()
    shares = [i / batches for i in range(1, batches)]
    bounds = texts.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)))).first()[0] if shares else []
    upper = None
    for lower in [*reversed(sorted(set(bounds or []))), None]:
        part = repeated if lower is None else repeated.where(F.col("doc_id") > lower)
        index.add(part if upper is None else part.where(F.col("doc_id") <= upper))
        upper = lower

    holders = reduce(DataFrame.unionByName, index.runs())
    gone = (
        repeated.join(holders, "line_hash")
        .where(F.col("doc_id") != F.col("holder"))
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("gone"))
    )

    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            n_lines, n_dropped, kept = [], [], []
            for text, gone in zip(table.column("text").to_pylist(), table.column("gone").to_pylist(), strict=True):
                if gone:
                    lines, gone = text.split("\n"), set(gone)
                    n_lines.append(len(lines))
                    kept.append("\n".join([line for i, line in enumerate(lines) if i not in gone]))
                else:
                    n_lines.append(text.count("\n") + 1)
                    kept.append(text)
                n_dropped.append(len(gone or ()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": table.column("doc_id"),
                    "n_lines": pa.array(n_lines, pa.int64()),
                    "n_dropped": pa.array(n_dropped, pa.int64()),
                    "text": pa.array(kept, pa.string()),
                }
            )

    return texts.join(gone, "doc_id", "left").mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, text string")
