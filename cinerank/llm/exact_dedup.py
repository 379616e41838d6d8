"""Exact duplicates: texts that are equal once all white space is deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import WHITE_SPACE, id_and_text

# A text's length times 10^20 plus the reversed id orders rows by length and
# then by smallest id in one fixed-width number, which keeps the aggregate a
# hash aggregate with a map-side step.
_SPAN = "CAST(100000000000000000000 AS DECIMAL(38,0))"
_TOP_ID = "CAST(9223372036854775807 AS DECIMAL(38,0))"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every document which one of its group of equal texts stays.

    Texts are equal when identical after deleting spaces, tabs, line feeds,
    vertical tabs, form feeds and carriage returns.  Of equal texts, the one
    with the most code points stays, then the one with the smallest id.

    Rows are grouped by the 128-bit hash of the remaining text together with
    its bytes, so two different texts of one hash never share a group.  Copies
    collapse in each map task before the shuffle: a text that a third of all
    rows repeat costs one row per task.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  A null text counts as empty; all empty texts are one group.
    Ids are expected to be unique: rows that repeat an id share its decision.
    An empty table gives an empty result.
    """
    hashed = id_and_text(docs, id_col, text_col).select(
        "doc_id",
        F.length("text").alias("code_points"),
        F.translate("text", WHITE_SPACE, "").alias("squeezed"),
    )
    rank = F.col("code_points").cast("decimal(38,0)") * F.expr(_SPAN) + (
        F.expr(_TOP_ID) - F.col("doc_id").cast("decimal(38,0)")
    )
    groups = (
        hashed.select(F.unhex(F.md5("squeezed")).alias("content_hash"), "squeezed", rank.alias("rank"))
        .groupBy("content_hash", "squeezed")
        .agg(F.count("*").alias("group_size"), F.max("rank").alias("best"))
        .select(
            "content_hash",
            F.sha2("squeezed", 256).alias("text_sha256"),
            "group_size",
            (F.expr(_TOP_ID) - F.col("best") % F.expr(_SPAN)).cast("long").alias("keep_id"),
        )
    )
    rows = hashed.select(
        "doc_id", F.unhex(F.md5("squeezed")).alias("content_hash"), F.sha2("squeezed", 256).alias("text_sha256")
    )
    return rows.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
