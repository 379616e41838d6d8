"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
For tables that grow with the data we instead sort (range partitioning keeps
every task bounded, and a unique tie-breaker in the sort key keeps ranges fine
even when many rows share a value), checkpoint the sorted rows so the order is
fixed, count the rows of each partition, and add each partition's offset.
Only one row per partition is combined centrally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.storage import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` plus ``name``: 1-based position in ``order``, which must be a total order."""
    shared_dir(df.sparkSession)
    cols = df.columns
    numbered = (
        df.orderBy(*order)
        .select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .checkpoint(eager=True)
    )
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_part",
            (
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
            ).alias("_offset"),
        )
        .fillna(0, subset=["_offset"])
    )
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return numbered.join(F.broadcast(offsets), on="_part").select(
        *cols, (F.col("_offset") + local_index + F.lit(1)).alias(name)
    )
