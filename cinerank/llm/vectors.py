"""Embedding rows as vectors of integers, so that sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_vectors(
    table: DataFrame, scale: int, largest: int, id_col: str, vector_col: str, *others: Column
) -> DataFrame:
    """``vec_id``, the vector ``x`` of ``floor(scale * entry)`` as long integers, and ``others``.

    Rows are dropped whose vector is null or empty or holds a null or
    non-finite entry, and so are those of another length than most rows have,
    of two equally frequent lengths the longer one.  Integers beyond
    ``largest`` in size are set to it, so that sums stay exact.
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = ~F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    scaled = F.transform(entries, lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(float(largest))), F.lit(-float(largest)))))
    rows = table.where(usable & (F.size(vector_col) > 0)).select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("x"), *others)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy("count", "length", ascending=False)
    usual = lengths.first()
    return rows.where(F.size("x") == usual["length"]) if usual else rows


def matrix_of(column: pa.Array) -> np.ndarray:
    """Lists of equal length as one matrix, a row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of integers: in floating point where that is exact, else in integers of any size."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), dtype=np.int64)
    bound = a.shape[1] * int(np.abs(a).max()) * int(np.abs(b).max())
    if bound < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b if bound < 1 << 63 else a.astype(object) @ b.astype(object)
