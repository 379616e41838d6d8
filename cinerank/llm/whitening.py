"""Whiten embeddings with components found from the exact covariance."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import gcd, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import exact_spectrum
from cinerank.llm.common import materialize
from cinerank.llm.vectors import exact_product, integer_vectors, matrix_of

#: Entries are counted in 64ths.
SCALE = 64

#: Larger integers are set to this, so that sums over 10 ** 10 vectors fit into 38 digits.
LARGEST = 1 << 45

SCHEMA = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def _products(rows: np.ndarray) -> np.ndarray:
    """Sums of all products of two columns over the rows, with a column of ones before the others."""
    columns = np.concatenate([np.ones((len(rows), 1), dtype=rows.dtype), rows], axis=1)
    return columns.T @ columns if rows.dtype == np.float64 else exact_product(columns.T, columns)


def _summed(vectors: DataFrame, kind: str, change=lambda x: x) -> np.ndarray:
    """:func:`_products` over all rows, added up by Spark; the result depends on the dimensions alone in size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = _products(change(matrix_of(batch.column("x"))))
                total = part if total is None else total + part.astype(total.dtype if kind == "double" else object)
        if total is not None:
            i, j = np.triu_indices(len(total))
            values = total[i, j].tolist()
            sums = pa.array(values) if kind == "double" else pa.array(map(Decimal, values), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], names=["i", "j", "total"])

    sums = vectors.select("x").mapInArrow(add, f"i long, j long, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = sums.collect()
    size = max((row["i"] for row in found), default=-1) + 1
    whole = np.zeros((size, size), dtype=np.float64 if kind == "double" else object)
    for i, j, total in found:
        whole[i, j] = whole[j, i] = total if kind == "double" else int(total)
    return whole


class Components:
    """The largest components of a covariance: what is needed to whiten a vector."""

    def __init__(self, fit: DataFrame, count: int):
        sums = _summed(fit, "decimal(38,0)")
        self.n = int(sums[0, 0]) if len(sums) else 0
        self.sums = sums[0, 1:] if self.n else np.array([], dtype=object)
        # n * n times the covariance, centred exactly.
        scatter = self.n * sums[1:, 1:] - np.outer(self.sums, self.sums) if self.n else np.zeros((0, 0), dtype=object)
        shared = gcd(*scatter.flat)
        self.vectors, self.spread, self.explained = np.zeros((0, len(scatter))), np.array([]), np.array([])
        if not shared:
            return
        scatter = scatter // shared
        roots, bits = _roots(fit, scatter, count)
        self.vectors = np.array(_vectors(fit, scatter, roots, bits))
        values = [root for root, times in roots for _ in range(times)]
        #: Square roots of the eigenvalues times n, exact to double precision.
        self.spread = np.array([isqrt((root * shared << 256) >> bits) / (1 << 128) for root in values])
        whole = int(np.trace(scatter)) << bits
        self.explained = np.array([root / whole for root in values])

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance of each entry from its mean, as integers."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if most < 1 << 62 else object
        return self.n * x.astype(kind) - self.sums.astype(kind)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x).astype(np.float64) @ self.vectors.T / self.spread


def _roots(fit: DataFrame, scatter: np.ndarray, count: int) -> tuple[list[tuple[int, int]], int]:
    """The largest roots of the characteristic polynomial, found modulo one prime a row."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [exact_spectrum.polynomial_modulo(scatter, p) for p in batch.column("prime").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(found, pa.list_(pa.int64()))], names=["prime", "residues"])

    spark = fit.sparkSession
    primes = spark.createDataFrame([(p,) for p in exact_spectrum.primes_for(scatter)], "prime long")
    residues = {row["prime"]: row["residues"] for row in primes.mapInArrow(reduce, "prime long, residues array<long>").collect()}
    return exact_spectrum.largest_roots(exact_spectrum.join_residues(residues), count)


def _vectors(fit: DataFrame, scatter: np.ndarray, roots: list[tuple[int, int]], bits: int) -> list[list[float]]:
    """Unit vectors of all roots in order, each root's by one row's task."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.column("place").to_pylist():
                root, times = roots[place]
                found = exact_spectrum.null_vectors(scatter, root, bits, times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place] * times), pa.array(range(times)), pa.array(found, pa.list_(pa.float64()))],
                    names=["place", "turn", "vector"],
                )

    places = fit.sparkSession.createDataFrame([(i,) for i in range(len(roots))], "place long")
    found = places.mapInArrow(solve, "place long, turn long, vector array<double>").collect()
    return [vector for _, _, vector in sorted(found)]


def whiten(
    table: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Project embeddings on their largest components, each with variance one.

    Entries are floored to 64ths.  The covariance of the distinct vectors is
    summed in whole numbers, and its eigenvalues are roots of its exact
    characteristic polynomial: found modulo many primes, put together by
    Chinese remaindering, isolated to 256 bits.  Eigenvectors follow from the
    nearly singular systems in the same precision, so close eigenvalues do no
    harm; equal ones get any orthogonal vectors of their space.

    Returns one row per usable input row and component, repeated rows
    included: ``vec_id, component`` (from 1, falling variance), ``n``
    (distinct vectors), ``deviation`` (squared distance from the mean, times
    n squared, exact), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity).  Components without variance are left
    out, so equal vectors, a single one or an empty table give no rows.  See
    :func:`~cinerank.llm.vectors.integer_vectors` for rows that cannot be used.
    """
    rows = integer_vectors(table, SCALE, LARGEST, id_col, vector_col)
    fit = materialize(rows.select("x").distinct(), "distinct-vectors")
    found = Components(fit, components)
    count = len(found.spread)
    if not count:
        return table.sparkSession.createDataFrame([], SCHEMA)
    moments = _summed(fit, "double", found.whiten) / found.n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column("x"))
            if not len(x):
                continue
            distance = found.centred(x)
            if int(np.abs(distance).max()) ** 2 * x.shape[1] >= 1 << 63:
                distance = distance.astype(object)
            squares = [Decimal(int(s)) for s in (distance * distance).sum(axis=1)]
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(squares, pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array(found.whiten(x).ravel()),
                    pa.array(np.tile(found.explained, len(x))),
                ],
                names=["vec_id", "component", "deviation", "whitened", "explained"],
            )

    projected = rows.mapInArrow(project, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    return projected.select(
        "vec_id", "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"),
    )
