"""Compress embeddings to one byte a part, with codebooks fitted by bounded searches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.joins import broadcast_if_small
from cinerank.llm.common import new_work_dir, remove_written
from cinerank.llm.vectors import exact_product, integer_vectors, matrix_of

#: Entries of vectors are counted in 1024ths; larger integers are set to LARGEST, so that distances fit into 64 bits.
SCALE, LARGEST = 1024, 1 << 24

#: Entries that are remembered for each part at first, besides its own.
NEAR = 32

#: Distances are remembered in two bytes, rounded down; farther ones count as this far.
FAR = (1 << 16) - 1

#: Rows whose distances to a whole codebook are held at a time.
ROWS = 4096

STATE = "vec_id long, label string, x array<int>, codes array<int>, near binary, low binary, depth int, error long"


@dataclass
class Book:
    """The entries of one part, and how far each has moved since the last search, rounded up."""

    entries: np.ndarray
    moved: np.ndarray

    def replaced(self, entries: np.ndarray) -> Book:
        squares = ((entries - self.entries) ** 2).sum(axis=1).tolist()
        return Book(entries, np.array([isqrt(s - 1) + 1 if s else 0 for s in squares], dtype=np.int64))


def _rounded_down(squares: np.ndarray) -> np.ndarray:
    """Distances in whole numbers that are never above the true ones."""
    return np.sqrt(np.minimum(squares, FAR * FAR).astype(np.float64)).astype(np.int64)


def _ordered(low: np.ndarray) -> np.ndarray:
    """Bounds cut down so that none exceeds a later one."""
    return np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]


def search_all(x: np.ndarray, book: Book, near: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``near + 1`` closest entries of each row, closest first, and lower bounds.

    Bound ``j`` is for entry ``j + 1`` of the list, the last one for all
    entries that the list leaves out.  Ties go to the lower index.
    """
    size = len(book.entries)
    squares = (x * x).sum(axis=1)[:, None] - 2 * exact_product(x, book.entries.T) + (book.entries**2).sum(axis=1)
    keys = np.sort(squares.astype(np.int64) * size + np.arange(size), axis=1)
    low = np.full((len(x), near + 1), FAR, dtype=np.int64)
    listed = keys[:, 1 : near + 2] // size
    low[:, : listed.shape[1]] = _rounded_down(listed)
    return keys[:, : near + 1] % size, low


def search_near(
    x: np.ndarray, book: Book, near: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update lists and bounds of :func:`search_all` after the entries have moved.

    An entry can have come no closer than it has moved, so bounds fall by
    that.  A row whose own entry is closer than its first bound keeps it.
    Otherwise exact distances decide among the listed entries whose bounds do
    not rule them out, and among all entries where the last bound does not
    either.  Also returns how many bounds of each row failed.
    """
    near, listed = near.copy(), near.shape[1] - 1
    low = low - np.concatenate([book.moved[near[:, 1:]], np.full((len(x), 1), book.moved.max())], axis=1)
    low = _ordered(np.maximum(low, 0))
    own = ((x - book.entries[near[:, 0]]) ** 2).sum(axis=1)
    depth = (low * low <= own[:, None]).sum(axis=1)
    everything = np.flatnonzero(depth > listed)
    near[everything], low[everything] = search_all(x[everything], book, listed)
    done = 0
    while done < listed:
        tried = min(max(1, 2 * done), listed)
        rows = np.flatnonzero((depth > done) & (depth <= tried))
        some = near[rows, : tried + 1]
        squares = ((x[rows, None] - book.entries[some]) ** 2).sum(axis=2)
        keys = np.sort(squares * len(book.entries) + some, axis=1)
        near[rows, : tried + 1] = keys % len(book.entries)
        low[rows, :tried] = _rounded_down(keys[:, 1:] // len(book.entries))
        done = tried
    return near, _ordered(low), depth


def _search(rows: DataFrame, books: list[Book], held: int | None, near: int) -> DataFrame:
    """Give every part of every vector its closest entry; ``held`` is the length of the lists that rows have."""
    parts = len(books)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, ROWS) for at in range(0, whole.num_rows, ROWS)):
                vectors = matrix_of(batch.column("x")).astype(np.int64)
                pieces = np.split(vectors, parts, axis=1)
                if held is None:
                    found = [(*search_all(x, book, near), np.zeros(len(x), np.int64)) for x, book in zip(pieces, books, strict=True)]
                else:
                    lists, bounds = (
                        np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).reshape(len(vectors), parts, held + 1)
                        for name, kind in (("near", np.uint8), ("low", np.uint16))
                    )
                    # Shorter lists take the bound of the first entry that they leave out for all of these.
                    found = [
                        search_near(x, book, lists[:, i, : near + 1].astype(np.int64), bounds[:, i, : near + 1].astype(np.int64))
                        for i, (x, book) in enumerate(zip(pieces, books, strict=True))
                    ]
                codes = np.stack([lists[:, 0] for lists, _, _ in found], axis=1)
                errors = [((x - book.entries[code]) ** 2).sum(axis=1) for x, book, code in zip(pieces, books, codes.T, strict=True)]
                packed = [np.stack([f[i] for f in found], axis=1).astype(kind) for i, kind in ((0, np.uint8), (1, np.uint16))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id"),
                        batch.column("label"),
                        batch.column("x"),
                        pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())),
                        *(pa.array([row.tobytes() for row in values], pa.binary()) for values in packed),
                        pa.array(np.max([depth for _, _, depth in found], axis=0).astype(np.int32)),
                        pa.array(np.sum(errors, axis=0)),
                    ],
                    names=["vec_id", "label", "x", "codes", "near", "low", "depth", "error"],
                )

    return rows.mapInArrow(search, STATE)


def _means(found: DataFrame, books: list[Book]) -> list[Book]:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    width = books[0].entries.shape[1]
    entries = F.transform(
        "codes", lambda code, i: F.struct(i.alias("part"), code.alias("entry"), F.slice("x", i * width + 1, F.lit(width)).alias("values"))
    )
    sums = [F.sum(F.col("values")[i].cast("long")).alias(f"s{i}") for i in range(width)]
    groups = found.select(F.inline(entries)).groupBy("part", "entry").agg(F.count("*").alias("n"), *sums)
    moved = [book.entries.copy() for book in books]
    for part, entry, n, *totals in groups.collect():  # One row an entry at most.
        moved[part][entry] = [total // n for total in totals]
    return [book.replaced(entries) for book, entries in zip(books, moved, strict=True)]


def _shorter(found: DataFrame, near: int) -> int:
    """How many entries to list from now on: as many as 99 of 100 rows had to look at, at most ``near``."""
    needed = found.agg(F.percentile("depth", F.lit(0.99))).first()[0]
    return min(near, max(int(needed), 1))


def compress_vectors(
    table: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Cut vectors into ``parts`` equal parts and name the closest codebook entry of each.

    Vectors are floored to 1024ths and all distances are compared in whole
    numbers, so results do not depend on partitioning.  A part's codebook
    starts as that part of the vectors with the lowest ids and moves to the
    means of what is closest to each entry, ``rounds`` times.

    Between rounds every part remembers its closest entries in order, with a
    lower bound on the distance of each and one for all others.  Most parts
    then need few distances or none, and the lists get shorter as entries
    settle.  Each round writes these rows once, for the next to read.

    Returns ``vec_id, label, codes, error`` (the sum of squared distances),
    one row per usable input row, repeated rows included, and the codebooks
    as an array of parts, entries and integers.  An empty table gives empty
    results.  See :func:`~cinerank.llm.vectors.integer_vectors` for rows that
    cannot be used; a length that ``parts`` does not divide is an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte, so a codebook has 1 to 256 entries")
    spark = table.sparkSession
    rows = integer_vectors(table, SCALE, LARGEST, id_col, vector_col, F.col(label_col).cast("string").alias("label"))
    rows = rows.withColumn("x", F.col("x").cast("array<int>"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    if not first:
        return spark.createDataFrame([], STATE).select("vec_id", "label", "codes", "error"), np.zeros((parts, 0, 0), np.int64)
    start = np.array([row["x"] for row in first], dtype=np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} entries cannot be cut into {parts} equal parts")
    books = [Book(part, np.zeros(len(start), np.int64)) for part in np.split(start, parts, axis=1)]
    near = min(NEAR, len(start) - 1)
    held = written = None
    for turn in range(rounds + 1):
        path = new_work_dir(spark, "vector-codes")
        _search(rows, books, held, near).write.parquet(path)
        rows = spark.read.parquet(path)
        if written:
            remove_written(spark, written)
        held, written = near, path
        if turn < rounds:
            books = _means(rows, books)
            near = _shorter(rows, near) if turn else near
    return rows.select("vec_id", "label", "codes", "error"), np.stack([book.entries for book in books])


def code_table(compressed: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Codes as two hex digits a part, the error of each row and of its label, and a digest of the codebooks.

    Rows without a label count as one label.  Errors are added up per label
    before they are joined, so a frequent label is no burden.
    """
    totals = compressed.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    joined = compressed.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
