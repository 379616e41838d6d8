"""Remove long byte strings that documents with smaller ids contain already.

Strings are found with a collection Burrows-Wheeler transform and common
prefixes, built column by column.  Only the surroundings of anchors are
indexed: an anchor is a half-length substring with the smallest hash of some
window, so equal windows of two documents have equal anchors at equal places.
Anchors of one document only are dropped first.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text
from cinerank.llm.groups import sorted_groups
from cinerank.llm.words import text_slices

#: Buckets of anchors for each shuffle partition, and bytes of text searched at a time.
BUCKETS_PER_PARTITION, PIECE_BYTES = 2, 1 << 20
#: Marks places before and after a document; it never occurs in UTF-8.
OUTSIDE = 255

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, doubling the reach."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _substring_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes at each position, joining halves."""
    if width == 1:
        return (raw.astype(np.uint64) + np.uint64(1)) * _ODD[0]
    left, right = width // 2, width - width // 2
    short = _substring_hashes(raw, left)
    long = short if left == right else _substring_hashes(raw, right)
    size = len(raw) - width + 1
    mixed = (short[:size] ^ (short[:size] >> np.uint64(29))) * _ODD[1] + long[left : left + size]
    return mixed * _ODD[2]


def find_anchors(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of texts that lie one after the other in ``raw``.

    Windows of ``length`` bytes that cross the start of a text do not count.
    """
    half = length // 2
    if len(raw) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = _substring_hashes(raw, half)
    least = _sliding(hashes, length - half + 1, np.minimum)
    crossing = np.zeros(len(raw) + 1, dtype=np.int32)
    inner = starts[starts > 0]
    np.add.at(crossing, np.maximum(0, inner - length + 1), 1)
    np.add.at(crossing, inner, -1)
    least[np.cumsum(crossing)[: len(least)] > 0] = 0
    ends = np.zeros(length - half, dtype=np.uint64)
    found = np.flatnonzero(_sliding(np.concatenate([ends, least, ends]), length - half + 1, np.maximum) == hashes)
    return found, hashes[found]


def _by_bucket(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its part of each column as bytes."""
    order = np.argsort(bucket, kind="stable")
    names, firsts = np.unique(bucket[order], return_index=True)
    bounds = [*firsts.tolist(), len(order)]
    arrays = [pa.array(names.astype(np.int32))]
    for values in columns.values():
        sorted_values = values[order]
        arrays.append(
            pa.array([sorted_values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        )
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def _column(group: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(group.column(name).to_pylist()), dtype=kind)


def _by_document(docs: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    batch = _by_bucket(np.unique(docs, return_inverse=True)[1], columns)
    return pa.RecordBatch.from_arrays([pa.array(np.unique(docs)), *batch.columns[1:]], names=["doc_id", *columns])


def repeated_windows(around: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and offsets of windows that a row of a smaller document has too.

    ``around`` holds one short string per row.  Going from its last column to
    the first, each round puts one symbol before every string.  A stable sort
    by that symbol gives the new order of the strings, as in a collection
    Burrows-Wheeler transform, and the common prefix of neighbours is one more
    than the least of those that lay between them before.  Columns are written
    to a file once and read one at a time.
    """
    n, width = around.shape
    rows, offsets = [], []
    with tempfile.TemporaryFile() as columns:
        columns.write(np.ascontiguousarray(around[:, ::-1].T).data)
        columns.seek(0)
        order, common = np.arange(n), np.zeros(n, dtype=np.uint8)
        for offset in range(width - 1, -1, -1):
            symbols = np.frombuffer(columns.read(n), dtype=np.uint8)[order]
            moved = np.argsort(symbols, kind="stable")
            same = np.concatenate([[False], symbols[moved[1:]] == symbols[moved[:-1]]])
            # Least common prefix between the old places of new neighbours, from a table of doubling reach.
            table, reach = [common], 1
            while reach * 2 <= n:
                table.append(np.minimum(table[-1][:-reach], table[-1][reach:]))
                reach *= 2
            new = np.zeros(n, dtype=np.uint8)
            at = np.flatnonzero(same)
            first, last = moved[at - 1] + 1, moved[at]
            level = np.log2(last - first + 1).astype(np.int64)
            for k in np.unique(level):
                own = level == k
                new[at[own]] = np.minimum(table[k][first[own]], table[k][last[own] - (1 << k) + 1]) + 1
            order, common = order[moved], new
            if offset <= width - length:
                heads = np.flatnonzero(common < length)
                least = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff([*heads, n]))
                found = order[docs[order] > least]
                rows.append(found)
                offsets.append(np.full(len(found), offset))
    return np.concatenate(rows), np.concatenate(offsets)


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that starts in a smaller document too.

    Texts are compared as UTF-8 bytes, never across documents, and as they came
    in, so what is removed from one document still counts for the others.  A
    whole copy of a smaller document is removed at once and not indexed.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per input
    row: sizes in bytes, the number of separate removed runs, and the remaining
    bytes, which may end inside a character.  A null text counts as empty, and
    shorter texts than ``length`` are kept whole.  Ids are expected to be unique;
    a null id counts as -1.
    """
    half = length // 2
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = np.uint64(partitions * BUCKETS_PER_PARTITION)
    # An id that cannot be null lets all three joins below read one shuffle of the texts.
    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    hashed = texts.where(F.octet_length("text") >= length).select("doc_id", F.sha2("text", 256).alias("text_hash"))
    firsts = hashed.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = hashed.join(firsts, "text_hash").where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=PIECE_BYTES):
            parts = [t.encode() for t in batch.column("text").to_pylist()]
            starts = np.cumsum([0, *map(len, parts[:-1])])
            found, hashes = find_anchors(np.frombuffer(b"".join(parts), np.uint8), starts, length)
            if len(found):
                own = np.searchsorted(starts, found, side="right") - 1
                yield _by_bucket(
                    (hashes >> np.uint64(32)) % buckets,
                    {
                        "hashes": hashes.astype(np.uint32),
                        "docs": batch.column("doc_id").to_numpy()[own],
                        "places": (found - starts[own]).astype(np.uint32),
                    },
                )

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            hashes = _column(group, "hashes", np.uint32)
            order = np.argsort(hashes, kind="stable")
            ids = _column(group, "docs", np.int64)[order]
            heads = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
            several = np.minimum.reduceat(ids, heads) != np.maximum.reduceat(ids, heads)
            kept = np.repeat(several, np.diff([*heads, len(ids)]))
            if kept.any():
                yield _by_document(ids[kept], {"places": _column(group, "places", np.uint32)[order][kept]})

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=PIECE_BYTES):
            parts, ids = [], []
            for doc_id, text, places in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "places")), strict=True):
                raw = np.pad(np.frombuffer(text.encode(), np.uint8), (length - half, length), constant_values=OUTSIDE)
                at = np.frombuffer(b"".join(places), np.uint32)
                parts.append(np.lib.stride_tricks.sliding_window_view(raw, 2 * length - half)[at])
                ids.append((np.full(len(at), doc_id), at))
            around = np.concatenate(parts)
            words = np.ascontiguousarray(around[:, length - half : length - half + half // 8 * 8]).view("<u8")
            bucket = np.bitwise_xor.reduce(words * np.resize(_ODD, words.shape[1]), axis=1) * _ODD[0]
            yield _by_bucket(
                (bucket >> np.uint64(32)) % buckets,
                {
                    "around": around,
                    "docs": np.concatenate([x[0] for x in ids]),
                    "places": np.concatenate([x[1] for x in ids]),
                },
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            ids, places = _column(group, "docs", np.int64), _column(group, "places", np.uint32).astype(np.int64)
            around = _column(group, "around", np.uint8).reshape(len(ids), -1)
            rows, offsets = repeated_windows(around, ids, length)
            starts = places[rows] + offsets - (length - half)
            inside = (around[rows, offsets] != OUTSIDE) & (around[rows, offsets + length - 1] != OUTSIDE)
            if inside.any():
                found = np.unique(np.stack([ids[rows[inside]], starts[inside]]), axis=1)
                # Runs of neighbouring starts become one span.
                heads = np.concatenate([[True], (np.diff(found[0]) != 0) | (np.diff(found[1]) > length)])
                tails = np.concatenate([heads[1:], [True]])
                yield _by_document(
                    found[0][heads],
                    {"firsts": found[1][heads].astype(np.uint32), "ends": (found[1][tails] + length).astype(np.uint32)},
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for copy, text, firsts, ends in zip(*(batch.column(k).to_pylist() for k in ("copy", "text", "firsts", "ends")), strict=True):
                kept = raw = text.encode()
                gone = spans = 0
                if copy:
                    kept, gone, spans = b"", len(raw), 1
                elif firsts:
                    depth = np.zeros(len(raw) + 1, dtype=np.int32)
                    np.add.at(depth, np.frombuffer(b"".join(firsts), np.uint32), 1)
                    np.add.at(depth, np.frombuffer(b"".join(ends), np.uint32), -1)
                    covered = np.cumsum(depth[:-1]) > 0
                    gone, spans = int(covered.sum()), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                    kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
                for name, value in zip(rows, (len(raw), gone, spans, kept), strict=True):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **rows}, schema=pa.schema(kinds))

    kinds = [("doc_id", pa.int64()), *((k, pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())]
    anchors = texts.join(copies, "doc_id", "left_anti").mapInArrow(anchor, "bucket int, hashes binary, docs binary, places binary")
    shared = anchors.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(share, "doc_id long, places binary")
    wanted = texts.join(shared.groupBy("doc_id").agg(F.collect_list("places").alias("places")), "doc_id")
    around = wanted.mapInArrow(surround, "bucket int, around binary, docs binary, places binary")
    spans = around.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        compare, "doc_id long, firsts binary, ends binary"
    )
    spans = spans.groupBy("doc_id").agg(F.collect_list("firsts").alias("firsts"), F.collect_list("ends").alias("ends"))
    return texts.join(spans, "doc_id", "left").join(copies, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
