"""Token ids as equal-length sequences in Arrow files that can be mapped into memory.

A file holds record batches with two fixed-size-list columns: ``ids`` and
``mask``.  Every sequence has the same length and every batch but the last the
same number of sequences, so :class:`SequenceFile` finds the n-th one by
arithmetic and reads it without a copy.  The mask is false where the last sequence
of a file is padded.  A second file beside it says where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, materialize, new_work_dir
from cinerank.llm.words import encode_texts, load_tokenizer, text_slices, tokenizer_memo

MANIFEST_SCHEMA = "path string, first_doc_id long, n_docs long, n_ids long"
DOCS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
#: Sequences in one record batch.
BATCH_ROWS = 256


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Cuts a run of ids into sequences of ``length`` and writes them to ``path``."""

    def __init__(self, path: str, length: int, kind: pa.DataType):
        self.length, self.kind = length, kind
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        system, self.path = _open(path)
        system.create_dir(self.path.rpartition("/")[0])
        self.files = [system.open_output_stream(f"{self.path}{end}") for end in (".arrow", ".docs.arrow")]
        self.ids = pa.ipc.new_file(self.files[0], self.schema)
        self.docs = pa.ipc.new_file(self.files[1], DOCS_SCHEMA)
        self.rest = np.empty(0, dtype=kind.to_pandas_dtype())
        self.n_ids = self.n_docs = 0

    def _put(self, ids: np.ndarray, mask: np.ndarray) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.ids.write_table(pa.Table.from_arrays(lists, schema=self.schema), max_chunksize=BATCH_ROWS)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        starts = pa.array(bounds[:-1] + self.n_ids)
        self.docs.write_batch(pa.record_batch([doc_ids, starts, pa.array(np.diff(bounds))], schema=DOCS_SCHEMA))
        self.n_ids, self.n_docs = self.n_ids + len(ids), self.n_docs + len(doc_ids)
        self.rest = np.concatenate([self.rest, ids.astype(self.rest.dtype)])
        # Only whole batches are written until the end, so that a sequence's place follows from its number.
        whole = len(self.rest) - len(self.rest) % (self.length * BATCH_ROWS)
        if whole:
            self._put(self.rest[:whole], np.ones(whole, dtype=bool))
            self.rest = self.rest[whole:].copy()

    def close(self) -> None:
        if len(self.rest):
            padded = -(-len(self.rest) // self.length) * self.length
            mask = np.arange(padded) < len(self.rest)
            self._put(np.pad(self.rest, (0, padded - len(self.rest))), mask)
        for writer in (self.ids, self.docs, *self.files):
            writer.close()


class SequenceFile:
    """Random access to the sequences of one file, mapped into memory.

    ``path`` is that of a manifest row, on a file system that can be mapped.
    ``file[n]`` gives the ids and the mask of sequence n as Arrow arrays that
    point into the file; nothing else of it is read.
    """

    def __init__(self, path: str):
        self.source = pa.memory_map(f"{_open(path)[1]}.arrow")
        self.batches = pa.ipc.open_file(self.source)

    def __len__(self) -> int:
        last = self.batches.num_record_batches - 1
        return last * BATCH_ROWS + self.batches.get_batch(last).num_rows if last >= 0 else 0

    def __getitem__(self, n: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= n < len(self):
            raise IndexError(f"sequence {n} of {len(self)}")
        batch, row = self.batches.get_batch(n // BATCH_ROWS), n % BATCH_ROWS
        return batch.column("ids")[row].values, batch.column("mask")[row].values

    def close(self) -> None:
        self.source.close()


def write_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts with a tokenizers file and write them in ascending id order.

    No special tokens are added; ``end_id`` follows each document.  Each task
    writes one range of ids under a name of its own, so a repeated task leaves
    an unread file and never damages another.  Ids take two bytes each where
    the vocabulary allows it.

    Returns the manifest: ``path, first_doc_id, n_docs, n_ids``, one row per
    file.  A null or empty text gives the end id alone; an empty table gives
    no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, writer, first = tokenizer_memo(tokenizer_file), None, None
        small = max(load_tokenizer(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16
        for batch in text_slices(batches):
            if writer is None:
                path, first = f"{folder}/part-{uuid.uuid4().hex}", batch.column("doc_id")[0].as_py()
                writer = SequenceWriter(path, length, pa.uint16() if small else pa.uint32())
            ids, bounds = encode_texts(batch.column("text"), memo)
            ended = bounds + np.arange(len(bounds))
            with_end = np.full(len(ids) + batch.num_rows, end_id, dtype=np.uint32)
            inside = np.ones(len(with_end), dtype=bool)
            inside[ended[1:] - 1] = False
            with_end[inside] = ids
            writer.add(batch.column("doc_id"), with_end, ended)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "first_doc_id": [first], "n_docs": [writer.n_docs], "n_ids": [writer.n_ids]}
            )

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, MANIFEST_SCHEMA), "sequence-manifest")


def _read_ids(source: pa.ipc.RecordBatchFileReader) -> Iterator[np.ndarray]:
    """The ids of one file in order, without padding."""
    for i in range(source.num_record_batches):
        batch = source.get_batch(i)
        ids, mask = (batch.column(k).flatten() for k in ("ids", "mask"))
        yield ids.to_numpy()[: mask.true_count]


def read_sequences(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back, one row per document in them.

    Returns ``doc_id, start, n_tokens, ids_crc32``: how many ids of other
    documents come before, how many the document has with its end id, and the
    checksum of these as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, whatever the number of documents.
    files = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, path = _open(row["path"])
            with system.open_input_file(f"{path}.arrow") as ids, system.open_input_file(f"{path}.docs.arrow") as docs:
                parts, listed = _read_ids(pa.ipc.open_file(ids)), pa.ipc.open_file(docs)
                have = np.empty(0, dtype="<u4")
                for i in range(listed.num_record_batches):
                    batch = listed.get_batch(i)
                    sums = []
                    for size in batch.column("n_tokens").to_pylist():
                        while len(have) < size:
                            have = np.concatenate([have, next(parts).astype("<u4")])
                        sums.append(zlib.crc32(have[:size]))
                        have = have[size:]
                    starts = batch.column("start").to_numpy() + row["base"]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id"), pa.array(starts), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    dealt = files.select("path", "base", "first_doc_id").repartitionByRange(max(1, manifest.count()), "first_doc_id")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def sequence_folder(spark: SparkSession) -> str:
    """A new folder for sequence files that the driver and all executors share."""
    return new_work_dir(spark, "sequences")
