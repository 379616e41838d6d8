"""Byte-level BPE encoding and decoding with recursive queries in each task."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from contextlib import closing
from importlib.resources import files
from tempfile import TemporaryDirectory

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text
from cinerank.llm.pair_merges import merge_long
from cinerank.llm.words import WordMemo, encode_texts, text_slices

#: White space as the rank files' split pattern means it, which is narrower than Python's.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

_DECODE = """
SELECT t.doc, unhex(string_agg(v.bytes, '' ORDER BY t.pos)) AS bytes
FROM tokens t JOIN vocabulary v USING (id) GROUP BY t.doc ORDER BY t.doc
"""

SCHEMA = "doc_id long, n_tokens long, ids binary, decoded binary"

#: Bytes of text encoded and decoded at a time.
SLICE_BYTES = 2 << 20

#: Pieces merged by one query, which holds all their rounds in memory.
QUERY_PIECES = 20_000

#: Longer pieces take a round for nearly every token, so they are merged one by one outside the query.
LONG_PIECE = 256


class ByteBpe:
    """One rank file as DuckDB tables, in memory, with the pieces merged so far.

    It is made anew for each task: a worker that goes on to other work keeps nothing.

    ``merges`` holds every pair of tokens whose joined bytes are a token too;
    its rank is that token's id.
    """

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex

        self.split = regex.compile(pattern).findall
        self.spill = TemporaryDirectory()  # Of this task alone, and gone with it.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": self.spill.name})
        with open(rank_file, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        vocabulary = pa.table(
            {"bytes": [base64.b64decode(a).hex() for a, _ in pairs], "id": pa.array([int(b) for _, b in pairs], pa.int32())}
        )
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary")
        self.db.execute("""
            CREATE TABLE merges AS
            WITH pairs AS (
                SELECT l.id AS left_id, r.id AS right_id, t.id AS merged
                FROM (SELECT id, bytes, unnest(range(2, length(bytes), 2)) AS cut FROM vocabulary) t
                JOIN vocabulary l ON l.bytes = t.bytes[:cut]
                JOIN vocabulary r ON r.bytes = t.bytes[cut + 1:]
            ), later AS (
                SELECT part, min(merged) AS lowest
                FROM (SELECT left_id AS part, merged FROM pairs UNION ALL SELECT right_id, merged FROM pairs)
                GROUP BY part
            )
            SELECT pairs.*, coalesce(later.lowest > pairs.merged, TRUE) AS repeatable
            FROM pairs LEFT JOIN later ON later.part = pairs.merged
        """)
        self.query = files("cinerank.llm").joinpath("byte_bpe.sql").read_text()
        self.ranks: dict[str, int] = {}
        self.pieces = WordMemo(self._merge)

    def _merge(self, pieces: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(pieces), QUERY_PIECES):
            some = [p.encode() for p in pieces[start : start + QUERY_PIECES]]
            short = [i for i, piece in enumerate(some) if len(piece) <= LONG_PIECE]
            words = pa.table({"word": pa.array(short, pa.int64()), "bytes": pa.array([some[i].hex() for i in short], pa.string())})
            self.db.register("words", words)
            merged = dict(zip(short, self.db.sql(self.query).to_arrow_table().column("ids").to_pylist(), strict=True))
            self.db.unregister("words")
            yield from (merged[i] if i in merged else self._merge_long(piece) for i, piece in enumerate(some))

    def _merge_long(self, piece: bytes) -> list[int]:
        if not self.ranks:
            rows = self.db.sql("SELECT bytes, id FROM vocabulary").fetchall()
            self.ranks = {bytes.fromhex(text).decode("latin-1"): number for text, number in rows}
        letters = piece.decode("latin-1")  # One letter a byte.
        cuts = merge_long(letters, self.ranks)
        return [self.ranks[letters[a:b]] for a, b in zip(cuts, [*cuts[1:], None], strict=True)]

    def look_up(self, words: list[str]) -> list[bytes]:
        """Token ids of distinct words as packed 32-bit integers."""
        split = [self.split(word) for word in words]
        distinct = list({piece: None for pieces in split for piece in pieces})
        ids = dict(zip(distinct, self.pieces.look_up(distinct), strict=True))
        return [ids[pieces[0]] if len(pieces) == 1 else b"".join([ids[p] for p in pieces]) for pieces in split]

    def close(self) -> None:
        self.db.close()
        self.spill.cleanup()
        self.pieces.known.clear()

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each document, its tokens in order."""
        sizes = np.diff(bounds)
        tokens = pa.table(
            {"doc": np.repeat(np.arange(len(sizes)), sizes), "pos": np.arange(len(ids)), "id": ids.astype(np.int32)}
        )
        self.db.register("tokens", tokens)
        found = self.db.sql(_DECODE).to_arrow_table()
        self.db.unregister("tokens")
        texts = [b""] * len(sizes)
        for doc, text in zip(found.column("doc").to_pylist(), found.column("bytes").to_pylist(), strict=True):
            texts[doc] = text
        return texts


def encode_and_decode(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text by the ranks of ``rank_file``, then decode the ids again.

    Each match of the split pattern is merged separately and no special tokens
    are added, as the tiktoken library does it for the same file.  Each task
    merges a distinct piece once and keeps its ids for later texts.

    Returns ``doc_id, n_tokens, ids, decoded``, one row per input row; ``ids``
    holds little-endian unsigned 32-bit integers and ``decoded`` the bytes
    gathered from the ids alone.  A null or empty text has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(ByteBpe(rank_file)) as bpe:
            for batch in text_slices(batches, size=SLICE_BYTES):
                ids, bounds = encode_texts(batch.column("text"), bpe)
                packed = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        pa.array([packed[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                        pa.array(bpe.decode(ids, bounds), pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, SCHEMA)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Digests of what :func:`encode_and_decode` returns, to compare runs and libraries without moving texts."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
