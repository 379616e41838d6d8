"""SentencePiece encoding that keeps the source bytes of every piece, and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text
from cinerank.llm.piece_model import BLANK, PieceModel, load_pieces
from cinerank.llm.words import WHITE_SPACE_CLASS, cut_words, text_slices

#: Texts are only cut behind visible characters: control and format characters can become spaces,
#: and the mark for a space joins those that follow.
_INVISIBLE = WHITE_SPACE_CLASS + r"\p{Cc}\p{Cf}" + BLANK

SCHEMA = "doc_id long, n_tokens long, ids array<int>, starts array<int>, ends array<int>, decoded string"


def _encode(texts: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Id, first and last source byte of all pieces of the texts, and the bounds of each text among them."""
    marked = pc.replace_substring_regex(texts, r"\A([\s\S])", rf"{BLANK}\1") if model.dummy_prefix else texts
    if model.splits:
        codes, words, bounds = cut_words(marked, _INVISIBLE)
    else:
        codes, words, bounds = np.arange(len(texts)), marked.to_pylist(), np.arange(len(texts) + 1)
    tokens, sizes = model.encode(words)
    firsts, each = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    last = np.concatenate([[0], np.cumsum(each)])
    found = tokens[np.repeat(firsts - last[:-1], each) + np.arange(last[-1])].astype(np.int32)
    # Where each word begins in its text; the mark before a text has no bytes there.
    widths = np.fromiter((len(w.encode()) for w in words), dtype=np.int64, count=len(words))[codes]
    begins = np.cumsum(widths) - widths
    begins -= np.repeat(np.concatenate([begins, [0]])[bounds[:-1]], np.diff(bounds))
    if model.dummy_prefix:
        begins = np.maximum(begins - len(BLANK.encode()), 0)
    found[:, 1:] += np.repeat(begins, each)[:, None].astype(np.int32)
    return found, last[bounds]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with a SentencePiece BPE model, then decode the ids again.

    Ids equal those of the sentencepiece library without begin and end ids.
    Texts are normalised by the longest prefixes that the model's character
    map knows, which also records where each character came from, so every
    piece names the UTF-8 bytes of the original text that it stands for, from
    ``starts`` up to, not including, ``ends``.  Each distinct word of about
    four megabytes of text is merged once.

    Returns ``doc_id, n_tokens, ids, starts, ends, decoded``, one row per
    input row, repeated rows included.  A null or empty text has no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(model_file)
        for batch in text_slices(batches):
            found, bounds = _encode(batch.column("text").cast(pa.large_string()), model)
            lists = [pa.ListArray.from_arrays(bounds.astype(np.int32), np.ascontiguousarray(found[:, i])) for i in range(3)]
            decoded = pa.array(model.decode(found[:, 0], bounds), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), *lists, decoded],
                names=["doc_id", "n_tokens", "ids", "starts", "ends", "decoded"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, SCHEMA)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Digests of what :func:`encode_pieces` returns, to compare runs and libraries without moving texts."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
