"""Token counts of whole texts, huge ones by overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinerank.llm.common import id_and_text
from cinerank.llm.words import count_texts, load_tokenizer, text_slices, tokenizer_memo

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def _splice(text: str, left, right, start: int, end: int) -> tuple[int, int] | None:
    """Where two encodings agree between ``start`` and ``end`` of the text.

    ``left`` and ``right`` hold (starts, ends) of tokens in text positions.
    A point between a visible character and white space always begins a new
    match of the split pattern, whatever lies before the chunk or after it, so
    it is stable; it must also be a token bound in both encodings.  Returns
    the number of tokens of ``left`` before that point and of ``right`` before
    it, or nothing.
    """
    for cut in range(end - 1, start, -1):
        if text[cut].isspace() and not text[cut - 1].isspace():
            counts = []
            for starts, ends in (left, right):
                if np.any((starts < cut) & (ends > cut)):
                    break
                counts.append(int(np.count_nonzero(ends <= cut)))
            if len(counts) == 2:
                return counts[0], counts[1]
    return None


def count_in_chunks(text: str, tokenizer, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, encoding at most about ``chunk`` characters at a time.

    Neighbouring chunks share ``overlap`` characters and are joined at a
    stable common token bound there.  Where there is none, the right chunk
    begins earlier and the left one is read further, doubling the overlap
    until one is found; text without any white space ends up as one chunk.
    """

    def encode(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        spans = np.array(tokenizer.encode(text[a:b], add_special_tokens=False).offsets, dtype=np.int64)
        spans = spans.reshape(-1, 2) + a
        return spans[:, 0], spans[:, 1]

    total, skipped = 0, 0
    start, end = 0, min(chunk, len(text))
    left = encode(start, end)
    while end < len(text):
        shared = overlap
        while True:
            right_start = max(start, end - shared)
            right_end = min(len(text), right_start + max(chunk, 2 * shared))
            right = encode(right_start, right_end)
            joined = _splice(text, left, right, right_start + 1, end)
            if joined and joined[0] >= skipped:
                total += joined[0] - skipped
                skipped = joined[1]
                start, end, left = right_start, right_end, right
                break
            shared *= 2
            if right_start == start:
                # The whole left chunk holds no common bound: read it together with what follows.
                end = min(len(text), end + shared)
                left = encode(start, end)
                if end == len(text):
                    break
    return total + len(left[0]) - skipped


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 512,
    chunk: int = 32_768,
    overlap: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every whole text, as a byte-level BPE file of the tokenizers library gives them.

    No begin, end or padding tokens are added and nothing is cut off; special
    strings inside a text count as the library counts them by default.  Texts
    of more than ``chunk`` characters are encoded in chunks that overlap by
    ``overlap`` characters and are spliced where both encodings provably
    agree, so one worker never encodes a huge document at once.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row;
    ``over_limit`` says whether there are more than ``limit`` tokens.  A null
    text counts as empty and has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        memo = tokenizer_memo(tokenizer_file)
        for batch in text_slices(batches):
            texts = batch.column("text")
            long = pc.greater(pc.utf8_length(texts), chunk)
            tokens = count_texts(pc.if_else(long, "", texts), memo)
            for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
                tokens[i] = count_in_chunks(texts[i].as_py(), tokenizer, chunk, overlap)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(count, SCHEMA)
