"""Tokenize each distinct word once.

Byte-level and word-level BPE never merge across the point where a visible
character is followed by a space or a line feed: every split pattern used here
starts a new match there.  Texts are therefore cut at those points with Arrow,
the distinct cuts of a slice are tokenized, and the results are put back by
index.  The outcome equals that of tokenizing the whole text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, and words remembered by one worker.
SLICE_BYTES = 4 << 20
MEMO_WORDS = 500_000

#: White space as Unicode and Python see it, for RE2.
WHITE_SPACE_CLASS = r"\x09-\x0d\x1c-\x20\x{85}\p{Z}"


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def cut_words(texts: pa.Array, blank: str = WHITE_SPACE_CLASS) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Cut texts into words: the word number of every cut, the distinct words, and each text's bounds.

    Where white space stands alone, every space and line feed begins a word.
    Texts with a run of white space are only cut before the run.  ``blank``
    names the characters, for a regular expression, behind which no cut is safe.
    """
    texts = texts.cast(pa.large_string())
    mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if not pc.any(pc.match_substring(texts, c)).as_py())
    cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{mark} "), "\n", f"{mark}\n")
    runs = pc.match_substring_regex(texts, f"[{blank}][{blank}]")
    if pc.any(runs).as_py():
        rest = texts.filter(runs)
        # A one-letter word ends one match and would start the next, hence the second pass.
        for _ in range(2):
            rest = pc.replace_substring_regex(rest, f"([^{blank}{mark}])([ \\n])", rf"\1{mark}\2")
        cut = pc.replace_with_mask(cut, runs, rest)
    parts = pc.split_pattern(cut, mark)
    coded = parts.flatten().dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), parts.offsets.to_numpy() - parts.offsets[0].as_py()


class Words(Protocol):
    """Anything that gives the token ids of distinct words."""

    def look_up(self, words: list[str]) -> list[bytes]: ...


class WordMemo:
    """Token ids of words as packed 32-bit integers, remembered up to ``MEMO_WORDS`` words.

    ``encode`` turns a list of distinct words into a list of id lists.  When
    the memory is full it is emptied, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> list[bytes]:
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > MEMO_WORDS:
            self.known.clear()
            missing = words
        if missing:
            self.known.update(zip(missing, (array("I", x).tobytes() for x in self.encode(missing)), strict=True))
        return [self.known[w] for w in words]


def count_texts(texts: pa.Array, memo: WordMemo) -> np.ndarray:
    """Number of tokens of each text."""
    codes, words, bounds = cut_words(texts)
    sizes = np.fromiter(map(len, memo.look_up(words)), dtype=np.int64, count=len(words)) // 4
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    return ends[bounds[1:]] - ends[bounds[:-1]]


def encode_texts(texts: pa.Array, memo: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the bounds of each text among them."""
    codes, words, bounds = cut_words(texts)
    ids = memo.look_up(words)
    sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
    firsts = np.cumsum(sizes) - sizes
    each = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    at = np.repeat(firsts[codes] - ends[:-1], each) + np.arange(ends[-1])
    return flat[at], ends[bounds]


@cache
def load_tokenizer(path: str):
    """The tokenizers file ``path``, loaded once per worker and kept to one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def tokenizer_memo(path: str) -> WordMemo:
    """A worker's memory of the words that the tokenizers file ``path`` has encoded."""
    tokenizer = load_tokenizer(path)
    return WordMemo(lambda words: (x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)))
