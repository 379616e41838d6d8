"""Byte-pair merges by rank, for many short words at once or for one long word."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

#: Longer words are merged one by one, as every round here takes one merge of each word.
SHORT_WORD = 48


class PairMerges:
    """Joins letters to pieces: of the pairs of best score the leftmost first.

    ``scores`` holds the pieces by id.  Letters that have no piece of their
    own get numbers from ``len(scores)`` on where pieces contain them, and
    ``unknown`` otherwise.
    """

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self.size = len(scores)
        letters = sorted({c for piece in ids for c in piece if c not in ids})
        numbers = ids | {c: self.size + i for i, c in enumerate(letters)}
        self.unknown = self.size + len(letters)
        self.letters = np.full(0x110000, self.unknown, dtype=np.int64)
        for text, number in numbers.items():
            if len(text) == 1:
                self.letters[ord(text)] = number
        places = {s: i for i, s in enumerate(sorted({scores[i] for i in ids.values()}, reverse=True))}
        self.places = {text: places[scores[i]] for text, i in ids.items()}
        self.none = len(places)
        pairs = sorted(
            (numbers[text[:cut]] << 32 | numbers[text[cut:]], i, self.places[text])
            for text, i in ids.items()
            for cut in range(1, len(text))
            if text[:cut] in numbers and text[cut:] in numbers
        )
        self.keys, self.joined, self.ranks = np.array([(-1, 0, self.none), *pairs], dtype=np.int64).reshape(-1, 3).T.copy()

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the merge table holds each pair; row 0 stands for no merge."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        at[self.keys[at] != keys] = 0
        return at

    def merge(self, points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words: the number of each and the place of its first letter in ``points``.

        ``points`` holds the code points of all words in a row and ``words``
        the number of each one's word, in ascending order.  A piece ends where
        the next one begins.
        """
        piece, first = self.letters[points], np.arange(len(points))
        done = []
        found = np.zeros(len(points), dtype=np.int64)
        found[:-1] = np.where(words[1:] == words[:-1], self._find(piece[:-1], piece[1:]), 0)
        while len(words):
            starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            rank = self.ranks[found]
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(words))))
            ended = best == self.none
            done.append((piece[ended], first[ended]))
            hits = np.flatnonzero((rank == best) & ~ended)
            hits = hits[np.concatenate([[True], words[hits[1:]] != words[hits[:-1]]])[: len(hits)]]
            piece[hits] = self.joined[found[hits]]
            kept = ~ended
            kept[hits + 1] = False
            at = (np.cumsum(kept) - 1)[hits]
            piece, first, words, found = piece[kept], first[kept], words[kept], found[kept]
            # Only the joined pieces and those before them have new neighbours.
            for near in (at, at[at > 0] - 1):
                after = np.minimum(near + 1, len(words) - 1)
                inside = (words[near] == words[after]) & (after > near)
                found[near] = np.where(inside, self._find(piece[near], piece[after]), 0)
        if done:
            piece, first = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(first)
        return piece[order], first[order]


def merge_long(text: str, places: dict[str, int]) -> list[int]:
    """Where the pieces of one word begin; the time grows little faster than its length.

    ``places`` ranks the pieces, the first to be joined lowest.
    """
    # The piece that begins at i ends at ends[i]; the one before it begins at before[i].
    ends, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    waiting: list[tuple[int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        place = places.get(text[left : ends[right]])
        if place is not None:
            heappush(waiting, (place, left, right, ends[right]))

    for i in range(len(text) - 1):
        offer(i, i + 1)
    while waiting:
        _, left, right, end = heappop(waiting)
        if ends[left] != right or ends[right] != end:
            continue  # One of the two has been joined with something else.
        ends[left], ends[right] = end, 0
        if end < len(text):
            before[end] = left
            offer(left, end)
        if left:
            offer(before[left], left)
    return [i for i, end in enumerate(ends) if end]
