"""A SentencePiece BPE model file: its normalisation, merges and pieces."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import cache
from struct import unpack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinerank.llm.pair_merges import SHORT_WORD, PairMerges, merge_long

#: Stands for a space inside pieces.
BLANK = "▁"

#: Kinds of pieces in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _one_mark_a_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_a_byte", _one_mark_a_byte)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message, nested messages as bytes."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        key, at = number(at)
        kind = key & 7
        if kind == 0:
            value, at = number(at)
        else:
            size, at = number(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = message[at : at + size], at + size
        yield key >> 3, value


class CharacterMap:
    """A compiled map from character sequences to their normal form.

    It holds a double-array trie of 32-bit units and the normal forms, each
    ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").astype(np.int64)
        self.forms = compiled[4 + size :]
        self.labels = self.units & 0x800000FF
        self.jumps = (self.units >> 10) << ((self.units & 0x200) >> 6)
        self.steps = list(zip(self.labels.tolist(), self.jumps.tolist(), (self.units >> 8 & 1).tolist(), strict=True))

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, str] | None:
        """Length and normal form of the longest sequence of the map that ``text`` has at ``at``."""
        node, found = self.steps[0][1], None
        for i in range(at, len(text)):
            node ^= text[i]
            label, jump, ends = self.steps[node]
            if label != text[i]:
                break
            node ^= jump
            if ends:
                found = i + 1 - at, int(self.units[node]) & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.forms[found[1] : self.forms.index(b"\0", found[1])].decode()

    def crosses_spaces(self) -> bool:
        """Whether a sequence of the map has a space or line feed after its first byte."""
        level, letters = self.jumps[:1], np.arange(1, 256)
        depth = 0
        while len(level):
            nodes = level[:, None] ^ letters
            reached = self.labels[np.minimum(nodes, len(self.labels) - 1)] == letters
            if depth and reached[:, [ord("\n") - 1, ord(" ") - 1]].any():
                return True
            level, depth = nodes[reached] ^ self.jumps[nodes[reached]], depth + 1
        return False


class PieceModel:
    """Normalises, merges and decodes as a SentencePiece BPE model file says.

    Models that mark words at their end, that hold user-defined or unused
    pieces or that lack byte pieces are refused.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            parts = list(_fields(file.read()))
        pieces = [dict(_fields(value)) for field, value in parts if field == 1]
        training = {k: v for field, value in parts if field == 2 for k, v in _fields(value)}
        rules = {k: v for field, value in parts if field == 3 for k, v in _fields(value)}
        kinds = [piece.get(3, NORMAL) for piece in pieces]
        texts = [piece[1].decode() for piece in pieces]
        self.dummy_prefix, self.trim = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if (
            training.get(3) != 2
            or training.get(24)
            or not rules.get(5, 1)
            or self.trim and not self.dummy_prefix
            or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or kinds.count(BYTE) != 256
        ):
            raise ValueError(f"{path} is not a BPE model with byte pieces and marks before words")
        self.map = CharacterMap(rules[2]) if rules.get(2) else None
        self.ids = {t: i for i, (t, kind) in enumerate(zip(texts, kinds, strict=True)) if kind == NORMAL}
        self.kinds = kinds
        self.merges = PairMerges(self.ids, [unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces])
        byte_ids = {int(texts[i][3:5], 16): i for i, kind in enumerate(kinds) if kind == BYTE}
        self.byte_ids = np.array([byte_ids[b] for b in range(256)])
        #: Whether words can be merged one by one: nothing reaches from a word into the space behind it.
        self.splits = not any(BLANK in t.lstrip(BLANK) or "\n" in t[1:] for t in self.ids) and not (
            self.map and self.map.crosses_spaces()
        )
        self.control = np.array([kind == CONTROL for kind in kinds])
        self.blank_first = np.array([kind == NORMAL and t[0] == BLANK for t, kind in zip(texts, kinds, strict=True)])
        unknown = training.get(44, " ⁇ ".encode())
        surfaces = {NORMAL: lambda t: t.replace(BLANK, " ").encode(), UNKNOWN: lambda t: unknown}
        surfaces |= {CONTROL: lambda t: b"", BYTE: lambda t: bytes([int(t[3:5], 16)])}
        self.surfaces = pa.array([surfaces[kind](t) for t, kind in zip(texts, kinds, strict=True)], pa.large_binary())

    def normalise(self, text: str) -> tuple[str, list[int]]:
        """The normal form of ``text``, and the source byte at which each of its characters begins.

        One more entry gives the end.  The longest sequence that the character
        map knows is replaced at each place; other characters stay.  Where the
        model puts a space before texts, the mark ``BLANK`` at the start stands
        for it; it has no source bytes of its own.
        """
        begins = self.dummy_prefix and text[:1] == BLANK
        source = text[begins:].encode()
        out, starts = [" "] * begins, [0] * begins
        if self.map is None and not self.trim:
            sizes = [1] * len(source) if text.isascii() else [len(c.encode()) for c in text[begins:]]
            return text.replace(" ", BLANK), starts + np.cumsum([0, *sizes]).tolist()
        at, after_space = 0, self.trim and begins
        while at < len(source):
            found = self.map and self.map.longest_prefix(source, at)
            if not found:
                size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                found = size, source[at : at + size].decode()
            form = found[1].lstrip(" ") if after_space else found[1]
            if form:
                if self.trim and begins and len(out) == 1:
                    starts = [at]  # Spaces before the text are not part of its first piece.
                out.extend(form)
                starts.extend([at] * len(form))
                after_space = self.trim and form[-1] == " "
            at += found[0]
        while self.trim and out and out[-1] in (" ", BLANK):
            out.pop()
            at = starts.pop()
        return "".join(out).replace(" ", BLANK), [*starts, at]

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code points of all normalised words in a row, each word's size, and first and last source byte of each."""
        if self.map or self.trim:
            forms = [self.normalise(word) for word in words]
            points = np.frombuffer("".join(form for form, _ in forms).encode("utf-32-le"), dtype="<u4")
            starts = np.array([i for _, source in forms for i in source[:-1]], dtype=np.int64)
            ends = np.array([i for _, source in forms for i in source[1:]], dtype=np.int64)
            return points, np.array([len(form) for form, _ in forms], dtype=np.int64), starts, ends
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
        if self.dummy_prefix:
            widths[firsts[points[firsts] == ord(BLANK)]] = 0
        ends = np.cumsum(widths)
        ends -= np.repeat((ends - widths)[firsts], sizes[sizes > 0])
        return np.where(points == ord(" "), ord(BLANK), points), sizes, ends - widths, ends

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Id, first and last source byte of every piece of all words in a row, and the number of pieces of each.

        A character without a piece becomes one piece a byte; the last of them
        has the whole character as its source, the others nothing.
        """
        points, sizes, starts, ends = self._letters(words)
        owners = np.repeat(np.arange(len(words)), sizes)
        long = sizes > SHORT_WORD
        short = np.flatnonzero(~long[owners])
        pieces, firsts = self.merges.merge(points[short], owners[short])
        firsts = short[firsts]
        if long.any():
            # Only the pieces' bounds differ in how they are found.
            parts, begins = [], np.cumsum(sizes) - sizes
            for i in np.flatnonzero(long):
                text = points[begins[i] : begins[i] + sizes[i]].astype("<u4").tobytes().decode("utf-32-le")
                cuts = merge_long(text, self.merges.places)
                numbers = [self.ids.get(text[a:b], len(self.kinds)) for a, b in zip(cuts, [*cuts[1:], None], strict=True)]
                parts.append((np.array(numbers), np.array(cuts) + begins[i]))
            pieces = np.concatenate([pieces, *(p for p, _ in parts)])
            firsts = np.concatenate([firsts, *(c for _, c in parts)])
            order = np.argsort(firsts)
            pieces, firsts = pieces[order], firsts[order]
        lasts = np.append(firsts, len(points))[1:] - 1
        tokens = np.stack([pieces, starts[firsts], ends[lasts]], axis=1)
        owners = owners[firsts]
        unknown = pieces >= len(self.kinds)
        if unknown.any():
            letters = points[firsts[unknown]].astype("<u4").tobytes().decode("utf-32-le")
            copies = np.ones(len(pieces), dtype=np.int64)
            copies[unknown] = [len(c.encode()) for c in letters]
            last_copy = np.cumsum(copies) - 1
            tokens, owners, unknown = (np.repeat(x, copies, axis=0) for x in (tokens, owners, unknown))
            tokens[unknown, 0] = self.byte_ids[np.frombuffer(letters.encode(), dtype=np.uint8)]
            unknown[last_copy] = False
            tokens[unknown, 2] = tokens[unknown, 1]
        return tokens, np.bincount(owners, minlength=len(words))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each row of ids; bytes that are no valid text become one replacement mark each."""
        shown = ~self.control[ids]
        ends = np.concatenate([[0], np.cumsum(shown)])[bounds]
        ids = ids[shown]
        # Gathered values lie in a row, so each text is one slice of them.
        surfaces = self.surfaces.take(pa.array(ids))
        sizes = pc.binary_length(surfaces).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.cumsum(sizes)])[ends]
        starts = cuts[:-1].copy()
        # The space put before a text is dropped; models that trim go on behind a piece that is only a space.
        first = np.flatnonzero(ends[:-1] < ends[1:]) if self.dummy_prefix else np.array([], dtype=np.int64)
        at = ends[first]
        while len(first):
            starts[first] += self.blank_first[ids[at]]
            more = (ids[at] == self.ids.get(BLANK)) & (at + 1 < ends[first + 1]) & self.trim
            first, at = first[more], at[more] + 1
        joined = memoryview(surfaces.buffers()[2] or b"")
        return [
            str(joined[a:b], "utf-8", "one_mark_a_byte") for a, b in zip(starts.tolist(), cuts[1:].tolist(), strict=True)
        ]


@cache
def load_pieces(path: str) -> PieceModel:
    """The model file ``path``, read once per worker."""
    return PieceModel(path)
