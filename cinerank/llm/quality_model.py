"""Text quality as a generalised additive model with pairwise interactions.

The score is a sum of table look-ups: one table per text measure and one per
chosen pair of measures.  Shallow trees learn the tables, one small step per
measure in turn, so that measures which say the same share the credit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, materialize

MEASURES = [
    "length", "upper", "digits", "signs", "pauses", "spaces", "lines", "foreign", "word_length", "repeats",
    "variety", "line_variety", "worst_upper", "worst_signs", "worst_repeats",
]
#: Bytes and words of the stretch that the "worst" measures look for.
STRETCH_BYTES, STRETCH_WORDS = 400, 40

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "signs": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "pauses": b".,;:?'\"()-",
    "spaces": b" \t\r\x0b\x0c",
    "lines": b"\n",
    "foreign": bytes(range(128, 256)),
}


def _worst(flags: np.ndarray, width: int) -> float:
    """The largest share of set flags in any stretch of ``width``, or in all of a shorter array."""
    if len(flags) <= width:
        return float(flags.mean()) if len(flags) else 0.0
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
    return float((sums[width:] - sums[:-width]).max()) / width


def measure(text: str) -> list[float]:
    """The values of ``MEASURES`` for one whole text; zeros for an empty one."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    if not len(raw):
        return [0.0] * len(MEASURES)
    counts = np.bincount(raw, minlength=256) / len(raw)
    shares = {kind: float(counts[list(signs)].sum()) for kind, signs in _KINDS.items()}
    words, lines = text.split(), text.split("\n")
    again = np.fromiter(map(eq, words, words[1:]), dtype=bool, count=max(0, len(words) - 1))
    upper, signs = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    upper[list(_KINDS["upper"])] = signs[list(_KINDS["signs"])] = True
    return [
        float(np.log1p(len(raw))),
        *shares.values(),
        len(raw) / max(1, len(words)),
        float(again.mean()) if len(again) else 0.0,
        len(set(words)) / max(1, len(words)) ** 0.75,
        len(Counter(lines)) / len(lines),
        _worst(upper[raw], STRETCH_BYTES),
        _worst(signs[raw], STRETCH_BYTES),
        _worst(again, STRETCH_WORDS),
    ]


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the measures of every whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = pd.DataFrame([measure(t) for t in batch.text], columns=MEASURES, dtype="float64")
            yield values.assign(doc_id=batch.doc_id.to_numpy())

    schema = "doc_id long, " + ", ".join(f"{m} double" for m in MEASURES)
    return id_and_text(docs, id_col, text_col).mapInPandas(run, schema)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of binned gradients."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """The leaf value of each bin in a tree of at most ``depth`` levels."""
    gain, cut = _best_cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts the first measure and then each side by the second; with its gain."""
    best = (0.0, np.zeros(g.shape))
    for cut in range(1, len(g)):
        sides = [(g[part].sum(0), h[part].sum(0)) for part in (slice(None, cut), slice(cut, None))]
        gain = sum(_best_cut(*side)[0] + side[0].sum() ** 2 / (side[1].sum() + 1) for side in sides)
        if gain > best[0]:
            low, high = (_tree(*side, 1) for side in sides)
            best = (gain, np.concatenate([np.tile(low, (cut, 1)), np.tile(high, (len(g) - cut, 1))]))
    return best


@dataclass
class AdditiveModel:
    """Bin edges, the tables of single measures and of pairs, and the base value."""

    edges: list[np.ndarray]
    base: float = 0.0
    singles: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.singles):
            total += table[b[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, n_bins: int = 24, rounds: int = 120, rate: float = 0.15, n_pairs: int = 5
) -> AdditiveModel:
    """Learn the tables by cyclic boosting: first of all measures in turn, then of the best pairs.

    Without rows the score is 0.5 everywhere; with one label only it is near that label.
    """
    cuts = np.linspace(0, 1, n_bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x[:, k], cuts)) if len(x) else np.empty(0) for k in range(x.shape[1])])
    sizes = [len(e) + 1 for e in model.edges]
    model.singles = [np.zeros(n) for n in sizes]
    if not len(x):
        return model
    model.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    b, total = model.bins(x), np.full(len(x), model.base)

    def gradients(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for k, size in enumerate(sizes):
            step = rate * _tree(*gradients(b[:, k], size), 2)
            model.singles[k] += step
            total += step[b[:, k]]

    def pair_step(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = (sizes[i], sizes[j])
        return _pair_tree(*(v.reshape(shape) for v in gradients(b[:, i] * sizes[j] + b[:, j], shape[0] * shape[1])))

    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda pair: -pair_step(*pair)[0])
    model.pairs = {(i, j): np.zeros((sizes[i], sizes[j])) for i, j in ranked[:n_pairs]}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            step = rate * pair_step(i, j)[1]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def _smallest_hashes(known: DataFrame, measures: DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` labelled and measured rows of the smallest id hash, or all if there are fewer.

    Only hashes below a cut are sorted, so what tasks send to the driver follows
    ``n`` and not the number of labels.  The cut leaves about ``2 * n`` labels and
    is raised until ``n`` of them have measures, so it never changes the result.
    """
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    share = 2 * n / max(1, known.count())
    while True:
        below = known.where(place <= share) if share < 1 else known
        rows = below.join(measures, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).toPandas()
        if len(rows) == n or share >= 1:
            return rows
        share *= 4


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    max_training_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every whole text for quality with a model learned from ``labels``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1).  Rows whose crc32 of
    the id as text is a multiple of 5 are held out and never learned from.
    The model is fitted on at most ``max_training_rows`` labelled rows, those
    of the smallest id hash; scoring covers every row.  Only measures of the
    text enter a score.

    Returns ``doc_id, held_out, score, predicted``, one row per input row;
    ``predicted`` is 1 from ``threshold`` on.  Null and empty texts are scored
    alike.  Null labels are ignored.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    measures = materialize(text_measures(docs, id_col, text_col), "text-measures")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    sample = _smallest_hashes(known.where(F.col("quality").isNotNull() & ~held_out), measures, max_training_rows)
    model = fit_additive_model(sample[MEASURES].to_numpy(float), sample["quality"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": model.score(batch[MEASURES].to_numpy(float))})

    return measures.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
