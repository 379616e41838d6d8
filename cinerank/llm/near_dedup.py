"""Near duplicates by a chosen-path similarity join of word shingles.

Every document starts at the root of several independent trees.  A node sends
its documents on by one of their minwise tokens, which the path so far
selects; similar sets tend to have the same one.  Nodes branch until few of
their documents are unconnected.  These are compared with each other and the
rest there, and what looks similar is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.components import components
from cinerank.llm.common import id_and_text, materialize
from cinerank.llm.groups import sorted_groups
from cinerank.llm.words import text_slices

#: Minwise tokens of a set, trees followed at a time, and levels of a tree.
TOKENS, TREES, LEVELS = 128, 16, 10
#: How far the share of equal minwise tokens may fall below the limit, over four standard deviations of it.
SLACK = 0.15
#: Nodes with up to this many documents outside their largest component are compared without further branching.
SMALL_NODE = 512
#: About how many documents of a large node all others of it are compared with.
LEADERS = 32

_MIX = np.random.default_rng(20).integers(1, 1 << 63, size=(3, TOKENS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct hashed ``size``-word shingles of each text, sorted.

    Words end at ASCII white space and have A-Z lower-cased.  A text of fewer
    words is one shingle; one without words has none.
    """
    split = [text.encode().lower().split() for text in texts]
    coded = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), dtype=object)
    hashes = (pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64))[
        coded.indices.to_numpy()
    ]
    sets, start = [], 0
    for words in split:
        own = hashes[start : start + len(words)]
        start += len(words)
        width = min(size, len(own))
        total = np.full(len(own) - width + 1 if width else 0, width, dtype=np.uint64)
        for k in range(width):
            total = (total ^ own[k : k + len(total)]) * _MIX[0, 0]
            total ^= total >> np.uint64(31)
        sets.append(np.unique(total))
    return sets


def _minwise(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` minwise tokens of each set; none may be empty."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack(
        [
            np.minimum.reduceat(((flat ^ a) * b >> np.uint64(32)).astype(np.uint32), starts)
            for a, b in zip(_MIX[1], _MIX[2], strict=True)
        ],
        axis=1,
    )


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, tokens, sketch`` of every document.

    The sketch holds one byte of each minwise token, enough to compare sets.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            full = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
            tokens: list[bytes | None] = [None] * len(sets)
            sketches = tokens.copy()
            if len(full):
                for i, row in zip(full, _minwise([sets[i] for i in full]), strict=True):
                    tokens[i], sketches[i] = row.tobytes(), row.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array(tokens, pa.binary()),
                    pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "shingles", "tokens", "sketch"],
            )

    signed = docs.mapInArrow(sign, "doc_id long, n_shingles long, shingles binary, tokens binary, sketch binary")
    return signed.select("doc_id", "n_shingles", F.unhex(F.md5("shingles")).alias("set_hash"), "tokens", "sketch")


def _branch(rows: DataFrame) -> DataFrame:
    """Send documents with their ``tokens`` from their nodes to the next ones: ``doc_id, node``."""

    def go(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column("node").to_numpy().astype(np.uint64)
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            chosen = tokens[np.arange(len(node)), (node * _MIX[0, 1] >> np.uint64(40)) % np.uint64(TOKENS)]
            path = (node ^ chosen.astype(np.uint64)) * _MIX[0, 2]
            path ^= path >> np.uint64(29)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array((path * _MIX[0, 3]).view(np.int64))], names=["doc_id", "node"]
            )

    return rows.select("doc_id", "node", "tokens").mapInArrow(go, "doc_id long, node long")


def trees_needed(depth: int, percent: int, recall: float) -> int:
    """How many trees let a pair at the limit share a node of ``depth`` in one of them with probability ``recall``."""
    together = (percent / 100) ** depth
    return math.ceil(math.log(1 - recall) / math.log(1 - together)) if together < 1 else 1


def _first_nodes(sets: DataFrame, trees: range) -> DataFrame:
    """Where documents go from the roots of ``trees``: ``doc_id, node``."""
    roots = F.explode(F.array(*(F.lit(tree).cast("long") for tree in trees)))
    return materialize(_branch(sets.select("doc_id", "tokens", roots.alias("node"))), "path-nodes")


def _neighbours(nodes: DataFrame) -> DataFrame:
    """Deal nodes into cells of about ``SMALL_NODE`` documents: ``doc_id, cell, leads``.

    Some documents of a large node lead it: they are in all of its cells, so
    that what is similar to them is connected across cells.
    """
    sizes = nodes.groupBy("node").count().where("count > 1")
    blocks, key = F.ceil(F.col("count") / SMALL_NODE), F.xxhash64("doc_id")
    share = F.shiftrightunsigned(key, 11) * F.lit(2.0**-53)
    dealt = nodes.join(sizes, "node").withColumn("leads", (blocks > 1) & (share * F.col("count") < LEADERS))
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("leads"), every).otherwise(F.array(F.pmod(key, blocks)))))
    return dealt.select("doc_id", F.xxhash64("node", "block").alias("cell"), "leads")


def _unsettled(nodes: DataFrame, sets: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Follow trees down from ``nodes`` to what is still to be compared.

    ``labels`` holds the ``component`` of each document.  A node whose
    documents are all connected is settled.  Any other one branches until few
    documents lie outside its largest component, its core.

    Returns ``doc_id, component, node, core, n_core, n_others``, and the nodes
    of each level that was reached.
    """
    found, levels, large = [], [nodes], F.col("n_others") > SMALL_NODE
    for level in range(1, LEVELS + 1):
        members = nodes.join(labels, "doc_id")
        parts = members.groupBy("node", "component").count().groupBy("node")
        sizes = parts.agg(F.max(F.struct("count", "component")).alias("core"), F.sum("count").alias("total")).select(
            "node",
            F.col("core.component").alias("core"),
            F.col("core.count").alias("n_core"),
            (F.col("total") - F.col("core.count")).alias("n_others"),
        )
        sizes = materialize(sizes.where("n_others > 0"), "node-sizes")
        members = members.join(sizes, "node")
        if level == LEVELS or sizes.where(large).isEmpty():
            found.append(members)
            break
        found.append(members.where(~large))
        nodes = members.where(large).select("doc_id", "node").join(sets.select("doc_id", "tokens"), "doc_id")
        nodes = materialize(_branch(nodes), "path-nodes")
        levels.append(nodes)
    return reduce(DataFrame.unionByName, found), levels


def _cells(members: DataFrame) -> DataFrame:
    """Deal unsettled nodes into cells in which all their unconnected pairs meet.

    A large node is dealt into blocks of about ``SMALL_NODE`` documents.  Each
    block outside the core meets every block in a cell of its own; blocks of
    the core, being connected, do not meet each other.

    Returns ``doc_id, component, cell, block``.
    """
    key = F.xxhash64("doc_id")
    one = F.col("n_core") + F.col("n_others") <= SMALL_NODE
    rows = members.select(
        "doc_id",
        "component",
        "node",
        (~one & (F.col("component") == F.col("core"))).alias("in_core"),
        F.ceil(F.col("n_others") / SMALL_NODE).alias("others"),
        F.when(one, 0).otherwise(F.ceil(F.col("n_core") / SMALL_NODE)).alias("cores"),
    )
    in_core = F.col("others") + F.pmod(key, F.greatest("cores", F.lit(1)))
    met = F.when(F.col("in_core"), F.col("others")).otherwise(F.col("others") + F.col("cores"))
    rows = rows.withColumn("block", F.when(F.col("in_core"), in_core).otherwise(F.pmod(key, "others")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
    cell = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select("doc_id", "component", cell.alias("cell"), "block")


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)


def _most_similar(members: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b``: each document of a cell with the most similar leading and other one before it.

    Only pairs that share at least ``least`` of their minwise tokens are given.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "cell"):
            ids, tokens, pairs = group.column("doc_id").to_numpy(), _sketches(group), []
            leading = int(group.column("leads").to_numpy().sum())
            for i in range(1, len(ids)):
                shared = (tokens[:i] == tokens[i]).mean(axis=1)
                for start, part in ((0, shared[:leading]), (leading, shared[leading:])):
                    if len(part) and part.max() >= least:
                        pairs.append((ids[start + part.argmax()], ids[i]))
            if pairs:
                a, b = map(pa.array, np.array(pairs, dtype=np.int64).T)
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    ordered = members.repartition("cell").sortWithinPartitions("cell", F.desc("leads"), "doc_id")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy().copy() for name in names]


def _others(component: np.ndarray, block: np.ndarray, i: int) -> np.ndarray:
    """Rows before ``i`` of other components, and of the other block where a cell has two."""
    one_block = block.min() == block.max()
    return np.flatnonzero((component[:i] != component[i]) & (one_block | (block[:i] != block[i])))


def _candidates(cells: DataFrame, least: float) -> DataFrame:
    """The rows of ``cells`` whose documents look similar to one of another component there.

    Two blocks of one cell are only compared with each other.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "cell"):
            component, block, tokens = (*_columns(group, "component", "block"), _sketches(group))
            wanted = np.zeros(len(tokens), dtype=bool)
            for i in range(1, len(tokens)):
                others = _others(component, block, i)
                similar = others[(tokens[others] == tokens[i]).mean(axis=1) >= least]
                wanted[similar] = True
                wanted[i] |= len(similar) > 0
            yield from group.select(["doc_id", "component", "cell", "block"]).filter(pa.array(wanted)).to_batches()

    ordered = cells.repartition("cell").sortWithinPartitions("cell", "doc_id")
    found = ordered.select("doc_id", "component", "cell", "block", "sketch")
    return materialize(found.mapInArrow(look, "doc_id long, component long, cell long, block long"), "candidates")


def _read_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles, sketch`` of the documents in ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            columns = [[s.tobytes() for s in sets], [t.tobytes() for t in _minwise(sets).astype(np.uint8)]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.binary()) for c in columns)], names=["doc_id", "shingles", "sketch"]
            )

    wanted = docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return materialize(wanted.mapInArrow(read, "doc_id long, shingles binary, sketch binary"), "sets")


def _linked(left: bytes, right: bytes, percent: int) -> bool:
    """Whether two full sets have at least ``percent`` of their union in common."""
    x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that are linked."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(k).to_pylist() for k in ("shingles_a", "shingles_b")]
            keep = [_linked(left, right, percent) for left, right in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _read_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), size)
    sides = [sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"shingles_{k}")) for k in ("a", "b")]
    return materialize(pairs.join(sides[1], "b").join(sides[0], "a").mapInArrow(intersect, "a long, b long"), "near-links")


def _shared(codes: np.ndarray, starts: np.ndarray, i: int) -> np.ndarray:
    """How many shingles set ``i`` has in common with each set before it; none may be empty."""
    own = np.zeros(codes.max() + 1, dtype=np.int64)
    own[codes[starts[i] : starts[i + 1]]] = 1
    return np.add.reduceat(own[codes[: starts[i]]], starts[:i])


def _link_candidates(candidates: DataFrame, docs: DataFrame, size: int, percent: int, least: float) -> DataFrame:
    """Links that join different components, found on the full sets in the cells of ``candidates``.

    Each document enters a cell once, however many others it resembles there.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "cell"):
            ids, component, block = _columns(group, "doc_id", "component", "block")
            sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            sizes, tokens, links = np.array([len(x) for x in sets]), _sketches(group), []
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for i in range(1, len(ids)):
                others = _others(component, block, i)
                others = others[(tokens[others] == tokens[i]).mean(axis=1) >= least]
                if not len(others):
                    continue
                both = _shared(codes, starts, i)[others]
                for j in others[100 * both >= percent * (sizes[others] + sizes[i] - both)]:
                    if component[j] != component[i]:
                        links.append((ids[j], ids[i]))
                        component[component == component[i]] = component[j]
            if links:
                a, b = map(pa.array, np.array(links, dtype=np.int64).T)
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    columns = ["cell", "doc_id", "block", "component", "sketch", "shingles"]
    rows = _read_sets(docs, candidates, size).join(candidates, "doc_id").select(columns)
    ordered = rows.repartition("cell").sortWithinPartitions("cell", "doc_id")
    return materialize(ordered.mapInArrow(meet, "a long, b long"), "near-links")


def near_duplicates(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    recall: float = 0.99,
) -> DataFrame:
    """Group documents that are linked by similar sets of ``size``-word shingles.

    Two documents are linked when their sets share at least ``percent`` of
    their union, counted on the full sets.  Documents of equal sets are
    compared once.  A first pass over the first nodes links each document to
    its most similar ones; a second compares whatever is similar but still
    unconnected, so large groups of near copies never need all their pairs.  A
    pair at the limit shares a given node of depth d with probability
    (percent/100)^d in each of the independent trees.  Documents in deep nodes
    enter further trees until such a pair meets with probability ``recall``.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row;
    ``component_id`` is the smallest id that links lead to and ``kept`` marks
    that document.  A text without words is linked with nothing.  Ids are
    expected to be unique.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = materialize(_signatures(texts, size), "signatures")
    first = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"))
    sets = signed.select("doc_id", "tokens", "sketch").join(first, "doc_id")
    sketches = sets.select("doc_id", "sketch")
    nodes = _first_nodes(sets, range(1, TREES + 1))

    least = percent / 100 - SLACK
    near = _most_similar(_neighbours(nodes).join(sketches, "doc_id"), least)
    links = _confirm(materialize(near, "near-pairs"), texts, size, percent)
    trees, passed = TREES, []
    while True:
        found = components(links).withColumnRenamed("id", "doc_id")
        labels = sets.select("doc_id").join(found, "doc_id", "left")
        labels = materialize(labels.select("doc_id", F.coalesce("component", "doc_id").alias("component")), "labels")
        members, levels = _unsettled(nodes, sets, labels)
        candidates = _candidates(_cells(members).join(sketches, "doc_id"), least)
        links = links.unionByName(_link_candidates(candidates, texts, size, percent, least))
        passed += enumerate(levels, 1)
        deep = [at.select("doc_id") for depth, at in passed if trees_needed(depth, percent, recall) > trees]
        if not deep:
            break
        # Whoever needs no more trees has met its partners in those that both were in.
        again = sets.join(reduce(DataFrame.unionByName, deep).distinct(), "doc_id", "left_semi")
        nodes = _first_nodes(again, range(trees + 1, trees + TREES + 1))
        trees += TREES
    found = components(links)

    classes = first.withColumnRenamed("doc_id", "id").join(found, "id", "left")
    classes = classes.select("set_hash", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return signed.join(classes, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
