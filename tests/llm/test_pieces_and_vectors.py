"""SentencePiece codes, whitened embeddings and vector codes against libraries and plain versions."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cinerank.llm import vector_codes
from cinerank.llm.piece_model import BLANK, PieceModel, _fields
from cinerank.llm.sentence_pieces import encode_pieces
from cinerank.llm.vector_codes import code_table, compress_vectors
from cinerank.llm.whitening import whiten

# Made-up texts that are hard to cut or to normalise.
ODD_TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "\n\n x\n", "tab\tand\x0bmore", "\ufb01ne \u2460\u00a8 caf\u00e9 cafe\u0301", "\u2581mark\u2581",
    "zero\u200bwidth \u200b x", "\uac00\U0001f600 \U0001f600", "<s> </s> <unk> <0x41>", "nul\x00byte", "\u3000wide\u3000",
    "x" * 5000, "ab" * 700 + " end", "word " * 3000, "a" * 48, "b" * 49, "a" * 48,
]


@pytest.fixture(scope="module")
def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _with_rules(path: str, rule: str, folder) -> str:
    """The model file with a compiled character map of the library; a later field replaces an earlier one."""
    proto = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    rules = [value for field, value in _fields(proto) if field == 3][-1] + bytes([4 << 3, 1])
    size, rest = [], len(rules)
    while rest > 127:
        size.append(rest & 127 | 128)
        rest >>= 7
    new = str(folder / f"{rule}.model")
    with open(path, "rb") as old, open(new, "wb") as out:
        out.write(old.read() + bytes([3 << 3 | 2, *size, rest]) + rules)
    return new


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_pieces_equal_the_library(spark, piece_file, tmp_path, rule):
    path = piece_file if rule == "identity" else _with_rules(piece_file, rule, tmp_path)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids int")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {row["doc_id"]: row for row in encode_pieces(docs, path).collect()}
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        want = library.encode((text or "").encode(), return_type="offset_mapping")
        row = found[i]
        assert (row["ids"], row["n_tokens"]) == (want["ids"], len(want["ids"])), text
        assert list(zip(row["starts"], row["ends"], strict=True)) == want["offsets"], text
        assert row["decoded"] == library.decode(want["ids"]), text


def test_pieces_of_real_texts_and_an_empty_table(spark, piece_file, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    texts = dict(docs.select("doc_id", "text").collect())
    for row in encode_pieces(docs, piece_file).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]] or "")
        assert row["decoded"] == (texts[row["doc_id"]] or "")
    assert encode_pieces(docs.limit(0), piece_file).count() == 0


def test_stray_bytes_decode_to_one_mark_each(piece_file):
    model = PieceModel(piece_file)
    ids = np.array([model.byte_ids[0xE2], model.byte_ids[0x82], model.ids[BLANK + "a"], model.byte_ids[0xC3], model.byte_ids[0xA9]])
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    assert model.decode(ids, np.array([0, 5])) == [library.decode(ids.tolist())]


def _embeddings(spark, vectors, labels=None):
    rows = [(i, v, labels[i] if labels else None, 1.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, x double")


def _plain_whitening(x: np.ndarray, count: int):
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    return len(fit), (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)


def test_whitening_equals_a_plain_version(spark):
    spread = np.random.default_rng(5)
    vectors = (spread.normal(size=(300, 12)) * np.linspace(0.2, 3, 12)).tolist()
    vectors += vectors[:40]  # Repeated vectors count once in the covariance, but each gets its rows.
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows = whiten(_embeddings(spark, vectors + odd), components=5).collect()
    x = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64)
    n, want = _plain_whitening(x, 5)
    got = np.zeros_like(want)
    for row in rows:
        got[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == n and row["identity_error"] < 1e-9
    assert len(rows) == 5 * len(vectors)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    sums = np.unique(x, axis=0).sum(axis=0)
    assert {r["vec_id"]: int(r["deviation"]) for r in rows} == dict(enumerate(((n * x - sums) ** 2).sum(axis=1).tolist()))


def test_whitening_with_equal_and_missing_variances(spark):
    # Corners of a square: two components of equal variance and a third dimension without any.
    corners = [[1.0, 1.0, 3.0], [1.0, -1.0, 3.0], [-1.0, 1.0, 3.0], [-1.0, -1.0, 3.0]]
    rows = whiten(_embeddings(spark, corners)).collect()
    assert Counter(r["component"] for r in rows) == {1: 4, 2: 4}
    assert all(r["explained"] == 0.5 and r["identity_error"] < 1e-12 for r in rows)
    assert whiten(_embeddings(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(_embeddings(spark, []).limit(0)).count() == 0


def test_whitening_of_huge_entries_stays_exact(spark):
    vectors = [[3e8, 0.0], [-3e8, 1.0], [0.0, 5.0]]
    rows = {r["vec_id"]: int(r["deviation"]) for r in whiten(_embeddings(spark, vectors)).collect()}
    x = [[int(64 * float(np.float32(v))) for v in row] for row in vectors]
    sums = [sum(column) for column in zip(*x, strict=True)]
    assert rows == {i: sum((3 * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for i, row in enumerate(x)}


def _plain_codes(vectors, labels, parts, entries, rounds):
    x = np.floor(1024 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64)
    pieces = np.split(x, parts, axis=1)
    books = [piece[:entries].copy() for piece in pieces]

    def closest():
        squares = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(pieces, books, strict=True)]
        return [s.argmin(axis=1) for s in squares], sum(s.min(axis=1) for s in squares)

    for _ in range(rounds):
        for piece, book, codes in zip(pieces, books, closest()[0], strict=True):
            for entry in set(codes.tolist()):
                book[entry] = piece[codes == entry].sum(axis=0) // (codes == entry).sum()
    codes, errors = closest()
    totals = Counter()
    for label, error in zip(labels, errors.tolist(), strict=True):
        totals[label] += error
    names = ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(x))]
    return {i: (names[i], int(errors[i]), totals[labels[i]]) for i in range(len(x))}, np.stack(books)


@pytest.mark.parametrize("entries, rounds", [(40, 6), (1, 2), (256, 1)])
def test_vector_codes_equal_a_plain_version(spark, entries, rounds, monkeypatch):
    monkeypatch.setattr(vector_codes, "NEAR", 6)
    spread = np.random.default_rng(2)
    centres = spread.normal(size=(30, 8))
    vectors = (centres[spread.integers(0, 30, 600)] + spread.normal(size=(600, 8)) * 0.05).tolist()
    vectors += [vectors[3]] * 50 + [[0.0] * 8] * 5  # Copies and ties.
    labels = [None if i % 3 == 0 else i % 5 for i in range(len(vectors))]
    odd = [None, [None] * 8, [float("nan")] * 8, [1.0]]
    table = _embeddings(spark, vectors + odd, labels + [1] * len(odd))
    compressed, books = compress_vectors(table, 4, entries, rounds)
    want, want_books = _plain_codes(vectors, labels, 4, entries, rounds)
    assert (books == want_books).all()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in code_table(compressed, books).collect()} == want


def test_bounds_spare_distances_once_entries_settle(spark):
    spread = np.random.default_rng(3)
    x = (spread.normal(size=(20, 4)) * 3000).astype(np.int64)[spread.integers(0, 20, 500)] + spread.integers(-40, 40, (500, 4))
    book = vector_codes.Book(x[:20].copy(), np.zeros(20, np.int64))
    near, low = vector_codes.search_all(x, book, 5)
    moved = book.replaced(book.entries + 3)
    again, _, depth = vector_codes.search_near(x, moved, near, low)
    assert (again[:, 0] == vector_codes.search_all(x, moved, 5)[0][:, 0]).all()
    assert (depth == 0).mean() > 0.5


def test_vector_codes_of_empty_tables_and_uneven_vectors(spark):
    empty = code_table(*compress_vectors(_embeddings(spark, []).limit(0)))
    assert empty.count() == 0 and empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(_embeddings(spark, [[1.0, 2.0, 3.0]]))
    far = _embeddings(spark, [[1e30] * 4, [0.0] * 4]).withColumn("label", F.lit(None).cast("int"))
    assert code_table(*compress_vectors(far, rounds=1)).select(F.sum("error")).first()[0] == 0
