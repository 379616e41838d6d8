"""Text operators on small rows against plain Python versions; the odd texts are made up for these tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.llm import near_dedup
from cinerank.functions.components import components
from cinerank.llm.byte_bpe import encode_and_decode
from cinerank.llm.chat_format import conversation_digests, escape, format_windows, read_turns, unescape
from cinerank.llm.exact_dedup import exact_duplicates
from cinerank.llm.line_dedup import drop_repeated_lines
from cinerank.llm.near_dedup import near_duplicates
from cinerank.llm.phrase_index import contamination, phrase_matches
from cinerank.llm.quality_model import _smallest_hashes, fit_additive_model, quality_scores
from cinerank.llm.repeated_spans import remove_repeated_spans
from cinerank.llm.sequence_files import SequenceFile, SequenceWriter, read_sequences, sequence_folder, write_sequences
from cinerank.llm.token_counts import count_in_chunks, count_tokens
from cinerank.llm.words import load_tokenizer

WORDS = "the river runs past old stone houses while children watch small boats drift slowly toward open sea".split()
LINE = "This line is repeated in a good many of the documents here."


def _texts() -> list[str | None]:
    dice = random.Random(7)
    prose = [" ".join(dice.choices(WORDS, k=dice.choice((3, 30, 120)))) for _ in range(12)]
    odd = [None, "", " \n\t ", "a", "a" * 3000, "  two  spaces\n\n\nand lines ", "naïve 日本 <|endoftext|> \x00 \x1c end"]
    edited = prose[1].replace("river", "stream", 1)
    return [*prose, *odd, prose[0], prose[0] + " ", edited, *(f"{t}\n  {LINE.upper()} \n{t}" for t in prose[:6])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x", i) for i, t in enumerate(_texts())]
    # The further columns carry names that operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, count int").repartition(3)


@pytest.fixture(scope="module")
def plain():
    return {i * 3: t or "" for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return folder


def _rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(docs, plain):
    groups = {}
    for i, t in plain.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i))
    rows = _rows(exact_duplicates(docs))
    assert len(rows) == len(plain)
    for text, members in groups.items():
        for _, i in members:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (min(members)[1], len(members), min(members)[1] == i)
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_byte_bpe_matches_library_and_decodes(docs, plain, tokenizers):
    import tiktoken

    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for i, row in _rows(encode_and_decode(docs, path)).items():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(plain[i])
        assert bytes(row.decoded).decode() == plain[i]


def test_byte_bpe_of_long_words_takes_little_time(spark, tokenizers):
    import tiktoken

    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    dice = random.Random(9)
    words = ["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (255, 256, 257, 100_000)] + ["\u00e9" * 200]
    table = spark.createDataFrame([(i, w) for i, w in enumerate(words * 2)], "doc_id long, text string")
    rows = encode_and_decode(table, path).collect()  # Repeated rows give repeated rows.
    assert len(rows) == 2 * len(words)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(words[row.doc_id % len(words)])


def test_token_counts_also_in_chunks(docs, plain, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = load_tokenizer(path)
    rows = _rows(count_tokens(docs, path, limit=100, chunk=50, overlap=5))
    for i, text in plain.items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len(text.encode()), n, n > 100)
        assert count_in_chunks(text, library, 9, 2) == n


def test_sequence_files_round_trip(spark, docs, plain, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library, start = load_tokenizer(path), 0
    rows = _rows(read_sequences(write_sequences(docs, path, sequence_folder(spark), length=16)))
    for i, text in sorted(plain.items()):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_any_sequence_is_read_by_its_number(spark, docs, plain, tokenizers, monkeypatch):
    monkeypatch.setattr("cinerank.llm.sequence_files.BATCH_ROWS", 8)
    path, length = os.path.join(tokenizers, "word_bpe_49k.json"), 16
    library = load_tokenizer(path)
    ids = [x for _, t in sorted(plain.items()) for x in (*library.encode(t, add_special_tokens=False).ids, 1)]
    folder, kind = sequence_folder(spark), pa.uint16()
    writer = SequenceWriter(f"{folder}/one", length, kind)
    for some in np.array_split(np.array(ids), 7):
        writer.add(pa.array([0]), some, np.array([0, len(some)]))
    writer.close()
    file = SequenceFile(f"{folder}/one")
    assert len(file) == -(-len(ids) // length) > 2 * 8
    for n in reversed(range(len(file))):
        found, mask = file[n]
        expected = ids[n * length : (n + 1) * length]
        assert found.to_pylist()[: len(expected)] == expected and len(found) == length
        assert mask.to_pylist() == [k < len(expected) for k in range(length)]
    with pytest.raises(IndexError):
        file[len(file)]


def test_repeated_lines_stay_in_the_last_document(docs, plain):
    rows = _rows(drop_repeated_lines(docs, min_docs=5, batches=3))
    last = max(plain)
    for i, text in plain.items():
        kept = [x for x in text.split("\n") if x.strip().lower() != LINE.lower() or i == last]
        assert (rows[i].n_lines, rows[i].text) == (text.count("\n") + 1, "\n".join(kept))


def test_repeated_spans(docs, plain):
    seen, rows = set(), _rows(remove_repeated_spans(docs, length=20))
    for i, text in sorted(plain.items()):
        raw = text.encode()
        strings = [raw[s : s + 20] for s in range(len(raw) - 19)]
        gone = {k for s, x in enumerate(strings) if x in seen for k in range(s, s + 20)}
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert (rows[i].n_removed, rows[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))
        seen.update(strings)


def test_near_duplicates(docs, plain):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t.replace("\x1c", "-")) for i, t in plain.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = _rows(near_duplicates(docs, size=4))
    assert {i: r.component_id for i, r in rows.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in rows.items())


def _near_copies(n: int, words: int, changed: int, seed: int) -> list[str]:
    """Made-up texts of numbered words, each with ``changed`` of them replaced."""
    dice = random.Random(seed)
    texts = []
    for k in range(n):
        text = [f"w{seed}x{i}" for i in range(words)]
        for i in dice.sample(range(words), changed):
            text[i] = f"own{seed}x{k}x{i}"
        texts.append(" ".join(text))
    return texts


def test_large_groups_of_near_copies_are_dealt_into_small_cells(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 16)
    largest, read = [], near_dedup._cells
    texts = [*_near_copies(300, 100, 2, 1), *_near_copies(100, 100, 2, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def measured(members):
        cells = read(members)
        largest.append(cells.groupBy("cell").count().agg(F.max("count")).first()[0] or 0)
        return cells

    monkeypatch.setattr(near_dedup, "_cells", measured)
    found = _rows(near_duplicates(docs, size=1))
    assert {i: r.component_id for i, r in found.items()} == {i: 0 if i < 300 else 300 for i in range(400)}
    first = near_dedup._neighbours(spark.range(400).select(F.col("id").alias("doc_id"), F.lit(1).cast("long").alias("node")))
    largest.append(first.groupBy("cell").count().agg(F.max("count")).first()[0])
    assert max(largest) <= 16 * 2 + 2 * near_dedup.LEADERS


def test_alike_texts_without_links_are_not_paired(spark, monkeypatch):
    """Pages of one template resemble each other in a chain, but only those that meet in a cell are compared."""
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 16)
    copied, link = [], near_dedup._link_candidates

    def measured(candidates, *rest):
        copied.append(candidates.groupBy("cell").count().agg(F.max("count")).first()[0])
        return link(candidates, *rest)

    monkeypatch.setattr(near_dedup, "_link_candidates", measured)
    texts = [*_near_copies(200, 200, 18, 3), *_near_copies(1, 200, 0, 4)]
    texts.append(texts[7].replace("w3x", "other", 3))
    found = _rows(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=1))
    assert {i: r.component_id for i, r in found.items()} == {**{i: i for i in range(201)}, 201: 7}
    assert max(copied) <= 2 * 16 * 2


def test_pairs_at_the_limit_are_found_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 4)
    monkeypatch.setattr(near_dedup, "LEADERS", 1)
    dice, texts = random.Random(5), _near_copies(240, 200, 18, 5)
    for k in range(60):
        words = texts[k].split()
        for i in dice.sample(range(200), 22):
            words[i] = f"new{k}x{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(near_duplicates(docs, size=1))
    assert sum(found[240 + k].component_id == found[k].component_id for k in range(60)) >= 59


def test_trees_needed_grow_with_depth():
    for depth in range(1, 11):
        trees = near_dedup.trees_needed(depth, 80, 0.99)
        assert 1 - (1 - 0.8**depth) ** trees >= 0.99 > 1 - (1 - 0.8**depth) ** (trees - 1)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain.unionByName(spark.createDataFrame([(99, 98)], "a long, b long"))).collect()
    assert {r.id: r.component for r in found} == {**dict.fromkeys(range(1, 41), 1), 98: 98, 99: 98}


def test_contamination(spark):
    passage = " ".join(WORDS[:12])
    docs = spark.createDataFrame(
        [(1, f"Before, {passage.upper()}! after"), (2, " ".join(WORDS[:9])), (3, "so it: Short item."), (4, None), (5, "")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([("b", passage), ("a", passage), ("c", "short ITEM"), ("d", None)], "item_id string, text string")
    rows = _rows(contamination(docs, items))
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in rows.items()} == {
        1: (14, 12, ["a", "b"]), 2: (9, 0, []), 3: (4, 2, ["c"]), 4: (0, 0, []), 5: (0, 0, [])
    }


def _plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_plain_search(spark):
    dice = random.Random(11)
    texts = [" ".join(dice.choices(WORDS[:3], k=dice.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "The, RIVER; runs\tpast é", "river " * 40_000 + "runs"]
    # The further columns carry names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, words string, start int")
    items = [(f"i{k}", " ".join(dice.choices(WORDS[:3], k=dice.choice((2, 5, 7, 9))))) for k in range(25)] + [("same", "river runs"), ("again", "river runs")]
    rows = _rows(contamination(docs, spark.createDataFrame(items, "item_id string, text string"), size=6))
    windows = {}
    for item, text in items:
        w = text.split()
        for k in range(max(1, len(w) - 5)):
            windows.setdefault(tuple(w[k : k + 6]), set()).add(item)
    for i, text in enumerate(texts):
        words, hit, found = _plain_words(text), set(), set()
        for k in range(len(words)):
            for size in range(1, 7):
                if k + size <= len(words) and (some := windows.get(tuple(words[k : k + size]))):
                    hit.update(range(k, k + size))
                    found |= some
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) == (len(words), len(hit), sorted(found))


def test_phrases_are_found_in_proximity(spark):
    dice, slop = random.Random(5), 2
    texts = [" ".join(dice.choices(WORDS[:9], k=dice.randint(0, 25))) for _ in range(80)] + ["", "runs past old", "river past runs"]
    phrases = [tuple(dice.sample(WORDS[:9], k=dice.choice((1, 2, 3, 4)))) for _ in range(12)] + [("river", "runs", "past")]
    counts = Counter(w for t in texts for w in t.split())
    expected = set()
    for phrase in set(phrases):
        anchor = min(range(len(phrase)), key=lambda k: (counts[phrase[k]], k))
        for i, text in enumerate(texts):
            words = text.split()
            for start in (p - anchor for p, w in enumerate(words) if w == phrase[anchor]):
                near = (words[max(0, start + k - slop) : max(0, start + k + slop + 1)] for k in range(len(phrase)))
                if all(w in some for w, some in zip(phrase, near, strict=True)):
                    expected.add((i, start, phrase, start >= 0 and tuple(words[start : start + len(phrase)]) == phrase))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = spark.createDataFrame([(list(p),) for p in set(phrases)], "phrase array<string>")
    found = [(r.doc_id, r.start, tuple(r.phrase), r.exact) for r in phrase_matches(docs, wanted, slop).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(start < 0 for _, start, _, _ in expected) and any(not exact for *_, exact in expected)
    assert {r[:3] for r in expected if r[3]} == {(r.doc_id, r.start, tuple(r.phrase)) for r in phrase_matches(docs, wanted).collect()}


def test_quality_model_learns_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000], rounds=60)
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert fit_additive_model(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_on_held_out_documents(spark, medium_tables):
    docs, labels = (spark.read.parquet(f"{medium_tables}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_escaping_is_reversible():
    for text in ("", "\\", r"\### Assistant: </turn> ok", "###</turn>\\\\###", "a\n### b: c</turn>\n"):
        assert unescape(escape(text)) == text
        assert read_turns(f"### user: {escape(text)}</turn>\n") == [("user", text)]


def test_chat_windows(spark, tokenizers):
    said = [("system", "Be kind."), *((("user", "assistant")[k % 2], f"{k} " + " ".join(WORDS)) for k in range(40))]
    turns = spark.createDataFrame([(5, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn int, role string, text string")
    windows = format_windows(turns, os.path.join(tokenizers, "byte_bpe_50k.json"), budget=200, history=40).cache()
    parts = windows.orderBy("window").collect()
    assert len(parts) > 3 and all(w.n_tokens <= 200 for w in parts)
    assert all(w.text.startswith("### system: Be kind.") for w in parts) and all(w.n_repeated > 1 for w in parts[1:])
    row, learned = conversation_digests(windows).first(), "".join(t for r, t in said if r == "assistant")
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
    assert (row.n_turns, row.loss_sha256) == (len(said), hashlib.sha256(learned.encode()).hexdigest())


def test_chat_windows_keep_their_budget_as_written(spark, tokenizers):
    """Turns full of marks grow when escaped, and one is longer than a window."""
    dice, path = random.Random(3), os.path.join(tokenizers, "byte_bpe_50k.json")
    library, budget = load_tokenizer(path), 300
    # The texts are made up to hold the template's own marks.
    said = [("system", r"Be \ kind ###"), *((("user", "assistant")[k % 2], " ".join(dice.choices([*WORDS, "###", "</turn>", "\\\\"], k=dice.randint(0, 60)))) for k in range(2500))]
    said[100] = ("assistant", "sea " * 400)
    said[200] = ("user", "sea " * 250)
    columns = "conv_id long, turn int, role string, text string, window int"
    rows = [(5, i, r, t, 0) for i, (r, t) in enumerate(said)]
    odd = [(None, 0, "user", "x", 0), (6, None, None, None, 0), (6, 1, "assistant", "same", 0), (6, 1, "assistant", "same", 0)]
    windows = format_windows(spark.createDataFrame(rows + odd, columns), path, budget=budget, history=50).cache()
    parts = windows.where("conv_id = 5").orderBy("window").collect()
    sizes = [len(library.encode(w.text, add_special_tokens=False).ids) for w in parts]
    assert sizes == [w.n_tokens for w in parts]
    assert [w.window for w, size in zip(parts, sizes, strict=True) if size > budget] == [101]
    assert np.mean(np.minimum(sizes, budget)) > 0.8 * budget
    assert [turn for w in parts for turn in read_turns(w.text)[w.n_repeated :]] == said
    digests = {r.conv_id: r for r in conversation_digests(windows).collect()}
    learned = "".join(t for r, t in said if r == "assistant")
    assert (digests[5].loss_chars, digests[5].formatted_chars) == (len(learned), sum(len(w.text) for w in parts))
    assert digests[5].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert (digests[6].n_turns, digests[6].loss_chars, set(digests)) == (3, 8, {5, 6})


def test_training_sample_has_the_smallest_hashes(spark):
    known = spark.range(3000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    measures = spark.range(0, 3000, 7).selectExpr("id AS doc_id", "id AS size")
    every = known.join(measures, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    for n in (1, 20, 400, 5000):
        assert _smallest_hashes(known, measures, n).equals(every.head(n))


def test_empty_tables(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bpe, counts = (os.path.join(tokenizers, f"byte_bpe_50k.{end}") for end in ("tiktoken", "json"))
    for result in (
        exact_duplicates(none), drop_repeated_lines(none), remove_repeated_spans(none), near_duplicates(none),
        contamination(none, items), quality_scores(none, labels), encode_and_decode(none, bpe), count_tokens(none, counts),
        read_sequences(write_sequences(none, counts, sequence_folder(spark))),
        format_windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), counts),
    ):
        assert result.count() == 0
