"""Find benchmark passages in training text with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, materialize

_UPPER = "".join(map(chr, range(0x41, 0x5B)))
_BREAKS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def split_words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and anything outside ASCII, with A-Z lower-cased."""
    spaced = F.translate(text, _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.array_remove(F.split(spaced, " "), "")


def benchmark_phrases(benchmark: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, phrase``: every run of ``size`` words of each item, or all words of a shorter one."""
    words = benchmark.select(
        F.col(id_col).cast("string").alias("item_id"), split_words(F.coalesce(text_col, F.lit(""))).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return (
        words.select("item_id", "words", F.explode(starts).alias("first"))
        .select("item_id", F.slice("words", F.col("first"), size).alias("phrase"))
        .distinct()
    )


def phrase_matches(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where phrases occur in documents, word for word or nearly.

    ``docs`` holds ``doc_id, text`` and ``phrases`` distinct arrays ``phrase``.
    Term counts over all documents give the two rarest terms of each phrase.
    The index stores positions of these terms only.  A phrase's start follows
    from each position of its rarest term; it is a match where the second
    rarest term stands at its own distance, give or take ``slop`` words.  Only
    documents with such matches are read again to compare all words.

    With ``slop``, the rarest term fixes where the phrase starts, be it before
    the first word, and every other term stands within ``slop`` words of its place.

    Returns ``doc_id, start, phrase, exact``, where ``exact`` tells matches word for word.
    """
    words = docs.select("doc_id", split_words(F.col("text")).alias("words"))
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    counts = words.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").count()

    ranked = (
        phrases.select("phrase", F.posexplode("phrase").alias("at", "term"))
        .join(counts, "term")
        .groupBy("phrase")
        .agg(F.array_sort(F.collect_list(F.struct("count", "at", "term"))).alias("terms"))
        # A phrase with a term that no document has cannot occur.
        .where(F.size("terms") == F.size("phrase"))
        .select(
            "phrase",
            F.col("terms")[0].alias("rarest"),
            F.coalesce(F.try_element_at("terms", F.lit(2)), F.col("terms")[0]).alias("next"),
        )
    )
    ranked = materialize(ranked, "ranked-phrases")
    wanted = ranked.select(F.explode(F.array("rarest.term", "next.term")).alias("term")).distinct()
    postings = materialize(
        words.select("doc_id", F.posexplode("words").alias("pos", "term")).join(wanted, "term"), "postings"
    )

    starts = ranked.join(postings, F.col("rarest.term") == F.col("term")).select(
        "doc_id",
        "phrase",
        (F.col("pos") - F.col("rarest.at")).alias("start"),
        F.col("next.term").alias("term"),
        F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift"),
        F.col("next.at").alias("at"),
    )
    both = (
        starts.withColumn("pos", F.col("start") + F.col("at") + F.col("shift"))
        .join(postings, ["doc_id", "term", "pos"])
        .where(F.col("start") >= -slop)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "phrase")).alias("found"))
    )
    compared = docs.join(both, "doc_id").select("doc_id", split_words(F.col("text")).alias("words"), "found")

    def all_near(start: Column, phrase: Column) -> Column:
        def near(term: Column, at: Column) -> Column:
            first = F.greatest(F.lit(0), start + at - slop)
            return F.array_contains(F.slice("words", first + 1, start + at + slop - first + 1), term)

        return ~F.array_contains(F.transform(phrase, near), False)

    def match(x: Column) -> Column:
        start, phrase = x["start"], x["phrase"]
        exact = (start >= 0) & (F.slice("words", F.greatest(F.lit(0), start) + 1, F.size(phrase)) == phrase)
        near = all_near(start, phrase) if slop else exact
        return F.struct(start.alias("start"), phrase.alias("phrase"), exact.alias("exact"), near.alias("near"))

    matches = compared.select("doc_id", F.explode(F.transform("found", match)).alias("match"))
    return matches.where("match.near").select("doc_id", "match.start", "match.phrase", "match.exact")


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the (start, end) spans."""

    def step(acc: Column, x: Column) -> Column:
        new = F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], acc["end"]))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(acc["end"], x["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])


def contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How much of each document repeats ``size`` consecutive words of a benchmark item.

    Words are compared with A-Z lower-cased and without punctuation.  An item
    of fewer words counts where all of it occurs.

    Returns ``doc_id, n_words, n_hit, item_ids, contaminated``, one row per
    input row; ``n_hit`` counts the words inside any match and ``item_ids``
    lists the items found, sorted as strings.  Documents and items without
    words match nothing.  Ids of documents are expected to be unique.
    """
    texts = id_and_text(docs, id_col, text_col)
    phrases = materialize(benchmark_phrases(benchmark, size), "benchmark-phrases")
    found = (
        phrase_matches(texts, phrases.select("phrase").distinct())
        .join(phrases, "phrase")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.size("phrase")).alias("end"))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
        .select("doc_id", _covered(F.col("spans")).alias("n_hit"), "item_ids")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        texts.select("doc_id", F.size(split_words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
        )
    )
