"""Turn raw documents into a tokenized training corpus, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps; the last one returns token ids.  Rows are told apart by a key of their
own, so null and repeated ids lose or save no document.  Stages are written as Parquet and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.byte_bpe import encode_and_decode
from cinerank.llm.common import materialize, read_text_table
from cinerank.llm.exact_dedup import exact_duplicates
from cinerank.llm.jobs import tokenizer_path
from cinerank.llm.near_dedup import near_duplicates
from cinerank.llm.phrase_index import contamination
from cinerank.llm.quality_model import quality_scores


#: The key that tells rows apart from the first stage to the last is marked with this in the schema, which Parquet keeps.
KEY_MARK = {"tells_rows_apart": True}


def row_key(docs: DataFrame) -> str | None:
    """The name of the column that tells rows apart, if the rows have one."""
    return next((field.name for field in docs.schema.fields if field.metadata == KEY_MARK), None)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a unique key, and the name of its column, which is none of the table's own.

    The first row of each id has the id itself as its key, so that of equal
    documents the one with the smallest id stays.  Other rows are numbered
    once, in a written copy, and have keys above all ids.  Rows that have such
    a key already keep it.
    """
    key = row_key(docs)
    if key:
        return docs, key
    taken = {name.lower() for name in docs.columns}
    key, number = (next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n not in taken) for name in ("row_key", "row_number"))
    own = F.col("doc_id").cast("long")
    ids = docs.select(own.alias("id")).groupBy("id").count()
    if ids.where("id IS NULL OR count > 1").isEmpty():
        return docs.select("*", own.alias(key, metadata=KEY_MARK)), key
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    last = rows.agg(F.max(own)).first()[0] or 0
    value = F.col(number)
    if last < 1 << 62:  # There is room above the ids.
        firsts = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(number).alias(number)).select(number)
        others = rows.select(number).join(firsts, number, "left_anti").withColumn(key, F.col(number) + (last + 1))
        rows = rows.join(others, number, "left")
        value = F.coalesce(key, own)
    return rows.select(*(F.col(f"`{name}`") for name in docs.columns), value.alias(key, metadata=KEY_MARK)), key


def _only(docs: DataFrame, key: str, decisions: DataFrame) -> DataFrame:
    """The rows whose keys remain in ``decisions``, there named ``doc_id``."""
    return docs.join(decisions.select(F.col("doc_id").alias(key)), key, "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the table ``labels``."""
    docs, key = with_row_keys(docs)
    labels = read_text_table(spark, sf_dir, "labels").select("doc_id", "quality")
    labels = labels.join(docs.select("doc_id", F.col(key).alias("key")), "doc_id").select(F.col("key").alias("doc_id"), "quality")
    return _only(docs, key, quality_scores(docs, labels, id_col=key).where("predicted = 1"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs, key = with_row_keys(docs)
    return _only(docs, key, exact_duplicates(docs, id_col=key).where("kept"))


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs, key = with_row_keys(docs)
    return _only(docs, key, near_duplicates(docs, id_col=key).where("kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the table ``benchmark``."""
    docs, key = with_row_keys(docs)
    found = contamination(docs, read_text_table(spark, sf_dir, "benchmark"), id_col=key)
    return _only(docs, key, found.where("NOT contaminated"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    encoded = encode_and_decode(docs, tokenizer_path("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_version),
    ("decontamination", drop_benchmark_text),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
