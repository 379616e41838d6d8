"""The text operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.byte_bpe import encode_and_decode, encoding_digests
from cinerank.llm.common import read_text_table
from cinerank.llm.exact_dedup import exact_duplicates
from cinerank.llm.line_dedup import drop_repeated_lines
from cinerank.llm.near_dedup import near_duplicates
from cinerank.llm.phrase_index import contamination
from cinerank.llm.quality_model import quality_scores
from cinerank.llm.repeated_spans import remove_repeated_spans
from cinerank.llm.sentence_pieces import encode_pieces, piece_digests
from cinerank.llm.sequence_files import read_sequences, sequence_folder, write_sequences
from cinerank.llm.token_counts import count_tokens
from cinerank.llm.vector_codes import code_table, compress_vectors
from cinerank.llm.whitening import whiten


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of all documents and the texts decoded from them, as digests."""
    docs = read_text_table(spark, tables_dir, "documents")
    return encoding_digests(encode_and_decode(docs, tokenizer_path("byte_bpe_50k.tiktoken")))


def sequence_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as sequence files and read them back."""
    docs = read_text_table(spark, tables_dir, "documents")
    return read_sequences(write_sequences(docs, tokenizer_path("word_bpe_49k.json"), sequence_folder(spark)))


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_text_table(spark, tables_dir, "documents"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 512 tokens."""
    return count_tokens(read_text_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without widely repeated lines, the texts as digests."""
    kept = drop_repeated_lines(read_text_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    docs, labels = (read_text_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_scores(docs, labels)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in all documents."""
    docs, benchmark = (read_text_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_text_table(spark, tables_dir, "documents"), size=4)


def repeated_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without 50-byte strings of earlier ones, the texts as digests."""
    kept = remove_repeated_spans(read_text_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sentence_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents and the texts decoded from them, as digests."""
    docs = read_text_table(spark, tables_dir, "documents")
    return piece_digests(encode_pieces(docs, tokenizer_path("piece_bpe_32k.model")))


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 largest components; ``deviation`` is null where it exceeds a long integer."""
    whitened = whiten(read_text_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as four bytes each, with what that loses."""
    return code_table(*compress_vectors(read_text_table(spark, tables_dir, "embeddings")))
