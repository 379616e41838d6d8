"""Ingestion of uploaded rating files, incremental and restartable.

Each run parses only files not yet committed, writes every parsed line once
under its batch folder (split by status into accepted ratings and rejected
lines), and then commits by appending the file names with the batch id to a
manifest.  Readers only see committed
batches, so a run that stops half-way leaves nothing visible; the next run
writes folders of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.sources import csv_files
from cinerank.sources.tables import read_rating_csv_lines
from cinerank.storage import new_work_dir

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def _manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/_manifest"
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    except Exception as exc:  # a first run has no manifest yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def ingest_new_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> int | None:
    """Ingest the files of ``lines`` not yet committed under ``out_dir``; return the batch id or None."""
    manifest = _manifest(spark, out_dir)
    last = manifest.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else int(last) + 1
    pending = lines.join(manifest.select("file_name"), "file_name", "left_anti")
    new_files = pending.select("file_name").distinct()
    if new_files.isEmpty():
        return None
    run_id = "r" + uuid.uuid4().hex  # a letter first keeps the folder value a string when read back
    parsed = csv_files.parse_rating_lines(pending).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )
    parsed.write.partitionBy("status").mode("errorifexists").parquet(
        f"{out_dir}/lines/batch_id={batch_id}/run_id={run_id}"
    )
    new_files.select(
        "file_name", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(run_id).alias("run_id")
    ).write.mode("append").parquet(f"{out_dir}/_manifest")
    return batch_id


def _committed(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    # One row per committed run; broadcast.
    runs = _manifest(spark, out_dir).select("batch_id", "run_id").distinct()
    lines = spark.read.parquet(f"{out_dir}/lines").where(F.col("status") == status)
    return lines.join(F.broadcast(runs), ["batch_id", "run_id"], "left_semi")


def read_ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted ratings of every committed ingestion run under ``out_dir``."""
    return csv_files.accepted_ratings(_committed(spark, out_dir, "accepted"))


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines, with their reason, of every committed ingestion run under ``out_dir``."""
    return csv_files.rejected_lines(_committed(spark, out_dir, "rejected"))


def ingest_rating_files_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every uploaded file not yet ingested under ``out_dir`` and return all ingested ratings."""
    out = out_dir or new_work_dir(spark, "ingested_files")
    ingest_new_files(spark, read_rating_csv_lines(spark, tables_dir), out)
    return read_ingested_ratings(spark, out).select(
        "file_name", "line_no", "user_id", "item_id", "rating", "uploaded_at"
    )


def rating_file_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: header order, header check, data lines, accepted and rejected."""
    return csv_files.rating_file_summary(read_rating_csv_lines(spark, tables_dir))


def quarantine_rating_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the uploaded files that cannot be loaded, with the first rule it breaks."""
    return csv_files.rejected_lines(csv_files.parse_rating_lines(read_rating_csv_lines(spark, tables_dir)))
