"""Declared schemas and readers for the raw input tables.

Every table is read with its schema spelled out, so a reader never runs a
schema-inference pass and a drifted file fails at the scan instead of deep in
a job.  Column pruning and filters reach the Parquet scan unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

RATING_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

REC_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("num_recs", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

REC_IMPRESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("shown_at", T.TimestampType()),
    ]
)

REC_CLICKS_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("clicked_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "rating_events": RATING_EVENTS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_csv_lines": RATING_CSV_LINES_SCHEMA,
    "rec_requests": REC_REQUESTS_SCHEMA,
    "rec_impressions": REC_IMPRESSIONS_SCHEMA,
    "rec_clicks": REC_CLICKS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rating log."""
    return read_table(spark, tables_dir, "rating_events")


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie catalogue."""
    return read_table(spark, tables_dir, "movies")


def read_rating_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded rating files, one row per line."""
    return read_table(spark, tables_dir, "rating_csv_lines")


def read_rec_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for recommendation lists."""
    return read_table(spark, tables_dir, "rec_requests")
