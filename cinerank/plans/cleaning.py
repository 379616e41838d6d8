"""Jobs that clean the raw rating log and report on its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import cleaning, features, history, quality
from cinerank.plans.common import current_ratings_of, write_table
from cinerank.sources.tables import read_movies, read_rating_csv_lines, read_rating_events
from cinerank.storage import materialize


def current_ratings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build R from the rating log and write it, rows ordered by (user_id, item_id) in each file.

    Without ``out_dir`` the session's written R is returned (built on first use).
    """
    ratings = current_ratings_of(spark, tables_dir)
    if out_dir is None:
        return ratings
    return write_table(ratings, "current_ratings", out_dir, ["user_id", "item_id"])


def quarantine_rating_events_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every invalid delivered row with the first rule it breaks."""
    rejected = cleaning.quarantine_rating_events(read_rating_events(spark, tables_dir), read_movies(spark, tables_dir))
    return write_table(rejected, "quarantine", out_dir)


def dedup_rating_events_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log reduced to one row per event."""
    events = cleaning.dedup_rating_events(read_rating_events(spark, tables_dir))
    return write_table(events, "dedup_rating_events", out_dir, ["event_id"])


def ingest_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, distinct events, redeliveries, rejections by reason and valid rows."""
    return quality.ingest_quality_report(read_rating_events(spark, tables_dir), read_movies(spark, tables_dir))


def late_event_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date of rating: events, late (> 1 h) and very late (> 1 day) first deliveries, and the largest lateness."""
    return quality.late_event_summary(read_rating_events(spark, tables_dir))


def rating_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every rating with the period in which it was current, to rebuild the ratings as of any moment."""
    periods = history.rating_history(read_rating_events(spark, tables_dir), read_movies(spark, tables_dir))
    return write_table(periods, "rating_history", out_dir, ["user_id", "item_id", "valid_from"])


def rater_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new raters that still rate in later months."""
    return history.rater_retention(read_rating_events(spark, tables_dir), read_movies(spark, tables_dir))


def merge_rating_sources_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current ratings of the log and the uploaded files together, ready for training."""
    merged = history.merge_rating_sources(
        read_rating_events(spark, tables_dir), read_movies(spark, tables_dir), read_rating_csv_lines(spark, tables_dir)
    )
    return write_table(merged, "merged_ratings", out_dir, ["user_id", "item_id"])


def point_in_time_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every rating with what was known about its user and its movie just before it."""
    periods = materialize(history.rating_history(read_rating_events(spark, tables_dir), read_movies(spark, tables_dir)), "history")
    return write_table(features.point_in_time_features(periods), "point_in_time_features", out_dir, ["event_id"])
