"""Data-quality views of the raw rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.timecols import seconds_between, utc_date
from cinerank.functions.validation import REASONS
from cinerank.operators.cleaning import classify_rating_events, dedup_rating_events

LATE_SECONDS = 3600
VERY_LATE_SECONDS = 86400


def source_label(col: str = "source"):
    """The source, with null reported as ``unknown``."""
    return F.coalesce(F.col(col), F.lit("unknown"))


def ingest_quality_report(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Per source: rows, distinct events, redeliveries, rejections by reason and valid rows.

    Distinct events per source come from a first aggregate by (source, event),
    so the whole report is two hash aggregates with map-side combining.
    """
    classified = classify_rating_events(events, movies).select(
        source_label().alias("source"), "event_id", "reason"
    )
    per_event = classified.groupBy("source", "event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
    )
    return (
        per_event.groupBy("source")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("events"),
            *[F.sum(r).alias(r) for r in REASONS],
            F.sum("valid_rows").alias("valid_rows"),
        )
        .select(
            "source",
            "rows",
            "events",
            (F.col("rows") - F.col("events")).alias("redelivered"),
            *REASONS,
            "valid_rows",
        )
    )


def late_event_summary(events: DataFrame) -> DataFrame:
    """Per UTC date of rated_at: events, late (> 1 h) and very late (> 1 day) arrivals, max lateness.

    Each event counts once, at its first delivery.
    """
    first = dedup_rating_events(events).select(
        utc_date("rated_at").alias("rated_date"),
        seconds_between("rated_at", "received_at").alias("lateness"),
    )
    return first.groupBy("rated_date").agg(
        F.count(F.lit(1)).alias("num_events"),
        F.count_if(F.col("lateness") > LATE_SECONDS).alias("late_events"),
        F.count_if(F.col("lateness") > VERY_LATE_SECONDS).alias("very_late_events"),
        F.max("lateness").alias("max_lateness_seconds"),
    )
