"""From the raw rating log to the current ratings table R.

The log holds one row per *delivery* of a rating action: redeliveries and
verbatim replays repeat rows, a user re-rates with a new event, a ``remove``
withdraws the rating, and a few rows are malformed.  These operators validate,
deduplicate and resolve it:

* :func:`dedup_rating_events` - one row per event, first delivery time and
  delivery count.
* :func:`quarantine_rating_events` - every invalid delivered row with the
  first rule it breaks.
* :func:`current_ratings` - R: one row per (user, movie) whose latest valid
  event is a ``rate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.joins import broadcast_if_small
from cinerank.functions.ordering import time_then_id_key
from cinerank.functions.validation import (
    rejection_reason,
    row_checks_pass,
    stars_or_removal,
    with_normalized_action,
)

EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "movie_id",
    "rating",
    "action",
    "rated_at",
    "received_at",
    "source",
]


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct movie ids of the catalogue, for validity checks."""
    return movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()


def dedup_rating_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the content of its first delivery, that delivery's
    time, and the number of deliveries.

    Deliveries normally repeat the event verbatim, but a damaged copy may
    differ (a field lost in transit); the earliest delivery is the one kept.
    Deliveries with the same event_id and received_at are copies.
    """
    first = F.col("received_at")
    return events.groupBy("event_id").agg(
        *[F.min_by(c, first).alias(c) for c in ("user_id", "movie_id", "rating", "action", "rated_at")],
        F.min("received_at").alias("received_at"),
        F.min_by("source", first).alias("source"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(*EVENT_COLUMNS, "deliveries")


def flag_known_movies(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``movie_known``: true when the row's movie_id is in the catalogue."""
    known = catalogue_ids(movies).withColumn("movie_known", F.lit(True))
    known = broadcast_if_small(known, bound_rows=movies)
    return events.join(known, on="movie_id", how="left").select(
        *EVENT_COLUMNS, F.coalesce(F.col("movie_known"), F.lit(False)).alias("movie_known")
    )


def classify_rating_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Every delivered row with ``reason``: the first broken rule, null when valid."""
    flagged = with_normalized_action(flag_known_movies(events, movies))
    return flagged.select(*EVENT_COLUMNS, rejection_reason(F.col("movie_known")).alias("reason"))


def quarantine_rating_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Invalid delivered rows, unchanged, with the first rule each breaks."""
    return classify_rating_events(events, movies).where(F.col("reason").isNotNull())


def latest_valid_actions(events: DataFrame) -> DataFrame:
    """Per (user_id, movie_id): the latest row-valid action by (rated_at, event_id).

    ``stars`` is the winning rating, or 0 when the winner is a ``remove``.
    Catalogue membership is checked afterwards on the much smaller per-pair
    result, since it depends only on the movie.  Few pairs are rated twice, so
    actions are dealt out by pair first: collecting them while the log is read
    would take memory for nearly every row and shuffle hardly less.
    """
    key = time_then_id_key()
    return (
        with_normalized_action(events)
        .where(row_checks_pass())
        .select("user_id", "movie_id", "rated_at", "event_id", stars_or_removal().alias("stars"), key.alias("k"))
        .repartition("user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(
            F.max_by("stars", "k").alias("stars"),
            F.max_by("rated_at", "k").alias("rated_at"),
            F.max_by("event_id", "k").alias("event_id"),
        )
    )


def current_ratings(events: DataFrame, movies: DataFrame) -> DataFrame:
    """R: the current rating of every (user, movie) pair.

    Valid events only; for each pair the event with the greatest rated_at
    wins, ties to the greater event_id; a winning ``remove`` leaves no row.
    Arrival order and redeliveries play no part.
    """
    latest = latest_valid_actions(events)
    known = broadcast_if_small(catalogue_ids(movies), bound_rows=movies)
    return (
        latest.where(F.col("stars") > 0)
        .join(known, on="movie_id", how="left_semi")
        .select(
            F.col("user_id"),
            F.col("movie_id").alias("item_id"),
            F.col("stars").cast("double").alias("rating"),
            F.col("rated_at"),
            F.col("event_id"),
        )
    )

