"""Active raters over any set of days, from one stored summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.timecols import utc_date
from cinerank.functions.validation import ACT
from cinerank.operators.history import valid_deliveries

#: Distinct counts are kept in sketches of 2 ** 14 registers: a standard error below 1%.
SKETCH_BITS = 14


def daily_summaries(events: DataFrame, movies: DataFrame) -> DataFrame:
    """``rated_date, num_ratings, users, movies``: valid ratings of each UTC day and sketches of who rated what.

    An event counts once, as its earliest valid delivery says.  Summaries of
    any days can be combined without the log.
    """
    firsts = [F.min_by(c, "received_at").alias(c) for c in ("user_id", "movie_id", "rated_at", ACT)]
    rated = valid_deliveries(events, movies).groupBy("event_id").agg(*firsts).where(F.col(ACT) == "rate")
    return rated.groupBy(utc_date("rated_at").alias("rated_date")).agg(
        F.count("*").alias("num_ratings"),
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"),
        F.hll_sketch_agg("movie_id", F.lit(SKETCH_BITS)).alias("movies"),
    )


def active_windows(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Ratings, raters and rated movies of the last days up to each day that has a summary."""
    days = summaries.select(F.col("rated_date").alias("end_date"))
    window = F.explode(F.array(*map(F.lit, lengths))).alias("window_days")
    ends = summaries.select("*", window).select(
        "*", F.explode(F.expr("transform(sequence(0, window_days - 1), n -> date_add(rated_date, n))")).alias("end_date")
    )
    return (
        ends.join(days, "end_date")
        .groupBy("end_date", "window_days")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("num_users"),
            F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("num_movies"),
        )
    )
