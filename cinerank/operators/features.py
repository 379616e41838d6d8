"""What was known about a user and a movie at the moment of a rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sums over earlier blocks of this length are taken from one total a block.
BLOCK_SECONDS = 3600


def _known_before(rows: DataFrame, changes: DataFrame, key: str, name: str, block_seconds: int) -> DataFrame:
    """Add ``{name}_ratings`` and ``{name}_avg``: ratings of the same ``key`` that were current just before ``at``.

    ``changes`` holds each start of a rating as one more and each end as one
    less.  What lies in earlier blocks of time is summed per block first, so
    one window never spans all rows of a very popular key.
    """
    block = F.floor(F.col("at") / (block_seconds * 1_000_000)).alias("block")
    changes = changes.select(F.col(key), "at", block, "more", "stars")
    totals = changes.groupBy(key, "block").agg(F.sum("more").alias("more"), F.sum("stars").alias("stars"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "block", F.sum("more").over(earlier).alias("more_before"), F.sum("stars").over(earlier).alias("stars_before"))
    same_block = Window.partitionBy(key, "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    asked = rows.withColumn("block", block)
    ends = changes.where("more < 0")
    within = (
        asked.unionByName(ends, allowMissingColumns=True)
        .withColumn("more_within", F.sum("more").over(same_block))
        .withColumn("stars_within", F.sum("stars").over(same_block))
        .where("more > 0")
    )
    number = F.coalesce("more_before", F.lit(0)) + F.coalesce("more_within", F.lit(0))
    stars = F.coalesce("stars_before", F.lit(0.0)) + F.coalesce("stars_within", F.lit(0.0))
    return within.join(totals, [key, "block"]).select(
        *rows.columns, number.alias(f"{name}_ratings"), F.when(number > 0, stars / number).alias(f"{name}_avg")
    )


def point_in_time_features(history: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Every rating of a history with its user's and its movie's number and mean of ratings just before it.

    ``history`` gives each rating the period ``valid_from`` to ``valid_to`` in
    which it was current.  Ratings of the same moment do not see each other,
    and nothing later than a rating changes its features.  Without earlier
    ratings the number is 0 and the mean null.
    """
    starts = history.select(
        "event_id", "user_id", "item_id", "rating", F.unix_micros("valid_from").alias("at"),
        F.lit(1).cast("long").alias("more"), F.col("rating").alias("stars"),
    )
    ends = history.where("valid_to IS NOT NULL").select(
        "user_id", "item_id", F.unix_micros("valid_to").alias("at"), F.lit(-1).cast("long").alias("more"), (-F.col("rating")).alias("stars")
    )
    changes = starts.select(ends.columns).unionByName(ends)
    seen = _known_before(starts, changes, "item_id", "item", block_seconds)
    seen = _known_before(seen, changes, "user_id", "user", block_seconds)
    return seen.select(
        "event_id", "user_id", "item_id", "rating", F.timestamp_micros("at").alias("rated_at"),
        "user_ratings", "user_avg", "item_ratings", "item_avg",
    )
