"""Approximate statistics with stated error bounds, for very large tables.

All of them are mergeable sketches computed as ordinary aggregates: each task
builds a partial sketch, partial sketches are merged after the shuffle, so a
hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.profiling import user_stats

# HyperLogLog++ relative standard deviation: 1% sd, so 4% is four sigmas.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Least number of counters kept by the frequent-items sketch; its count error is
# under four times rows / counters, so a smaller asked-for error takes more.
FREQUENT_ITEMS_TRACKED = 65_536


def approx_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users and items (HyperLogLog++); 0 on empty input."""
    return ratings.agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("num_users"),
        F.approx_count_distinct("item_id", DISTINCT_RSD).alias("num_items"),
    )


def approx_item_medians(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Per item with at least ``min_ratings`` rows: exact count and an approximate median rating.

    The median is always one of the item's ratings (a quantile summary, not
    an interpolation).
    """
    med = (
        ratings.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("num_ratings"),
            F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_rating"),
        )
        .where(F.col("num_ratings") >= min_ratings)
    )
    return med.select("item_id", "num_ratings", F.col("median_rating").cast("double"))


def approx_popular_items(ratings: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of the rows, with estimated counts, in one pass.

    A frequent-items sketch estimates counts within ``error * N``; items are
    kept when the estimate reaches ``(support - error) * N``, so every item at
    ``support`` is reported and none far below it.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    max_items = int(1.0 / (support - error)) + 1
    tracked = max(FREQUENT_ITEMS_TRACKED, math.ceil(4 / error))
    top = ratings.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(item_id, {max_items}, {tracked})").alias("top")
    )
    return (
        top.select("n", F.explode("top").alias("t"))
        .select(
            "n", F.col("t.item").cast("bigint").alias("item_id"), F.col("t.count").cast("bigint").alias("est_count"))
        .where(F.col("est_count") >= F.lit(support - error) * F.col("n"))
        .drop("n")
    )


def approx_user_activity_quantiles(ratings: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of ratings per user; no rows when there are no users."""
    qs = [float(q) for q in quantiles]
    stats = user_stats(ratings)
    values = stats.agg(
        F.percentile_approx("num_ratings", qs, QUANTILE_ACCURACY).alias("v")
    )
    return values.where(F.col("v").isNotNull()).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                F.col("v").cast("array<bigint>").alias("value"),
            )
        )
    )

