"""Profiles of a ratings table (``user_id, item_id, rating``).

Totals that feed a share (percentages, histogram ranges) come from scalar
subqueries (``DataFrame.scalar()``): Spark evaluates them once, merges those
over the same input, and no row or value passes through the Python driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Activity bands by number of ratings per user, inclusive; None = no upper bound.
DEFAULT_TIERS: tuple[tuple[str, int, int | None], ...] = (
    ("light", 1, 20),
    ("moderate", 21, 50),
    ("active", 51, 100),
    ("super_active", 101, None),
)


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def discrete_median(col: str) -> Column:
    """Smallest value whose cumulative share reaches one half (an actual value, never interpolated)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def preview_ratings(ratings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest (user_id, item_id), in that order."""
    return ratings.select("user_id", "item_id", "rating").orderBy("user_id", "item_id").limit(n)


def record_count(ratings: DataFrame) -> DataFrame:
    """Number of rows."""
    return ratings.agg(F.count(F.lit(1)).alias("num_ratings"))


def num_distinct(ratings: DataFrame, column: str) -> DataFrame:
    """One row: how many different values ``column`` has.

    Counting two columns in one aggregate would shuffle every row twice; alone,
    a column's repeated values collapse before the shuffle.
    """
    values = ratings.where(F.col(column).isNotNull()).select(column).distinct()
    return values.agg(F.count("*").alias("n"))


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Exact numbers of distinct users and items."""
    items = num_distinct(ratings, "item_id").scalar()
    return num_distinct(ratings, "user_id").select(F.col("n").alias("num_users"), items.alias("num_items"))


def sparsity(ratings: DataFrame) -> DataFrame:
    """Share of the observed user x item matrix without a rating; null when empty."""
    counts = record_count(ratings).select(
        "num_ratings",
        num_distinct(ratings, "user_id").scalar().alias("num_users"),
        num_distinct(ratings, "item_id").scalar().alias("num_items"),
    )
    cells = F.col("num_users").cast("double") * F.col("num_items").cast("double")
    return counts.withColumn(
        "sparsity", F.lit(1.0) - F.try_divide(F.col("num_ratings").cast("double"), cells)
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows and percentage of all rows at each rating value present, ascending."""
    total = ratings.select(F.count(F.lit(1))).scalar()
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("num_ratings"))
        .withColumn("pct", _pct(F.col("num_ratings"), total))
        .orderBy("rating")
    )


def describe_ratings(ratings: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of the rating column, typed."""
    r = F.col("rating")
    return ratings.agg(
        F.count(r).alias("count"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        F.min(r).cast("double").alias("min"),
        F.max(r).cast("double").alias("max"),
    )


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and discrete median of the ratings."""
    return ratings.agg(
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("std"),
        discrete_median("rating").cast("double").alias("median"),
    )


def item_stats(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Per-item mean and count, for items with at least ``min_ratings`` rows."""
    return (
        ratings.groupBy("item_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings"))
        .where(F.col("num_ratings") >= min_ratings)
    )


def top_rated_items(ratings: DataFrame, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """The ``k`` best items of :func:`item_stats` by mean, ties to lower item_id."""
    return (
        item_stats(ratings, min_ratings)
        .orderBy(F.desc("avg_rating"), F.asc("item_id"))
        .limit(k)
    )


def user_stats(ratings: DataFrame) -> DataFrame:
    """Per-user rating count and mean, in one aggregate."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")
    )


def top_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most ratings, ties to lower user_id."""
    return user_stats(ratings).orderBy(F.desc("num_ratings"), F.asc("user_id")).limit(k)


def mean_of_user_means(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Unweighted mean of per-user means, over all users and over the top ``k`` users."""
    stats = user_stats(ratings)
    top = stats.orderBy(F.desc("num_ratings"), F.asc("user_id")).limit(k)
    both = stats.select("avg_rating", F.lit(False).alias("in_top")).unionByName(
        top.select("avg_rating", F.lit(True).alias("in_top"))
    )
    return both.agg(
        F.avg(F.when(~F.col("in_top"), F.col("avg_rating"))).alias("all_users_mean"),
        F.avg(F.when(F.col("in_top"), F.col("avg_rating"))).alias("top_k_mean"),
    )


def tier_of(num_ratings: Column, tiers: Sequence[tuple[str, int, int | None]] = DEFAULT_TIERS) -> Column:
    """Name of the band holding ``num_ratings``; null when none does."""
    expr = None
    for name, lo, hi in tiers:
        cond = num_ratings >= lo if hi is None else num_ratings.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def activity_tiers(
    ratings: DataFrame, tiers: Sequence[tuple[str, int, int | None]] = DEFAULT_TIERS
) -> DataFrame:
    """Users per activity band; every band present, empty ones with 0.

    One aggregate counts all bands at once; the bands are then laid out as
    rows, so no join with a tier table is needed.
    """
    stats = user_stats(ratings)
    n = F.col("num_ratings")
    aggs = [F.count(F.lit(1)).alias("_users")]
    for i, (_, lo, hi) in enumerate(tiers):
        cond = n >= lo if hi is None else n.between(lo, hi)
        aggs.append(F.count_if(cond).alias(f"_t{i}"))
    counts = stats.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("tier"),
                F.lit(lo).cast("bigint").alias("lo"),
                F.lit(hi).cast("bigint").alias("hi"),
                F.col(f"_t{i}").alias("num_users"),
                _pct(F.col(f"_t{i}"), F.col("_users")).alias("pct"),
            )
            for i, (name, lo, hi) in enumerate(tiers)
        ]
    )
    return counts.select(F.inline(rows))


def mean_ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Number of users and their mean number of ratings."""
    return user_stats(ratings).agg(
        F.count(F.lit(1)).alias("num_users"),
        F.avg("num_ratings").alias("avg_ratings_per_user"),
    )


def activity_histogram(ratings: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of per-user rating counts; all bins present.

    With ``a`` and ``b`` the least and greatest count, a user with ``n``
    ratings falls in bin ``least(floor((n - a) * bins / (b - a)), bins - 1)``:
    bins are half-open except the last, which holds ``b``.  When ``a = b`` the
    range is ``a - 0.5 .. a + 0.5`` and every user falls in bin ``bins // 2``.
    No rows when there are no users.  ``a`` and ``b`` are scalar subqueries.
    """
    stats = user_stats(ratings)
    a = stats.select(F.min("num_ratings")).scalar()
    b = stats.select(F.max("num_ratings")).scalar()
    n = F.col("num_ratings")
    span = (b - a).cast("double")
    bin_of = F.when(b == a, F.lit(bins // 2)).otherwise(
        F.least(F.floor((n - a).cast("double") * F.lit(float(bins)) / span), F.lit(bins - 1))
    )
    counts = stats.groupBy(bin_of.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("num_users")
    )
    start = F.when(b == a, a.cast("double") - F.lit(0.5)).otherwise(a.cast("double"))
    width = F.when(b == a, F.lit(1.0)).otherwise(span)

    def edge(i: Column) -> Column:
        return start + i.cast("double") * width / F.lit(float(bins))

    grid = (
        ratings.sparkSession.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .where(b.isNotNull())
    )
    return grid.join(counts, on="bin", how="left").select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("num_users"), F.lit(0)).cast("bigint").alias("num_users"),
    )
