"""Whole-table reports over the current ratings: dataset profile, user
activity profile and the catalogue popularity report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ranking import global_row_number
from cinerank.operators.profiling import DEFAULT_TIERS, discrete_median, num_distinct, tier_of, user_stats

STAR_VALUES = (1, 2, 3, 4, 5)


def _metric_rows(pairs: list[tuple[str, Column]]) -> Column:
    return F.inline(
        F.array(*[F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value")) for n, v in pairs])
    )


def dataset_profile(ratings: DataFrame, top_users: int = 10) -> DataFrame:
    """The ratings profile as one ``metric, value`` row per metric.

    One aggregate over the ratings, one over the per-user statistics and one
    top-k feed a single row through scalar subqueries, which is then laid out
    long.  Metrics: size and distinct ids, sparsity, mean, sample stddev,
    discrete median, min, max, rows and percentage per star, users per
    activity tier, the mean of per-user means over all users and over the
    ``top_users`` most active, and the mean number of ratings per user.
    """
    r = F.col("rating")
    rating_aggs = [
        F.count(F.lit(1)).alias("num_ratings"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        discrete_median("rating").alias("median"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
    ] + [F.count_if(r == F.lit(float(v))).alias(f"ratings_{v}") for v in STAR_VALUES]
    base = ratings.agg(*rating_aggs)

    stats = user_stats(ratings)
    n = F.col("num_ratings")
    tier_aggs = []
    for name, lo, hi in DEFAULT_TIERS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        tier_aggs.append(F.count_if(cond).alias(f"users_{name}"))
    user_row = stats.agg(F.count("*").alias("num_users"), *tier_aggs, F.avg("avg_rating").alias("mean_of_user_means"))
    top_row = (
        stats.orderBy(F.desc("num_ratings"), F.asc("user_id"))
        .limit(top_users)
        .agg(F.avg("avg_rating").alias("top_user_mean"))
    )
    wide = base.select(
        "*",
        user_row.select(F.struct("*")).scalar().alias("u"),
        top_row.select(F.struct("*")).scalar().alias("t"),
        num_distinct(ratings, "item_id").scalar().alias("num_items"),
    ).withColumn("num_users", F.col("u.num_users"))
    num = F.col("num_ratings").cast("double")
    cells = F.col("num_users").cast("double") * F.col("num_items").cast("double")
    pairs: list[tuple[str, Column]] = [
        ("num_ratings", F.col("num_ratings")),
        ("num_users", F.col("num_users")),
        ("num_items", F.col("num_items")),
        ("sparsity", F.lit(1.0) - F.try_divide(num, cells)),
        ("mean", F.col("mean")),
        ("stddev", F.col("stddev")),
        ("median", F.col("median")),
        ("min", F.col("min")),
        ("max", F.col("max")),
    ]
    pairs += [(f"ratings_{v}", F.col(f"ratings_{v}")) for v in STAR_VALUES]
    pairs += [
        (f"pct_{v}", F.try_divide(F.col(f"ratings_{v}").cast("double") * 100.0, num))
        for v in STAR_VALUES
    ]
    pairs += [(f"users_{name}", F.col(f"u.users_{name}")) for name, _, _ in DEFAULT_TIERS]
    pairs += [
        ("mean_of_user_means", F.col("u.mean_of_user_means")),
        (f"top{top_users}_user_mean", F.col("t.top_user_mean")),
        ("avg_ratings_per_user", F.try_divide(num, F.col("num_users").cast("double"))),
    ]
    return wide.select(_metric_rows(pairs))


def user_activity_profile(ratings: DataFrame) -> DataFrame:
    """One row per user: count, rating statistics, activity tier, first and last rating time."""
    r = F.col("rating")
    return (
        ratings.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("num_ratings"),
            F.avg(r).alias("avg_rating"),
            F.stddev_samp(r).alias("stddev"),
            F.min(r).alias("min_rating"),
            F.max(r).alias("max_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .select(
            "user_id",
            "num_ratings",
            "avg_rating",
            "stddev",
            "min_rating",
            "max_rating",
            tier_of(F.col("num_ratings")).alias("tier"),
            "first_rated_at",
            "last_rated_at",
        )
    )


def clean_title(title: Column) -> Column:
    """Title without leading and trailing white space; inner text untouched."""
    return F.regexp_replace(title, r"^\s+|\s+$", "")


def item_popularity_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every catalogue movie with its rating count, mean, popularity rank and share of all ratings.

    Rank 1 is the most-rated movie, ties to the lower id; ranks are distinct
    over the whole catalogue and computed with a distributed global sort.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")
    )
    total = ratings.select(F.count(F.lit(1))).scalar()
    catalogue = movies.select(F.col("movie_id").alias("item_id"), clean_title(F.col("title")).alias("title"))
    joined = catalogue.join(per_item, on="item_id", how="left").select(
        "item_id",
        "title",
        F.coalesce(F.col("num_ratings"), F.lit(0)).cast("bigint").alias("num_ratings"),
        "avg_rating",
    )
    ranked = global_row_number(
        joined, [F.desc("num_ratings"), F.asc("item_id")], "popularity_rank"
    )
    return ranked.select(
        "item_id",
        "title",
        "num_ratings",
        "avg_rating",
        "popularity_rank",
        F.try_divide(F.col("num_ratings").cast("double") * 100.0, total.cast("double")).alias("share_pct"),
    )
