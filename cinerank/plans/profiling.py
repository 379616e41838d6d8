"""Profiling jobs over the current ratings R."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import approx, catalogue, profiling, reports, rings, windows
from cinerank.plans.common import current_ratings_of, ratings_of, write_table
from cinerank.sources.tables import read_movies, read_rating_events
from cinerank.storage import new_work_dir


def preview_ratings_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ratings of R in (user_id, item_id) order, for a quick look at the data."""
    return profiling.preview_ratings(ratings_of(spark, tables_dir), n)


def record_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current ratings in R."""
    return profiling.record_count(ratings_of(spark, tables_dir))


def distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct users and movies in R."""
    return profiling.distinct_counts(ratings_of(spark, tables_dir))


def sparsity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the observed user x movie matrix without a rating (null when R is empty)."""
    return profiling.sparsity(ratings_of(spark, tables_dir))


def rating_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage of all rows at each star value present in R."""
    return profiling.rating_distribution(ratings_of(spark, tables_dir))


def describe_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of the ratings in R."""
    return profiling.describe_ratings(ratings_of(spark, tables_dir))


def rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample stddev and discrete median (an actual rating value) of R."""
    return profiling.rating_summary(ratings_of(spark, tables_dir))


def item_stats_job(spark: SparkSession, tables_dir: str, min_ratings: int = 10) -> DataFrame:
    """Per-movie mean and count, for movies with at least ``min_ratings`` ratings."""
    return profiling.item_stats(ratings_of(spark, tables_dir), min_ratings)


def top_rated_items_job(spark: SparkSession, tables_dir: str, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """The ``k`` best-rated movies among those with enough ratings, ties to the lower id."""
    return profiling.top_rated_items(ratings_of(spark, tables_dir), k, min_ratings)


def user_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user rating count and mean rating."""
    return profiling.user_stats(ratings_of(spark, tables_dir))


def top_active_users_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most ratings, ties to the lower id."""
    return profiling.top_active_users(ratings_of(spark, tables_dir), k)


def mean_of_user_means_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Unweighted mean of per-user means over all users and over the ``k`` most active."""
    return profiling.mean_of_user_means(ratings_of(spark, tables_dir), k)


def activity_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and their share in each activity band (1-20, 21-50, 51-100, 101+ ratings); empty bands included."""
    return profiling.activity_tiers(ratings_of(spark, tables_dir))


def mean_ratings_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users and their mean number of ratings."""
    return profiling.mean_ratings_per_user(ratings_of(spark, tables_dir))


def activity_histogram_job(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ratings per user over ``bins`` bins, empty bins included."""
    return profiling.activity_histogram(ratings_of(spark, tables_dir), bins)


def dataset_profile_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The long profile of R, plus the top items, top users and histogram tables.

    Every profile reads the written R; the four outputs land under one job folder.
    """
    base = out_dir or new_work_dir(spark, "dataset_profile")
    ratings = ratings_of(spark, tables_dir)
    write_table(profiling.top_rated_items(ratings), "top_rated_items", f"{base}/top_rated_items")
    write_table(profiling.top_active_users(ratings), "top_active_users", f"{base}/top_active_users")
    write_table(profiling.activity_histogram(ratings), "activity_histogram", f"{base}/activity_histogram")
    return write_table(reports.dataset_profile(ratings), "profile", f"{base}/profile")


def user_activity_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: count, rating statistics, activity tier, first and last rating time."""
    return reports.user_activity_profile(current_ratings_of(spark, tables_dir))


def item_popularity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue movie with its rating count, mean, popularity rank and share of all ratings."""
    return reports.item_popularity_report(ratings_of(spark, tables_dir), read_movies(spark, tables_dir))


def approx_distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and movies of R estimated with HyperLogLog++ (within a few percent)."""
    return approx.approx_distinct_counts(ratings_of(spark, tables_dir))


def approx_item_medians_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating of every movie with at least 10 ratings (an actual rating value)."""
    return approx.approx_item_medians(ratings_of(spark, tables_dir))


def approx_popular_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies holding at least 1% of R's rows, with counts estimated by a frequent-items sketch."""
    return approx.approx_popular_items(ratings_of(spark, tables_dir))


def approx_user_activity_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of ratings per user, to set activity tiers."""
    return approx.approx_user_activity_quantiles(ratings_of(spark, tables_dir))


def genre_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and mean rating per genre of the catalogue."""
    return catalogue.genre_profile(ratings_of(spark, tables_dir), read_movies(spark, tables_dir))


def user_genre_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, share of ratings and mean rating for each genre."""
    return catalogue.user_genre_affinity(ratings_of(spark, tables_dir), read_movies(spark, tables_dir))


def release_year_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and mean rating by release decade of the rated movies."""
    return catalogue.release_year_profile(ratings_of(spark, tables_dir), read_movies(spark, tables_dir))


def rating_rings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that rate the same movies almost identically."""
    return rings.rating_rings(ratings_of(spark, tables_dir))


def active_rater_windows_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raters and rated movies of the last 1, 7 and 28 days, for every day, from written daily summaries."""
    summaries = windows.daily_summaries(read_rating_events(spark, tables_dir), read_movies(spark, tables_dir))
    return windows.active_windows(write_table(summaries, "daily_summaries", out_dir))
