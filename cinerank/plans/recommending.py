"""Recommendation jobs: profiles of the requested users, ALS top-k lists, the
popularity baseline and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import newcomers, recommend, similar, topk, unseen, varied
from cinerank.operators.catalogue import movie_genres
from cinerank.operators.model import RECOMMENDING_PARAMS
from cinerank.plans.common import current_ratings_of, ratings_of, targets_of, train_test_of, write_table
from cinerank.plans.context import table_set
from cinerank.plans.tuning import winning_params_of
from cinerank.sources.tables import read_movies, read_rec_requests, read_table
from cinerank.storage import new_work_dir

LIST_LENGTH = 10


def user_subset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users named by the recommendation requests."""
    return targets_of(spark, tables_dir)


def user_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current ratings of the requested users."""
    return recommend.user_history(ratings_of(spark, tables_dir), targets_of(spark, tables_dir))


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean of each requested user with a history."""
    return recommend.user_profiles(ratings_of(spark, tables_dir), targets_of(spark, tables_dir))


def describe_user_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min and max rating of each requested user with a history."""
    return recommend.describe_user_ratings(ratings_of(spark, tables_dir), targets_of(spark, tables_dir))


def user_top_items_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each requested user's ``k`` highest-rated movies."""
    return recommend.user_top_items(ratings_of(spark, tables_dir), targets_of(spark, tables_dir), k)


def popular_items_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Popularity baseline: the ``k`` most-rated movies."""
    return recommend.popular_items(ratings_of(spark, tables_dir), k)


def baseline_overlap_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Per requested user with a history: popular movies already rated and new to them."""
    return recommend.baseline_overlap(ratings_of(spark, tables_dir), targets_of(spark, tables_dir), k)


def target_user_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each requested user can be served: no history, rated only on the test side, or servable."""
    train, _ = train_test_of(spark, tables_dir)
    return recommend.target_user_coverage(read_rec_requests(spark, tables_dir), ratings_of(spark, tables_dir), train)


# Lists of the user-plus-item-mean baseline recommender.


def baseline_lists(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Top-``k`` lists of the mean-baseline recommender for the requested users in training."""
    train, _ = train_test_of(spark, tables_dir)
    return recommend.bias_baseline_recommendations(train, targets_of(spark, tables_dir), k)


def flatten_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat top-10 lists of the mean-baseline recommender for the requested users."""
    return recommend.flatten_recommendations(baseline_lists(spark, tables_dir))


def recommendation_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with a mean-baseline list: list items already rated and new ones."""
    flat = recommend.flatten_recommendations(baseline_lists(spark, tables_dir))
    return recommend.recommendation_overlap(flat, ratings_of(spark, tables_dir))


def rating_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested user's mean rating against the mean score of their mean-baseline list."""
    flat = recommend.flatten_recommendations(baseline_lists(spark, tables_dir))
    return recommend.rating_alignment(flat, ratings_of(spark, tables_dir), targets_of(spark, tables_dir))


def novelty_comparison_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """New movies per requested user: mean-baseline list against the popularity list."""
    flat = recommend.flatten_recommendations(baseline_lists(spark, tables_dir, k))
    return recommend.novelty_comparison(flat, ratings_of(spark, tables_dir), targets_of(spark, tables_dir), k)


def similar_movies_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """For every movie the ``k`` movies most often liked by the same people."""
    return similar.similar_movies(ratings_of(spark, tables_dir), k)


# ALS recommendations.


def recommending_model(spark: SparkSession, tables_dir: str):
    """ALS with the recommending settings, fitted on the 80% training side (once per session)."""
    return table_set(spark, tables_dir).model(RECOMMENDING_PARAMS, 0.8)


def personalized_recommendations_job(
    spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH, out_dir: str | None = None
) -> DataFrame:
    """Top-k ALS lists for every requested user known to the model, flat, written as a table."""
    fitted = recommending_model(spark, tables_dir)
    lists = recommend.recommend_for_users(fitted, targets_of(spark, tables_dir), k)
    return write_table(recommend.flatten_recommendations(lists), "personalized_recommendations", out_dir, ["user_id", "position"])


def recommend_all_users_job(
    spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH, out_dir: str | None = None
) -> DataFrame:
    """Top-k ALS lists for every user of the model, nested, written as a table."""
    fitted = recommending_model(spark, tables_dir)
    return write_table(recommend.recommend_for_users(fitted, None, k), "recommend_all_users", out_dir, ["user_id"])


def serve_rec_requests_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every request with a list of its requested length, written keyed by request_id."""
    fitted = recommending_model(spark, tables_dir)
    answered = recommend.serve_requests(fitted, read_rec_requests(spark, tables_dir), LIST_LENGTH)
    return write_table(answered, "served_requests", out_dir, ["request_id", "position"])


def recommendation_comparison_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Requested users' ALS lists against the popularity list: history overlap and score gap."""
    flat = personalized_recommendations_job(spark, tables_dir, k)
    return recommend.recommendation_comparison(flat, ratings_of(spark, tables_dir), targets_of(spark, tables_dir), k)


def tuned_recommendations_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Top-k lists of a model refitted with the settings that win the grid search, which each row names."""
    params = winning_params_of(spark, tables_dir)
    fitted = table_set(spark, tables_dir).model(params, 0.8)
    flat = recommend.flatten_recommendations(recommend.recommend_for_users(fitted, targets_of(spark, tables_dir), k))
    return flat.select(
        "*",
        F.lit(params.rank).alias("rank"),
        F.lit(params.reg_param).alias("reg_param"),
        F.lit(params.max_iter).alias("max_iter"),
    )


def unseen_recommendations_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Movies that each requested user has not rated: the model's choice, or popular ones for users it doesn't know."""
    train, _ = train_test_of(spark, tables_dir)
    fitted, ratings = recommending_model(spark, tables_dir), ratings_of(spark, tables_dir)
    return unseen.unseen_recommendations(fitted, train, ratings, targets_of(spark, tables_dir), k)


def ranking_quality_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """How well the model's lists and the popular movies find what users liked in held-out ratings."""
    return unseen.ranking_quality(recommending_model(spark, tables_dir), *train_test_of(spark, tables_dir), k)


def served_list_quality_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Hit rate and precision of the lists that users were shown, from later clicks and ratings."""
    impressions, clicks = (read_table(spark, tables_dir, name) for name in ("rec_impressions", "rec_clicks"))
    ratings = current_ratings_of(spark, tables_dir)
    return unseen.served_list_quality(read_rec_requests(spark, tables_dir), impressions, clicks, ratings, k)


def new_user_recommendations_job(
    spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH, out_dir: str | None = None
) -> DataFrame:
    """Top-k lists for users outside the training side; item vectors and theirs are written beside the lists."""
    train, _ = train_test_of(spark, tables_dir)
    base = out_dir or new_work_dir(spark, "new_user_recommendations")
    vectors = recommend.item_vectors(recommending_model(spark, tables_dir))
    items = write_table(vectors, "item_vectors", f"{base}/item_vectors")
    ratings = newcomers.users_outside(ratings_of(spark, tables_dir), train)
    users = write_table(newcomers.fold_in(ratings, items, RECOMMENDING_PARAMS.reg_param), "user_vectors", f"{base}/user_vectors")
    lists = topk.best_items(users.withColumn("length", F.lit(k)), items)
    return write_table(recommend.flatten_recommendations(lists), "lists", f"{base}/lists", ["user_id", "position"])


def varied_recommendations_job(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Top-k lists for every requested user that trade a little predicted score for more genres."""
    fitted = recommending_model(spark, tables_dir)
    return varied.varied_recommendations(fitted, targets_of(spark, tables_dir), movie_genres(read_movies(spark, tables_dir)), k)
