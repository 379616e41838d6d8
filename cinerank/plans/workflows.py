"""Five end-to-end workflows over any ratings DataFrame (``user_id, item_id, rating``).

Each mirrors one classic notebook of a ratings project - profile the data,
compare split ratios, report error metrics, tune, recommend - but runs as
distributed Spark jobs and returns its results as named DataFrames instead of
printing them.  Feed them R from :func:`cinerank.plans.common.ratings_of`, a
CSV read with :func:`cinerank.sources.csv_files.read_ratings_csv`, or any
other ratings table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cinerank.operators import evaluation, model, profiling, recommend, reports, splits, tuning
from cinerank.operators.model import EVALUATION_PARAMS, RECOMMENDING_PARAMS, AlsParams

SEED = 42


def profile_workflow(ratings: DataFrame, top_k: int = 10, min_ratings: int = 10, bins: int = 20) -> dict[str, DataFrame]:
    """Size, sparsity, distribution, statistics, top items and users, activity tiers and histogram."""
    return {
        "profile": reports.dataset_profile(ratings, top_k),
        "preview": profiling.preview_ratings(ratings),
        "rating_distribution": profiling.rating_distribution(ratings),
        "describe": profiling.describe_ratings(ratings),
        "summary": profiling.rating_summary(ratings),
        "top_rated_items": profiling.top_rated_items(ratings, top_k, min_ratings),
        "top_active_users": profiling.top_active_users(ratings, top_k),
        "mean_of_user_means": profiling.mean_of_user_means(ratings, top_k),
        "activity_tiers": profiling.activity_tiers(ratings),
        "mean_ratings_per_user": profiling.mean_ratings_per_user(ratings),
        "activity_histogram": profiling.activity_histogram(ratings, bins),
    }


def split_assessment_workflow(
    ratings: DataFrame,
    fractions: Sequence[tuple[float, str]] = ((0.7, "70/30"), (0.8, "80/20")),
    params: AlsParams = EVALUATION_PARAMS,
) -> dict[str, DataFrame]:
    """ALS RMSE under each train/test ratio, and the best and worst ratio."""
    results = evaluation.compare_splits(ratings, fractions, params, SEED)
    return {
        "split_results": results,
        "best_worst_split": evaluation.best_worst_split(results, [label for _, label in fractions]),
    }


def error_metrics_workflow(
    ratings: DataFrame, train_fraction: float = 0.8, threshold: float = 3.0, params: AlsParams = EVALUATION_PARAMS
) -> dict[str, DataFrame]:
    """Regression and thresholded classification metrics of ALS on one split."""
    split = splits.split_ratings(ratings, train_fraction, SEED)
    train, test = splits.train_side(split), splits.test_side(split)
    preds = model.predict_ratings(model.fit_als(train, params), test)
    return {
        "split_sizes": splits.split_sizes(split),
        "coverage": model.cold_start_coverage(train, test),
        "regression": evaluation.regression_metrics(preds),
        "confusion_counts": evaluation.confusion_counts(preds, threshold),
        "classification": evaluation.classification_metrics(preds, threshold),
        "metrics_summary": evaluation.metrics_summary(preds, threshold),
        "confusion_matrix": evaluation.confusion_matrix(preds, threshold),
    }


def tuning_workflow(
    ratings: DataFrame,
    ranks: Sequence[int] = tuning.DEFAULT_RANKS,
    reg_params: Sequence[float] = tuning.DEFAULT_REG_PARAMS,
    max_iters: Sequence[int] = tuning.DEFAULT_MAX_ITERS,
    num_folds: int = 3,
    parallelism: int = 4,
    train_fraction: float = 0.8,
    k: int = 5,
) -> dict[str, DataFrame]:
    """Cross-validated grid search on the training side, its analysis, and the refitted winner on the test side."""
    split = splits.split_ratings(ratings, train_fraction, SEED)
    train, test = splits.train_side(split), splits.test_side(split)
    spark = ratings.sparkSession
    results, fold_metrics = tuning.cross_validate(
        train, ranks, reg_params, max_iters, num_folds, SEED, parallelism
    )
    return {
        "grid": tuning.param_grid(spark, ranks, reg_params, max_iters),
        "cv_fold_rmse": fold_metrics,
        "cv_results": results,
        "best_params": tuning.best_params(results),
        "best_model": tuning.evaluate_best_model(results, train, test, SEED),
        "leaderboard": tuning.cv_leaderboard(results, k),
        "param_impact": tuning.param_impact(results),
        "param_heatmap": tuning.param_heatmap(results, ranks),
    }


def recommendation_workflow(
    ratings: DataFrame,
    users: DataFrame,
    k: int = 10,
    history_k: int = 3,
    train_fraction: float = 0.8,
    params: AlsParams = RECOMMENDING_PARAMS,
) -> dict[str, DataFrame]:
    """Profiles of the target users, their ALS top-k lists, and the comparison with the popularity baseline."""
    split = splits.split_ratings(ratings, train_fraction, SEED)
    fitted = model.fit_als(splits.train_side(split), params)
    flat = recommend.flatten_recommendations(recommend.recommend_for_users(fitted, users, k))
    return {
        "user_profiles": recommend.user_profiles(ratings, users),
        "describe_user_ratings": recommend.describe_user_ratings(ratings, users),
        "user_top_items": recommend.user_top_items(ratings, users, history_k),
        "recommendations": flat,
        "popular_items": recommend.popular_items(ratings, k),
        "recommendation_overlap": recommend.recommendation_overlap(flat, ratings),
        "baseline_overlap": recommend.baseline_overlap(ratings, users, k),
        "rating_alignment": recommend.rating_alignment(flat, ratings, users),
        "novelty_comparison": recommend.novelty_comparison(flat, ratings, users, k),
        "comparison": recommend.recommendation_comparison(flat, ratings, users, k),
    }
