"""Jobs that split R, fit and score ALS and the baselines, and evaluate them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators import backtest, evaluation, intervals, joint_fits, model, splits
from cinerank.operators.model import EVALUATION_PARAMS, AlsParams
from cinerank.plans.common import SPLIT_SEED, current_ratings_of, split_of, train_test_of, write_table
from cinerank.plans.context import table_set
from cinerank.sources.tables import read_movies, read_rating_events
from cinerank.storage import materialize, new_work_dir

SPLIT_FRACTIONS = ((0.7, "70/30"), (0.8, "80/20"))


def split_ratings_job(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """R with a seeded, partition-independent train/test label."""
    return split_of(spark, tables_dir, train_fraction)


def split_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test row counts of the 80/20 split."""
    return splits.split_sizes(split_of(spark, tables_dir))


def assign_folds_job(spark: SparkSession, tables_dir: str, num_folds: int = 3) -> DataFrame:
    """Training rows of the 80/20 split with their cross-validation fold, independent of the split."""
    train, _ = train_test_of(spark, tables_dir)
    return splits.assign_folds(train, num_folds, SPLIT_SEED)


def user_split_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, ratings on each side of the 80/20 split (how exposed users are to cold start)."""
    return splits.user_split_counts(split_of(spark, tables_dir))


def cold_start_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of the 80/20 split that ALS can score, and those dropped for an unseen user or movie."""
    train, test = train_test_of(spark, tables_dir)
    return model.cold_start_coverage(train, test)


def materialized_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Train and test sides of the written split, so ALS fits and scoring
    reread a table instead of recomputing R from the raw log."""
    return train_test_of(spark, tables_dir, fraction)


def fit_evaluation_model(
    spark: SparkSession, tables_dir: str, params: AlsParams = EVALUATION_PARAMS, fraction: float = 0.8
):
    """The evaluation ALS model on the training side at ``fraction`` (fitted once per session), and the sides."""
    train, test = train_test_of(spark, tables_dir, fraction)
    return table_set(spark, tables_dir).model(params, fraction), train, test


def fit_als_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the evaluation model on the 80% side, save it, and return its factors from the saved model."""
    fitted, _, _ = fit_evaluation_model(spark, tables_dir)
    if out_dir is None:
        return model.factor_table(fitted)
    fitted.write().save(out_dir)  # fails if out_dir exists
    return model.factor_table(ALSModel.load(out_dir))


def predict_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings scored by the evaluation ALS model; rows with an unseen user or movie are dropped."""
    fitted, _, test = fit_evaluation_model(spark, tables_dir)
    return model.predict_ratings(fitted, test)


def bias_baseline_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test ratings predicted by user mean + movie mean - global mean of the training side."""
    train, test = train_test_of(spark, tables_dir)
    return model.bias_baseline_predictions(train, test)


def global_mean_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the training-mean and the user-plus-movie-mean predictors: the bar a model must beat."""
    train, test = train_test_of(spark, tables_dir)
    return model.global_mean_baseline(train, test)


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = train_test_of(spark, tables_dir)
    return model.bias_baseline_predictions(train, test)


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression metrics of the user-plus-item-mean baseline."""
    return evaluation.regression_metrics(_baseline(spark, tables_dir))


def label_relevance_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """The mean-baseline predictions labelled relevant or not, actual and predicted, at ``threshold`` stars."""
    return evaluation.label_relevance(_baseline(spark, tables_dir), threshold)


def confusion_counts_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """True and false positives and negatives of the thresholded mean-baseline predictions."""
    return evaluation.confusion_counts(_baseline(spark, tables_dir), threshold)


def classification_metrics_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Pooled precision, recall and F1 of the thresholded mean-baseline predictions."""
    return evaluation.classification_metrics(_baseline(spark, tables_dir), threshold)


def metrics_summary_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """The six evaluation metrics of the mean-baseline predictions as one long table."""
    return evaluation.metrics_summary(_baseline(spark, tables_dir), threshold)


def confusion_matrix_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """The mean-baseline confusion counts as a 2x2 table whose rows are the actual class."""
    return evaluation.confusion_matrix(_baseline(spark, tables_dir), threshold)


SPLIT_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("split_ratio", T.StringType()),
        T.StructField("train_count", T.LongType()),
        T.StructField("test_count", T.LongType()),
        T.StructField("scored_count", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def best_worst_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst split ratio for the user-plus-item-mean baseline."""
    parts = []
    for fraction, label in SPLIT_FRACTIONS:
        train, test = train_test_of(spark, tables_dir, fraction)
        preds = model.bias_baseline_predictions(train, test)
        parts.append(evaluation.regression_metrics(preds).select(F.lit(label).alias("split_ratio"), "rmse"))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return evaluation.best_worst_split(results, [label for _, label in SPLIT_FRACTIONS])


def split_ratio_assessment_job(
    spark: SparkSession, tables_dir: str, params: AlsParams = EVALUATION_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Fit and score ALS at 70/30 and 80/20; one row per ratio, best and worst written beside it.

    Both ratios are fitted concurrently, each on its written split; each is
    reduced to one row of sizes and RMSE.
    """

    def assess(fraction_label):
        fraction, label = fraction_label
        fitted, train, test = fit_evaluation_model(spark, tables_dir, params, fraction)
        sizes = train.agg(F.count(F.lit(1)).alias("train_count")).select(
            "train_count", test.select(F.count(F.lit(1))).scalar().alias("test_count")
        )
        m = evaluation.regression_metrics(model.predict_ratings(fitted, test))
        row = sizes.select("*", m.select(F.struct("n", "rmse")).scalar().alias("m")).first()
        return (label, row["train_count"], row["test_count"], int(row["m"]["n"]), row["m"]["rmse"])

    with ThreadPoolExecutor(max_workers=len(SPLIT_FRACTIONS)) as pool:
        rows = list(pool.map(assess, SPLIT_FRACTIONS))
    results = spark.createDataFrame(rows, SPLIT_RESULT_SCHEMA)
    base = out_dir or new_work_dir(spark, "split_ratio_assessment")
    write_table(
        evaluation.best_worst_split(results, [label for _, label in SPLIT_FRACTIONS]),
        "best_worst_split",
        f"{base}/best_worst_split",
    )
    return write_table(results, "split_results", f"{base}/split_results")


def error_metrics_report_job(
    spark: SparkSession, tables_dir: str, threshold: float = 3.0, out_dir: str | None = None
) -> DataFrame:
    """ALS on the 80/20 split: six metrics, with the confusion matrix and coverage written beside them."""
    fitted, train, test = fit_evaluation_model(spark, tables_dir)
    preds = materialize(model.predict_ratings(fitted, test), "predictions")  # read by three reports
    base = out_dir or new_work_dir(spark, "error_metrics_report")
    write_table(evaluation.confusion_matrix(preds, threshold), "confusion_matrix", f"{base}/confusion_matrix")
    write_table(model.cold_start_coverage(train, test), "coverage", f"{base}/coverage")
    return write_table(evaluation.metrics_summary(preds, threshold), "metrics", f"{base}/metrics")


def metric_intervals_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """The six metrics of the factor model and of the mean baseline, each with a 95% interval."""
    fitted, train, test = fit_evaluation_model(spark, tables_dir)
    methods = {"model": model.predict_ratings(fitted, test), "baseline": model.bias_baseline_predictions(train, test)}
    found = [
        intervals.metric_intervals(materialize(predictions, "predictions"), threshold).select(F.lit(name).alias("method"), "*")
        for name, predictions in methods.items()
    ]
    return found[0].unionByName(found[1])


def temporal_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the evaluation model in every quarter, fitted on what had been received before it."""
    deliveries = backtest.first_deliveries(read_rating_events(spark, tables_dir), read_movies(spark, tables_dir))
    return backtest.temporal_backtest(current_ratings_of(spark, tables_dir), deliveries)


def als_convergence_trace_job(spark: SparkSession, tables_dir: str, params: AlsParams = EVALUATION_PARAMS) -> DataFrame:
    """Objective, training RMSE and test RMSE after each ALS iteration, all measured during one fit."""
    sides = joint_fits.train_and_test(*materialized_split(spark, tables_dir))
    iterations, setting = range(1, params.max_iter + 1), (params.rank, float(params.reg_param))
    measured = joint_fits.fit_errors(sides, [setting], [joint_fits.TEST], iterations, params.seed)
    return joint_fits.held_out_rmse(measured).select(
        "iteration",
        (F.col("fit_sse") + F.col("penalty")).alias("train_loss"),
        F.sqrt(F.col("fit_sse") / F.col("fit_count")).alias("train_rmse"),
        F.col("rmse").alias("test_rmse"),
        F.col("n").alias("test_scored"),
    )
