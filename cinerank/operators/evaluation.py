"""Regression and thresholded classification metrics of predictions.

Inputs carry ``rating`` and ``prediction``.  Rows whose prediction is null or
NaN are ignored everywhere (in Spark ``NaN >= 3.0`` is true, so they would
otherwise count as positives).  Each report is one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGRESSION = "Regression"
CLASSIFICATION = "Classification"


def usable_predictions(predictions: DataFrame) -> DataFrame:
    """Rows whose prediction is neither null nor NaN."""
    p = F.col("prediction")
    return predictions.where(p.isNotNull() & ~F.isnan(p))


def _err() -> Column:
    return F.col("rating") - F.col("prediction")


def _regression_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(_err() * _err()).alias("mse"),
        F.avg(F.abs(_err())).alias("mae"),
    ]


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """n, mse, rmse = sqrt(mse), mae; metrics null when n = 0."""
    return (
        usable_predictions(predictions)
        .agg(*_regression_aggs())
        .select("n", "mse", F.sqrt("mse").alias("rmse"), "mae")
    )


def label_relevance(predictions: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Add ``actual`` (rating >= threshold) and ``predicted`` (prediction >= threshold) as 0/1."""
    t = F.lit(float(threshold))
    return usable_predictions(predictions).select(
        "user_id",
        "item_id",
        "rating",
        "prediction",
        F.when(F.col("rating") >= t, 1).otherwise(0).alias("actual"),
        F.when(F.col("prediction") >= t, 1).otherwise(0).alias("predicted"),
    )


def _confusion_aggs(threshold: float) -> list[Column]:
    t = F.lit(float(threshold))
    actual = F.col("rating") >= t
    predicted = F.col("prediction") >= t
    return [
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(actual & ~predicted).alias("fn"),
    ]


def confusion_counts(predictions: DataFrame, threshold: float = 3.0) -> DataFrame:
    """tp, fp, tn, fn of predictions thresholded at ``threshold``."""
    return usable_predictions(predictions).agg(*_confusion_aggs(threshold))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_columns() -> list[Column]:
    """precision, recall and f1 from columns tp, fp and fn."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(F.lit(2.0) * precision * recall, precision + recall)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def classification_metrics(predictions: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Pooled precision, recall and F1; each 0 when its denominator is 0."""
    return confusion_counts(predictions, threshold).select(*classification_columns())


def metrics_summary(predictions: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Six rows ``metric, value, metric_type`` from a single aggregate."""
    wide = usable_predictions(predictions).agg(*_regression_aggs(), *_confusion_aggs(threshold))
    wide = wide.select("*", F.sqrt("mse").alias("rmse"), *classification_columns())
    rows = [
        ("MSE", "mse", REGRESSION),
        ("RMSE", "rmse", REGRESSION),
        ("MAE", "mae", REGRESSION),
        ("Precision", "precision", CLASSIFICATION),
        ("Recall", "recall", CLASSIFICATION),
        ("F1 Score", "f1", CLASSIFICATION),
    ]
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("metric"),
                        F.col(col).cast("double").alias("value"),
                        F.lit(kind).alias("metric_type"),
                    )
                    for name, col, kind in rows
                ]
            )
        )
    )


def confusion_matrix(predictions: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The counts as a 2x2 table whose rows are the actual class."""
    counts = confusion_counts(predictions, threshold)
    return counts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("positive").alias("actual"),
                    F.col("tp").alias("predicted_positive"),
                    F.col("fn").alias("predicted_negative"),
                ),
                F.struct(
                    F.lit("negative").alias("actual"),
                    F.col("fp").alias("predicted_positive"),
                    F.col("tn").alias("predicted_negative"),
                ),
            )
        )
    )


def best_worst_split(split_results: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Lowest and highest RMSE among split results, and the gap.

    ``labels`` lists the split ratios in their reported order; on a tie the
    first listed wins both sides.
    """
    order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("split_ratio"))
    ranked = split_results.select("split_ratio", "rmse", order.alias("_pos"))
    best = F.min_by(F.struct("split_ratio", "rmse"), F.struct(F.col("rmse"), F.col("_pos")))
    worst = F.min_by(F.struct("split_ratio", "rmse"), F.struct(-F.col("rmse"), F.col("_pos")))
    return ranked.agg(best.alias("b"), worst.alias("w")).select(
        F.col("b.split_ratio").alias("best_split"),
        F.col("b.rmse").alias("best_rmse"),
        F.col("w.split_ratio").alias("worst_split"),
        F.col("w.rmse").alias("worst_rmse"),
        (F.col("w.rmse") - F.col("b.rmse")).alias("rmse_gap"),
    )


def compare_splits(ratings: DataFrame, fractions, params=None, seed: int = 42, parallelism: int = 2) -> DataFrame:
    """Split, fit ALS, score and report sizes and RMSE for each training fraction.

    ``fractions`` is a sequence of ``(train_fraction, label)``.  One row per
    fraction: split_ratio, train_count, test_count, scored_count, rmse.  The
    hash split nests: a smaller fraction's training rows lie inside a larger one's.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import types as T

    from cinerank.operators import model, splits

    params = params or model.EVALUATION_PARAMS
    spark = ratings.sparkSession

    def one(fraction_label):
        fraction, label = fraction_label
        split = splits.split_ratings(ratings, fraction, seed)
        train, test = splits.train_side(split), splits.test_side(split)
        n_train = model.check_training_input(train)
        fitted = model.fit_als(train, params, num_rows=n_train)
        m = regression_metrics(model.predict_ratings(fitted, test)).first()
        return (label, n_train, test.count(), int(m["n"]), m["rmse"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(one, list(fractions)))
    schema = T.StructType(
        [
            T.StructField("split_ratio", T.StringType()),
            T.StructField("train_count", T.LongType()),
            T.StructField("test_count", T.LongType()),
            T.StructField("scored_count", T.LongType()),
            T.StructField("rmse", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
