"""Evaluation and tuning-analysis operators on hand-checkable inputs."""

import math

import pytest

from cinerank.operators import evaluation

PAIRS = [(5, 4.5), (3, 3.0), (4, 2.5), (1, 3.5), (2, 3.0), (2, 1.0), (1, -0.5), (1, 1.0)]
PRED_SCHEMA = "user_id bigint, item_id bigint, rating double, prediction double"


@pytest.fixture()
def preds(spark):
    return spark.createDataFrame([(i, i, float(r), p) for i, (r, p) in enumerate(PAIRS)], PRED_SCHEMA)


def test_regression(preds):
    r = evaluation.regression_metrics(preds).first()
    assert r.n == 8
    assert r.mse == pytest.approx(1.625)
    assert r.rmse == pytest.approx(1.274755, abs=1e-6)
    assert r.mae == pytest.approx(1.0)
    assert r.mae <= r.rmse


def test_confusion_and_classification(preds):
    c = evaluation.confusion_counts(preds, 3.0).first()
    assert (c.tp, c.fp, c.tn, c.fn) == (2, 2, 3, 1)
    m = evaluation.classification_metrics(preds, 3.0).first()
    assert (m.precision, m.recall, m.f1) == pytest.approx((0.5, 0.666667, 0.571429), abs=1e-6)
    z = evaluation.classification_metrics(preds, 6.0).first()
    assert (z.precision, z.recall, z.f1) == (0.0, 0.0, 0.0)


def test_confusion_matrix_rows_are_actual(preds):
    rows = {r.actual: (r.predicted_positive, r.predicted_negative) for r in evaluation.confusion_matrix(preds).collect()}
    assert rows == {"positive": (2, 1), "negative": (2, 3)}


def test_summary_six_rows(preds):
    rows = {r.metric: (r.value, r.metric_type) for r in evaluation.metrics_summary(preds).collect()}
    assert set(rows) == {"MSE", "RMSE", "MAE", "Precision", "Recall", "F1 Score"}
    assert rows["RMSE"][0] ** 2 == pytest.approx(rows["MSE"][0])
    assert rows["F1 Score"][1] == "Classification"


def test_null_and_nan_predictions_are_ignored(spark, preds):
    extra = spark.createDataFrame([(100, 100, 1.0, float("nan")), (101, 101, 1.0, None)], PRED_SCHEMA)
    both = preds.unionByName(extra)
    assert evaluation.regression_metrics(both).first().n == 8
    c = evaluation.confusion_counts(both).first()
    assert c.tp + c.fp + c.tn + c.fn == 8
    assert evaluation.label_relevance(both).count() == 8


def test_empty_predictions(spark):
    r = evaluation.regression_metrics(spark.createDataFrame([], PRED_SCHEMA)).first()
    assert (r.n, r.mse, r.rmse, r.mae) == (0, None, None, None)


def test_best_worst_split_tie_goes_to_first(spark):
    tied = spark.createDataFrame([("80/20", 1.0), ("70/30", 1.0)], "split_ratio string, rmse double")
    r = evaluation.best_worst_split(tied, ["70/30", "80/20"]).first()
    assert (r.best_split, r.worst_split, r.rmse_gap) == ("70/30", "70/30", 0.0)
    diff = spark.createDataFrame([("70/30", 1.3), ("80/20", 1.1)], "split_ratio string, rmse double")
    r = evaluation.best_worst_split(diff, ["70/30", "80/20"]).first()
    assert (r.best_split, r.worst_split) == ("80/20", "70/30")
    assert r.rmse_gap == pytest.approx(0.2)


CV = [
    (0, 5, 0.1, 5, 1.25), (1, 5, 0.1, 10, 1.0), (2, 5, 0.5, 5, 1.5), (3, 5, 0.5, 10, 1.5),
    (4, 10, 0.1, 5, 1.125), (5, 10, 0.1, 10, 1.0), (6, 10, 0.5, 5, 1.75), (7, 10, 0.5, 10, 1.625),
]
