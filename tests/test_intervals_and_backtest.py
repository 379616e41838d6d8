"""Metric intervals against a plain bootstrap, and the backtest against a fit of its own."""

import datetime

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from cinerank.operators.intervals import metric_intervals, resample_weights
from cinerank.plans.common import current_ratings_of
from cinerank.plans.modeling import temporal_backtest_job
from tests.conftest import duck


def _metrics(rating, prediction):
    error = rating - prediction
    tp, fp, fn = ((a & b).sum() for a, b in (
        (rating >= 3, prediction >= 3), (rating < 3, prediction >= 3), (rating >= 3, prediction < 3)))
    precision, recall = tp / (tp + fp), tp / (tp + fn)
    f1 = 2 * precision * recall / (precision + recall)
    return [(error**2).mean(), np.sqrt((error**2).mean()), np.abs(error).mean(), precision, recall, f1]


def test_intervals_match_a_plain_bootstrap_in_any_order(spark):
    dice = np.random.default_rng(6)
    rating = dice.integers(1, 6, 1500).astype(float)
    prediction = np.round(rating + dice.normal(size=1500), 6)
    rows = [(i % 40, i, float(r), float(p)) for i, (r, p) in enumerate(zip(rating, prediction, strict=True))]
    odd = [(1, 5000, 3.0, None), (1, 5001, 3.0, float("nan"))]
    table = spark.createDataFrame(rows + odd, "user_id long, item_id long, rating double, prediction double")
    found = {r.metric: r for r in metric_intervals(table).collect()}
    draws = np.array([_metrics(rating[i], prediction[i]) for i in dice.integers(0, 1500, (4000, 1500))])
    low, high = np.percentile(draws, [2.5, 97.5], axis=0)
    for i, name in enumerate(["MSE", "RMSE", "MAE", "Precision", "Recall", "F1 Score"]):
        assert found[name].value == pytest.approx(_metrics(rating, prediction)[i])
        assert abs(found[name].lower - low[i]) < 0.15 * (high[i] - low[i])
        assert abs(found[name].upper - high[i]) < 0.15 * (high[i] - low[i])
    again = metric_intervals(table.orderBy(F.rand(1)).repartition(7)).collect()
    assert {r.metric: (r.lower, r.upper) for r in again} == {m: (r.lower, r.upper) for m, r in found.items()}
    assert all(r.lower is None for r in metric_intervals(table.where("user_id < 0")).collect())


def test_weights_are_poisson():
    weights = resample_weights(np.arange(2000), 200)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(weights[0], weights[1])[0, 1]) < 0.1


def test_backtest_counts_and_errors(spark, small_tables):
    rows = temporal_backtest_job(spark, small_tables).orderBy("quarter_start").collect()
    for row, following in zip(rows[:-1], rows[1:], strict=True):
        assert row.train_count + row.test_count == following.train_count
    # The last quarter again, from the log by another engine and with a stock fit.
    last = rows[-1]
    received = duck(small_tables).sql("SELECT event_id, min(received_at AT TIME ZONE 'UTC') FROM rating_events GROUP BY event_id").fetchall()
    times = {event: at.replace(tzinfo=None) for event, at in received}
    start = datetime.datetime.combine(last.quarter_start, datetime.time())
    end = start + datetime.timedelta(days=92)
    ratings = current_ratings_of(spark, small_tables).collect()
    past = [r for r in ratings if times[r.event_id] < start]
    now = [r for r in ratings if start <= times[r.event_id] < end]
    users, items = {r.user_id for r in past}, {r.item_id for r in past}
    scored = [r for r in now if r.user_id in users and r.item_id in items]
    assert (last.train_count, last.test_count, last.scored_count) == (len(past), len(now), len(scored))
    mean = np.mean([r.rating for r in past])
    assert last.mean_rmse == pytest.approx(np.sqrt(np.mean([(r.rating - mean) ** 2 for r in scored])))
    als = ALS(rank=10, maxIter=10, regParam=0.1, seed=7, userCol="user_id", itemCol="item_id", ratingCol="rating", coldStartStrategy="drop")
    stock = als.fit(spark.createDataFrame(past)).transform(spark.createDataFrame(scored))
    rmse = stock.select(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    assert last.rmse == pytest.approx(rmse, rel=0.1)
