"""Approximate statistics stay within their stated error bounds (checked against exact answers)."""

import math

import pytest
from pyspark.sql import functions as F

from cinerank.operators import approx, profiling
from cinerank.plans.common import ratings_of


@pytest.fixture(scope="module")
def ratings(spark, medium_tables):
    return ratings_of(spark, medium_tables)


def test_distinct_counts_within_4_percent(ratings):
    exact = profiling.distinct_counts(ratings).first()
    est = approx.approx_distinct_counts(ratings).first()
    assert abs(est.num_users - exact.num_users) <= 0.04 * exact.num_users
    assert abs(est.num_items - exact.num_items) <= 0.04 * exact.num_items


def test_popular_items_bounds(ratings):
    n = ratings.count()
    exact = {r.item_id: r["count"] for r in ratings.groupBy("item_id").count().collect()}
    est = {r.item_id: r.est_count for r in approx.approx_popular_items(ratings).collect()}
    heavy = {i for i, c in exact.items() if c >= 0.01 * n}
    assert heavy <= set(est)
    assert all(exact[i] >= 0.005 * n for i in est)
    assert all(abs(est[i] - exact[i]) <= 0.001 * n for i in est)


def test_item_medians_are_near_the_middle(ratings):
    meds = {r.item_id: r for r in approx.approx_item_medians(ratings).collect()}
    per_item = {}
    for r in ratings.select("item_id", "rating").collect():
        per_item.setdefault(r.item_id, []).append(r.rating)
    exact_stats = {r.item_id: r.num_ratings for r in profiling.item_stats(ratings, 10).collect()}
    assert set(meds) == set(exact_stats)
    for item, row in meds.items():
        values = sorted(per_item[item])
        n = len(values)
        assert row.num_ratings == n
        assert row.median_rating in values
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_rating]
        assert any(abs(r - target) <= slack for r in ranks)


def test_activity_quantiles(ratings):
    counts = sorted(r.num_ratings for r in profiling.user_stats(ratings).collect())
    u = len(counts)
    rows = approx.approx_user_activity_quantiles(ratings).orderBy("quantile").collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    assert [r.value for r in rows] == sorted(r.value for r in rows)
    for r in rows:
        target = math.ceil(r.quantile * u)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert any(abs(k - target) <= max(1, 0.01 * u) for k in ranks)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "user_id bigint, item_id bigint, rating double")
    row = approx.approx_distinct_counts(empty).first()
    assert (row.num_users, row.num_items) == (0, 0)
    assert approx.approx_user_activity_quantiles(empty).count() == 0
    assert approx.approx_popular_items(empty).count() == 0
