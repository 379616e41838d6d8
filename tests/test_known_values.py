"""Small cases worked out by hand, and fits compared with stock MLlib."""

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from cinerank.operators import profiling, recommend, splits
from cinerank.plans import modeling
from cinerank.plans.common import train_test_of


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(1, 10, 5.0), (1, 11, 3.0), (2, 10, 4.0), (2, 12, 2.0), (2, 11, 3.0), (3, 12, 1.0), (4, 10, 5.0), (4, 12, 4.0)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_users_and_their_histories(spark, ratings):
    requests = spark.createDataFrame([(1, 2), (2, 2), (3, None), (4, 9), (5, 3)], "request_id long, user_id long")
    users = recommend.user_subset(requests)
    assert _rows(users) == [(2,), (3,), (9,)]
    assert _rows(recommend.user_history(ratings, users)) == [(2, 10, 4.0), (2, 11, 3.0), (2, 12, 2.0), (3, 12, 1.0)]
    assert _rows(recommend.user_profiles(ratings, users)) == [(2, 3, 3.0), (3, 1, 1.0)]
    assert _rows(recommend.describe_user_ratings(ratings, users)) == [(2, 3, 3.0, 1.0, 2.0, 4.0), (3, 1, 1.0, None, 1.0, 1.0)]


def test_previews_active_users_and_sizes(ratings):
    assert [tuple(r) for r in profiling.preview_ratings(ratings, 2).collect()] == [(1, 10, 5.0), (1, 11, 3.0)]
    assert [tuple(r) for r in profiling.top_active_users(ratings, 3).collect()] == [(2, 3, 3.0), (1, 2, 4.0), (4, 2, 4.5)]
    labelled = ratings.withColumn("split", F.when(F.col("item_id") == 12, "test").otherwise("train"))
    assert _rows(splits.split_sizes(labelled)) == [(5, 3)]


def test_lists_against_histories(spark, ratings):
    lists = spark.createDataFrame(
        [(1, 1, 10, 4.0), (1, 2, 12, 3.0), (2, 1, 13, 5.0), (2, 2, 14, 2.0)], "user_id long, position int, item_id long, score double"
    )
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    assert _rows(recommend.rating_alignment(lists, ratings, users)) == [(1, 2, 4.0, 3.5, 0.5), (2, 3, 3.0, 3.5, 0.5), (3, 1, 1.0, None, None)]
    # The two most-rated movies are 10 and 12.
    assert _rows(recommend.novelty_comparison(lists, ratings, users, k=2)) == [(1, 1, 1), (2, 2, 0), (3, None, 1)]
    found = recommend.recommendation_comparison(lists, ratings, users, k=2).orderBy("user_id").collect()
    assert tuple(found[0]) == (1, 2, 4.0, 1, 1, 1, 1, 3.5, 0.5)


def _stock_rmse(train, test, rank, reg_param, max_iter):
    """Rows scored and their RMSE by MLlib's own defaults for seed and blocks."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, userCol="user_id", itemCol="item_id", ratingCol="rating", coldStartStrategy="drop")
    scored = als.fit(train).transform(test)
    return scored.agg(F.count("*"), F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()


def test_split_assessment_matches_stock_fits(spark, medium_tables):
    for row in modeling.split_ratio_assessment_job(spark, medium_tables).collect():
        train, test = train_test_of(spark, medium_tables, {"70/30": 0.7, "80/20": 0.8}[row.split_ratio])
        scored, rmse = _stock_rmse(train, test, 10, 0.1, 10)
        assert (row.train_count, row.test_count, row.scored_count) == (train.count(), test.count(), scored)
        assert row.rmse == pytest.approx(rmse, rel=0.05)
