"""Recommendation lists among movies that score alike, and requests of any length."""

import pytest
from pyspark.sql import functions as F

from cinerank.operators.model import AlsParams, fit_als
from cinerank.operators.recommend import recommend_for_users, serve_requests


@pytest.fixture(scope="module")
def model(spark):
    # Thirty movies that one user alone rated, all with the same stars: their factors are equal.
    tail = spark.range(1, 31).select(F.lit(1).alias("user_id"), F.col("id").alias("item_id"), F.lit(5.0).alias("rating"))
    other = spark.createDataFrame([(2, 100, 3.0), (1, 100, 1.0)], "user_id long, item_id long, rating double")
    return fit_als(tail.unionByName(other), AlsParams(rank=2, max_iter=3, num_blocks=1))


def test_equal_items_are_listed_by_lowest_id(spark, model):
    users = spark.createDataFrame([(1,)], "user_id long")
    entries = recommend_for_users(model, users, 10).first().recommendations
    assert [e.item_id for e in entries] == list(range(1, 11))


def test_requests_get_the_start_of_one_ranking(spark, model):
    requests = spark.createDataFrame(
        [(1, 1, "a", 3), (2, 1, "a", 2_000_000_000)], "request_id long, user_id long, list_name string, num_recs int"
    )
    rows = serve_requests(model, requests).orderBy("request_id", "position").collect()
    assert [r.item_id for r in rows if r.request_id == 1] == [1, 2, 3]
    assert len([r for r in rows if r.request_id == 2]) == 31
