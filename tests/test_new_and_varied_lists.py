"""Lists for unseen users and varied lists against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators.catalogue import movie_genres
from cinerank.operators.newcomers import fold_in, users_outside
from cinerank.operators.recommend import flatten_recommendations, recommend_for_users
from cinerank.operators.varied import pick_varied, varied_recommendations
from cinerank.plans.recommending import new_user_recommendations_job, recommending_model
from cinerank.sources.tables import read_movies


def test_folded_in_vectors_solve_the_normal_equations(spark):
    dice = np.random.default_rng(3)
    vectors = dice.normal(size=(30, 4))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "item_id long, features array<float>")
    rows = [(1, 3, 4.0), (1, 7, 1.0), (1, 999, 5.0), (2, 3, 5.0), (3, 3, 1.0), (4, 999, 2.0), (5, 7, 1.0), (5, 3, 4.0), (6, 1, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    outside = users_outside(ratings, ratings.where("user_id = 6"))
    found = {r.user_id: np.array(r.features) for r in fold_in(outside, items, 0.1).collect()}
    assert set(found) == {1, 2, 3, 5}  # User 4 rated only an unknown item.
    y = vectors.astype(np.float32).astype(float)[[3, 7]]
    want = np.linalg.solve(y.T @ y + 0.2 * np.eye(4), y.T @ np.array([4.0, 1.0]))
    assert np.allclose(found[1], want) and (found[1] == found[5]).all()
    assert np.allclose(found[2], 5 * found[3])


def test_new_users_get_lists_and_known_ones_do_not(spark, small_tables, tmp_out):
    rows = new_user_recommendations_job(spark, small_tables, out_dir=f"{tmp_out}/new").collect()
    items = spark.read.parquet(f"{tmp_out}/new/item_vectors")
    users = {r.user_id: np.array(r.features) for r in spark.read.parquet(f"{tmp_out}/new/user_vectors").collect()}
    known = {r.id for r in recommending_model(spark, small_tables).userFactors.collect()}
    assert rows and not known & set(users) and {r.user_id for r in rows} == set(users)
    vectors = {r.item_id: np.array(r.features) for r in items.collect()}
    for row in rows:
        assert row.score == pytest.approx(users[row.user_id] @ vectors[row.item_id], rel=1e-4)
    assert all(sum(r.user_id == u for r in rows) == 10 for u in users)


def _plain_varied(scores, genres, k, weight):
    picks, seen = [], set()
    while len(picks) < min(k, len(scores)):
        left = [i for i in scores if i not in {p[0] for p in picks}]
        best = max(left, key=lambda i: (scores[i] + (weight if genres.get(i, set()) - seen else 0.0), -i))
        picks.append((best, len(genres.get(best, set()) - seen)))
        seen |= genres.get(best, set())
    return picks


def test_varied_lists_equal_weighing_every_item(spark, small_tables):
    model = recommending_model(spark, small_tables)
    genre_rows = movie_genres(read_movies(spark, small_tables))
    users = model.userFactors.selectExpr("CAST(id AS LONG) AS user_id").orderBy("user_id").limit(8).cache()
    genres = {}
    for row in genre_rows.collect():
        genres.setdefault(row.item_id, set()).add(row.genre)
    everything = recommend_for_users(model, users, 10**6).collect()
    for weight in (0.5, 0.0):
        found = {}
        for r in varied_recommendations(model, users, genre_rows, 10, weight).orderBy("user_id", "position").collect():
            found.setdefault(r.user_id, []).append((r.item_id, r.new_genres))
        for row in everything:
            assert found[row.user_id] == _plain_varied({e.item_id: e.score for e in row.recommendations}, genres, 10, weight)
    own = flatten_recommendations(recommend_for_users(model, users, 10)).select("user_id", "position", "item_id")
    assert varied_recommendations(model, users, genre_rows, 10, 0.0).select(own.columns).exceptAll(own).count() == 0


def test_each_pick_is_worked_out_once(spark):
    picks = str(pick_varied(F.col("candidates"), 10, 0.5))
    assert picks.count("array_max(") == 1
