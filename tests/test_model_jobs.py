"""Model jobs over the small table set: factor laws, convergence, serving semantics."""

import numpy as np
from pyspark.sql import functions as F

from cinerank.operators import recommend
from cinerank.plans import modeling, recommending
from cinerank.plans.common import train_test_of
from cinerank.sources.tables import REC_REQUESTS_SCHEMA


def test_user_factors_solve_normal_equations(spark, small_tables):
    factors = modeling.fit_als_job(spark, small_tables).collect()
    users = {r.id: np.array(r.features) for r in factors if r.side == "user"}
    items = {r.id: np.array(r.features) for r in factors if r.side == "item"}
    assert all(len(v) == 10 for v in list(users.values()) + list(items.values()))
    train, _ = train_test_of(spark, small_tables)
    rows = train.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for uid in sorted(by_user)[:5]:
        hist = by_user[uid]
        ys = np.array([items[h.item_id] for h in hist])
        lhs = ys.T @ ys + 0.1 * len(hist) * np.eye(10)
        rhs = ys.T @ np.array([h.rating for h in hist])
        assert np.linalg.norm(lhs @ users[uid] - rhs) <= 1e-4 * max(1.0, np.linalg.norm(rhs))


def test_objective_does_not_increase(spark, small_tables):
    trace = modeling.als_convergence_trace_job(spark, small_tables).orderBy("iteration").collect()
    assert [r.iteration for r in trace] == list(range(1, 11))
    losses = [r.train_loss for r in trace]
    assert all(b <= a * (1 + 1e-6) for a, b in zip(losses, losses[1:]))
    assert all(r.train_rmse > 0 and r.test_scored > 0 for r in trace)


def test_serving_lengths(spark, small_tables, tmp_out):
    fitted = recommending.recommending_model(spark, small_tables)
    train, _ = train_test_of(spark, small_tables)
    known = [r.user_id for r in train.select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    reqs = spark.createDataFrame(
        [
            (1, known[0], " Homepage ", None, None),
            (2, known[0], "push", 3, None),
            (3, known[1], "tv_row", 0, None),
            (4, 987654321, "push", 5, None),
            (5, None, "push", 5, None),
            (6, known[1], "weekly_email", 20, None),
        ],
        REC_REQUESTS_SCHEMA,
    )
    out = recommend.serve_requests(fitted, reqs).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    n_items = train.select("item_id").distinct().count()
    assert set(by_req) == {1, 2, 6}
    assert len(by_req[1]) == min(10, n_items) and by_req[1][0].list_name == "homepage"
    assert len(by_req[2]) == min(3, n_items)
    assert len(by_req[6]) == min(20, n_items)
    first3 = [r.item_id for r in sorted(by_req[1], key=lambda r: r.position)][:3]
    assert first3 == [r.item_id for r in sorted(by_req[2], key=lambda r: r.position)]
    scores = [r.score for r in sorted(by_req[6], key=lambda r: r.position)]
    assert scores == sorted(scores, reverse=True)


def test_all_user_lists_are_ranked(spark, small_tables):
    recs = recommending.recommend_all_users_job(spark, small_tables).collect()
    train, _ = train_test_of(spark, small_tables)
    assert len(recs) == train.select("user_id").distinct().count()
    for r in recs[:20]:
        keys = [(-e.score, e.item_id) for e in r.recommendations]
        assert keys == sorted(keys) and len(keys) == 10


def test_personalized_lists_only_for_trained_targets(spark, small_tables):
    flat = recommending.personalized_recommendations_job(spark, small_tables)
    train, _ = train_test_of(spark, small_tables)
    targets = recommending.user_subset_job(spark, small_tables)
    expected = targets.join(train.select("user_id").distinct(), "user_id").count()
    assert flat.select("user_id").distinct().count() == expected
    assert flat.groupBy("user_id").agg(F.max("position").alias("m")).where("m != 10").count() == 0
