"""Properties that hold for any ratings table, checked on small generated tables."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinerank.operators import evaluation, profiling, recommend, splits

SCHEMA = "user_id bigint, item_id bigint, rating double"

pairs = st.lists(
    st.tuples(st.integers(1, 40), st.integers(1, 30), st.integers(1, 5)),
    min_size=1,
    max_size=120,
    unique_by=lambda t: (t[0], t[1]),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame([(u, i, float(r)) for u, i, r in rows], SCHEMA)


@SETTINGS
@given(rows=pairs)
def test_split_is_complete_disjoint_and_nested(spark, rows):
    df = frame(spark, rows)
    s8 = {(r.user_id, r.item_id): r.split for r in splits.split_ratings(df, 0.8).collect()}
    s7 = {(r.user_id, r.item_id): r.split for r in splits.split_ratings(df, 0.7).collect()}
    assert set(s8) == {(u, i) for u, i, _ in rows}
    assert {k for k, v in s7.items() if v == "train"} <= {k for k, v in s8.items() if v == "train"}
    counts = {r.user_id: r for r in splits.user_split_counts(splits.split_ratings(df, 0.8)).collect()}
    assert sum(r.train_count + r.test_count for r in counts.values()) == len(rows)


@SETTINGS
@given(rows=pairs)
def test_tier_shares_sum_to_100(spark, rows):
    tiers = profiling.activity_tiers(frame(spark, rows)).collect()
    assert sum(t.num_users for t in tiers) == len({u for u, _, _ in rows})
    assert sum(t.pct for t in tiers) == pytest.approx(100.0)


@SETTINGS
@given(
    preds=st.lists(
        st.tuples(st.integers(1, 5), st.one_of(st.none(), st.just(float("nan")), st.floats(-2, 7))),
        min_size=0,
        max_size=60,
    ),
    threshold=st.sampled_from([1.0, 3.0, 4.5, 6.0]),
)
def test_confusion_counts_add_up(spark, preds, threshold):
    df = spark.createDataFrame(
        [(n, n, float(r), p) for n, (r, p) in enumerate(preds)],
        "user_id bigint, item_id bigint, rating double, prediction double",
    )
    usable = sum(1 for _, p in preds if p is not None and p == p)
    c = evaluation.confusion_counts(df, threshold).first()
    assert c.tp + c.fp + c.tn + c.fn == usable
    m = evaluation.regression_metrics(df).first()
    assert m.n == usable
    if usable:
        assert m.mae <= m.rmse + 1e-12


@SETTINGS
@given(rows=pairs, k=st.integers(1, 6))
def test_overlap_counts_add_up(spark, rows, k):
    df = frame(spark, rows)
    users = df.select("user_id").distinct()
    lists = recommend.bias_baseline_recommendations(df, users, k)
    flat = recommend.flatten_recommendations(lists)
    for r in recommend.recommendation_overlap(flat, df).collect():
        assert r.already_rated + r.new_items == r.num_recs <= k
    for r in recommend.baseline_overlap(df, users, k).collect():
        assert r.already_rated + r.new_items == r.num_recs
