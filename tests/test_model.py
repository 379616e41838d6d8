"""ALS invariants, splits and folds on planted and hand-built data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import evaluation, model, recommend, splits
from cinerank.operators.model import AlsParams, InvalidTrainingData

SCHEMA = "user_id bigint, item_id bigint, rating double"


@pytest.fixture(scope="module")
def planted(spark):
    """Rank-3 structure for 200 users x 100 items around 3 stars, clipped to 1-5, light noise, ~30% of cells."""
    rng = np.random.default_rng(7)
    u = rng.normal(size=(200, 3))
    v = rng.normal(size=(100, 3))
    full = np.clip(3.0 + 0.8 * (u @ v.T) / np.sqrt(3.0), 1.0, 5.0)
    full += rng.normal(scale=0.1, size=full.shape)
    mask = rng.random(full.shape) < 0.3
    rows = [(int(i + 1), int(j + 1), float(full[i, j])) for i, j in zip(*np.nonzero(mask))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def planted_fit(planted):
    split = splits.split_ratings(planted, 0.8, 42).cache()
    train, test = splits.train_side(split), splits.test_side(split)
    fitted = model.fit_als(train, AlsParams(rank=3, max_iter=15, reg_param=0.05, num_blocks=2))
    return fitted, train, test


def test_beats_global_mean(planted_fit):
    fitted, train, test = planted_fit
    als_rmse = evaluation.regression_metrics(model.predict_ratings(fitted, test)).first().rmse
    base = {r.predictor: r.rmse for r in model.global_mean_baseline(train, test).collect()}
    assert als_rmse < 0.6 * base["global_mean"]


def test_prediction_is_factor_dot_product(planted_fit):
    fitted, _, test = planted_fit
    row = model.predict_ratings(fitted, test).orderBy("user_id", "item_id").first()
    x = np.array(fitted.userFactors.where(F.col("id") == row.user_id).first().features)
    y = np.array(fitted.itemFactors.where(F.col("id") == row.item_id).first().features)
    assert row.prediction == pytest.approx(float(x @ y), rel=1e-5)


def test_user_factor_solves_normal_equations(planted_fit):
    fitted, train, _ = planted_fit
    user = train.select(F.min("user_id")).first()[0]
    hist = train.where(F.col("user_id") == user).collect()
    items = {r.id: np.array(r.features, dtype=float) for r in fitted.itemFactors.collect()}
    ys = np.array([items[r.item_id] for r in hist])
    r = np.array([h.rating for h in hist])
    lam = 0.05
    x = np.linalg.solve(ys.T @ ys + lam * len(hist) * np.eye(3), ys.T @ r)
    got = np.array(fitted.userFactors.where(F.col("id") == user).first().features, dtype=float)
    assert np.allclose(got, x, rtol=1e-3, atol=1e-4)


def test_recommendations_match_brute_force(planted_fit, spark):
    fitted, train, _ = planted_fit
    users = spark.createDataFrame([(1,), (2,), (999_999,)], "user_id bigint")
    recs = recommend.flatten_recommendations(recommend.recommend_for_users(fitted, users, 5)).collect()
    assert {r.user_id for r in recs} <= {1, 2}
    items = {r.id: np.array(r.features, dtype=float) for r in fitted.itemFactors.collect()}
    for uid in (1, 2):
        x = np.array(fitted.userFactors.where(F.col("id") == uid).first().features, dtype=float)
        scores = sorted(((-(x @ y), i) for i, y in items.items()))[:5]
        got = [r for r in sorted(recs, key=lambda r: r.position) if r.user_id == uid]
        assert [r.item_id for r in got] == [i for _, i in scores]
        assert all(a.score >= b.score for a, b in zip(got, got[1:]))


def test_cold_start_rows_dropped_and_counted(spark):
    train = spark.createDataFrame([(1, 10, 4.0), (1, 20, 3.0), (2, 10, 5.0)], SCHEMA)
    test = spark.createDataFrame([(2, 20, 2.0), (3, 10, 1.0), (1, 30, 2.0)], SCHEMA)
    cov = model.cold_start_coverage(train, test).first()
    assert (cov.test_count, cov.scored_count, cov.dropped_count) == (3, 1, 2)
    fitted = model.fit_als(train, AlsParams(rank=2, max_iter=3, num_blocks=2))
    assert model.predict_ratings(fitted, test).count() == cov.scored_count
    assert model.bias_baseline_predictions(train, test).count() == cov.scored_count


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 10, None)],
        [(3_000_000_000, 10, 4.0)],
        [(1, None, 4.0)],
    ],
)
def test_fit_fails_clearly(spark, rows):
    with pytest.raises(InvalidTrainingData):
        model.fit_als(spark.createDataFrame(rows, SCHEMA))


def test_split_is_partition_independent_and_nested(planted):
    a = {(r.user_id, r.item_id, r.split) for r in splits.split_ratings(planted, 0.8).collect()}
    b = {(r.user_id, r.item_id, r.split) for r in splits.split_ratings(planted.repartition(7), 0.8).collect()}
    assert a == b
    assert len(a) == planted.count()
    train70 = {(r.user_id, r.item_id) for r in splits.train_side(splits.split_ratings(planted, 0.7)).collect()}
    train80 = {(u, i) for u, i, s in a if s == "train"}
    assert train70 <= train80


def test_folds_cover_training_once(planted):
    train = splits.train_side(splits.split_ratings(planted, 0.8))
    folds = splits.assign_folds(train, 3).collect()
    assert len(folds) == train.count()
    assert {r.fold for r in folds} == {0, 1, 2}
    assert len({(r.user_id, r.item_id) for r in folds}) == len(folds)


def test_repeated_pair_stays_on_one_side(spark):
    df = spark.createDataFrame([(1, 10, 4.0), (1, 10, 2.0)], SCHEMA)
    assert len({r.split for r in splits.split_ratings(df).collect()}) == 1


def test_baseline_lists_match_brute_force(spark, planted):
    train = splits.train_side(splits.split_ratings(planted, 0.8))
    users = spark.createDataFrame([(1,), (5,), (77,)], "user_id bigint")
    got = recommend.flatten_recommendations(recommend.bias_baseline_recommendations(train, users, 10)).collect()
    rows = train.collect()
    g = float(np.mean([r.rating for r in rows]))
    item_mean = {}
    for r in rows:
        item_mean.setdefault(r.item_id, []).append(r.rating)
    item_mean = {i: float(np.mean(v)) for i, v in item_mean.items()}
    for uid in (1, 5, 77):
        u = float(np.mean([r.rating for r in rows if r.user_id == uid]))
        want = sorted(((-round(u + m - g, 6), i) for i, m in item_mean.items()))[:10]
        mine = [(r.item_id) for r in sorted(got, key=lambda r: r.position) if r.user_id == uid]
        assert mine == [i for _, i in want]


def test_item_blocks_leave_the_fit_as_it_is(planted):
    def factors(item_blocks):
        fitted = model.fit_als(planted, AlsParams(rank=3, max_iter=5, num_blocks=3, num_item_blocks=item_blocks))
        return {(r.side, r.id): r.features for r in model.factor_table(fitted).collect()}

    few, many = factors(1), factors(6)
    assert few.keys() == many.keys()
    assert all(np.allclose(few[key], many[key], atol=1e-3) for key in few)


def test_users_are_sent_to_few_item_blocks():
    assert model.RECOMMENDING_PARAMS.num_item_blocks < model.RECOMMENDING_PARAMS.num_blocks
