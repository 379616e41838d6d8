"""Lists without rated movies, against rankings computed pair by pair, and their quality by hand."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinerank.operators.model import AlsParams, fit_als
from cinerank.operators.unseen import ranking_quality, unseen_recommendations

RATING = "user_id long, item_id long, rating double"


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(1, 13) for i in range(1, 26) if (u + i * i) % 3]
    return spark.createDataFrame(rows, RATING)


@pytest.fixture(scope="module")
def train(ratings):
    # Users 11 and 12 have ratings, but none to learn from.
    return ratings.where("user_id <= 10 AND (user_id + item_id) % 4 != 0")


@pytest.fixture(scope="module")
def model(train):
    return fit_als(train, AlsParams(rank=3, max_iter=3, num_blocks=2))


def _scores(model):
    users = {r.id: r.features for r in model.userFactors.collect()}
    items = {r.id: r.features for r in model.itemFactors.collect()}
    return {u: {i: sum(a * b for a, b in zip(x, y, strict=True)) for i, y in items.items()} for u, x in users.items()}


def test_lists_hold_the_best_unrated_items(spark, ratings, train, model):
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 11, 99)], "user_id long")
    rows = unseen_recommendations(model, train, ratings, users, 4).orderBy("user_id", "position").collect()
    rated = {(r.user_id, r.item_id) for r in ratings.collect()}
    counts, scores = Counter(i for _, i in rated), _scores(model)
    for user in (1, 2, 3, 11, 99):  # user 1 has rated everything
        own = [r for r in rows if r.user_id == user]
        value = scores[user] if user in scores else counts
        expected = sorted((i for i in value if (user, i) not in rated), key=lambda i: (-value[i], i))[:4]
        assert [r.item_id for r in own] == expected
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert all(r.source == ("model" if user in scores else "popular") for r in own)


def test_popular_quality_matches_a_plain_count(ratings, train, model):
    test = ratings.join(train, ["user_id", "item_id"], "left_anti")
    row = ranking_quality(model, train, test, 3).where(F.col("method") == "popular").first()
    seen = {(r.user_id, r.item_id) for r in train.collect()}
    counts, liked = Counter(i for _, i in seen), {}
    for r in test.where("rating >= 3 AND user_id <= 10").collect():
        liked.setdefault(r.user_id, set()).add(r.item_id)
    values = []
    for user, wanted in liked.items():
        top = sorted((i for i in counts if (user, i) not in seen), key=lambda i: (-counts[i], i))[:3]
        places = [p for p, i in enumerate(top, 1) if i in wanted]
        best = sum(1 / math.log2(p + 1) for p in range(1, min(3, len(wanted)) + 1))
        gain = sum(1 / math.log2(p + 1) for p in places)
        values.append((len(places) / len(top) if top else 0, len(places) / len(wanted), float(bool(places)), gain / best))
    means = [sum(v) / len(values) for v in zip(*values, strict=True)]
    assert row.users == len(values)
    assert [row.precision, row.recall, row.hit_rate, row.ndcg] == pytest.approx(means)
