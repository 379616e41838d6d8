"""Similar movies and point-in-time features against plain versions on small made-up ratings."""

import random
from collections import Counter
from datetime import datetime, timedelta
from math import sqrt

from cinerank.operators.features import point_in_time_features
from cinerank.operators.similar import common_likes, similar_movies


def _ratings():
    dice = random.Random(4)
    rows = [(u, i, float(dice.randint(1, 5))) for u in range(40) for i in dice.sample(range(60), dice.randint(1, 12))]
    return rows + [(99, i, 5.0) for i in range(60)]  # One account likes everything.


def test_similar_movies_equal_counting_all_pairs(spark):
    rows = _ratings()
    rated = Counter(i for _, i, _ in rows)
    likes = {}
    for user, item, stars in rows:
        if stars >= 3 and rated[item] >= 5:
            likes.setdefault(item, set()).add(user)
    want = []
    for a, fans in likes.items():
        found = [(round(len(fans & likes[b]) / sqrt(len(fans) * len(likes[b])), 6), b) for b in likes if b != a and fans & likes[b]]
        best = sorted(found, key=lambda x: (-x[0], x[1]))[:4]
        want += [(a, n, b, len(fans & likes[b]), score) for n, (score, b) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    for block_items in (3, 500):
        found = similar_movies(table, k=4, min_ratings=5, block_items=block_items).collect()
        assert sorted(map(tuple, found)) == sorted(want)


def test_lists_do_not_depend_on_how_pairs_are_dealt_out(spark):
    table = spark.createDataFrame(_ratings(), "user_id long, item_id long, rating double")
    want = sorted(map(tuple, similar_movies(table, k=4, min_ratings=3).collect()))
    # Few pairs a task: popular movies have their fans in several tasks.
    for block_items in (3, 500):
        assert sorted(map(tuple, similar_movies(table, k=4, min_ratings=3, block_items=block_items, group_pairs=100).collect())) == want


def test_the_longest_list_is_not_paired(spark):
    # One account likes 60,000 movies: 1.8 billion pairs.
    likes = spark.range(60_000).selectExpr("7L AS user_id", "id AS item_id", "4D AS rating")
    found = similar_movies(likes, k=2, min_ratings=1)
    assert found.count() == 120_000
    assert [tuple(r) for r in found.where("item_id IN (0, 9)").orderBy("item_id", "position").collect()] == [
        (0, 1, 1, 1, 1.0), (0, 2, 2, 1, 1.0), (9, 1, 0, 1, 1.0), (9, 2, 1, 1, 1.0)
    ]


def test_a_very_active_user_is_shared_by_many_tasks(spark):
    likes = spark.range(2000).selectExpr("7L AS user_id", "id AS item_id")
    pairs = common_likes(likes, block_items=100)
    assert pairs.count() == 2000 * 1999 // 2
    shuffles = pairs._jdf.queryExecution().toString()
    assert "hashpartitioning(user_id" in shuffles and ", a#" in shuffles.split("REPARTITION_BY_COL")[0].rsplit("hashpartitioning(", 1)[1]


def test_no_likes_no_rows(spark):
    assert similar_movies(spark.createDataFrame([], "user_id long, item_id long, rating double")).count() == 0


def test_features_know_only_what_was_current_before(spark):
    dice = random.Random(8)
    start = datetime(2025, 3, 1)
    rows = []
    for event in range(300):
        begin = start + timedelta(minutes=dice.randint(0, 400))  # Many ratings of the same minute.
        end = dice.choice([None, begin + timedelta(minutes=dice.randint(1, 200))])
        rows.append((event, dice.randint(1, 6), dice.randint(1, 4), float(dice.randint(1, 5)), begin, end))
    history = spark.createDataFrame(rows, "event_id long, user_id long, item_id long, rating double, valid_from timestamp, valid_to timestamp")

    def known(at, column, value):
        stars = [r[3] for r in rows if r[column] == value and r[4] < at and (r[5] is None or r[5] >= at)]
        return len(stars), round(sum(stars) / len(stars), 9) if stars else None

    want = {r[0]: (*known(r[4], 1, r[1]), *known(r[4], 2, r[2])) for r in rows}
    for block_seconds in (60, 3600, 10**6):
        found = point_in_time_features(history, block_seconds).collect()
        rounded = {r.event_id: (r.user_ratings, r.user_avg, r.item_ratings, r.item_avg) for r in found}
        rounded = {e: tuple(round(x, 9) if isinstance(x, float) else x for x in v) for e, v in rounded.items()}
        assert rounded == want
        assert {(r.event_id, r.rated_at) for r in found} == {(r[0], r[4]) for r in rows}
