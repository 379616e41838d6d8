"""Rings of near-identical raters and activity windows against plain versions on made-up ratings."""

import random
from datetime import timedelta

from cinerank.operators.rings import rating_rings
from cinerank.plans.profiling import active_rater_windows_job
from cinerank.plans.streams_sql import DAILY_RATING_COUNTS_SQL
from tests.conftest import duck


def _linked(sets: dict[int, set]) -> dict[int, int]:
    """Ring of each user by comparing all pairs."""
    ring = {user: user for user in sets}

    def root(user):
        while ring[user] != user:
            user = ring[user]
        return user

    users = sorted(sets)
    for i, a in enumerate(users):
        for b in users[i + 1 :]:
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                ring[high] = low
    found = {user: root(user) for user in users}
    sizes = list(found.values())
    return {user: r for user, r in found.items() if sizes.count(r) > 1}


def test_planted_rings_are_found(spark):
    dice = random.Random(11)
    sets = {u: {(i, dice.randint(1, 5)) for i in dice.sample(range(300), dice.randint(5, 40))} for u in range(1000, 1150)}
    user = 0
    for size in (2, 2, 3, 3, 5, 8, 13, 40):
        model = [(i, dice.randint(1, 5)) for i in dice.sample(range(300), 30)]
        for _ in range(size):  # Each leaves out or changes up to three of thirty ratings.
            user += 1
            changed = dice.sample(range(30), dice.randint(0, 3))
            sets[user] = {(i, 6 - s if n in changed and s != 3 else s) for n, (i, s) in enumerate(model)}
    sets |= {5001: {(i, 5) for i in range(9)}, 5002: {(i, 5) for i in range(9)}}  # Too few ratings.
    rows = [(u, i, float(s)) for u, marks in sets.items() for i, s in marks]
    want = _linked({u: marks for u, marks in sets.items() if len(marks) >= 10})
    found = {r.user_id: r.ring_id for r in rating_rings(spark.createDataFrame(rows, "user_id long, item_id long, rating double")).collect()}
    assert len(want) >= 70 and not set(found) - set(want)
    assert sum(found.get(u) == r for u, r in want.items()) >= 0.95 * len(want)


def test_no_ratings_no_rings(spark):
    assert rating_rings(spark.createDataFrame([], "user_id long, item_id long, rating double")).count() == 0


def test_windows_match_exact_counts(spark, small_tables):
    db = duck(small_tables)
    rated = {}
    events = """SELECT rated_at AT TIME ZONE 'UTC', user_id, movie_id, act FROM (
        SELECT *, lower(trim(action)) AS act, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS n FROM rating_events
        WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id IN (SELECT movie_id FROM movies) AND lower(trim(action)) IN ('rate', 'remove')
          AND (lower(trim(action)) = 'remove' OR rating BETWEEN 1 AND 5)) WHERE n = 1"""
    for at, user, movie, act in db.sql(events).fetchall():
        if act == "rate":
            rated.setdefault(at.date(), []).append((user, movie))
    rows = active_rater_windows_job(spark, small_tables).collect()
    assert {(r.end_date, r.window_days) for r in rows} == {(d, n) for d in rated for n in (1, 7, 28)}
    for row in rows:
        seen = [x for n in range(row.window_days) for x in rated.get(row.end_date - timedelta(days=n), [])]
        assert row.num_ratings == len(seen)
        for got, want in ((row.num_users, len({u for u, _ in seen})), (row.num_movies, len({m for _, m in seen}))):
            assert abs(got - want) <= max(1, 0.05 * want)
    rates = sum(r[2] for r in db.sql(DAILY_RATING_COUNTS_SQL).fetchall())
    assert sum(r.num_ratings for r in rows if r.window_days == 1) == rates
