"""Resolution of the raw rating log into current ratings, quarantine and dedup."""

import datetime as dt

import pytest

from cinerank.operators import cleaning, quality
from cinerank.sources.tables import MOVIES_SCHEMA, RATING_EVENTS_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def ev(event_id, user, movie, rating, action, rated_min, recv_min, source="web"):
    return (event_id, user, movie, rating, action, ts(rated_min), ts(recv_min), source)


@pytest.fixture()
def movies(spark):
    return spark.createDataFrame(
        [(m, f"m{m}", ["drama"], 2000, dt.datetime(2020, 1, 1)) for m in (1, 2, 3, 4)], MOVIES_SCHEMA
    )


def test_actions_are_not_collected_while_the_log_is_read(spark):
    events = spark.createDataFrame([ev(n, n, 1, 3, "rate", 0, 1) for n in range(1, 9)], RATING_EVENTS_SCHEMA)
    plan = cleaning.latest_valid_actions(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[1]


def test_latest_valid_event_wins(spark, movies):
    rows = [
        ev(1, 10, 1, 3, "rate", 0, 1),
        ev(1, 10, 1, 3, "rate", 0, 50),  # redelivery
        ev(2, 10, 1, 5, " RATE ", 5, 6),  # re-rate with a case and space variant
        ev(3, 10, 1, 1, "rate", 2, 300),  # late but older: changes nothing
        ev(4, 10, 2, 4, "rate", 0, 1),
        ev(5, 10, 2, None, "Remove", 3, 4),  # withdraws
        ev(6, 11, 2, 2, "rate", 0, 1),
        ev(7, 11, 2, 9, "rate", 10, 11),  # invalid rating: ignored, does not withdraw
        ev(8, 11, 3, 4, "rate", 7, 8),
        ev(9, 11, 3, 2, "rate", 7, 9),  # same rated_at, greater event_id wins
        ev(10, 11, 99, 4, "rate", 0, 1),  # unknown movie
        ev(11, None, 1, 4, "rate", 0, 1),
        ev(12, 3_000_000_000, 1, 4, "rate", 0, 1),
        ev(13, 12, 4, 4, "like", 0, 1),
        ev(14, 12, 4, 3, "rate", -5, 1),
    ]
    events = spark.createDataFrame(rows + [rows[0]], RATING_EVENTS_SCHEMA)  # plus a verbatim replay
    got = {(r.user_id, r.item_id): (r.rating, r.event_id) for r in cleaning.current_ratings(events, movies).collect()}
    assert got == {(10, 1): (5.0, 2), (11, 2): (2.0, 6), (11, 3): (2.0, 9), (12, 4): (3.0, 14)}


def test_quarantine_reasons_in_order(spark, movies):
    rows = [
        ev(1, None, 99, 9, "x", 0, 1),
        ev(2, 0, 99, 9, "x", 0, 1),
        ev(3, 5, 99, 9, "x", 0, 1),
        ev(4, 5, 1, 9, "x", 0, 1),
        ev(5, 5, 1, 9, "rate", 0, 1),
        ev(6, 5, 1, None, "rate", 0, 1),
        ev(7, 5, 1, 9, "remove", 0, 1),  # a remove with any rating is valid
        ev(8, 5, 1, 4, "rate", 0, 1),
    ]
    events = spark.createDataFrame(rows + [rows[0]], RATING_EVENTS_SCHEMA)
    out = cleaning.quarantine_rating_events(events, movies).collect()
    reasons = sorted((r.event_id, r.reason) for r in out)
    assert reasons == [
        (1, "null_id"), (1, "null_id"), (2, "id_out_of_range"), (3, "unknown_movie"),
        (4, "bad_action"), (5, "bad_rating"), (6, "bad_rating"),
    ]


def test_dedup_counts_deliveries(spark):
    rows = [ev(1, 10, 1, 3, "rate", 0, 5), ev(1, 10, 1, 3, "rate", 0, 1), ev(1, 10, 1, 3, "rate", 0, 9), ev(2, 10, 2, 4, "rate", 0, 2)]
    out = {r.event_id: r for r in cleaning.dedup_rating_events(spark.createDataFrame(rows, RATING_EVENTS_SCHEMA)).collect()}
    assert out[1].deliveries == 3 and out[1].received_at == ts(1)
    assert out[2].deliveries == 1


def test_quality_report_adds_up(spark, movies):
    rows = [ev(1, 10, 1, 3, "rate", 0, 1), ev(1, 10, 1, 3, "rate", 0, 2), ev(2, None, 1, 3, "rate", 0, 1, None), ev(3, 10, 1, 8, "rate", 0, 1)]
    out = {r.source: r for r in quality.ingest_quality_report(spark.createDataFrame(rows, RATING_EVENTS_SCHEMA), movies).collect()}
    web, unknown = out["web"], out["unknown"]
    assert (web.rows, web.events, web.redelivered, web.valid_rows, web.bad_rating) == (3, 2, 1, 2, 1)
    assert (unknown.rows, unknown.null_id, unknown.valid_rows) == (1, 1, 0)


def test_late_summary_uses_first_delivery(spark):
    rows = [
        ev(1, 10, 1, 3, "rate", 0, 2 * 60),  # two hours late at first delivery
        ev(1, 10, 1, 3, "rate", 0, 3 * 24 * 60),  # redelivered days later: ignored
        ev(2, 10, 2, 3, "rate", 0, -1),  # client clock ahead
    ]
    out = quality.late_event_summary(spark.createDataFrame(rows, RATING_EVENTS_SCHEMA)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.num_events, r.late_events, r.very_late_events, r.max_lateness_seconds) == (2, 1, 0, 7200)


def test_latest_wins_plan_is_hash_aggregate(spark, movies):
    events = spark.createDataFrame([ev(1, 10, 1, 3, "rate", 0, 1)], RATING_EVENTS_SCHEMA)
    plan = cleaning.current_ratings(events, movies)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_dedup_keeps_first_delivery_when_copies_disagree(spark, movies):
    # Made-up deliveries: the second copy of event 1 lost its movie id in transit.
    rows = [
        ev(1, 10, 1, 4, "rate", 0, 5, "ios"),
        ev(1, 10, None, 4, "rate", 0, 9, "ios"),
        ev(2, 11, 2, 3, "rate", 0, 7, None),
    ]
    events = spark.createDataFrame(rows, RATING_EVENTS_SCHEMA)
    out = {r.event_id: r for r in cleaning.dedup_rating_events(events).collect()}
    assert (out[1].movie_id, out[1].received_at, out[1].deliveries) == (1, ts(5), 2)
    assert out[2].source is None and out[2].deliveries == 1
    # The damaged copy is quarantined on its own; the valid copy still sets the rating.
    assert [r.reason for r in cleaning.quarantine_rating_events(events, movies).collect()] == ["null_id"]
    current = {(r.user_id, r.item_id): r.rating for r in cleaning.current_ratings(events, movies).collect()}
    assert current == {(10, 1): 4.0, (11, 2): 3.0}
