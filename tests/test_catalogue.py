"""Genre and decade profiles on a small made-up catalogue, counted by hand."""

import pytest

from cinerank.operators.catalogue import genre_profile, release_year_profile, user_genre_affinity


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(
        [(1, ["drama", " Drama ", "war"], 1999), (2, ["war", None, " "], 1990), (3, None, None), (4, ["noir"], 1950)],
        "movie_id long, genres array<string>, release_year int",
    )
    ratings = spark.createDataFrame(
        [(7, 1, 5.0), (7, 2, 2.0), (8, 1, 3.0), (8, 3, 4.0)], "user_id long, item_id long, rating double"
    )
    return ratings, movies


def test_genre_profile(tables):
    rows = {tuple(r) for r in genre_profile(*tables).collect()}
    assert rows == {("drama", 1, 2, 4.0), ("war", 2, 3, 10 / 3), ("unknown", 1, 1, 4.0), ("noir", 1, 0, None)}


def test_user_genre_affinity(tables):
    rows = {tuple(r) for r in user_genre_affinity(*tables).collect()}
    assert rows == {
        (7, "drama", 1, 50.0, 5.0), (7, "war", 2, 100.0, 3.5),
        (8, "drama", 1, 50.0, 3.0), (8, "war", 1, 50.0, 3.0), (8, "unknown", 1, 50.0, 4.0),
    }


def test_release_year_profile(tables):
    assert {tuple(r) for r in release_year_profile(*tables).collect()} == {(1990, 2, 3, 10 / 3), (None, 1, 1, 4.0)}
