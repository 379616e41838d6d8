"""Profiles of the ratings by what the catalogue says about the movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_GENRE = "unknown"


def movie_genres(movies: DataFrame) -> DataFrame:
    """``item_id, genre``: each genre of a movie once, trimmed and lower-cased.

    Null and blank names do not count; a movie without any other has the genre ``unknown``.
    """
    names = F.transform(
        F.coalesce("genres", F.array().cast("array<string>")),
        lambda g: F.lower(F.regexp_replace(g, r"^\s+|\s+$", "")),
    )
    known = F.array_distinct(F.filter(names, lambda g: g.isNotNull() & (g != "")))
    genres = F.when(F.size(known) > 0, known).otherwise(F.array(F.lit(NO_GENRE)))
    return movies.select(F.col("movie_id").alias("item_id"), F.explode(genres).alias("genre"))


def genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies, ratings and mean rating of every genre in the catalogue.

    A movie counts in full for each of its genres.  Ratings are summed per
    movie first, so a popular movie adds one row per genre to the join.
    """
    per_movie = ratings.groupBy("item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    return (
        movie_genres(movies)
        .join(per_movie, "item_id", "left")
        .groupBy("genre")
        .agg(
            F.count("*").alias("num_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("num_ratings"),
            (F.sum("stars") / F.sum("n")).alias("avg_rating"),
        )
    )


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: ratings, their share of all the user's ratings, and their mean."""
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("all_ratings"))
    return (
        ratings.join(movie_genres(movies), "item_id")
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("num_ratings"), F.avg("rating").alias("avg_rating"))
        .join(per_user, "user_id")
        .select(
            "user_id",
            "genre",
            "num_ratings",
            (100.0 * F.col("num_ratings") / F.col("all_ratings")).alias("share_pct"),
            "avg_rating",
        )
    )


def release_year_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies, ratings and mean rating per decade of release; a null decade for unknown years."""
    per_movie = ratings.groupBy("item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    return (
        per_movie.join(movies.select(F.col("movie_id").alias("item_id"), decade.alias("decade")), "item_id")
        .groupBy("decade")
        .agg(
            F.count("*").alias("num_movies"),
            F.sum("n").alias("num_ratings"),
            (F.sum("stars") / F.sum("n")).alias("avg_rating"),
        )
    )
