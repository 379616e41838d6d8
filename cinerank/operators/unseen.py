"""Lists of movies that a user has not rated yet, and how good lists prove to be.

``seen`` holds the ``user_id, item_id`` that must not be listed.  Lists are
flat: ``user_id, position, item_id, score``.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.recommend import clean_list_name, flatten_recommendations, lists_of_lengths
from cinerank.operators.topk import best_items


def _asked(users: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """``user_id, length, excluded``: what to list for each user and what to pass over; the catalogue bounds a row."""
    rated = seen.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.collect_set("item_id").alias("excluded"))
    return users.select("user_id").distinct().join(rated, "user_id", "left").withColumn("length", F.lit(k))


def unseen_model_items(model: ALSModel, users: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """The model's ``k`` best items for each user that are not in ``seen``."""
    return flatten_recommendations(lists_of_lengths(model, _asked(users, seen, k)))


def unseen_popular_items(ratings: DataFrame, users: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated items of ``ratings`` for each user that are not in ``seen``; they have no score."""
    items = ratings.groupBy("item_id").agg(F.array(F.count("*")).alias("features"))
    everyone = _asked(users, seen, k).withColumn("features", F.array(F.lit(1)))  # All users rank items by their count.
    return flatten_recommendations(best_items(everyone, items)).withColumn("score", F.lit(None).cast("double"))


def unseen_recommendations(
    model: ALSModel, train: DataFrame, ratings: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """``k`` movies for each user that they have not rated, with the ``source`` of the list.

    Users in ``train`` get the model's best, all others the most-rated movies.
    """
    trained = train.select("user_id").distinct()
    known, others = (users.join(trained, "user_id", how) for how in ("left_semi", "left_anti"))
    personal = unseen_model_items(model, known, ratings, k).withColumn("source", F.lit("model"))
    return personal.unionByName(unseen_popular_items(ratings, others, ratings, k).withColumn("source", F.lit("popular")))


def _discount(position: Column) -> Column:
    return 1 / F.log2(position + 1)


def ranking_quality(model: ALSModel, train: DataFrame, test: DataFrame, k: int = 10, liked: float = 3.0) -> DataFrame:
    """How well lists of ``k`` find the movies that users liked in ``test``: the model against the most-rated movies.

    Means over the users of ``train`` who liked something in ``test``; lists
    hold no item that the user has rated in ``train``.
    """
    relevant = test.where(F.col("rating") >= liked).select("user_id", "item_id")
    relevant = relevant.join(train.select("user_id"), "user_id", "left_semi")
    users = relevant.groupBy("user_id").agg(F.count("*").alias("relevant"))
    lists = {
        "model": unseen_model_items(model, users.select("user_id"), train, k),
        "popular": unseen_popular_items(train, users.select("user_id"), train, k),
    }
    listed = lists["model"].withColumn("method", F.lit("model")).unionByName(
        lists["popular"].withColumn("method", F.lit("popular"))
    )
    found = listed.join(relevant.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left").groupBy("method", "user_id").agg(
        F.count("*").alias("listed"),
        F.count("hit").alias("hits"),
        F.sum(F.col("hit") * _discount(F.col("position"))).alias("gain"),
    )
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.least("relevant", F.lit(k)).cast("int")), F.lit(0.0), lambda total, p: total + _discount(p)
    )
    hits = F.coalesce("hits", F.lit(0))
    return (
        users.withColumn("method", F.explode(F.array(*map(F.lit, lists))))
        .join(found, ["method", "user_id"], "left")
        .groupBy("method")
        .agg(
            F.count("*").alias("users"),
            F.avg(F.coalesce(F.col("hits") / F.col("listed"), F.lit(0.0))).alias("precision"),
            F.avg(hits / F.col("relevant")).alias("recall"),
            F.avg((hits > 0).cast("double")).alias("hit_rate"),
            F.avg(F.coalesce("gain", F.lit(0.0)) / ideal).alias("ndcg"),
        )
    )


def served_list_quality(
    requests: DataFrame, impressions: DataFrame, clicks: DataFrame, ratings: DataFrame, k: int = 10, liked: float = 3.0
) -> DataFrame:
    """Hit rate and precision of the lists that users were shown, per kind of list.

    An item in the first ``k`` places is a hit when it was clicked after it was
    shown, or when the user's current rating is later and ``liked`` or better.
    ``ratings`` needs ``rated_at``.
    """
    shown = (
        impressions.where("movie_id IS NOT NULL")
        .groupBy("request_id", "movie_id")
        .agg(F.min("position").alias("position"), F.min("shown_at").alias("shown_at"))
        .where(F.col("position") <= k)
    )
    clicked = clicks.groupBy("request_id", "movie_id").agg(F.max("clicked_at").alias("clicked_at"))
    enjoyed = ratings.where(F.col("rating") >= liked).select("user_id", F.col("item_id").alias("movie_id"), "rated_at")
    hit = F.coalesce(F.col("clicked_at") >= F.col("shown_at"), F.lit(False)) | F.coalesce(
        F.col("rated_at") > F.col("shown_at"), F.lit(False)
    )
    per_request = (
        requests.select("request_id", "user_id", clean_list_name(F.col("list_name")).alias("list_name"))
        .join(shown, "request_id")
        .join(clicked, ["request_id", "movie_id"], "left")
        .join(enjoyed, ["user_id", "movie_id"], "left")
        .groupBy("list_name", "request_id")
        .agg(F.count("*").alias("items"), F.count_if(hit).alias("hits"))
    )
    return per_request.groupBy("list_name").agg(
        F.count("*").alias("requests"),
        F.sum("items").alias("shown_items"),
        F.sum("hits").alias("hit_items"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("hits") / F.col("items")).alias("precision_at_k"),
    )
