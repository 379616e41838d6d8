"""Per-user profiles, recommendation lists and their comparison with a
popularity baseline, for all target users at once.

Lists are ``user_id, recommendations array<struct<item_id, score>>`` or, flat,
``user_id, position, item_id, score`` with positions from 1.  Ranked lists
are ordered by score, highest first, ties to the lower item_id.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.topk import best_items

def users_from_ids(spark, user_ids) -> DataFrame:
    """A target-user relation from a list of ids chosen by hand (one frame for all of them)."""
    return spark.createDataFrame([(int(u),) for u in dict.fromkeys(user_ids)], "user_id bigint")


def user_subset(requests: DataFrame) -> DataFrame:
    """Distinct non-null target users of the recommendation requests."""
    return requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def user_history(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    """All ratings of the target users (everyone when ``users`` is None)."""
    hist = ratings.select("user_id", "item_id", "rating")
    return hist if users is None else hist.join(users.select("user_id"), "user_id", "left_semi")


def user_profiles(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    """Count and mean rating of each target user that has a history."""
    return user_history(ratings, users).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")
    )


def describe_user_ratings(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    """count, mean, sample stddev, min and max rating of each target user with a history."""
    r = F.col("rating")
    return user_history(ratings, users).groupBy("user_id").agg(
        F.count(r).alias("count"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
    )


def user_top_items(ratings: DataFrame, users: DataFrame | None, k: int = 3) -> DataFrame:
    """Each target user's ``k`` highest-rated items, ties to the lower item_id.

    The ``row_number <= k`` filter lets Spark keep only ``k`` rows per user in
    each task before the shuffle, so a very active user costs little.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("item_id"))
    return (
        user_history(ratings, users)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("user_id", F.col("position").cast("int"), "item_id", "rating")
    )


def ranked_list(entries: Column) -> Column:
    """Sort an array of (item_id, score) structs by score desc, item_id asc."""
    keyed = F.transform(entries, lambda e: F.struct((-e["score"]).alias("neg"), e["item_id"].alias("item_id")))
    return F.transform(
        F.sort_array(keyed),
        lambda e: F.struct(e["item_id"].alias("item_id"), (-e["neg"]).alias("score")),
    )


def item_vectors(model: ALSModel) -> DataFrame:
    """``item_id, features`` of the model's items."""
    return model.itemFactors.select(F.col("id").alias("item_id"), "features")


def lists_of_lengths(model: ALSModel, users: DataFrame) -> DataFrame:
    """The best items of each row of ``user_id, length``; users unknown to the model get no row."""
    factors = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features")
    return best_items(factors.join(users, "user_id"), item_vectors(model))


def recommend_for_users(model: ALSModel, users: DataFrame | None, k: int = 10) -> DataFrame:
    """Top ``k`` items per user by factor dot product, rated items included.

    Users unknown to the model get no row.  ``users=None`` recommends for
    every user of the model.  Items with equal factors score alike for
    everyone; the lower ids go first.
    """
    if users is None:
        users = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"))
    return lists_of_lengths(model, users.select("user_id").distinct().withColumn("length", F.lit(k)))


def flatten_recommendations(recs: DataFrame) -> DataFrame:
    """One row per list entry, numbered from 1."""
    return recs.select("user_id", F.posexplode("recommendations").alias("pos", "entry")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.item_id").alias("item_id"),
        F.col("entry.score").alias("score"),
    )


def popular_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated items, ties to the lower item_id, with positions 1..k."""
    top = (
        ratings.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
        .orderBy(F.desc("rating_count"), F.asc("item_id"))
        .limit(k)
    )
    # The window sees at most k rows.
    w = Window.orderBy(F.desc("rating_count"), F.asc("item_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "item_id", "rating_count", "avg_rating"
    )


def recommendation_overlap(flat_recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user with a list: list length, items already rated and new items."""
    lists = flat_recs.select("user_id", "item_id").distinct()
    rated = user_history(ratings, lists.select("user_id")).select(
        "user_id", "item_id", F.lit(True).alias("_rated")
    )
    return (
        lists.join(rated, ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("num_recs"),
            F.count_if(F.col("_rated").isNotNull()).alias("already_rated"),
        )
        .withColumn("new_items", F.col("num_recs") - F.col("already_rated"))
    )


def baseline_overlap(ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Per target user with a history: the popular list's length, items already rated and new."""
    popular = popular_items(ratings, k).select("item_id")
    list_len = popular.select(F.count(F.lit(1))).scalar()
    history = user_history(ratings, users)
    hits = (
        history.join(F.broadcast(popular), "item_id", "left_semi")  # at most k rows
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("already_rated"))
    )
    return (
        history.select("user_id")
        .distinct()
        .join(hits, "user_id", "left")
        .select(
            "user_id",
            list_len.alias("num_recs"),
            F.coalesce(F.col("already_rated"), F.lit(0)).cast("bigint").alias("already_rated"),
        )
        .withColumn("new_items", F.col("num_recs") - F.col("already_rated"))
    )


def rating_alignment(flat_recs: DataFrame, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Each target user's mean rating against the mean score of their list."""
    scores = flat_recs.groupBy("user_id").agg(F.avg("score").alias("avg_predicted"))
    return (
        user_profiles(ratings, users)
        .join(scores, "user_id", "left")
        .select(
            "user_id",
            "num_ratings",
            "avg_rating",
            "avg_predicted",
            F.abs(F.col("avg_rating") - F.col("avg_predicted")).alias("abs_diff"),
        )
    )


def novelty_comparison(flat_recs: DataFrame, ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Unseen items per target user: personalised list against the popularity list."""
    personal = recommendation_overlap(flat_recs, ratings).select(
        "user_id", F.col("new_items").alias("personalized_new")
    )
    return (
        baseline_overlap(ratings, users, k)
        .join(personal, "user_id", "left")
        .select("user_id", "personalized_new", F.col("new_items").alias("popular_new"))
    )


def recommendation_comparison(
    flat_recs: DataFrame, ratings: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Per target user with a history: profile, personal and popular overlap, mean score gap."""
    profiles = user_profiles(ratings, users)
    personal = recommendation_overlap(flat_recs, ratings)
    popular = baseline_overlap(ratings, users, k)
    scores = flat_recs.groupBy("user_id").agg(F.avg("score").alias("avg_score"))
    return (
        profiles.join(personal, "user_id", "left")
        .join(popular.select("user_id", F.col("already_rated").alias("popular_rated"), F.col("new_items").alias("popular_new")), "user_id", "left")
        .join(scores, "user_id", "left")
        .select(
            "user_id",
            "num_ratings",
            "avg_rating",
            F.col("already_rated").alias("personal_rated"),
            F.col("new_items").alias("personal_new"),
            "popular_rated",
            "popular_new",
            "avg_score",
            F.abs(F.col("avg_rating") - F.col("avg_score")).alias("abs_diff"),
        )
    )


def target_user_coverage(requests: DataFrame, ratings: DataFrame, train: DataFrame) -> DataFrame:
    """Whether each requested user can be served: no_history, test_only or servable."""
    req = requests.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_requests")
    )
    counts = user_history(ratings, req).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    trained = train.join(req.select("user_id"), "user_id", "left_semi").select("user_id").distinct()
    trained = trained.withColumn("in_training", F.lit(True))
    out = (
        req.join(counts, "user_id", "left")
        .join(trained, "user_id", "left")
        .select(
            "user_id",
            "num_requests",
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("num_ratings"),
            F.coalesce(F.col("in_training"), F.lit(False)).alias("in_training"),
        )
    )
    status = (
        F.when(F.col("num_ratings") == 0, "no_history")
        .when(~F.col("in_training"), "test_only")
        .otherwise("servable")
    )
    return out.withColumn("status", status)


def clean_list_name(name: Column) -> Column:
    """List name trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def serve_requests(model: ALSModel, requests: DataFrame, default_k: int = 10) -> DataFrame:
    """Answer each request with the first ``k`` entries of its user's ranking.

    ``k`` is ``num_recs`` (``default_k`` when null); requests with ``k <= 0``
    or for users unknown to the model get no rows.  Each user is scored once,
    for the longest list its own requests ask for.
    """
    wanted = requests.where(F.col("user_id").isNotNull()).select(
        "request_id",
        "user_id",
        clean_list_name(F.col("list_name")).alias("list_name"),
        F.coalesce(F.col("num_recs"), F.lit(default_k)).alias("k"),
    ).where(F.col("k") > 0)
    lists = lists_of_lengths(model, wanted.groupBy("user_id").agg(F.max("k").alias("length")))
    return (
        wanted.join(flatten_recommendations(lists), "user_id")
        .where(F.col("position") <= F.col("k"))
        .select("request_id", "user_id", "list_name", "position", "item_id", "score")
    )


def bias_baseline_recommendations(train: DataFrame, users: DataFrame, k: int = 10, decimals: int = 6) -> DataFrame:
    """Top ``k`` training items per target user under the user + item mean baseline.

    A user's score for item ``i`` is ``round(u + i - g, decimals)``.  Before
    rounding every user ranks items by the item mean alone, so only items
    within one rounding step of the ``k``-th best mean can enter any list.
    The candidates are those items, at most ``k`` per distinct mean value
    (the lowest ids): fewer than ``k`` items above the ``k``-th mean, plus ``k``
    per distinct mean inside a band one rounding step wide.  That set does not
    grow with the number of users or ratings, so it is gathered once and each
    user's list is computed from it as a literal array, with no users x items
    join.
    """
    g = train.select(F.avg("rating")).scalar()
    item_means = train.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    kth = item_means.orderBy(F.desc("mean"), F.asc("item_id")).limit(k).select(F.min("mean")).scalar()
    step = 10.0 ** (-decimals)
    near = item_means.where(F.col("mean") >= kth - F.lit(step))
    per_value = Window.partitionBy("mean").orderBy("item_id")
    candidates = (
        near.withColumn("_r", F.row_number().over(per_value))
        .where(F.col("_r") <= k)
        .select("item_id", "mean")
        .collect()
    )
    user_means = (
        train.join(users.select("user_id"), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.avg("rating").alias("_u"))
    )
    cand = F.array(
        *[
            F.struct(F.lit(int(r["item_id"])).cast("bigint").alias("item_id"), F.lit(float(r["mean"])).alias("mean"))
            for r in candidates
        ]
    ).cast("array<struct<item_id:bigint,mean:double>>")
    scored = F.transform(
        cand,
        lambda c: F.struct(
            c["item_id"].alias("item_id"),
            F.round(F.col("_u") + c["mean"] - F.col("_g"), decimals).alias("score"),
        ),
    )
    return user_means.withColumn("_g", g).select(
        "user_id", F.slice(ranked_list(scored), 1, k).alias("recommendations")
    ).where(
        F.size("recommendations") > 0
    )
