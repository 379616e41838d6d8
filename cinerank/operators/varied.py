"""Lists that trade a little predicted score for more genres."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.joins import broadcast_if_small
from cinerank.operators.recommend import item_vectors
from cinerank.operators.topk import best_items


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def pick_varied(candidates: Column, k: int, weight: float) -> Column:
    """Up to ``k`` of the candidates (``item_id, score, genres``), one after the other.

    Next comes the highest score, raised by ``weight`` for an item with a
    genre that no earlier pick has; ties go to the lower id.
    """

    def rank(item: Column, seen: Column) -> Column:
        new = F.size(F.array_except(item["genres"], seen))
        bonus = F.when(new > 0, weight).otherwise(0.0)
        return F.struct(
            (item["score"] + bonus).alias("rank"), (-item["item_id"]).alias("order"),
            item["item_id"].alias("item_id"), item["score"].alias("score"), new.alias("new_genres"), item["genres"].alias("genres"),
        )

    def pick(state: Column, _: Column) -> Column:
        def put(best: Column) -> Column:
            entry = F.array(F.struct(best["item_id"].alias("item_id"), best["score"].alias("score"), best["new_genres"].alias("new_genres")))
            return F.struct(
                F.concat(state["picks"], entry).alias("picks"), F.array_union(state["seen"], best["genres"]).alias("seen"),
                F.filter(state["left"], lambda c: c["item_id"] != best["item_id"]).alias("left"),
            )

        best = F.array_max(F.transform(state["left"], lambda c: rank(c, state["seen"])))
        return F.when(F.size(state["left"]) == 0, state).otherwise(_with(best, put))

    # While the list is open, one of the k highest scores is left, so nothing further below them than a bonus gets in.
    lowest = F.coalesce(F.get(F.sort_array(F.transform(candidates, lambda c: c["score"]), asc=False), F.lit(k - 1)), F.lit(float("-inf")))
    start = F.struct(
        F.array().cast("array<struct<item_id:bigint,score:double,new_genres:int>>").alias("picks"),
        F.array().cast("array<string>").alias("seen"),
        _with(lowest, lambda low: F.filter(candidates, lambda c: c["score"] + abs(weight) >= low)).alias("left"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(k)), start, pick, lambda state: state["picks"])


def varied_recommendations(
    model: ALSModel, users: DataFrame, genres: DataFrame, k: int = 10, weight: float = 0.5
) -> DataFrame:
    """``k`` items for each user that the model knows, chosen by score and by genres not yet listed.

    ``genres`` holds ``item_id, genre``.  An item that enters a list is among
    the best ``k`` of all items or of one of its genres, so only those are
    weighed against each other.  With weight 0 the lists are the model's own.
    """
    items = item_vectors(model).join(genres, "item_id", "left")
    names = sorted(row["genre"] for row in items.select("genre").where("genre IS NOT NULL").distinct().collect())
    numbers = items.sparkSession.createDataFrame([(g, i) for i, g in enumerate(names, 1)], "genre string, group int")
    grouped = items.join(F.broadcast(numbers), "genre").select("item_id", "features", "group")
    everything = item_vectors(model).withColumn("group", F.lit(0))
    factors = model.userFactors.select(F.col("id").cast("long").alias("user_id"), "features", F.lit(k).alias("length"))
    asked = factors.join(users.select("user_id").distinct(), "user_id", "left_semi")
    found = best_items(asked, everything.unionByName(grouped), len(names) + 1)
    of_item = genres.groupBy("item_id").agg(F.collect_set("genre").alias("genres"))
    candidate = F.struct("item_id", "score", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))
    rows = found.select("user_id", F.inline("recommendations")).join(broadcast_if_small(of_item), "item_id", "left")
    lists = rows.groupBy("user_id").agg(F.collect_list(candidate).alias("candidates"))
    picks = lists.select("user_id", F.posexplode(pick_varied(F.col("candidates"), k, weight)).alias("place", "e"))
    return picks.select("user_id", (F.col("place") + 1).cast("int").alias("position"), "e.item_id", "e.score", "e.new_genres")
