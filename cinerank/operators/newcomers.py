"""Lists for users whom a fitted model has never seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.joins import broadcast_if_small


def users_outside(ratings: DataFrame, train: DataFrame) -> DataFrame:
    """The ratings of users without any training row."""
    return ratings.join(train.select("user_id").distinct(), "user_id", "left_anti")


def fold_in(ratings: DataFrame, items: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """``user_id, features``: vectors that fit the users' ratings best while the items' stay as they are.

    With the vectors y of a user's n rated items, x solves the user's half
    step of the model fit: (sum of y y' + reg_param n I) x = sum of rating y.
    Items without a vector do not count; users without any other get no row.
    A row holds one user's ratings, which the catalogue bounds.
    """
    vectors = items.select("item_id", F.col("features").cast("array<double>").alias("features"))
    entry = F.struct("item_id", F.col("rating").cast("double").alias("rating"), "features")
    rated = ratings.join(broadcast_if_small(vectors, max_rows=2_000_000), "item_id")
    users = rated.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("rated"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for entries in batch.column("rated"):
                rating, vector = entries.values.field("rating").to_numpy(), entries.values.field("features").flatten()
                y = vector.to_numpy().reshape(len(rating), -1)
                found.append(np.linalg.solve(y.T @ y + reg_param * len(y) * np.eye(y.shape[1]), y.T @ rating))
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id"), pa.array(found, pa.list_(pa.float64()))], names=["user_id", "features"]
            )

    return users.mapInArrow(solve, "user_id long, features array<double>")
