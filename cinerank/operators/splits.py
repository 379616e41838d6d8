"""Reproducible train/test splits and cross-validation folds.

A row's side and fold come from an MD5 hash of a seed and its key, so they do
not depend on partitioning, task order or cluster size; a smaller training
fraction's rows lie inside a larger one's, and folds are independent of the
train/test split because their hash text starts with ``fold``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.hashing import md5_bucket

BUCKETS = 10_000


def train_threshold(train_fraction: float) -> int:
    """Buckets below this value are training rows (fraction rounded half up)."""
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError(f"train_fraction must lie in [0, 1], got {train_fraction}")
    return int(math.floor(train_fraction * BUCKETS + 0.5))


def split_bucket(seed: int = 42):
    """Bucket 0..9999 of a row from MD5 of ``'<seed>:<user_id>:<item_id>'``."""
    return md5_bucket([F.lit(seed), F.col("user_id"), F.col("item_id")], BUCKETS)


def side_of(bucket: str | Column, train_fraction: float) -> Column:
    """'train' or 'test' for a row's bucket."""
    col = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.when(col < train_threshold(train_fraction), "train").otherwise("test")


def split_ratings(
    ratings: DataFrame, train_fraction: float = 0.8, seed: int = 42, method: str = "hash"
) -> DataFrame:
    """Ratings plus ``split`` ('train' or 'test').

    ``method='hash'`` (default) is partition-independent.  ``method='random'``
    uses ``randomSplit`` semantics for parity with ad-hoc notebooks; its
    result depends on the input partitioning.
    """
    cols = ["user_id", "item_id", "rating"]
    if method == "hash":
        return ratings.select(*cols, side_of(split_bucket(seed), train_fraction).alias("split"))
    if method == "random":
        train, test = ratings.select(*cols).randomSplit([train_fraction, 1 - train_fraction], seed)
        return train.withColumn("split", F.lit("train")).unionByName(
            test.withColumn("split", F.lit("test"))
        )
    raise ValueError(f"unknown split method {method!r}")


def train_side(split: DataFrame) -> DataFrame:
    """Training rows of a split, as ``user_id, item_id, rating``."""
    return split.where(F.col("split") == "train").select("user_id", "item_id", "rating")


def test_side(split: DataFrame) -> DataFrame:
    """Test rows of a split, as ``user_id, item_id, rating``."""
    return split.where(F.col("split") == "test").select("user_id", "item_id", "rating")


def split_sizes(split: DataFrame) -> DataFrame:
    """Row counts on each side of a split."""
    return split.agg(
        F.count_if(F.col("split") == "train").alias("train_count"),
        F.count_if(F.col("split") == "test").alias("test_count"),
    )


def user_split_counts(split: DataFrame) -> DataFrame:
    """Per user, rows on each side of the split (0 when none)."""
    return split.groupBy("user_id").agg(
        F.count_if(F.col("split") == "train").alias("train_count"),
        F.count_if(F.col("split") == "test").alias("test_count"),
    )


def assign_folds(train: DataFrame, num_folds: int = 3, seed: int = 42) -> DataFrame:
    """Training rows plus ``fold`` in ``0 .. num_folds - 1``."""
    if num_folds < 2:
        raise ValueError("num_folds must be at least 2")
    fold = md5_bucket([F.lit("fold"), F.lit(seed), F.col("user_id"), F.col("item_id")], num_folds)
    return train.select("user_id", "item_id", "rating", fold.cast("int").alias("fold"))
