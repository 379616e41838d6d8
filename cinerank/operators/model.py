"""Explicit-feedback ALS: fit, factors, scoring, cold-start coverage and baselines.

The model minimises ``sum (r - x_u.y_i)^2 + reg * (sum n_u |x_u|^2 + sum n_i |y_i|^2)``
(weighted-lambda ALS, no bias terms) with MLlib's block-partitioned solver.
Scores are plain factor dot products, never clipped to the star range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.storage import use_checkpoint_dir

# ALS indexes users and items with 32-bit signed ints.
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Factor blocks per side. Initial factors are seeded per user block, so the number is
# part of what makes a fit reproducible; it never depends on the data's size.
# Raise it for tables whose blocks would not fit an executor.
NUM_BLOCKS = 10

# Each iteration sends a user's vector to every item block that holds one of the
# user's ratings, so fewer item blocks shuffle less, but building each takes more
# memory.  A model that is fitted alone has room for larger ones.  The first vectors
# are those of users: item blocks change a fit by rounding alone.
LARGE_ITEM_BLOCKS = 5


@dataclass(frozen=True)
class AlsParams:
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = 42
    num_blocks: int = NUM_BLOCKS
    num_item_blocks: int = NUM_BLOCKS
    checkpoint_interval: int = 10


EVALUATION_PARAMS = AlsParams(rank=10, max_iter=10, reg_param=0.1, seed=42)
RECOMMENDING_PARAMS = AlsParams(rank=15, max_iter=15, reg_param=0.1, seed=42, num_item_blocks=LARGE_ITEM_BLOCKS)


class InvalidTrainingData(ValueError):
    """Raised when ratings cannot be fed to ALS."""


def check_training_input(train: DataFrame) -> int:
    """Validate ids, ratings and size in one pass; return the row count.

    ALS indexes users and items with 32-bit ints and needs a finite rating on
    every row.  Fails with a clear message instead of a deep solver error.
    """
    r = F.col("rating")

    def bad_id(c: str):
        return F.col(c).isNull() | ~F.col(c).between(INT32_MIN, INT32_MAX)

    row = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad_id("user_id")).alias("bad_user"),
        F.count_if(bad_id("item_id")).alias("bad_item"),
        F.count_if(r.isNull() | F.isnan(r)).alias("bad_rating"),
    ).first()
    if row["n"] == 0:
        raise InvalidTrainingData("cannot fit ALS on empty training data")
    problems = []
    if row["bad_user"]:
        problems.append(f"{row['bad_user']} rows with a null user_id or one beyond 32 bits")
    if row["bad_item"]:
        problems.append(f"{row['bad_item']} rows with a null item_id or one beyond 32 bits")
    if row["bad_rating"]:
        problems.append(f"{row['bad_rating']} rows with a null or NaN rating")
    if problems:
        raise InvalidTrainingData(
            "ALS needs 32-bit ids and non-null ratings: " + "; ".join(problems)
        )
    return int(row["n"])


def fit_als(train: DataFrame, params: AlsParams = EVALUATION_PARAMS, num_rows: int | None = None) -> ALSModel:
    """Fit explicit ALS on ``user_id, item_id, rating`` after validating the input.

    ``num_rows`` skips the validation pass when the caller has validated already.
    Lineage is cut every ``checkpoint_interval`` iterations when the session
    names a checkpoint folder, which keeps long fits from overflowing the stack.
    """
    if num_rows is None:
        check_training_input(train)
    use_checkpoint_dir(train.sparkSession)
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        seed=params.seed,
        numUserBlocks=params.num_blocks,
        numItemBlocks=params.num_item_blocks,
        implicitPrefs=False,
        nonnegative=False,
        checkpointInterval=params.checkpoint_interval,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
    )
    return als.fit(train.select("user_id", "item_id", "rating"))


def factor_table(model: ALSModel) -> DataFrame:
    """User and item factors as ``side, id, features array<double>``."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("side"),
            F.col("id").cast("bigint").alias("id"),
            F.transform("features", lambda x: x.cast("double")).alias("features"),
        )

    return side(model.userFactors, "user").unionByName(side(model.itemFactors, "item"))


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score ``pairs`` by factor dot product; pairs with an unseen user or item are dropped."""
    scored = model.transform(pairs.select("user_id", "item_id", "rating"))
    return scored.select(
        "user_id", "item_id", "rating", F.col("prediction").cast("double").alias("prediction")
    )


def seen_in_training(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows whose user and item both occur among the training rows."""
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return test.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")


def cold_start_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """test_count, scored_count (user and item seen in training) and dropped_count."""
    scored = seen_in_training(test, train).select(F.count(F.lit(1))).scalar()
    return test.agg(F.count(F.lit(1)).alias("test_count")).select(
        "test_count",
        scored.alias("scored_count"),
        (F.col("test_count") - scored).alias("dropped_count"),
    )


def bias_baseline_predictions(train: DataFrame, test: DataFrame, decimals: int = 6) -> DataFrame:
    """Predict ``user mean + item mean - global mean`` (training means), rounded.

    Test rows whose user or item is absent from training are dropped, the same
    rows the ALS cold-start drop removes.
    """
    g = train.select(F.avg("rating")).scalar()
    users = train.groupBy("user_id").agg(F.avg("rating").alias("_u"))
    items = train.groupBy("item_id").agg(F.avg("rating").alias("_i"))
    return (
        test.join(users, "user_id")
        .join(items, "item_id")
        .select(
            "user_id",
            "item_id",
            "rating",
            F.round(F.col("_u") + F.col("_i") - g, decimals).alias("prediction"),
        )
    )


def global_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test RMSE of the training mean and of the user-plus-item-mean baseline."""
    g = train.select(F.avg("rating")).scalar()
    flat = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("rating") - g, 2))).alias("rmse"),
    ).select(F.lit("global_mean").alias("predictor"), "n", "rmse")
    bias = bias_baseline_predictions(train, test).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    ).select(F.lit("user_item_mean").alias("predictor"), "n", "rmse")
    return flat.unionByName(bias)
