"""Confidence intervals of evaluation metrics, from one pass over the predictions."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.evaluation import classification_columns, metrics_summary, usable_predictions

#: Errors are added up in units of 2 ** -20, as whole numbers, so that their order does not matter.
UNIT = 1 << 20

#: Predictions weighted at a time.
ROWS = 2048

#: A 64-bit hash below the n-th of these gives a weight of at most n: weights have a Poisson distribution of mean 1.
WEIGHT_LIMITS = np.array([int(sum(exp(-1) / factorial(i) for i in range(n + 1)) * (1 << 64)) for n in range(15)], dtype=np.uint64)

SUMS = ("n", "square", "absolute", "tp", "fp", "fn")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that neighbours are unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def resample_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key's row is drawn in each resample; depends on the key alone."""
    turns = _mixed(np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    hashes = _mixed(keys.astype(np.uint64)[None, :] ^ turns[:, None])
    return np.searchsorted(WEIGHT_LIMITS, hashes, side="right").astype(np.float64)


def resampled_metrics(predictions: DataFrame, threshold: float, resamples: int) -> DataFrame:
    """The metrics of each resample, one row each: the predictions drawn with replacement.

    Instead of drawing rows, each row gets a weight per resample from a hash
    of its user and item.  All resamples are added up in one pass, and the
    result does not depend on how rows are ordered or partitioned.
    """
    error, limit = F.col("rating") - F.col("prediction"), F.lit(float(threshold))
    liked, predicted = F.col("rating") >= limit, F.col("prediction") >= limit
    rows = usable_predictions(predictions).select(
        F.xxhash64("user_id", "item_id").alias("key"),
        F.lit(1).cast("long").alias("n"),
        F.round(error * error * UNIT).cast("long").alias("square"),
        F.round(F.abs(error) * UNIT).cast("long").alias("absolute"),
        *((a & b).cast("long").alias(name) for name, a, b in (("tp", liked, predicted), ("fp", ~liked, predicted), ("fn", liked, ~predicted))),
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples, len(SUMS)), dtype=np.int64)
        for whole in batches:
            for batch in (whole.slice(at, ROWS) for at in range(0, whole.num_rows, ROWS)):
                values = np.stack([batch.column(name).to_numpy() for name in SUMS], axis=1).astype(np.float64)
                total += (resample_weights(batch.column("key").to_numpy(), resamples) @ values).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples)), *(pa.array(x) for x in total.T)], names=["resample", *SUMS])

    sums = rows.mapInArrow(add, "resample long, " + ", ".join(f"{name} long" for name in SUMS))
    sums = sums.groupBy("resample").agg(*[F.sum(name).alias(name) for name in SUMS]).where("n > 0")
    mse, mae = (F.col(name) / F.col("n") / UNIT for name in ("square", "absolute"))
    return sums.select("resample", mse.alias("MSE"), F.sqrt(mse).alias("RMSE"), mae.alias("MAE"), *classification_columns()).withColumnsRenamed(
        {"precision": "Precision", "recall": "Recall", "f1": "F1 Score"}
    )


def metric_intervals(predictions: DataFrame, threshold: float = 3.0, resamples: int = 500, level: float = 0.95) -> DataFrame:
    """``metric, value, lower, upper``: the metrics of the predictions with bootstrap intervals.

    Bounds are null without any usable prediction.
    """
    names = ["MSE", "RMSE", "MAE", "Precision", "Recall", "F1 Score"]
    found = resampled_metrics(predictions, threshold, resamples)
    tail = (1 - level) / 2
    bounds = [F.percentile(F.col(f"`{name}`"), F.array(F.lit(tail), F.lit(1 - tail))).alias(name) for name in names]
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(f"`{name}`").alias("bounds")) for name in names])
    limits = found.agg(*bounds).select(F.inline(rows))
    return metrics_summary(predictions, threshold).join(limits, "metric").select(
        "metric", "value", F.col("bounds")[0].alias("lower"), F.col("bounds")[1].alias("upper")
    )
