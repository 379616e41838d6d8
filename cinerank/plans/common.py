"""Inputs shared by the jobs: the current ratings R, its split and the target users.

They come from the session's :mod:`~cinerank.plans.context`, which writes
each of them once under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.plans.context import SPLIT_SEED, table_set
from cinerank.storage import new_work_dir

EVAL_FRACTION = 0.8


def current_ratings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R with all its columns, as a written table."""
    return table_set(spark, tables_dir).current_ratings()


def ratings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R as ``user_id, item_id, rating``."""
    return table_set(spark, tables_dir).ratings()


def split_of(spark: SparkSession, tables_dir: str, fraction: float = EVAL_FRACTION) -> DataFrame:
    """R with its train/test label at ``fraction``, from the written table."""
    return table_set(spark, tables_dir).split(fraction)


def train_test_of(
    spark: SparkSession, tables_dir: str, fraction: float = EVAL_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Training and test sides of the split at ``fraction``."""
    return table_set(spark, tables_dir).train_test(fraction)


def targets_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users named by the recommendation requests."""
    return table_set(spark, tables_dir).targets()


def write_table(
    df: DataFrame, name: str, out_dir: str | None = None, sort_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet (in a new folder under the shared folder unless ``out_dir`` is given) and read it back.

    An existing ``out_dir`` is never replaced: the write fails instead.
    ``sort_by`` orders rows within each file so key lookups can skip row groups.
    """
    spark = df.sparkSession
    path = out_dir or new_work_dir(spark, name)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
