"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or persist results write under the shared folder named
by the session setting ``spark.checkpoint.dir``; that folder must be visible to
every executor (HDFS, S3, a shared mount).  The setting is read from the
session, and a missing one is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, failing clearly when unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        # ALS and DataFrame.checkpoint() use the context's directory.
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/cinerank/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage so a lost executor recomputes from the written
    table instead of from the raw log, and lets several downstream steps share
    one computation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def use_checkpoint_dir(spark: SparkSession) -> bool:
    """Hand ``spark.checkpoint.dir`` to the SparkContext when the context has none.

    Returns whether a checkpoint folder is in effect.  Iterative jobs (ALS)
    only cut their lineage when one is.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return True
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        sc.setCheckpointDir(path)
        return True
    return False
