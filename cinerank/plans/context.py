"""Shared intermediate tables of one table set, built once per session.

Most jobs start from the same derived data: the current ratings R with its hash
splits, the target users, and for the model jobs the same fitted ALS models.
A :class:`TableSet` builds each of them once, writes it under the shared
checkpoint folder (cutting the lineage back to the raw log, and surviving
executor loss), and hands the written table to every later job of the session
that reads the same folder.

Tables are kept for one state of the input files, told by their number, size
and time; when new data lands, the next job builds them again.
"""

from __future__ import annotations

import threading

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import model as als
from cinerank.operators.cleaning import current_ratings
from cinerank.operators.recommend import user_subset
from cinerank.operators.splits import side_of, split_bucket, test_side, train_side
from cinerank.sources.tables import read_movies, read_rating_events, read_rec_requests, table_path
from cinerank.storage import new_work_dir

SPLIT_SEED = 42

_LOCK = threading.RLock()
_SETS: dict[tuple[str, str], tuple[object, "TableSet"]] = {}


class TableSet:
    """Lazily built, written-once intermediate tables of one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._values: dict[object, object] = {}
        self._locks: dict[object, threading.Lock] = {}
        self._guard = threading.Lock()

    def _once(self, key, build):
        """Build the value for ``key`` once; concurrent callers of other keys do not wait."""
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._values:
                self._values[key] = build()
            return self._values[key]

    def _written(self, name: str, build) -> DataFrame:
        def write_and_read() -> DataFrame:
            path = new_work_dir(self.spark, name)
            build().write.parquet(path)
            return self.spark.read.parquet(path)

        return self._once(("table", name), write_and_read)

    def current_ratings(self) -> DataFrame:
        """R with all its columns: user_id, item_id, rating, rated_at, event_id."""
        return self._written(
            "current_ratings",
            lambda: current_ratings(
                read_rating_events(self.spark, self.tables_dir), read_movies(self.spark, self.tables_dir)
            ).sortWithinPartitions("user_id", "item_id"),
        )

    def _bucketed_ratings(self) -> DataFrame:
        # The bucket decides every split, so no split needs a copy of its own.
        bucket = split_bucket(SPLIT_SEED).cast("short").alias("bucket")
        return self._written(
            "ratings",
            lambda: current_ratings(read_rating_events(self.spark, self.tables_dir), read_movies(self.spark, self.tables_dir))
            .select("user_id", "item_id", "rating", bucket)
            .sortWithinPartitions("user_id", "item_id"),
        )

    def ratings(self) -> DataFrame:
        """R as ``user_id, item_id, rating``, worked out without the times and ids of its events."""
        return self._bucketed_ratings().select("user_id", "item_id", "rating")

    def split(self, fraction: float) -> DataFrame:
        return self._bucketed_ratings().select("user_id", "item_id", "rating", side_of("bucket", fraction).alias("split"))

    def train_test(self, fraction: float) -> tuple[DataFrame, DataFrame]:
        split = self.split(fraction)
        return train_side(split), test_side(split)

    def targets(self) -> DataFrame:
        return user_subset(read_rec_requests(self.spark, self.tables_dir))

    def model(self, params: als.AlsParams, fraction: float = 0.8) -> ALSModel:
        """ALS fitted with ``params`` on the training side at ``fraction``, saved once and reused."""

        def fit_and_save() -> ALSModel:
            train, _ = self.train_test(fraction)
            fitted = als.fit_als(train, params)
            path = new_work_dir(self.spark, "als_model")
            fitted.write().save(path)
            return ALSModel.load(path)

        return self._once(("model", params, fraction), fit_and_save)

    def memo(self, key: tuple, build):
        """Keep any other result of this table set (for example a CV search) under ``key``."""
        return self._once(("memo", *key), build)


def input_state(spark: SparkSession, tables_dir: str) -> object:
    """A fingerprint of the input tables: number, total size and last change of their files, without reading any."""
    hadoop, settings = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in ("rating_events", "movies", "rec_requests"):
        path = hadoop.Path(table_path(tables_dir, name))
        files = path.getFileSystem(settings)
        summary = files.getContentSummary(path)
        state.append((summary.getFileCount(), summary.getLength(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


def table_set(spark: SparkSession, tables_dir: str) -> TableSet:
    """The session's :class:`TableSet` for ``tables_dir`` in the state its files have now."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    state = input_state(spark, key[1])
    with _LOCK:
        if key not in _SETS or _SETS[key][0] != state:
            _SETS[key] = (state, TableSet(spark, key[1]))
        return _SETS[key][1]


def forget(tables_dir: str | None = None) -> None:
    """Drop cached tables (of one folder, or all) so the next job rebuilds them."""
    with _LOCK:
        for key in [k for k in _SETS if tables_dir is None or k[1] == tables_dir.rstrip("/")]:
            del _SETS[key]
