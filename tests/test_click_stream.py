"""Clicks matched in many batches, with a stop between them, equal those matched at once."""

from pyspark.sql import functions as F

from cinerank.plans.streams_sql import CLICK_ATTRIBUTION_SQL
from cinerank.streaming.click_stream import attributed_clicks, read_log_stream, start_click_matching
from tests.conftest import assert_same_rows, duck


def _deliver(table, time, path, parts, late):
    """Append the table in time order; the last files only when ``late``."""
    bounds = table.approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if (i >= parts // 2) == late:
            table.where((F.col("t") > low) & (F.col("t") <= high)).drop("t").coalesce(1).write.mode("append").parquet(path)


def test_batches_and_a_restart_change_nothing(spark, small_tables, tmp_out):
    logs = {}
    for name, time in (("rec_impressions", "shown_at"), ("rec_clicks", "clicked_at")):
        table = spark.read.parquet(f"{small_tables}/{name}.parquet")
        logs[name] = table.withColumn("t", F.unix_micros(time).cast("double")), time, f"{tmp_out}/{name}"
    for late in (False, True):
        # The clicks are ahead at first: all of them arrive with the first half of the displays.
        _deliver(*logs["rec_impressions"], 4, late)
        if not late:
            for part in (False, True):
                _deliver(*logs["rec_clicks"], 2, part)
        streams = [read_log_stream(spark, path, files_per_batch=1) for _, _, path in logs.values()]
        query = start_click_matching(*streams, f"{tmp_out}/stream")
        query.awaitTermination()
        assert query.exception() is None
    found = attributed_clicks(spark.read.parquet(f"{tmp_out}/stream/matches")).collect()
    assert_same_rows(found, duck(small_tables).sql(CLICK_ATTRIBUTION_SQL).fetchall())
