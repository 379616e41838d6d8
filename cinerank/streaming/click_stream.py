"""Match clicks to the displayed list entries that earned them, while both logs still arrive.

Both logs are streams that are joined within a day of display.  A click can
match several displays, and a later one may arrive in a later batch, so the
stream writes every match and :func:`attributed_clicks` picks the latest one
of each click.  The file sink commits a batch once, so a restart neither
loses nor repeats matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: A click counts for a list shown at most this long before it.
WINDOW = "24 hours"

#: How far behind the newest row of its log a row may arrive.
LATENESS = "2 days"


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder or glob of Parquet files as a stream, with the schema that they have now."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_click_matching(
    impressions: DataFrame, clicks: DataFrame, root: str, available_now: bool = True, lateness: str = LATENESS
) -> StreamingQuery:
    """Write all matches of the two streams under ``root``; starting again with the same folder resumes.

    Displays are kept until both logs are past the time in which a click could
    still match, so it does not matter which log is ahead.
    """
    shown = impressions.where("request_id IS NOT NULL AND movie_id IS NOT NULL").withWatermark("shown_at", lateness)
    clicked = clicks.where("request_id IS NOT NULL AND movie_id IS NOT NULL").withWatermark("clicked_at", lateness)
    same = (F.col("s.request_id") == F.col("c.request_id")) & (F.col("s.movie_id") == F.col("c.movie_id"))
    near = F.expr(f"s.shown_at <= c.clicked_at AND s.shown_at >= c.clicked_at - INTERVAL {WINDOW}")
    matches = shown.alias("s").join(clicked.alias("c"), same & near).select(
        "c.click_id", "s.impression_id", "s.request_id", "s.movie_id", "s.position", "s.shown_at", "c.clicked_at"
    )
    writer = matches.writeStream.format("parquet").option("path", f"{root}/matches")
    writer = writer.option("checkpointLocation", f"{root}/progress").outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def attributed_clicks(matches: DataFrame) -> DataFrame:
    """Each click with the latest display before it; ties go to the smaller position, then the smaller impression id."""
    rank = F.struct("shown_at", -F.col("position"), -F.col("impression_id"))
    columns = [F.max_by(c, rank).alias(c) for c in matches.columns if c != "click_id"]
    return matches.groupBy("click_id").agg(*columns)
