"""Actions packed into one number."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from cinerank.functions.ordering import action_event_id, action_stars, action_time, packed_action


def test_packed_actions_keep_their_order_and_content(spark):
    times = [datetime(*day, tzinfo=timezone.utc) for day in ((1, 1, 2), (1969, 12, 31, 23, 59, 59, 999999), (1970, 1, 1), (9999, 12, 30))]
    ids = [-(2**63), -1, 0, 7, 2**63 - 1]
    rows = [(t, i, s) for t in times for i in ids for s in range(6)]
    actions = spark.createDataFrame(rows, "rated_at timestamp, event_id long, stars int")
    packed = actions.withColumn("k", packed_action(F.col("stars")))
    found = packed.select("*", action_time().alias("at"), action_event_id().alias("id"), action_stars().alias("s")).orderBy("k").collect()
    assert all((r.rated_at, r.event_id, r.stars) == (r["at"], r.id, r.s) for r in found)
    assert [(r.event_id, r.stars) for r in found] == [(i, s) for _, i, s in rows]
