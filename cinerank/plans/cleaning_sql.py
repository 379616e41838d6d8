"""Reference SQL for the cleaning and data-quality jobs."""

from cinerank.sqlcheck import cte_sql

_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000.0) AS INTEGER))"

CURRENT_RATINGS_SQL = cte_sql(["current_ratings"], "SELECT * FROM current_ratings")

QUARANTINE_RATING_EVENTS_SQL = cte_sql(
    ["classified_events"],
    """
SELECT event_id, user_id, movie_id, rating, action, rated_at, received_at, source, reason
FROM classified_events WHERE reason IS NOT NULL""",
)

DEDUP_RATING_EVENTS_SQL = """
SELECT event_id, user_id, movie_id, rating, action, rated_at, received_at, source, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS deliveries
  FROM rating_events
) WHERE rn = 1"""

INGEST_QUALITY_REPORT_SQL = cte_sql(
    ["classified_events"],
    """
SELECT coalesce(source, 'unknown') AS source,
       count(*) AS rows,
       count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS redelivered,
       count(*) FILTER (WHERE reason = 'null_id') AS null_id,
       count(*) FILTER (WHERE reason = 'id_out_of_range') AS id_out_of_range,
       count(*) FILTER (WHERE reason = 'unknown_movie') AS unknown_movie,
       count(*) FILTER (WHERE reason = 'bad_action') AS bad_action,
       count(*) FILTER (WHERE reason = 'bad_rating') AS bad_rating,
       count(*) FILTER (WHERE reason IS NULL) AS valid_rows
FROM classified_events
GROUP BY coalesce(source, 'unknown')""",
)

LATE_EVENT_SUMMARY_SQL = f"""
WITH first_delivery AS (
  SELECT event_id, rated_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM rating_events
  ) WHERE rn = 1
), late AS (
  SELECT {_DATE.format(c="rated_at")} AS rated_date,
         CAST(floor((epoch_us(received_at) - epoch_us(rated_at)) / 1000000.0) AS BIGINT) AS lateness
  FROM first_delivery
)
SELECT rated_date, count(*) AS num_events,
       count(*) FILTER (WHERE lateness > 3600) AS late_events,
       count(*) FILTER (WHERE lateness > 86400) AS very_late_events,
       max(lateness) AS max_lateness_seconds
FROM late GROUP BY rated_date"""

_FIRST_VALID = """
first_valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
    FROM classified_events WHERE reason IS NULL{only}
  ) WHERE rn = 1
)"""
_RATE = r"lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'rate'"

RATING_HISTORY_SQL = cte_sql(
    ["classified_events"],
    f"""
SELECT user_id, movie_id AS item_id, rating::DOUBLE AS rating, event_id, rated_at AS valid_from, valid_to FROM (
  SELECT *, lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at, event_id) AS valid_to FROM first_valid
) WHERE {_RATE} AND valid_to IS DISTINCT FROM rated_at""",
    extra=_FIRST_VALID.format(only=""),
)

RATER_RETENTION_SQL = cte_sql(
    ["classified_events"],
    """
SELECT c.cohort_month, datediff('month', c.cohort_month, a.month)::INTEGER AS months_since, s.n AS cohort_users,
       count(*) AS active_users, 100.0 * count(*) / s.n AS retention_pct
FROM active a JOIN cohorts c USING (user_id)
JOIN (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month) s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.month, s.n""",
    extra=_FIRST_VALID.format(only=f" AND {_RATE}")
    + """,
active AS (SELECT DISTINCT user_id, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month FROM first_valid),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id)""",
)

POINT_IN_TIME_FEATURES_SQL = cte_sql(
    ["classified_events"],
    """
SELECT h.event_id, h.user_id, h.item_id, h.rating, h.valid_from AS rated_at, u.n, u.mean, i.n, i.mean
FROM history h
JOIN (SELECT a.event_id, count(b.event_id) AS n, avg(b.rating) AS mean FROM history a LEFT JOIN history b
      ON a.user_id = b.user_id AND b.valid_from < a.valid_from AND coalesce(b.valid_to >= a.valid_from, TRUE)
      GROUP BY a.event_id) u USING (event_id)
JOIN (SELECT a.event_id, count(b.event_id) AS n, avg(b.rating) AS mean FROM history a LEFT JOIN history b
      ON a.item_id = b.item_id AND b.valid_from < a.valid_from AND coalesce(b.valid_to >= a.valid_from, TRUE)
      GROUP BY a.event_id) i USING (event_id)""",
    extra=_FIRST_VALID.format(only="")
    + f""",
history AS (
  SELECT user_id, movie_id AS item_id, rating::DOUBLE AS rating, event_id, rated_at AS valid_from, valid_to FROM (
    SELECT *, lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at, event_id) AS valid_to FROM first_valid
  ) WHERE {_RATE} AND valid_to IS DISTINCT FROM rated_at
)""",
)

REFERENCE_SQL = {
    "current_ratings": CURRENT_RATINGS_SQL,
    "quarantine_rating_events": QUARANTINE_RATING_EVENTS_SQL,
    "dedup_rating_events": DEDUP_RATING_EVENTS_SQL,
    "ingest_quality_report": INGEST_QUALITY_REPORT_SQL,
    "late_event_summary": LATE_EVENT_SUMMARY_SQL,
    "rating_history": RATING_HISTORY_SQL,
    "rater_retention": RATER_RETENTION_SQL,
    "point_in_time_features": POINT_IN_TIME_FEATURES_SQL,
}
