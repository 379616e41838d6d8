"""Reference SQL for the streaming jobs: their final state after the whole log."""
from cinerank.sqlcheck import cte_sql

ITEM_RATING_STATS_SQL = cte_sql(
    ["ratings"],
    "SELECT item_id, count(*) AS num_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY item_id",
)

DAILY_RATING_COUNTS_SQL = cte_sql(
    ["classified_events"],
    """
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(rated_at) / 86400000000.0) AS INTEGER)) AS rated_date,
       coalesce(source, 'unknown') AS source,
       count(*) FILTER (WHERE act = 'rate') AS rates,
       count(*) FILTER (WHERE act = 'remove') AS removes
FROM (SELECT event_id, rated_at, source, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act,
             row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
      FROM classified_events WHERE reason IS NULL)
WHERE rn = 1
GROUP BY 1, 2""",
)

CLICK_ATTRIBUTION_SQL = """
SELECT click_id, impression_id, request_id, movie_id, position, shown_at, clicked_at FROM (
  SELECT c.click_id, s.*, c.clicked_at,
         row_number() OVER (PARTITION BY c.click_id ORDER BY s.shown_at DESC, s.position, s.impression_id) AS place
  FROM (SELECT DISTINCT * FROM rec_clicks) c JOIN rec_impressions s USING (request_id, movie_id)
  WHERE s.shown_at BETWEEN c.clicked_at - INTERVAL 24 HOURS AND c.clicked_at
) WHERE place = 1"""

REFERENCE_SQL = {
}
