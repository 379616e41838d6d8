"""Reference SQL for the recommendation jobs with an exact result.

Lists of the user-plus-item-mean recommender are stated in SQL
(``baseline_lists``); ALS lists are not.
"""

from cinerank.sqlcheck import cte_sql

USER_SUBSET_SQL = cte_sql(["targets"], "SELECT user_id FROM targets")
USER_HISTORY_SQL = cte_sql(["history"], "SELECT * FROM history")
_PROFILES = "SELECT user_id, count(*) AS num_ratings, avg(rating) AS avg_rating FROM history GROUP BY user_id"
USER_PROFILES_SQL = cte_sql(["history"], _PROFILES)
DESCRIBE_USER_RATINGS_SQL = cte_sql(
    ["history"],
    """
SELECT user_id, count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min, max(rating) AS max
FROM history GROUP BY user_id""",
)
USER_TOP_ITEMS_SQL = cte_sql(
    ["history"],
    """
SELECT user_id, position::INTEGER AS position, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS position FROM history
) WHERE position <= 3""",
)
POPULAR_ITEMS_SQL = cte_sql(["popular10"], "SELECT * FROM popular10")
_BASELINE_OVERLAP = """
SELECT h.user_id, (SELECT count(*) FROM popular10) AS num_recs,
       count(p.item_id) AS already_rated,
       (SELECT count(*) FROM popular10) - count(p.item_id) AS new_items
FROM history h LEFT JOIN popular10 p ON p.item_id = h.item_id
GROUP BY h.user_id"""
BASELINE_OVERLAP_SQL = cte_sql(["history", "popular10"], _BASELINE_OVERLAP)
TARGET_USER_COVERAGE_SQL = cte_sql(
    ["ratings", "train80"],
    """
SELECT user_id, num_requests, num_ratings, in_training,
       CASE WHEN num_ratings = 0 THEN 'no_history' WHEN NOT in_training THEN 'test_only' ELSE 'servable' END AS status
FROM (
  SELECT q.user_id, q.num_requests,
         (SELECT count(*) FROM ratings r WHERE r.user_id = q.user_id) AS num_ratings,
         q.user_id IN (SELECT user_id FROM train80) AS in_training
  FROM (SELECT user_id, count(*) AS num_requests FROM rec_requests WHERE user_id IS NOT NULL GROUP BY user_id) q
)""",
)
FLATTEN_RECOMMENDATIONS_SQL = cte_sql(["baseline_lists"], "SELECT * FROM baseline_lists")
_OVERLAP = """
SELECT l.user_id, count(*) AS num_recs, count(r.item_id) AS already_rated,
       count(*) - count(r.item_id) AS new_items
FROM baseline_lists l LEFT JOIN ratings r ON r.user_id = l.user_id AND r.item_id = l.item_id
GROUP BY l.user_id"""
RECOMMENDATION_OVERLAP_SQL = cte_sql(["baseline_lists", "ratings"], _OVERLAP)
RATING_ALIGNMENT_SQL = cte_sql(
    ["baseline_lists", "history"],
    f"""
SELECT p.user_id, p.num_ratings, p.avg_rating, s.avg_predicted, abs(p.avg_rating - s.avg_predicted) AS abs_diff
FROM ({_PROFILES}) p
LEFT JOIN (SELECT user_id, avg(score) AS avg_predicted FROM baseline_lists GROUP BY user_id) s USING (user_id)""",
)
NOVELTY_COMPARISON_SQL = cte_sql(
    ["baseline_lists", "history", "popular10"],
    f"""
SELECT b.user_id, o.new_items AS personalized_new, b.new_items AS popular_new
FROM ({_BASELINE_OVERLAP}) b LEFT JOIN ({_OVERLAP}) o USING (user_id)""",
)

SERVED_LIST_QUALITY_SQL = cte_sql(
    ["current_ratings"],
    r"""
SELECT list_name, count(*) AS requests, sum(items)::BIGINT AS shown_items, sum(hits)::BIGINT AS hit_items,
       avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate, avg(hits / items) AS precision_at_k
FROM (
  SELECT lower(regexp_replace(list_name, '^\s+|\s+$', '', 'g')) AS list_name, r.request_id, count(*) AS items,
         count(*) FILTER (WHERE EXISTS (FROM rec_clicks c WHERE c.request_id = s.request_id AND c.movie_id = s.movie_id
                                        AND c.clicked_at >= s.shown_at)
                             OR EXISTS (FROM current_ratings g WHERE g.user_id = r.user_id AND g.item_id = s.movie_id
                                        AND g.rating >= 3 AND g.rated_at > s.shown_at)) AS hits
  FROM rec_requests r JOIN (
    SELECT request_id, movie_id, min(position) AS position, min(shown_at) AS shown_at
    FROM rec_impressions WHERE movie_id IS NOT NULL GROUP BY request_id, movie_id
  ) s USING (request_id)
  WHERE s.position <= 10 GROUP BY ALL
) GROUP BY list_name""",
)

SIMILAR_MOVIES_SQL = cte_sql(
    ["ratings"],
    """
SELECT item_id, position::INTEGER AS position, similar_item_id, common_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS position FROM (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_users,
           round(count(*) / sqrt(any_value(a.fans) * any_value(b.fans)), 6) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
  )
) WHERE position <= 10""",
    extra="""likes AS (
  SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS fans FROM ratings
  WHERE rating >= 3 AND item_id IN (SELECT item_id FROM ratings GROUP BY item_id HAVING count(*) >= 10)
)""",
)

REFERENCE_SQL = {
    "user_subset": USER_SUBSET_SQL,
    "user_history": USER_HISTORY_SQL,
    "user_profiles": USER_PROFILES_SQL,
    "describe_user_ratings": DESCRIBE_USER_RATINGS_SQL,
    "user_top_items": USER_TOP_ITEMS_SQL,
    "popular_items": POPULAR_ITEMS_SQL,
    "baseline_overlap": BASELINE_OVERLAP_SQL,
    "target_user_coverage": TARGET_USER_COVERAGE_SQL,
    "flatten_recommendations": FLATTEN_RECOMMENDATIONS_SQL,
    "recommendation_overlap": RECOMMENDATION_OVERLAP_SQL,
    "rating_alignment": RATING_ALIGNMENT_SQL,
    "novelty_comparison": NOVELTY_COMPARISON_SQL,
    "served_list_quality": SERVED_LIST_QUALITY_SQL,
    "similar_movies": SIMILAR_MOVIES_SQL,
}
