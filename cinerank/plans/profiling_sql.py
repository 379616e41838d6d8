"""Reference SQL for the profiling jobs over R."""

from cinerank.sqlcheck import cte_sql

_D = "::DOUBLE"


def _r(body: str, *names: str) -> str:
    return cte_sql(list(names) or ["ratings"], body)


PREVIEW_RATINGS_SQL = _r("SELECT user_id, item_id, rating FROM ratings ORDER BY user_id, item_id LIMIT 5")
RECORD_COUNT_SQL = _r("SELECT count(*) AS num_ratings FROM ratings")
DISTINCT_COUNTS_SQL = _r(
    "SELECT count(DISTINCT user_id) AS num_users, count(DISTINCT item_id) AS num_items FROM ratings"
)
SPARSITY_SQL = _r(
    f"""
SELECT n AS num_ratings, u AS num_users, i AS num_items,
       1.0{_D} - n{_D} / NULLIF(u{_D} * i{_D}, 0) AS sparsity
FROM (SELECT count(*) AS n, count(DISTINCT user_id) AS u, count(DISTINCT item_id) AS i FROM ratings)"""
)
RATING_DISTRIBUTION_SQL = _r(
    f"""
SELECT rating, count(*) AS num_ratings,
       count(*){_D} * 100.0{_D} / (SELECT count(*) FROM ratings){_D} AS pct
FROM ratings GROUP BY rating"""
)
DESCRIBE_RATINGS_SQL = _r(
    """
SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min, max(rating) AS max FROM ratings"""
)
RATING_SUMMARY_SQL = _r(
    """
SELECT avg(rating) AS mean, stddev_samp(rating) AS std,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY rating) AS median FROM ratings"""
)
_ITEM_STATS = "SELECT item_id, avg(rating) AS avg_rating, count(*) AS num_ratings FROM ratings GROUP BY item_id HAVING count(*) >= 10"
ITEM_STATS_SQL = _r(_ITEM_STATS)
TOP_RATED_ITEMS_SQL = _r(f"SELECT * FROM ({_ITEM_STATS}) ORDER BY avg_rating DESC, item_id LIMIT 10")
USER_STATS_SQL = _r("SELECT * FROM user_stats", "user_stats")
_TOP_USERS = "SELECT * FROM user_stats ORDER BY num_ratings DESC, user_id LIMIT 10"
TOP_ACTIVE_USERS_SQL = _r(_TOP_USERS, "user_stats")
MEAN_OF_USER_MEANS_SQL = _r(
    f"SELECT (SELECT avg(avg_rating) FROM user_stats) AS all_users_mean, (SELECT avg(avg_rating) FROM ({_TOP_USERS})) AS top_k_mean",
    "user_stats",
)
_TIERS = "(VALUES ('light', 1, 20), ('moderate', 21, 50), ('active', 51, 100), ('super_active', 101, NULL)) t(tier, lo, hi)"
ACTIVITY_TIERS_SQL = _r(
    f"""
SELECT t.tier, t.lo::BIGINT AS lo, t.hi::BIGINT AS hi, count(s.user_id) AS num_users,
       count(s.user_id){_D} * 100.0{_D} / NULLIF((SELECT count(*) FROM user_stats), 0){_D} AS pct
FROM {_TIERS}
LEFT JOIN user_stats s ON s.num_ratings >= t.lo AND (t.hi IS NULL OR s.num_ratings <= t.hi)
GROUP BY t.tier, t.lo, t.hi""",
    "user_stats",
)
MEAN_RATINGS_PER_USER_SQL = _r(
    "SELECT count(*) AS num_users, avg(num_ratings) AS avg_ratings_per_user FROM user_stats", "user_stats"
)
_HIST = f"""
SELECT b.bin::INTEGER AS bin,
       CASE WHEN mm.hi = mm.lo THEN mm.lo - 0.5{_D} ELSE mm.lo{_D} END
         + b.bin{_D} * CASE WHEN mm.hi = mm.lo THEN 1.0{_D} ELSE (mm.hi - mm.lo){_D} END / 20.0{_D} AS lo,
       CASE WHEN mm.hi = mm.lo THEN mm.lo - 0.5{_D} ELSE mm.lo{_D} END
         + (b.bin + 1){_D} * CASE WHEN mm.hi = mm.lo THEN 1.0{_D} ELSE (mm.hi - mm.lo){_D} END / 20.0{_D} AS hi,
       coalesce(c.n, 0) AS num_users
FROM (SELECT range AS bin FROM range(20)) b
CROSS JOIN (SELECT min(num_ratings) AS lo, max(num_ratings) AS hi FROM user_stats) mm
LEFT JOIN (
  SELECT CASE WHEN mm2.hi = mm2.lo THEN 10
              ELSE least(floor((s.num_ratings - mm2.lo){_D} * 20.0{_D} / (mm2.hi - mm2.lo){_D}), 19) END AS bin,
         count(*) AS n
  FROM user_stats s CROSS JOIN (SELECT min(num_ratings) AS lo, max(num_ratings) AS hi FROM user_stats) mm2
  GROUP BY 1
) c ON c.bin = b.bin
WHERE mm.hi IS NOT NULL"""
ACTIVITY_HISTOGRAM_SQL = _r(_HIST, "user_stats")

_PROFILE = f"""
WITH a AS (
  SELECT count(*) AS n, count(DISTINCT user_id) AS u, count(DISTINCT item_id) AS i,
         avg(rating) AS mean, stddev_samp(rating) AS sd,
         percentile_disc(0.5) WITHIN GROUP (ORDER BY rating) AS median, min(rating) AS mn, max(rating) AS mx,
         count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
         count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
         count(*) FILTER (WHERE rating = 5) AS r5
  FROM ratings
), us AS (
  SELECT count(*) FILTER (WHERE num_ratings BETWEEN 1 AND 20) AS light,
         count(*) FILTER (WHERE num_ratings BETWEEN 21 AND 50) AS moderate,
         count(*) FILTER (WHERE num_ratings BETWEEN 51 AND 100) AS active,
         count(*) FILTER (WHERE num_ratings >= 101) AS super_active,
         avg(avg_rating) AS mum
  FROM user_stats
), t AS (SELECT avg(avg_rating) AS top10 FROM ({_TOP_USERS}))
SELECT m.metric, m.value FROM a, us, t, LATERAL (VALUES
  ('num_ratings', n{_D}), ('num_users', u{_D}), ('num_items', i{_D}),
  ('sparsity', 1.0{_D} - n{_D} / NULLIF(u{_D} * i{_D}, 0)),
  ('mean', mean), ('stddev', sd), ('median', median{_D}), ('min', mn{_D}), ('max', mx{_D}),
  ('ratings_1', r1{_D}), ('ratings_2', r2{_D}), ('ratings_3', r3{_D}), ('ratings_4', r4{_D}), ('ratings_5', r5{_D}),
  ('pct_1', r1{_D} * 100.0{_D} / NULLIF(n, 0){_D}), ('pct_2', r2{_D} * 100.0{_D} / NULLIF(n, 0){_D}),
  ('pct_3', r3{_D} * 100.0{_D} / NULLIF(n, 0){_D}), ('pct_4', r4{_D} * 100.0{_D} / NULLIF(n, 0){_D}),
  ('pct_5', r5{_D} * 100.0{_D} / NULLIF(n, 0){_D}),
  ('users_light', light{_D}), ('users_moderate', moderate{_D}), ('users_active', active{_D}),
  ('users_super_active', super_active{_D}),
  ('mean_of_user_means', mum), ('top10_user_mean', top10),
  ('avg_ratings_per_user', n{_D} / NULLIF(u, 0){_D})
) m(metric, value)"""
DATASET_PROFILE_SQL = cte_sql(["user_stats"], "SELECT * FROM (" + _PROFILE.strip() + ")")

USER_ACTIVITY_PROFILE_SQL = cte_sql(
    ["current_ratings"],
    """
SELECT user_id, count(*) AS num_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS stddev,
       min(rating) AS min_rating, max(rating) AS max_rating,
       CASE WHEN count(*) <= 20 THEN 'light' WHEN count(*) <= 50 THEN 'moderate'
            WHEN count(*) <= 100 THEN 'active' ELSE 'super_active' END AS tier,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM current_ratings GROUP BY user_id""",
)

ITEM_POPULARITY_REPORT_SQL = cte_sql(
    ["ratings"],
    f"""
SELECT item_id, title, num_ratings, avg_rating,
       row_number() OVER (ORDER BY num_ratings DESC, item_id) AS popularity_rank,
       num_ratings{_D} * 100.0{_D} / NULLIF((SELECT count(*) FROM ratings), 0){_D} AS share_pct
FROM (
  SELECT m.movie_id AS item_id, regexp_replace(m.title, '^\\s+|\\s+$', '', 'g') AS title,
         coalesce(c.n, 0) AS num_ratings, c.a AS avg_rating
  FROM movies m LEFT JOIN (SELECT item_id, count(*) AS n, avg(rating) AS a FROM ratings GROUP BY item_id) c
    ON c.item_id = m.movie_id
)""",
)

REFERENCE_SQL = {
    "preview_ratings": PREVIEW_RATINGS_SQL,
    "record_count": RECORD_COUNT_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "sparsity": SPARSITY_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "describe_ratings": DESCRIBE_RATINGS_SQL,
    "rating_summary": RATING_SUMMARY_SQL,
    "item_stats": ITEM_STATS_SQL,
    "top_rated_items": TOP_RATED_ITEMS_SQL,
    "user_stats": USER_STATS_SQL,
    "top_active_users": TOP_ACTIVE_USERS_SQL,
    "mean_of_user_means": MEAN_OF_USER_MEANS_SQL,
    "activity_tiers": ACTIVITY_TIERS_SQL,
    "mean_ratings_per_user": MEAN_RATINGS_PER_USER_SQL,
    "activity_histogram": ACTIVITY_HISTOGRAM_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "item_popularity_report": ITEM_POPULARITY_REPORT_SQL,
}
