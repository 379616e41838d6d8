"""Shared steps of the reference SQL, as (body, dependencies) by name."""

from __future__ import annotations

# lower-cased action with surrounding white space removed
_ACT = r"lower(regexp_replace(action, '^\s+|\s+$', '', 'g'))"

_REASON = rf"""
CASE
  WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
  WHEN NOT (user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647) THEN 'id_out_of_range'
  WHEN movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
  WHEN {_ACT} NOT IN ('rate', 'remove') THEN 'bad_action'
  WHEN {_ACT} = 'rate' AND (rating IS NULL OR rating NOT BETWEEN 1 AND 5) THEN 'bad_rating'
END"""


def _split(fraction_buckets: int) -> str:
    return f"""
SELECT user_id, item_id, rating,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', 42, user_id, item_id)), 1, 8))::BIGINT % 10000
                 < {fraction_buckets} THEN 'train' ELSE 'test' END AS split
FROM ratings"""


def _bias(train: str, test: str) -> str:
    return f"""
SELECT t.user_id, t.item_id, t.rating, round(u.m + i.m - g.m, 6) AS prediction
FROM {test} t
JOIN (SELECT user_id, avg(rating) AS m FROM {train} GROUP BY user_id) u USING (user_id)
JOIN (SELECT item_id, avg(rating) AS m FROM {train} GROUP BY item_id) i USING (item_id)
CROSS JOIN (SELECT avg(rating) AS m FROM {train}) g"""


CTES: dict[str, tuple[str, list[str]]] = {
    "classified_events": (f"SELECT *, {_REASON} AS reason FROM rating_events", []),
    "current_ratings": (
        f"""
SELECT user_id, item_id, rating, rated_at, event_id FROM (
  SELECT user_id, movie_id AS item_id, CAST(rating AS DOUBLE) AS rating, rated_at, event_id,
         {_ACT} AS act,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) AS rn
  FROM classified_events WHERE reason IS NULL
) WHERE rn = 1 AND act = 'rate'""",
        ["classified_events"],
    ),
    "ratings": ("SELECT user_id, item_id, rating FROM current_ratings", ["current_ratings"]),
    "split80": (_split(8000), ["ratings"]),
    "split70": (_split(7000), ["ratings"]),
    "train80": ("SELECT user_id, item_id, rating FROM split80 WHERE split = 'train'", ["split80"]),
    "test80": ("SELECT user_id, item_id, rating FROM split80 WHERE split = 'test'", ["split80"]),
    "train70": ("SELECT user_id, item_id, rating FROM split70 WHERE split = 'train'", ["split70"]),
    "test70": ("SELECT user_id, item_id, rating FROM split70 WHERE split = 'test'", ["split70"]),
    "bias_predictions": (_bias("train80", "test80"), ["train80", "test80"]),
    "bias_predictions70": (_bias("train70", "test70"), ["train70", "test70"]),
    "targets": ("SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL", []),
    "user_stats": (
        "SELECT user_id, count(*) AS num_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY user_id",
        ["ratings"],
    ),
    "history": (
        "SELECT user_id, item_id, rating FROM ratings WHERE user_id IN (SELECT user_id FROM targets)",
        ["ratings", "targets"],
    ),
    "popular10": (
        """
SELECT row_number() OVER (ORDER BY rating_count DESC, item_id)::INTEGER AS position, item_id, rating_count, avg_rating
FROM (SELECT item_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM ratings GROUP BY item_id
      ORDER BY rating_count DESC, item_id LIMIT 10)""",
        ["ratings"],
    ),
    "baseline_lists": (
        """
SELECT user_id, position::INTEGER AS position, item_id, score FROM (
  SELECT u.user_id, i.item_id, round(u.m + i.m - g.m, 6) AS score,
         row_number() OVER (PARTITION BY u.user_id ORDER BY round(u.m + i.m - g.m, 6) DESC, i.item_id) AS position
  FROM (SELECT user_id, avg(rating) AS m FROM train80 WHERE user_id IN (SELECT user_id FROM targets) GROUP BY user_id) u
  CROSS JOIN (SELECT item_id, avg(rating) AS m FROM train80 GROUP BY item_id) i
  CROSS JOIN (SELECT avg(rating) AS m FROM train80) g
) WHERE position <= 10""",
        ["train80", "targets"],
    ),
}
