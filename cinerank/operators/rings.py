"""Accounts that rate the same movies almost identically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.components import components
from cinerank.storage import materialize

#: Users whose least hashes agree in all rows of a band are compared.  Two users who share 80% of their
#: ratings agree in at least one of the bands with a probability of 1 - (1 - 0.8 ** 8) ** 32 = 0.997.
BANDS, BAND_ROWS = 32, 8


def rating_sets(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """``user_id, marks``: a 64-bit hash of each movie and its stars, for users with ``min_ratings`` ratings."""
    mark = F.xxhash64("item_id", F.col("rating").cast("double"))
    return ratings.groupBy("user_id").agg(F.collect_set(mark).alias("marks")).where(F.size("marks") >= min_ratings)


def alike(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Links ``a, b`` between users whose ratings are to ``percent`` the same.

    In each band, users with equal least hashes meet one of them, chosen anew
    in each band, so a large ring takes one comparison a user and not one a
    pair.  Every link is confirmed on the whole sets.
    """
    least = F.transform(
        F.sequence(F.lit(1), F.lit(BANDS * BAND_ROWS)), lambda seed: F.array_min(F.transform("marks", lambda mark: F.xxhash64(mark, seed)))
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(band, F.slice("least", band * BAND_ROWS + 1, F.lit(BAND_ROWS)))
    )
    met = materialize(sets.select("user_id", least.alias("least")).select("user_id", F.explode(bands).alias("band")), "rater-bands")
    chosen = met.groupBy("band").agg(F.min_by("user_id", F.xxhash64("user_id", "band")).alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = met.join(chosen, "band").where("user_id != b").select(F.col("user_id").alias("a"), "b").distinct()
    one, other = (sets.select(F.col("user_id").alias(name), F.col("marks").alias(f"marks_{name}")) for name in ("a", "b"))
    shared = F.size(F.array_intersect("marks_a", "marks_b"))
    either = F.size("marks_a") + F.size("marks_b") - shared
    return pairs.join(one, "a").join(other, "b").where(100 * shared >= percent * either).select("a", "b")


def rating_rings(ratings: DataFrame, min_ratings: int = 10, percent: int = 80) -> DataFrame:
    """``ring_id, user_id``: users linked by nearly equal ratings, directly or through others.

    A ring is named after its lowest user id; users without a match give no row.
    """
    sets = materialize(rating_sets(ratings, min_ratings), "rating-sets")
    found = components(alike(sets, percent))
    return found.select(F.col("component").alias("ring_id"), F.col("id").alias("user_id"))
