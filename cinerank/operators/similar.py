"""Movies that the same people like."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.joins import broadcast_if_small
from cinerank.operators.profiling import item_stats
from cinerank.storage import materialize

#: Liked movies of one user that are paired at a time; longer lists are cut into blocks of about this size.
BLOCK_ITEMS = 500

#: Users with the longest lists whose likes are kept as one bit a movie, not as pairs.
MARKED_USERS = 3

#: Pairs that one task counts, at about, and the fewest groups of movies; more groups need more copies of each list.
GROUP_PAIRS = 32_000_000
MIN_GROUPS = 32

#: Pairs that are held in memory at a time.
CHUNK_PAIRS = 4_000_000

PARTNERS = "item_id long, similar_item_id long, common_users long"


def common_likes(likes: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_a, item_b, common_users`` for every two items (``a < b``) that a user likes.

    This is the product of the users-by-items matrix with its transpose,
    computed block by block: a user's items are dealt into blocks, and every
    two blocks of a user are one row.  These rows are spread over all tasks
    before their pairs are counted, so the work of a very active user is
    shared, and each task adds up its pairs before anything is shuffled.
    """
    active = likes.groupBy("user_id").agg(F.ceil(F.count("*") / block_items).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int")
    lists = (
        likes.join(active.where("blocks > 1"), "user_id", "left")
        .groupBy("user_id", F.coalesce(block, F.lit(0)).alias("block"))
        .agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    )
    whole = lists.select("user_id", F.col("block").alias("a"), F.col("block").alias("b"), F.col("items").alias("left"), F.col("items").alias("right"))
    cut = lists.join(active.where("blocks > 1"), "user_id", "left_semi")
    others = cut.select("user_id", F.col("block").alias("b"), F.col("items").alias("right"))
    crossed = cut.select("user_id", F.col("block").alias("a"), F.col("items").alias("left")).join(others, "user_id").where("a < b")
    rows = whole.unionByName(crossed).repartition("user_id", "a", "b")
    later = F.when(F.col("a") == F.col("b"), F.expr("slice(right, place + 2, size(right))")).otherwise(F.col("right"))
    pairs = rows.select("a", "b", "right", F.posexplode("left").alias("place", "x")).select("x", F.explode(later).alias("y"))
    return pairs.groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")).agg(F.count("*").alias("common_users"))


def _group_of(item, groups: int):
    """The group of a movie, for columns and arrays alike; ids have at most 31 bits."""
    return item * 2654435761 % 4294967296 % 1000003 % groups


def _best(owner: np.ndarray, partner: np.ndarray, common: np.ndarray, movies: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` most similar partners of every owner; pairs come sorted by owner."""
    a, b = movies[owner], movies[partner]
    fans = [((x & 0xFFFFFFFF) >> MARKED_USERS).astype(np.float64) for x in (a, b)]
    common = common + np.bitwise_count(a & b & (2**MARKED_USERS - 1))
    # Halves are rounded up, also those that lie a little lower as binary fractions.
    below = 1_000_000 - np.floor(common / np.sqrt(fans[0] * fans[1]) * 1e6 + 0.5 + 1e-9).astype(np.int64)
    number = np.cumsum(np.diff(owner, prepend=owner[:1]) != 0)
    order = np.argsort(number * 1_000_001 + below, kind="stable")  # Equal ones stay in the order of their ids.
    first = np.searchsorted(number, number)
    return order[np.arange(len(order)) - first < k]


def _count_partners(lists: pa.Table, owned, k: int | None) -> Iterator[pa.RecordBatch]:
    """Users shared by each owned movie and every other one; with ``k`` only for its most similar ones."""
    chunks = [chunk for chunk in lists["items"].chunks if len(chunk)]
    lengths = np.concatenate([chunk.value_lengths().to_numpy() for chunk in chunks]).astype(np.int64)
    movies, place = np.unique(np.concatenate([chunk.flatten().to_numpy() for chunk in chunks]), return_inverse=True)
    starts, place = np.cumsum(lengths) - lengths, place.astype(np.int32)
    at = np.flatnonzero(owned(movies)[place])
    at = at[np.argsort(place[at], kind="stable")]
    owner, row = place[at].astype(np.int64), np.searchsorted(starts, at, side="right") - 1
    before = np.cumsum(lengths[row]) - lengths[row]
    chunk = before[np.searchsorted(owner, owner)] // CHUNK_PAIRS  # All fans of a movie are in one chunk.
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(chunk)) + 1):
        n = lengths[row[part]]
        where = np.arange(n.sum()) + np.repeat(starts[row[part]] - np.cumsum(n) + n, n)
        pairs = np.repeat(owner[part] * len(movies), n) + place[where]
        pairs.sort()
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        common = np.diff(new, append=len(pairs))
        a, b = np.divmod(pairs[new], len(movies))
        others = a != b
        a, b, common = a[others], b[others], common[others]
        if k is not None:
            best = _best(a, b, common, movies, k)
            a, b, common = a[best], b[best], common[best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (movies[a] >> 32, movies[b] >> 32, common)], names=["item_id", "similar_item_id", "common_users"]
        )


def _partners_by_lists(likes: DataFrame, k: int, group_pairs: int) -> DataFrame:
    """``PARTNERS`` with at least the ``k`` most similar movies of each one, from ``user_id, movie``.

    Movies are dealt into groups, and each group gets the lists of its fans, so
    all partners of a movie are counted in one place and only the best leave it.
    The fans of a very popular movie are shared by several tasks, which pass on
    all their counts.
    """
    lists = materialize(likes.groupBy("user_id").agg(F.array_sort(F.collect_list("movie")).alias("items")), "liked-movies")
    pairs = lists.select(F.explode("items").alias("movie"), F.size("items").alias("n")).groupBy("movie").agg(F.sum("n").alias("pairs"))
    groups = max(MIN_GROUPS, ceil((pairs.agg(F.sum("pairs")).first()[0] or 0) / group_pairs))
    popular = {row.movie: ceil(row.pairs / group_pairs) for row in pairs.where(F.col("pairs") > group_pairs).collect()}
    apart = np.array(sorted(popular), np.int64)

    def numbers(movie: Column) -> Column:
        return _group_of(F.shiftright(movie, 32), groups)

    shared = lists.select(F.lit(None).cast("long").alias("movie"), F.explode(F.array_distinct(F.transform("items", numbers))).alias("part"), "items")
    if popular:
        shares = F.broadcast(lists.sparkSession.createDataFrame(list(popular.items()), "movie long, parts long"))
        single = lists.select("user_id", F.explode("items").alias("movie"), "items").join(shares, "movie")
        shared = shared.unionByName(single.select("movie", F.pmod(F.xxhash64("user_id"), "parts").alias("part"), "items"))

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        movie, part = (value.as_py() for value in key)
        if movie is None:
            found = _count_partners(rows, lambda x: (_group_of(x >> 32, groups) == part) & ~np.isin(x, apart), k)
        else:
            found = _count_partners(rows, lambda x: x == movie, None)
        return pa.Table.from_batches(found)

    return shared.groupBy("movie", "part").applyInArrow(count, PARTNERS)


def _partners_by_marks(movies: DataFrame, k: int) -> DataFrame:
    """``PARTNERS`` with the best movies, by marks alone, for each one that a marked user likes; their counts are left at 0.

    Of movies with the same marks those with the fewest fans are most similar.
    More fans can still give the same similarity after rounding, so movies
    are kept as long as that is possible.
    """
    marked = movies.where("marks > 0")
    most = marked.agg(F.max("fans")).first()[0] or 0
    same = Window.partitionBy("marks", "fans").orderBy("item_id")
    few = marked.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    few = few.withColumn("n", F.row_number().over(Window.partitionBy("marks").orderBy("fans", "item_id")))
    last = F.max(F.when(F.col("n") <= k + 1, F.col("fans"))).over(Window.partitionBy("marks"))
    few = few.withColumn("last", last).where(1 / F.sqrt("last") - 1 / F.sqrt("fans") <= 1.001e-6 * most**0.5)
    few = few.select(F.col("item_id").alias("similar_item_id"), F.col("marks").alias("others"))
    return marked.join(F.broadcast(few), F.expr("marks & others > 0 AND item_id <> similar_item_id")).select(
        "item_id", "similar_item_id", F.lit(0).cast("long").alias("common_users")
    )


def similar_movies(
    ratings: DataFrame, k: int = 10, min_ratings: int = 10, liked_from: float = 3.0, block_items: int = BLOCK_ITEMS,
    group_pairs: int = GROUP_PAIRS,
) -> DataFrame:
    """For every movie the ``k`` movies most often liked by the same people.

    Only movies with ``min_ratings`` ratings take part.  Similarity is the
    number of users who like both, over the geometric mean of the users who
    like either one, rounded to 6 decimals; ties go to the lower id.  Movie
    ids have at most 31 bits.

    The pairs of a list grow with the square of its length.  The longest
    lists, if longer than ``block_items``, are therefore kept as marks on their
    movies, which count in every similarity without being paired.
    """
    known = broadcast_if_small(item_stats(ratings, min_ratings).select("item_id"))
    likes = ratings.where(F.col("rating") >= liked_from).join(known, "item_id", "left_semi").select("user_id", "item_id")
    longest = likes.groupBy("user_id").count().where(F.col("count") > block_items).orderBy(F.desc("count"), "user_id").limit(MARKED_USERS)
    mark = F.lit(0)
    for place, row in enumerate(longest.collect()):
        mark = F.when(F.col("user_id") == row.user_id, 1 << place).otherwise(mark)
    likes = likes.withColumn("mark", mark)
    movies = materialize(likes.groupBy("item_id").agg(F.count("*").alias("fans"), F.bit_or("mark").alias("marks")), "liked-by")
    packed = F.shiftleft("item_id", 32) + F.col("fans") * 2**MARKED_USERS + F.col("marks")
    listed = likes.where("mark = 0").join(broadcast_if_small(movies), "item_id").select("user_id", packed.alias("movie"))
    common = _partners_by_lists(listed, k, group_pairs).unionByName(_partners_by_marks(movies, k))
    common = common.groupBy("item_id", "similar_item_id").agg(F.sum("common_users").alias("common_users"))
    for side, prefix in (("item_id", "a"), ("similar_item_id", "b")):
        of_side = movies.select(F.col("item_id").alias(side), F.col("fans").alias(f"fans_{prefix}"), F.col("marks").alias(f"marks_{prefix}"))
        common = common.join(broadcast_if_small(of_side, bound_rows=movies), side)
    both = F.col("common_users") + F.bit_count(F.col("marks_a").bitwiseAND(F.col("marks_b")))
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_item_id")
    return (
        common.withColumn("common_users", both)
        .withColumn("similarity", F.round(F.col("common_users") / F.sqrt(F.col("fans_a") * F.col("fans_b")), 6))
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select("item_id", F.col("position").cast("int"), "similar_item_id", "common_users", "similarity")
    )
