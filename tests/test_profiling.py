"""Profiling operators on small hand-checkable ratings tables."""

import pytest
from pyspark.sql import functions as F

from cinerank.operators import profiling, recommend, reports

SMALL = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 1.0), (1, 40, 5.0),
    (2, 10, 4.0), (2, 20, 2.0), (2, 30, 2.0),
    (3, 10, 3.0), (3, 20, 4.0),
    (4, 50, 1.0),
]
SCHEMA = "user_id bigint, item_id bigint, rating double"


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_sparsity(small):
    r = one(profiling.sparsity(small))
    assert (r.num_ratings, r.num_users, r.num_items) == (10, 4, 5)
    assert r.sparsity == pytest.approx(0.5)


def test_distribution_shares_sum_to_100(small):
    rows = profiling.rating_distribution(small).collect()
    assert [(r.rating, r.num_ratings) for r in rows] == [(v, 2) for v in (1.0, 2.0, 3.0, 4.0, 5.0)]
    assert sum(r.pct for r in rows) == pytest.approx(100.0)


def test_summary_median_is_an_actual_value(small, spark):
    r = one(profiling.rating_summary(small))
    assert r.mean == pytest.approx(3.0)
    assert r.std == pytest.approx(1.490712, abs=1e-6)
    assert r.median == 3.0
    four = spark.createDataFrame([(1, i, float(i)) for i in (1, 2, 3, 4)], SCHEMA)
    assert one(profiling.rating_summary(four)).median == 2.0


def test_top_rated_items(small):
    rows = profiling.top_rated_items(small, k=10, min_ratings=2).collect()
    assert [(r.item_id, r.avg_rating) for r in rows] == [(10, 4.0), (20, 3.0), (30, 1.5)]


def test_item_stats_minimum_is_inclusive(spark):
    rows = [(u, 1, 3.0) for u in range(9)] + [(u, 2, 4.0) for u in range(10)]
    out = profiling.item_stats(spark.createDataFrame(rows, SCHEMA), 10).collect()
    assert [r.item_id for r in out] == [2]


def test_mean_of_user_means(small):
    r = one(profiling.mean_of_user_means(small, k=2))
    assert r.all_users_mean == pytest.approx(2.666667, abs=1e-6)
    assert r.top_k_mean == pytest.approx(3.083333, abs=1e-6)


def test_mean_ratings_per_user(small):
    assert one(profiling.mean_ratings_per_user(small)).avg_ratings_per_user == pytest.approx(2.5)


def test_histogram_last_bin_holds_maximum(small):
    rows = profiling.activity_histogram(small, bins=3).collect()
    assert [r.num_users for r in sorted(rows, key=lambda r: r.bin)] == [1, 1, 2]


def test_histogram_single_count_goes_to_middle_bin(spark):
    rows = [(u, i, 3.0) for u in range(5) for i in range(4)]
    out = profiling.activity_histogram(spark.createDataFrame(rows, SCHEMA), bins=20).collect()
    assert len(out) == 20
    by_bin = {r.bin: r for r in out}
    assert by_bin[10].num_users == 5 and sum(r.num_users for r in out) == 5
    assert by_bin[0].lo == pytest.approx(3.5) and by_bin[19].hi == pytest.approx(4.5)


def test_tier_bounds_are_inclusive(spark):
    counts = {1: 20, 2: 21, 3: 50, 4: 51, 5: 100, 6: 101, 7: 10001}
    rows = [(u, i, 3.0) for u, n in counts.items() for i in range(n)]
    out = {r.tier: r.num_users for r in profiling.activity_tiers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"light": 1, "moderate": 2, "active": 2, "super_active": 2}


def test_empty_table(empty):
    s = one(profiling.sparsity(empty))
    assert (s.num_ratings, s.num_users, s.num_items, s.sparsity) == (0, 0, 0, None)
    tiers = profiling.activity_tiers(empty).collect()
    assert len(tiers) == 4 and all(t.num_users == 0 and t.pct is None for t in tiers)
    assert profiling.activity_histogram(empty).count() == 0
    r = one(profiling.rating_summary(empty))
    assert (r.mean, r.std, r.median) == (None, None, None)
    assert one(profiling.describe_ratings(empty))["count"] == 0


def test_user_top_items_and_popular(small):
    top = recommend.user_top_items(small, small.select("user_id").where("user_id = 1"), 3).collect()
    assert [r.item_id for r in sorted(top, key=lambda r: r.position)] == [10, 40, 20]
    pop = recommend.popular_items(small, 3).collect()
    assert [r.item_id for r in sorted(pop, key=lambda r: r.position)] == [10, 20, 30]


def test_dataset_profile_has_every_metric_once(small):
    rows = reports.dataset_profile(small).collect()
    names = [r.metric for r in rows]
    assert len(names) == len(set(names)) == 26
    values = {r.metric: r.value for r in rows}
    assert values["sparsity"] == pytest.approx(0.5)
    assert sum(values[f"pct_{v}"] for v in range(1, 6)) == pytest.approx(100.0)
    assert values["users_light"] == 4


def test_popularity_rank_is_distinct_and_dense(spark, small):
    movies = spark.createDataFrame(
        [(i, f"  Title {i} ") for i in (10, 20, 30, 40, 50, 60)], "movie_id bigint, title string"
    )
    rows = reports.item_popularity_report(small, movies).orderBy("popularity_rank").collect()
    assert [r.popularity_rank for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.item_id for r in rows] == [10, 20, 30, 40, 50, 60]
    assert rows[0].title == "Title 10"
    assert rows[-1].num_ratings == 0 and rows[-1].avg_rating is None


def test_no_python_udfs_in_profile_plan(small):
    plan = reports.dataset_profile(small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_global_rank_matches_brute_force_across_partitions(spark):
    from cinerank.functions.ranking import global_row_number

    rows = [(i, (i * 37) % 11) for i in range(1, 2001)]  # many ties on the count
    df = spark.createDataFrame(rows, "item_id bigint, n bigint").repartition(7)
    got = {r.item_id: r.rank for r in global_row_number(df, [F.desc("n"), F.asc("item_id")], "rank").collect()}
    expected = {item: pos for pos, (item, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert got == expected
