"""What the jobs of one table folder write and share."""

from cinerank.plans.context import table_set


def test_ratings_and_their_splits_are_one_narrow_table(spark, small_tables):
    tables = table_set(spark, small_tables)
    files = sorted(tables.ratings().inputFiles())
    assert sorted(tables.split(0.7).inputFiles()) == sorted(tables.split(0.8).inputFiles()) == files
    assert not {"rated_at", "event_id"} & set(spark.read.parquet(*files).columns)
