"""Physical plans: no Python row evaluation, filters pushed into scans, hash aggregation for R."""

import pytest

from cinerank.operators import cleaning
from cinerank.plans import cleaning as cleaning_jobs
from cinerank.plans import modeling, profiling, recommending
from cinerank.sources.tables import read_movies, read_rating_events

JOBS = [
    cleaning_jobs.quarantine_rating_events_job,
    cleaning_jobs.ingest_quality_report_job,
    cleaning_jobs.late_event_summary_job,
    profiling.dataset_profile_job,
    profiling.item_popularity_report_job,
    profiling.user_activity_profile_job,
    profiling.approx_popular_items_job,
    modeling.metrics_summary_job,
    modeling.global_mean_baseline_job,
    recommending.novelty_comparison_job,
    recommending.target_user_coverage_job,
    recommending.user_top_items_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_current_ratings_plan(spark, small_tables):
    df = cleaning.current_ratings(read_rating_events(spark, small_tables), read_movies(spark, small_tables))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)" in plan
    assert "SortAggregate" not in plan
    assert "partial_max_by" in plan  # combined map-side before the shuffle
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]  # pruned column
