"""The five workflows run end to end on a CSV in the classic upload format."""

import os

import pytest

from cinerank.operators.model import AlsParams
from cinerank.operators.recommend import users_from_ids
from cinerank.plans import workflows
from cinerank.sources.csv_files import read_ratings_csv


@pytest.fixture(scope="module")
def csv_ratings(spark, tmp_path_factory):
    """A made-up ratings file: 30 users x 40 items, header order movieId,rating,userId, CRLF, no final newline."""
    folder = tmp_path_factory.mktemp("csv")
    lines = ["movieId,rating,userId"]
    for u in range(30):
        for i in range(40):
            if (u * 7 + i * 3) % 5 < 3:
                lines.append(f"{i},{1 + (u + 2 * i) % 5},{u}")
    with open(os.path.join(folder, "ratings.csv"), "w", newline="") as fh:
        fh.write("\r\n".join(lines))
    return read_ratings_csv(spark, str(folder)).cache()


def test_profile(csv_ratings):
    out = workflows.profile_workflow(csv_ratings)
    assert out["profile"].count() == 26
    assert sum(r.num_users for r in out["activity_tiers"].collect()) == 30


def test_split_assessment(csv_ratings):
    out = workflows.split_assessment_workflow(csv_ratings, params=AlsParams(rank=3, max_iter=3, num_blocks=2))
    rows = {r.split_ratio: r for r in out["split_results"].collect()}
    assert set(rows) == {"70/30", "80/20"}
    assert rows["70/30"].train_count < rows["80/20"].train_count
    assert out["best_worst_split"].count() == 1


def test_error_metrics(csv_ratings):
    out = workflows.error_metrics_workflow(csv_ratings, params=AlsParams(rank=3, max_iter=3, num_blocks=2))
    assert out["metrics_summary"].count() == 6
    c = out["confusion_counts"].first()
    assert c.tp + c.fp + c.tn + c.fn == out["coverage"].first().scored_count


def test_recommendations(spark, csv_ratings):
    users = users_from_ids(spark, [11, 21, 999])
    out = workflows.recommendation_workflow(csv_ratings, users, params=AlsParams(rank=3, max_iter=3, num_blocks=2))
    recs = out["recommendations"].collect()
    assert {r.user_id for r in recs} == {11, 21}
    assert out["comparison"].count() == 2
