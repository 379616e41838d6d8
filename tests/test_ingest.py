"""Parsing uploaded CSV files bound by header names, and incremental reruns."""

import datetime as dt

import pytest

from cinerank.plans import ingest
from cinerank.sources import csv_files
from cinerank.sources.tables import RATING_CSV_LINES_SCHEMA

UP = dt.datetime(2025, 5, 1)


def lines_of(name, text_lines):
    """Rows of one uploaded file: every line but the last ends with a carriage return."""
    rows = []
    for i, t in enumerate(text_lines, start=1):
        end = "\r" if i < len(text_lines) else ""
        rows.append((name, i, t + end, UP))
    return rows


# Made-up upload contents for the test, with deliberately broken lines.
GOOD = lines_of("a.csv", ["\ufeffrating, userId, movieId", "4,7,100", '"5","8","101"', " 3 , 9 , 102", "", "4.5,7,103", "five,7,104", "2,7", "1,7,105,x", "#junk" + "z" * 50, "6,7,106", "-1,7,107", "2,-7,108"])
OTHER_ORDER = lines_of("b.csv", ["movieId,rating,userId", "200,1,70"])
BAD_HEADER = lines_of("c.csv", ["movieid,rating,userId", "300,2,80"])


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(GOOD + OTHER_ORDER + BAD_HEADER, RATING_CSV_LINES_SCHEMA)


def test_columns_bound_by_header_name(lines):
    parsed = {(r.file_name, r.line_no): r for r in csv_files.parse_rating_lines(lines).collect()}
    a2 = parsed[("a.csv", 2)]
    assert (a2.user_id, a2.item_id, a2.rating, a2.reason) == (7, 100, 4.0, None)
    assert parsed[("a.csv", 3)].reason is None and parsed[("a.csv", 3)].item_id == 101
    assert parsed[("a.csv", 4)].reason is None and parsed[("a.csv", 4)].user_id == 9
    b = parsed[("b.csv", 2)]
    assert (b.user_id, b.item_id, b.rating) == (70, 200, 1.0)
    assert parsed[("c.csv", 2)].reason == "bad_header"
    reasons = {k[1]: v.reason for k, v in parsed.items() if k[0] == "a.csv"}
    assert reasons[5] == "empty" and reasons[10] == "comment"
    assert reasons[6] == "not_integer" and reasons[7] == "not_integer"
    assert reasons[8] == "field_count" and reasons[9] == "field_count"
    assert reasons[11] == "rating_out_of_range" and reasons[12] == "rating_out_of_range"
    assert reasons[13] is None  # ids are only required to be integers


def test_file_summary(lines):
    out = {r.file_name: r for r in csv_files.rating_file_summary(lines).collect()}
    a = out["a.csv"]
    assert a.columns == "rating,userId,movieId" and a.header_ok
    assert (a.data_lines, a.accepted, a.rejected) == (12, 4, 8)
    assert not out["c.csv"].header_ok and out["c.csv"].accepted == 0


def test_rerun_adds_only_new_files(spark, lines, tmp_out):
    first = lines.where("file_name != 'b.csv'")
    assert ingest.ingest_new_files(spark, first, tmp_out) == 0
    assert ingest.read_ingested_ratings(spark, tmp_out).count() == 4
    assert ingest.ingest_new_files(spark, lines, tmp_out) == 1
    rows = ingest.read_ingested_ratings(spark, tmp_out).collect()
    assert len(rows) == 5 and sum(r.file_name == "b.csv" for r in rows) == 1
    assert ingest.ingest_new_files(spark, lines, tmp_out) is None
    assert ingest.read_ingest_quarantine(spark, tmp_out).count() == 9


def test_read_whole_csv_files_by_header(spark, tmp_out):
    path = f"{tmp_out}/files"
    import os

    os.makedirs(path)
    with open(f"{path}/one.csv", "w", newline="") as fh:
        fh.write("movieId,rating,userId\r\n1,5,10\r\n2,3,11")
    out = {(r.user_id, r.item_id): r.rating for r in csv_files.read_ratings_csv(spark, path).collect()}
    assert out == {(10, 1): 5.0, (11, 2): 3.0}


def test_lines_of_spaces_are_empty(spark):
    rows = [("a.csv", 1, "userId,movieId,rating\r", UP), ("a.csv", 2, "   \r", UP), ("a.csv", 3, "  ", UP), ("a.csv", 4, " ,", UP)]
    parsed = csv_files.parse_rating_lines(spark.createDataFrame(rows, RATING_CSV_LINES_SCHEMA)).collect()
    assert {r.line_no: r.reason for r in parsed} == {2: "empty", 3: "empty", 4: "field_count"}


def test_unreadable_rows_do_not_stop_the_read(spark, tmp_path):
    # Made-up file with a broken id, a missing one and a rating in words.
    (tmp_path / "r.csv").write_text("userId,movieId,rating\n1,10,4\nx7,11,5\n,12,3\n2,13,five\n3,14,2.5\n")
    raw = csv_files.read_raw_csv(spark, str(tmp_path))
    assert sorted(map(tuple, csv_files.read_ratings_csv(spark, str(tmp_path)).collect())) == [(1, 10, 4.0), (3, 14, 2.5)]
    assert {r.movieId for r in csv_files.unreadable_ratings(raw).collect()} == {"11", "12", "13"}
