"""Rating files in CSV: whole files on storage, and uploaded files stored line by line.

Partners upload CSV files whose header names ``movieId``, ``rating`` and
``userId`` in any order.  Columns are always bound by header name, never by
position.  Two entry points:

* :func:`read_ratings_csv` reads CSV files from a path with Spark's CSV
  reader (strings only, so there is no inference pass) and casts by name.
* :func:`parse_rating_lines` parses files stored as one row per line
  (``file_name, line_no, line, uploaded_at``), where each file carries its
  own header; it returns every data line with its parsed values or the
  reason it was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.joins import broadcast_if_small

HEADER_NAMES = ("movieId", "rating", "userId")
_INTEGER = r"\A-?[0-9]+\z"
_BYTE_ORDER_MARK = "\ufeff"

# Files whose headers are broadcast into the line join when there are at most this many.
HEADER_BROADCAST_ROWS = 5_000_000


def _typed(user_col: str, item_col: str, rating_col: str) -> list[Column]:
    columns = ((user_col, "bigint", "user_id"), (item_col, "bigint", "item_id"), (rating_col, "double", "rating"))
    return [F.col(name).try_cast(kind).alias(alias) for name, kind, alias in columns]


def _readable(user_col: str, item_col: str, rating_col: str) -> Column:
    user, item, rating = _typed(user_col, item_col, rating_col)
    return user.isNotNull() & item.isNotNull() & rating.isNotNull()


def select_ratings(
    df: DataFrame, user_col: str = "userId", item_col: str = "movieId", rating_col: str = "rating"
) -> DataFrame:
    """Project any ratings-shaped frame to ``user_id bigint, item_id bigint, rating double`` by column name.

    Rows without a number in one of the columns are left out; :func:`unreadable_ratings` gives those.
    """
    names = (user_col, item_col, rating_col)
    return df.where(_readable(*names)).select(*_typed(*names))


def unreadable_ratings(
    df: DataFrame, user_col: str = "userId", item_col: str = "movieId", rating_col: str = "rating"
) -> DataFrame:
    """The rows that :func:`select_ratings` leaves out, as they are, to be stored and looked at."""
    return df.where(~_readable(user_col, item_col, rating_col))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header, every column as a string; no inference pass runs.

    All files of ``path`` must have the same header: one with another column
    order fails the read instead of swapping ids, and is to be read by a call
    of its own.
    """
    return spark.read.options(header=True, inferSchema=False, enforceSchema=False).csv(path)


def read_ratings_csv(
    spark: SparkSession,
    path: str,
    user_col: str = "userId",
    item_col: str = "movieId",
    rating_col: str = "rating",
) -> DataFrame:
    """Ratings from CSV files with a header, as ``user_id, item_id, rating``, bound by header name."""
    return select_ratings(read_raw_csv(spark, path), user_col, item_col, rating_col)


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return (``\\z`` is the absolute end of the text)."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(text: Column) -> Column:
    """Split at commas; strip spaces, then one pair of surrounding double quotes, from each field."""
    return F.transform(
        F.split(text, ",", -1),
        lambda f: F.regexp_replace(F.trim(f), r'^"(.*)"\z', "$1"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its cleaned header names and where each rating column sits."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name",
        split_fields(F.regexp_replace(strip_line_end(F.col("line")), "^" + _BYTE_ORDER_MARK, "")).alias("columns"),
    )

    def once(name: str) -> Column:
        return F.size(F.filter("columns", lambda c: c == F.lit(name))) == 1

    ok = once(HEADER_NAMES[0]) & once(HEADER_NAMES[1]) & once(HEADER_NAMES[2])
    return header.select(
        "file_name",
        "columns",
        ok.alias("header_ok"),
        F.array_position("columns", "userId").cast("int").alias("_user_pos"),
        F.array_position("columns", "movieId").cast("int").alias("_item_pos"),
        F.array_position("columns", "rating").cast("int").alias("_rating_pos"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every data line (line_no > 1) with parsed ids and rating, or a rejection ``reason``.

    Reasons, first match wins: ``missing_header``, ``bad_header``, ``empty``,
    ``comment``, ``field_count``, ``not_integer``, ``rating_out_of_range``.
    Columns: file_name, line_no, line, uploaded_at, user_id, item_id, rating
    (double), reason (null when the line is accepted).
    """
    headers = broadcast_if_small(file_headers(lines), HEADER_BROADCAST_ROWS)
    data = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    text = strip_line_end(F.col("line"))
    fields = split_fields(text)
    with_fields = data.select(
        "file_name", "line_no", "line", "uploaded_at", "header_ok",
        "_user_pos", "_item_pos", "_rating_pos", text.alias("_text"), fields.alias("_f"),
    )

    def field(pos: str) -> Column:
        # array_position gives 0 for a missing header name
        return F.when(F.col(pos) > 0, F.try_element_at(F.col("_f"), F.col(pos)))

    def integer(pos: str) -> Column:
        value = field(pos)
        return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))

    parsed = with_fields.select(
        "*",
        integer("_user_pos").alias("user_id"),
        integer("_item_pos").alias("item_id"),
        integer("_rating_pos").alias("_stars"),
    )
    all_ints = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("_stars").isNotNull()
    reason = (
        F.when(F.col("header_ok").isNull(), F.lit("missing_header"))
        .when(~F.col("header_ok"), F.lit("bad_header"))
        .when(F.trim("_text") == "", F.lit("empty"))
        .when(F.col("_text").startswith("#"), F.lit("comment"))
        .when(F.size("_f") != 3, F.lit("field_count"))
        .when(~all_ints, F.lit("not_integer"))
        .when(~F.col("_stars").between(1, 5), F.lit("rating_out_of_range"))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        "uploaded_at",
        "user_id",
        "item_id",
        F.col("_stars").cast("double").alias("rating"),
        reason.alias("reason"),
    )


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Parsed lines that were accepted, as typed ratings."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "item_id", "rating", "uploaded_at"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that were rejected, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def rating_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: upload time, cleaned header names, header check, data lines, accepted and rejected."""
    files = lines.groupBy("file_name").agg(
        F.min("uploaded_at").alias("uploaded_at"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    )
    accepted = (
        accepted_ratings(parse_rating_lines(lines))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("accepted"))
    )
    headers = file_headers(lines).select(
        "file_name", F.array_join("columns", ",").alias("columns"), "header_ok"
    )
    return (
        files.join(headers, "file_name", "left")
        .join(accepted, "file_name", "left")
        .select(
            "file_name",
            "uploaded_at",
            "columns",
            F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
            "data_lines",
            F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        )
        .withColumn("rejected", F.col("data_lines") - F.col("accepted"))
    )
