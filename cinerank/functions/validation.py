"""Validation rules of the raw rating log, as column expressions.

A rating event is valid when both ids are present and lie in the 32-bit
positive range (the range ALS can index), the movie exists in the catalogue,
the action is ``rate`` or ``remove`` after trimming and lower-casing, and a
``rate`` carries 1 to 5 stars.  The first broken rule names the rejection.

The rules read the normalized action from a column (see
:func:`with_normalized_action`) so it is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ID = 1
MAX_ID = 2147483647
MIN_STARS = 1
MAX_STARS = 5

# Rejection reasons, in the order the checks are applied.
REASONS = ("null_id", "id_out_of_range", "unknown_movie", "bad_action", "bad_rating")

# White space trimmed from actions: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"

ACT = "_act"


def normalized_action(action: Column | str = "action") -> Column:
    """The action with surrounding white space removed, lower-cased."""
    col = F.col(action) if isinstance(action, str) else action
    return F.lower(F.btrim(col, F.lit(WHITE_SPACE)))


def with_normalized_action(df: DataFrame) -> DataFrame:
    """Add the normalized action as ``_act``."""
    return df.withColumn(ACT, normalized_action())


def ids_present(user: str = "user_id", movie: str = "movie_id") -> Column:
    """Both ids are non-null."""
    return F.col(user).isNotNull() & F.col(movie).isNotNull()


def ids_in_range(user: str = "user_id", movie: str = "movie_id") -> Column:
    """Both ids lie in 1..2147483647."""
    return F.col(user).between(MIN_ID, MAX_ID) & F.col(movie).between(MIN_ID, MAX_ID)


def action_known() -> Column:
    """The normalized action is ``rate`` or ``remove``; needs ``_act``."""
    return F.col(ACT).isin("rate", "remove")


def rating_ok(rating: str = "rating") -> Column:
    """A ``remove`` needs no rating; a ``rate`` needs 1..5 stars."""
    act = F.col(ACT)
    return (act == "remove") | (
        (act == "rate") & F.col(rating).isNotNull() & F.col(rating).between(MIN_STARS, MAX_STARS)
    )


def row_checks_pass() -> Column:
    """All checks that need only the row itself (everything but the catalogue); needs ``_act``."""
    return ids_present() & ids_in_range() & action_known() & rating_ok()


def rejection_reason(movie_known: Column) -> Column:
    """The first rule a row breaks, or null for a valid row; needs ``_act``.

    ``movie_known`` is true when the row's movie_id exists in the catalogue.
    """
    return (
        F.when(~ids_present(), F.lit("null_id"))
        .when(~ids_in_range(), F.lit("id_out_of_range"))
        .when(~F.coalesce(movie_known, F.lit(False)), F.lit("unknown_movie"))
        .when(~action_known(), F.lit("bad_action"))
        .when(~rating_ok(), F.lit("bad_rating"))
    )


def stars_or_removal() -> Column:
    """The rating of a ``rate``, 0 for a ``remove``; needs ``_act``."""
    return F.when(F.col(ACT) == "remove", F.lit(0)).otherwise(F.col("rating"))
