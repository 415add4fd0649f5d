"""Parsing landed rating lines into typed ratings, with a reason for every rejected line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import HALF_STARS
from reelstat.operators.common import join_on

# Accepted epoch seconds: from 1995-01-01 up to but excluding 2010-01-01 UTC.
FIRST_SECOND = 788_918_400
END_SECOND = 1_262_304_000

# Order of the checks; a rejected line reports the first one it fails.
LINE_REASONS = ["empty", "field_count", "bad_user", "bad_movie", "bad_rating", "bad_time"]

# The whole text is ASCII digits; unlike $, \z does not pass over a final line break.
DIGITS = r"\A[0-9]+\z"

LOADED_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def _field(fields: Column, i: int) -> Column:
    # Each field is trimmed of surrounding spaces only.
    return F.trim(F.get(fields, i))


def _positive_long(text: Column) -> Column:
    """A positive 64-bit id written as ASCII digits only; NULL otherwise."""
    value = text.try_cast("long")
    return F.when(text.rlike(DIGITS) & (value >= 1), value)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL for a valid line).

    A line is stripped of surrounding spaces, tabs, CR and LF, split on ``::``
    into exactly four fields, and each field is trimmed of spaces. Ids are
    ASCII digits from 1 to 2^63-1, the rating is ASCII digits with an optional
    decimal part on the half-star scale, the timestamp ASCII digits of epoch
    seconds in [1995-01-01, 2010-01-01) UTC.
    """
    stripped = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    fields = F.split(stripped, "::", -1)
    u, m, r, t = (_field(fields, i) for i in range(4))
    user_id = _positive_long(u)
    movie_id = _positive_long(m)
    rating_num = r.try_cast("double")
    rating = F.when(r.rlike(r"\A[0-9]+(\.[0-9]+)?\z") & rating_num.isin(HALF_STARS), rating_num)
    seconds = t.try_cast("long")
    rated_at = F.when(
        t.rlike(DIGITS) & (seconds >= FIRST_SECOND) & (seconds < END_SECOND), F.timestamp_seconds(seconds)
    )
    reason = (
        F.when(stripped == "", F.lit("empty"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(user_id.isNull(), F.lit("bad_user"))
        .when(movie_id.isNull(), F.lit("bad_movie"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when(rated_at.isNull(), F.lit("bad_time"))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        rating.alias("rating"),
        rated_at.alias("rated_at"),
        reason.alias("reason"),
    )


def loaded_ratings(parsed: DataFrame) -> DataFrame:
    """The valid lines as typed ratings."""
    return parsed.where(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The invalid lines, unchanged, with the first check they fail."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def append_new_ratings(log: DataFrame, loaded: DataFrame) -> DataFrame:
    """The log plus one copy of each loaded rating row it does not hold yet.

    Running the merge again on its result adds nothing.
    """
    return log.select(*RATING_COLUMNS).unionByName(missing_ratings(log, loaded))


def missing_ratings(log: DataFrame, loaded: DataFrame) -> DataFrame:
    """One copy of each loaded rating row that the log lacks.

    Rows are compared on all four columns, NULL equal to NULL. The log is
    first reduced to the rows that the new ones hold too, so a small load
    neither sorts nor aggregates the whole log.
    """
    fresh = loaded.select(*RATING_COLUMNS).distinct()
    held = join_on(log.select(*RATING_COLUMNS), fresh, RATING_COLUMNS, "left_semi", null_safe=RATING_COLUMNS)
    return join_on(fresh, held.distinct(), RATING_COLUMNS, "left_anti", null_safe=RATING_COLUMNS)
