"""Scalar column expressions.

All of them are built-in Spark functions, so they stay inside whole-stage
code generation and push down where the scan allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
RATING_MIN = 0.5
RATING_MAX = 5.0

# A release year is four ASCII digits in parentheses; the first one counts.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: str | Column = "rating", movie_id: str | Column = "movie_id") -> Column:
    """A rating every analysis uses: a known movie id and a value on the half-star scale.

    NaN, NULL, out-of-range and off-grid values fail. The test is an IN list on
    literals, which the parquet reader can push down.
    """
    return _col(movie_id).isNotNull() & _col(rating).isin(HALF_STARS)


def release_year(title: str | Column = "title") -> Column:
    """Text of the first ``(dddd)`` in the title, or NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1), F.lit(""))


def clamp(value: str | Column, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Limit a prediction to the rating scale; NULL stays NULL."""
    v = _col(value)
    return F.when(v > hi, F.lit(hi)).when(v < lo, F.lit(lo)).otherwise(v)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC; independent of the session time zone."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_year(ts: str | Column) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def row_text(
    user_id: str | Column = "user_id",
    movie_id: str | Column = "movie_id",
    rating: str | Column = "rating",
    rated_at: str | Column = "rated_at",
) -> Column:
    """Canonical text of a rating row: ``user::movie::rating(1 decimal)::epoch seconds``.

    A NULL time gives an empty last field. Identical rows have identical text,
    which makes them interchangeable in every seeded draw.
    """
    seconds = F.coalesce(epoch_seconds(rated_at).cast("string"), F.lit(""))
    return F.concat_ws(
        "::",
        _col(user_id).cast("string"),
        _col(movie_id).cast("string"),
        one_decimal(rating),
        seconds,
    )


def one_decimal(value: str | Column) -> Column:
    """A non-negative number as text with one decimal, rounded half up (3 -> '3.0', 4.5 -> '4.5').

    Integer arithmetic instead of a format string keeps this inside generated
    code; it matters because draws compute it for every row.
    """
    tenths = F.round(_col(value) * F.lit(10)).cast("long")
    return F.concat(
        F.floor(tenths / F.lit(10)).cast("long").cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string")
    )


def draw_key(prefix: str | Column, text: str | Column) -> Column:
    """Lowercase hex MD5 of ``prefix || text``: the seeded order of a draw."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.md5(F.concat(p, _col(text)))


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str] = ()) -> Column:
    """Join condition on ``keys``; keys in ``null_safe`` match NULL to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond
