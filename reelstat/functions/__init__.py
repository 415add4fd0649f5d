"""Column expressions shared by the operators (all built-in, JVM-side functions)."""

from reelstat.functions.columns import (
    HALF_STARS,
    RATING_MAX,
    RATING_MIN,
    clamp,
    draw_key,
    epoch_seconds,
    is_valid_rating,
    null_safe_condition,
    release_year,
    row_text,
    utc_date,
    utc_year,
)

__all__ = [
    "HALF_STARS",
    "RATING_MAX",
    "RATING_MIN",
    "clamp",
    "draw_key",
    "epoch_seconds",
    "is_valid_rating",
    "null_safe_condition",
    "release_year",
    "row_text",
    "utc_date",
    "utc_year",
]
