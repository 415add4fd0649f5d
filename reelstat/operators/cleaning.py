"""Validation of the rating log: the valid rows, their rejects, a quality summary, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import HALF_STARS, RATING_MAX, RATING_MIN, is_valid_rating

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]

# Order in which a rejected rating row's reason is chosen.
REJECT_REASONS = ["null_movie", "null_rating", "nan_rating", "out_of_range", "off_grid"]

# The problems the quality report always lists, in this order.
QUALITY_PROBLEMS = [
    "null_movie",
    "null_rating",
    "nan_rating",
    "out_of_range",
    "off_grid",
    "null_rated_at",
    "unknown_movie",
    "repeated_row",
    "repeated_pair",
]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a movie id and a half-star rating; repeats and unknown movies kept."""
    return ratings.where(is_valid_rating()).select(*RATING_COLUMNS)


def _problem_flags() -> dict[str, F.Column]:
    r = F.col("rating")
    usable = r.isNotNull() & ~F.isnan(r)
    in_range = usable & (r >= RATING_MIN) & (r <= RATING_MAX)
    return {
        "null_movie": F.col("movie_id").isNull(),
        "null_rating": r.isNull(),
        "nan_rating": r.isNotNull() & F.isnan(r),
        "out_of_range": usable & ((r < RATING_MIN) | (r > RATING_MAX)),
        "off_grid": in_range & ~r.isin(HALF_STARS),
        "null_rated_at": F.col("rated_at").isNull(),
    }


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that fail validation, with the first reason they fail."""
    flags = _problem_flags()
    reason = None
    for name in REJECT_REASONS:
        reason = F.when(flags[name], F.lit(name)) if reason is None else reason.when(flags[name], F.lit(name))
    return ratings.where(~F.coalesce(is_valid_rating(), F.lit(False))).select(*RATING_COLUMNS, reason.alias("reason"))


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """How many rows have each problem; every problem is listed, with 0 if none.

    Row-level problems are one pass of conditional counts. Repeats are counted
    from aggregates (rows minus distinct rows), which partial aggregation keeps
    cheap even when one row is repeated very often.
    """
    flags = _problem_flags()
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct().withColumn("__known", F.lit(True))
    flagged = ratings.join(known, "movie_id", "left")
    counts = flagged.agg(
        *[F.count_if(c).alias(name) for name, c in flags.items()],
        F.count_if(F.col("movie_id").isNotNull() & F.col("__known").isNull()).alias("unknown_movie"),
    )
    repeated_row = (
        ratings.groupBy(*RATING_COLUMNS).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_row"))
    )
    repeated_pair = (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_pair"))
    )
    wide = counts.crossJoin(repeated_row).crossJoin(repeated_pair)
    stack = ", ".join(f"'{p}', CAST({p} AS BIGINT)" for p in QUALITY_PROBLEMS)
    return wide.selectExpr(f"stack({len(QUALITY_PROBLEMS)}, {stack}) AS (problem, n_rows)")


def latest_ratings(valid: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie.

    The latest ``rated_at`` wins (NULL counts as earliest); among equal times
    the larger rating wins. A max over a struct is an ordinary aggregate with
    a map-side combine, so heavy users or movies do not skew it.
    """
    best = F.max(F.struct(F.col("rated_at"), F.col("rating"))).alias("best")
    return valid.groupBy("user_id", "movie_id").agg(best).select(
        "user_id", "movie_id", F.col("best.rating").alias("rating"), F.col("best.rated_at").alias("rated_at")
    )
