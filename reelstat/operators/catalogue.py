"""Catalogue releases: parsing raw catalogue lines, upserting them, auditing the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.common import join_on

# A decimal number; letters that mark a type or a base in some languages do not count.
NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

MOVIE_COLUMNS = ["movie_id", "title", "genres"]


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty catalogue line: ``line_no, movie_id, title, genres``.

    A leading byte-order mark and trailing CR/LF are removed, nothing else. The
    line is split at its first two ``::``; further ``::`` stay in ``genres``,
    and a missing field is the empty string. ``movie_id`` is the first field
    read as a number when that number is whole (``12`` and ``12.0`` give 12),
    otherwise NULL.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "[\r\n]+$", "")
    parts = F.split(text, "::", 3)
    written = F.get(parts, 0)
    number = F.when(written.rlike(NUMBER), written.try_cast("decimal(38,9)"))
    # the decimal is rounded, so the text itself must show that nothing is left behind the point
    exact = F.when(written.rlike("[eE]"), written.try_cast("double") % 1 == 0).otherwise(~written.rlike(r"\.0*[1-9]"))
    whole = F.coalesce((number == F.floor(number)) & exact, F.lit(False))
    return (
        lines.select("line_no", text.alias("text"), parts.alias("parts"), number.alias("number"), whole.alias("whole"))
        .where(F.col("text") != "")
        .select(
            "line_no",
            F.when(F.col("whole"), F.col("number").try_cast("long")).alias("movie_id"),
            F.coalesce(F.get(F.col("parts"), 1), F.lit("")).alias("title"),
            F.coalesce(F.get(F.col("parts"), 2), F.lit("")).alias("genres"),
        )
    )


def release_winners(parsed: DataFrame) -> DataFrame:
    """One row per parsed movie id: the line with the largest line number wins."""
    best = F.max(F.struct("line_no", "title", "genres")).alias("best")
    return (
        parsed.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(best)
        .select("movie_id", "best.title", "best.genres")
    )


def upsert_catalogue(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Movies of the release replace or extend the catalogue; the rest stays as it was."""
    new = winners.select(*MOVIE_COLUMNS).withColumn("__new", F.lit(True))
    old = current.select(*MOVIE_COLUMNS)
    both = join_on(old.withColumnRenamed("title", "old_title").withColumnRenamed("genres", "old_genres"), new, ["movie_id"], "full")
    take_new = F.col("__new").isNotNull()
    return both.select(
        "movie_id",
        F.when(take_new, F.col("title")).otherwise(F.col("old_title")).alias("title"),
        F.when(take_new, F.col("genres")).otherwise(F.col("old_genres")).alias("genres"),
    )


def catalogue_changes(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Movies the release adds, drops or changes (title or genres differ, NULL equal to NULL)."""
    old = current.select(
        "movie_id", F.col("title").alias("old_title"), F.col("genres").alias("old_genres"), F.lit(True).alias("__old")
    )
    new = winners.select(
        "movie_id", F.col("title").alias("new_title"), F.col("genres").alias("new_genres"), F.lit(True).alias("__new")
    )
    both = join_on(old, new, ["movie_id"], "full")
    in_old, in_new = F.col("__old").isNotNull(), F.col("__new").isNotNull()
    differs = ~F.col("old_title").eqNullSafe(F.col("new_title")) | ~F.col("old_genres").eqNullSafe(F.col("new_genres"))
    status = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("dropped"))
        .when(differs, F.lit("changed"))
    )
    return both.select(
        "movie_id", status.alias("status"), "old_title", "new_title", "old_genres", "new_genres"
    ).where(F.col("status").isNotNull())
