"""Movie attributes and their attachment to ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import release_year


def movie_attributes(movies: DataFrame) -> DataFrame:
    """One row per catalogue movie with its release year.

    The year is extracted on the catalogue, the small side, instead of once
    per rating after the join.
    """
    return movies.select("movie_id", "title", "genres", release_year("title").alias("release_year"))


def enrich(ratings: DataFrame, attributes: DataFrame, columns: tuple[str, ...] = ("title", "genres", "release_year")) -> DataFrame:
    """Attach movie attributes to every rating; ratings of unknown movies keep NULLs.

    The catalogue does not grow with the rating log, so the planner broadcasts
    it while it stays under the broadcast threshold and falls back to a
    shuffle join beyond.
    """
    attrs = attributes.select("movie_id", *columns)
    return ratings.join(attrs, "movie_id", "left").select(*ratings.columns, *columns)


def movie_keys(attributes: DataFrame) -> DataFrame:
    """The grouping keys the models use for each movie: genres and release year."""
    return attributes.select("movie_id", "genres", "release_year").where(F.col("movie_id").isNotNull())
