"""Ingestion queries: landed rating lines, catalogue releases, merges and scoring of new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import additive, catalogue, ingest
from reelstat.plans.workspace import workspace


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return ingest.parse_rating_lines(ws.rating_lines())


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from every valid landed line, written as a table; rejected lines are quarantined."""
    ws = workspace(spark, data_dir)

    def build():
        parsed = ws.persist("parsed_rating_lines", _parsed_lines(spark, data_dir))
        ws.persist("quarantine_rating_lines", ingest.rejected_lines(parsed))
        return ws.persist("loaded_ratings", ingest.loaded_ratings(parsed))

    return ws._once("loaded_ratings", build)


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line that does not load, with the first check it fails."""
    return ingest.rejected_lines(_parsed_lines(spark, data_dir))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed catalogue release, written as a table, with a report of lines without an id."""
    ws = workspace(spark, data_dir)

    def build():
        parsed = ws.persist("parsed_movie_lines", catalogue.parse_movie_lines(ws.movie_lines()))
        ws.persist("movie_lines_without_id", parsed.where(F.col("movie_id").isNull()))
        return parsed

    return ws._once("parsed_movie_lines", build)


def refresh_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue after upserting the newer release by movie id (written as the new version)."""
    ws = workspace(spark, data_dir)
    winners = catalogue.release_winners(load_movies(spark, data_dir))
    return ws.persist("catalogue", catalogue.upsert_catalogue(ws.movies(), winners))


def movie_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies the newer release adds, drops or changes, with old and new values."""
    ws = workspace(spark, data_dir)
    winners = catalogue.release_winners(load_movies(spark, data_dir))
    return catalogue.catalogue_changes(ws.movies(), winners)


def added_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newly landed valid ratings that the log lacks, written as a further part of it."""
    ws = workspace(spark, data_dir)
    return ws.persist("added_ratings", ingest.missing_ratings(ws.ratings(), load_ratings(spark, data_dir)))


def append_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log after merging in the newly landed valid ratings it does not already hold.

    Only the added rows are written, as a further part of the log.
    """
    return workspace(spark, data_dir).ratings().unionByName(added_ratings(spark, data_dir))


def score_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly landed ratings scored with the saved additive model, with their errors."""
    ws = workspace(spark, data_dir)
    model = ws.model()
    loaded = load_ratings(spark, data_dir)
    scored = additive.predict(loaded, model, clamp=True)
    out = scored.select(
        "file_name",
        "line_no",
        "user_id",
        "movie_id",
        "rating",
        "prediction",
        (F.col("rating") - F.col("prediction")).alias("error"),
    )
    return ws.persist("scored_rating_files", out)
