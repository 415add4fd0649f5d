"""Streaming queries over the rating log: each runs its stream to the end and returns the maintained result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans.workspace import workspace
from reelstat.streaming import jobs


def _paths(ws, name: str) -> jobs.StreamPaths:
    root = ws.store.path(f"streams/{name}")
    return jobs.StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output", quarantine=f"{root}/quarantine")


def _ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.rating_stream(spark, os.path.join(data_dir, "{ratings}.parquet"), base_path=data_dir)


def stream_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre profile maintained from the rating stream (equal to the batch profile once all rows arrived)."""
    ws = workspace(spark, data_dir)
    paths = _paths(ws, "genre_profile")
    jobs.maintain_genre_profile(_ratings_stream(spark, data_dir), ws.keys(), paths)
    return jobs.genre_profile_result(spark, paths)


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day counts, mean rating and distinct raters maintained from the rating stream."""
    ws = workspace(spark, data_dir)
    paths = _paths(ws, "daily_counts")
    jobs.maintain_daily_counts(_ratings_stream(spark, data_dir), paths)
    return jobs.daily_counts_result(spark, paths)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user counts, mean rating and activity span maintained from the rating stream."""
    ws = workspace(spark, data_dir)
    paths = _paths(ws, "user_activity")
    jobs.maintain_user_activity(_ratings_stream(spark, data_dir), paths)
    return jobs.user_activity_result(spark, paths)
