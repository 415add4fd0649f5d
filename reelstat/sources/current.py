"""The tables and the model that are in force, for this and later sessions.

A version names the parts of the rating log, the catalogue and the model together. It is one row, written last and in
one step, so a reader sees either all of an update or nothing of it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.additive import AdditiveModel, load_model
from reelstat.sources.store import TableStore
from reelstat.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

VERSION = "version long, ratings array<string>, movies string, model string"


class CurrentTables:
    """The current rating log, catalogue and model below ``folder``; ``ratings`` and ``movies`` hold until the first switch."""

    def __init__(self, spark: SparkSession, folder: str, ratings: str, movies: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.store = TableStore(spark, self.folder)
        self._first = {"ratings": [ratings], "movies": movies, "model": None}

    def version(self) -> dict:
        """The paths in force."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/versions")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self._first
        versions = self.spark.read.schema(VERSION).parquet(str(path))
        return versions.orderBy(F.desc("version")).first().asDict()

    def switch(self, ratings: list[str], movies: str, model: str) -> None:
        """Put new tables and a new model in force."""
        row = (time.time_ns(), ratings, movies, model)
        self.spark.createDataFrame([row], VERSION).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")

    def ratings(self) -> DataFrame:
        return self.spark.read.schema(RATINGS_SCHEMA).parquet(*self.version()["ratings"])

    def added_ratings(self) -> DataFrame:
        """The part of the log that updates have added."""
        parts = self.version()["ratings"][1:]
        return self.spark.read.schema(RATINGS_SCHEMA).parquet(*parts) if parts else self.spark.createDataFrame([], RATINGS_SCHEMA)

    def movies(self) -> DataFrame:
        return self.spark.read.schema(MOVIES_SCHEMA).parquet(self.version()["movies"])

    def model(self) -> AdditiveModel:
        """The published model; there is one after the first switch."""
        return load_model(self.spark, self.version()["model"])
