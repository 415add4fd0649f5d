"""One data folder's tables and the persisted stages derived from them."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import additive, cleaning, enrich, splits
from reelstat.session import new_work_dir, table_path
from reelstat.sources import TableStore, read_movie_lines, read_movies, read_rating_lines, read_ratings

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


class Workspace:
    """Sources of one data folder plus lazily built, persisted derived tables.

    Each persisted stage is computed at most once per workspace and written to
    a fresh folder under the session's checkpoint root, so later queries read
    the split or the model instead of recomputing them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = TableStore(spark, work_dir or new_work_dir(spark, "ws"), sum(s[1] for s in source_state(spark, data_dir)))
        self._memo: dict[str, object] = {}
        self._lock = threading.RLock()

    def _once(self, name: str, build):
        with self._lock:
            if name not in self._memo:
                self._memo[name] = build()
            return self._memo[name]

    def persist(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table once and read it back."""
        return self.store.save(name, df)

    # Sources -------------------------------------------------------------
    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, table_path(self.data_dir, "ratings"))

    def movies(self) -> DataFrame:
        return read_movies(self.spark, table_path(self.data_dir, "movies"))

    def rating_lines(self) -> DataFrame:
        return read_rating_lines(self.spark, table_path(self.data_dir, "rating_lines"))

    def movie_lines(self) -> DataFrame:
        return read_movie_lines(self.spark, table_path(self.data_dir, "movie_lines"))

    # Derived, not persisted ---------------------------------------------------
    def valid(self) -> DataFrame:
        return cleaning.valid_ratings(self.ratings())

    def attributes(self) -> DataFrame:
        return enrich.movie_attributes(self.movies())

    def keys(self) -> DataFrame:
        return enrich.movie_keys(self.attributes())

    def enriched(self) -> DataFrame:
        return enrich.enrich(self.valid(), self.attributes())

    # Persisted stages ---------------------------------------------------------
    def split(self) -> DataFrame:
        """The hold-out split with copies counted (see ``splits.stratified_holdout``)."""
        rows = self.valid().select(*RATING_COLUMNS, F.lit(1).cast("long").alias("w"))
        return self._once("split", lambda: splits.stratified_holdout(rows, persist=self.persist))

    def train(self) -> DataFrame:
        """Training rows with their copies: ``user_id, movie_id, rating, rated_at, w``."""
        s = self.split()
        return s.where(F.col("n_train") > 0).select(*RATING_COLUMNS, F.col("n_train").alias("w"))

    def validation(self) -> DataFrame:
        s = self.split()
        return s.where(F.col("n_validation") > 0).select(*RATING_COLUMNS, F.col("n_validation").alias("w"))

    def mu(self) -> float:
        """Mean training rating (one number, computed once)."""
        return self._once("mu", lambda: float(additive.global_mean(self.train()).first()["mu"]))

    def model(self) -> additive.AdditiveModel:
        """The additive model with every lambda 0.3, fitted on the training split and written."""
        return self._once(
            "model",
            lambda: additive.fit_additive(
                self.train(), self.keys(), additive.Lambdas(), persist=self.persist, name="model"
            ),
        )

    def resamples(self, times: int = 10) -> DataFrame:
        """Drawn rows of ten stratified 10% resamples of the training split."""
        return self._once(
            f"resamples_{times}",
            lambda: splits.stratified_resamples(self.train(), times=times, persist=self.persist),
        )

    def resample(self, number: int, times: int = 10) -> DataFrame:
        """Drawn rows of one resample; the others are not drawn for it unless they already are."""
        drawn = self._memo.get(f"resamples_{times}")
        if drawn is not None:
            return drawn.where(F.col("resample") == number)
        return self._once(
            f"resample_{number}", lambda: splits.stratified_resamples(self.train(), times=1, first=number, persist=self.persist)
        )


_WORKSPACES: dict[tuple, Workspace] = {}
_LOCK = threading.Lock()


SOURCES = ("ratings", "movies", "rating_lines", "movie_lines")


def source_state(spark: SparkSession, data_dir: str, names: tuple[str, ...] = SOURCES) -> tuple:
    """Size, file count and time of change of the source tables; differs once a table is replaced or grows."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(str(data_dir), name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            content = files.getContentSummary(path)
            changed = files.getFileStatus(path).getModificationTime()
            found.append((name, content.getLength(), content.getFileCount(), changed))
    return tuple(found)


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """The workspace of ``data_dir`` as it is now, in this Spark application (created on first use)."""
    key = (spark.sparkContext.applicationId, str(data_dir).rstrip("/"), source_state(spark, data_dir))
    with _LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None or ws.spark is not spark:
            ws = Workspace(spark, data_dir)
            _WORKSPACES[key] = ws
        return ws


def forget_workspaces() -> None:
    """Drop the memory of persisted stages, so the next query recomputes them."""
    with _LOCK:
        _WORKSPACES.clear()
