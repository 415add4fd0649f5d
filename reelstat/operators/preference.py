"""The per-user preference model.

    prediction = mu + movie_b + genre_b(user, genres) + relyr_b(user, release_year)

with no user effect and no clamp:

* ``movie_b = s_movie / (n_movie + lambda_data)``, ``s`` summing ``rating - mu``;
* the genre baseline ``genre_reg = m_genre + s_genre / (n_genre + lambda_data)``:
  the shrunk deviation is added to the genre's mean rating, not to ``mu``;
* ``genre_b = sum(rating - genre_reg) / (n + lambda_user)`` per user and genre;
* ``relyr_b = sum(rating - release_mean) / (n + lambda_user)`` per user and
  release year, ``release_mean`` the plain mean rating of the year.

All sums are lambda-independent, so they are computed once ("residual
statistics") and every fit or sweep point is arithmetic on them. The
statistics come from one aggregation of the rating rows into cells, one per
``(user, movie)`` with its genres and year; users, movies, genres and years
are then aggregated from the cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.common import join_on
from reelstat.session import settings

Persist = Callable[[str, DataFrame], DataFrame]

# Lambda presets of the preference model: the data-level and the user-level shrinkage.
LAMBDA_DATA = 60.0
LAMBDA_USER = 1.5


def _no_persist(name: str, df: DataFrame) -> DataFrame:
    return df


@dataclass
class PreferenceStats:
    """The statistics of one set of rows. What only some results need is summed and written when it is first asked for."""

    mu: float
    cells: DataFrame  # user_id, movie_id, genres, release_year, n, R1, R2
    persist: Persist
    name: str

    def _sums(self, *keys: str) -> DataFrame:
        return self.cells.groupBy(*keys).agg(F.sum("R1").alias("S"), F.sum("n").cast("long").alias("n"))

    def _deviations(self, *keys: str) -> DataFrame:
        mean = F.col("S") / F.col("n")
        return self._sums(*keys).select(*keys, (F.col("S") - F.col("n") * F.lit(self.mu)).alias("s"), mean.alias("m"), "n")

    @cached_property
    def movie(self) -> DataFrame:
        """``movie_id, s, m, n``"""
        return self.persist(f"{self.name}_movie", self._deviations("movie_id"))

    @cached_property
    def genre(self) -> DataFrame:
        """``genres, s, m, n``"""
        return self.persist(f"{self.name}_genre", self._deviations("genres"))

    @cached_property
    def year(self) -> DataFrame:
        """``release_year, release_mean``"""
        return self.persist(f"{self.name}_year", self._sums("release_year").select("release_year", (F.col("S") / F.col("n")).alias("release_mean")))

    @cached_property
    def user_genre(self) -> DataFrame:
        """``user_id, genres, S, n``"""
        return self.persist(f"{self.name}_user_genre", self._sums("user_id", "genres"))

    @cached_property
    def user_year(self) -> DataFrame:
        """``user_id, release_year, s, m, n``"""
        sums = join_on(self._sums("user_id", "release_year"), F.broadcast(self.year), ["release_year"], null_safe=["release_year"])
        left, mean = F.col("S") - F.col("n") * F.col("release_mean"), F.col("S") / F.col("n")
        return self.persist(f"{self.name}_user_year", sums.select("user_id", "release_year", left.alias("s"), mean.alias("m"), "n"))

    @cached_property
    def with_groups(self) -> DataFrame:
        """The cells with the sums of their movie, genres, user's genres and user's year: all that a prediction needs.

        The cells are shuffled by user once; both sums of a user are made where the user's cells lie.
        """
        movie = self.movie.select("movie_id", F.col("s").alias("s_m"), F.col("n").alias("n_m"))
        genre = self.genre.select("genres", F.col("s").alias("s_g"), F.col("m").alias("m_g"), F.col("n").alias("n_g"))
        cells = join_on(self.cells, movie, ["movie_id"]).drop("movie_id").repartition("user_id")
        cells = join_on(cells, F.broadcast(genre), ["genres"], null_safe=["genres"])
        cells = join_on(cells, F.broadcast(self.year), ["release_year"], null_safe=["release_year"])
        of = {"ug": Window.partitionBy("user_id", "genres"), "uy": Window.partitionBy("user_id", "release_year")}
        sums = {f"{to}_{k}": F.sum(c).over(w) for k, w in of.items() for to, c in (("S", "R1"), ("n", "n"))}
        cells = cells.withColumns(sums).withColumn("s_uy", F.col("S_uy") - F.col("n_uy") * F.col("release_mean"))
        return self.persist(f"{self.name}_with_groups", cells.select(*[F.col(c).cast("double") for c in SWEPT]))


# Columns of a cell from which its squared error follows at any lambdas.
SWEPT = ["n", "R1", "R2", "s_m", "n_m", "s_g", "m_g", "n_g", "S_ug", "n_ug", "s_uy", "n_uy"]


def residual_stats(rows: DataFrame, keys: DataFrame, mu: float, persist: Persist = _no_persist, name: str = "pref") -> PreferenceStats:
    """Lambda-independent statistics of compact (possibly signed) ``rows``."""
    w = F.col("w")
    sums = rows.groupBy("user_id", "movie_id").agg(
        F.sum(w).cast("long").alias("n"), F.sum(w * F.col("rating")).alias("R1"), F.sum(w * F.col("rating") * F.col("rating")).alias("R2")
    )
    cells = join_on(sums.where(F.col("n") > 0), keys.select("movie_id", "genres", "release_year"), ["movie_id"], "left")
    cells = cells.select("user_id", "movie_id", "genres", "release_year", "n", "R1", "R2")
    return PreferenceStats(mu, persist(f"{name}_cells", cells), persist, name)


def genre_baseline(stats: PreferenceStats, lambda_data: float = LAMBDA_DATA) -> DataFrame:
    return stats.genre.select("genres", (F.col("m") + F.col("s") / (F.col("n") + lambda_data)).alias("genre_reg"))


def user_genre_preference(stats: PreferenceStats, lambda_data: float = LAMBDA_DATA, lambda_user: float = LAMBDA_USER) -> DataFrame:
    base = genre_baseline(stats, lambda_data)
    ug = join_on(stats.user_genre, F.broadcast(base), ["genres"], null_safe=["genres"])  # a shuffle would put a common genre into one task
    return ug.select(
        "user_id", "genres", ((F.col("S") - F.col("n") * F.col("genre_reg")) / (F.col("n") + lambda_user)).alias("genre_b")
    )


def user_year_preference(stats: PreferenceStats, lambda_user: float = LAMBDA_USER) -> DataFrame:
    return stats.user_year.select("user_id", "release_year", (F.col("s") / (F.col("n") + lambda_user)).alias("relyr_b"))


def movie_effect(stats: PreferenceStats, lambda_data: float = LAMBDA_DATA) -> DataFrame:
    return stats.movie.select("movie_id", (F.col("s") / (F.col("n") + lambda_data)).alias("movie_b"))


def users_together(spark: SparkSession):
    """Joins by user and another key that run inside the block take rows as they lie by user, and don't shuffle them again."""
    return settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def predict_preferences(
    rows: DataFrame,
    keys: DataFrame,
    stats: PreferenceStats,
    lambda_data: float = LAMBDA_DATA,
    lambda_user: float = LAMBDA_USER,
    fill_missing: bool = False,
) -> DataFrame:
    """Unclamped predictions for ``rows``.

    Rows are shuffled by user once for both of the user's effects if the result is written inside ``users_together``.

    By default rows missing any of the three effects are dropped. With
    ``fill_missing`` every row is kept: a missing effect counts as 0, which is
    what each shrunk effect equals with no fitting rows (``0 / (0 + lambda)``),
    and the boolean column ``fallback`` marks rows that needed it.
    """
    movie_b = movie_effect(stats, lambda_data)
    genre_b = user_genre_preference(stats, lambda_data, lambda_user)
    relyr_b = user_year_preference(stats, lambda_user)
    how = "left" if fill_missing else "inner"
    # One table for all that belongs to a movie, so that the rows are shuffled by movie once and then by user once.
    movies = join_on(keys.select("movie_id", "genres", "release_year"), movie_b, ["movie_id"], "full")
    scored = join_on(rows, movies, ["movie_id"], "left")
    scored = (scored if fill_missing else scored.where(F.col("movie_b").isNotNull())).repartition("user_id")
    scored = join_on(scored, genre_b.repartition("user_id"), ["user_id", "genres"], how, null_safe=["genres"])
    scored = join_on(scored, relyr_b.repartition("user_id"), ["user_id", "release_year"], how, null_safe=["release_year"])
    terms = [F.col(c) for c in ("movie_b", "genre_b", "relyr_b")]
    if fill_missing:
        scored = scored.withColumn("fallback", terms[0].isNull() | terms[1].isNull() | terms[2].isNull())
        terms = [F.coalesce(t, F.lit(0.0)) for t in terms]
    pred = F.lit(stats.mu) + terms[0] + terms[1] + terms[2]
    return scored.withColumn("prediction", pred).drop("movie_b", "genre_b", "relyr_b")


def preference_sweep(stats: PreferenceStats, grid: DataFrame) -> DataFrame:
    """In-sample unclamped RMSE of the preference model at every grid point.

    ``grid`` has ``lambda_data`` and ``lambda_user`` plus any label columns.
    Within a cell (one user and movie) every term of the prediction is
    constant, so the squared error of its rows is ``R2 - 2 K R1 + n K^2`` with
    ``K`` the cell's prediction: each grid point costs one arithmetic pass over
    the cells, as arrays, and no cell is copied for it.
    """
    points, mu = grid.distinct().collect(), stats.mu

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(len(points)), 0.0
        for batch in batches:
            n, r1, r2, s_m, n_m, s_g, m_g, n_g, s_ug, n_ug, s_uy, n_uy = (batch[c].to_numpy() for c in SWEPT)
            for i, p in enumerate(points):
                base = m_g + s_g / (n_g + p.lambda_data)
                k = mu + s_m / (n_m + p.lambda_data) + (s_ug - n_ug * base) / (n_ug + p.lambda_user) + s_uy / (n_uy + p.lambda_user)
                total[i] += (r2 - 2 * k * r1 + n * k * k).sum()
            count += n.sum()
        if count:
            yield pd.DataFrame({"point": range(len(points)), "sse": total, "n": count})

    sums = stats.with_groups.mapInPandas(errors, "point int, sse double, n double").groupBy("point").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"))
    numbered = grid.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(points)], ["point", *grid.columns]).coalesce(1)
    out = join_on(sums, F.broadcast(numbered), ["point"])
    return out.select(*grid.columns, F.sqrt(F.greatest("sse", F.lit(0.0)) / F.col("n")).alias("rmse"), F.col("n").cast("long").alias("n_scored"))
