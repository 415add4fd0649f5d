"""The regularized additive-effects rating model.

    prediction = mu + movie_b + genre_b + relyr_b + user_b   (optionally clamped)

Every effect is a shrunk mean of residuals, ``sum(residual) / (n + lambda)``.
The movie effect shrinks ``rating - mu``; the genre, user and release-year
effects all shrink the same residual ``rating - mu - movie_b``: they are not
fitted one after another. A genre string is one category as a whole, and a
NULL genre or year is a group of its own.

Rows come in compact form: ``user_id, movie_id, rating`` and an integer
weight ``w`` (copies; negative weights subtract rows, which is how the
training side of a resample is expressed). Extra ``by`` columns fit one
independent model per group in the same job, e.g. one per resample.

Genres and release years are attributes of the movie, so the genre and year
effects are computed from per-movie sums alone; only the user effect and
scoring read the rating rows again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import clamp as clamp_expr
from reelstat.operators.common import join_on

Persist = Callable[[str, DataFrame], DataFrame]

RATING_MIN, RATING_MAX = 0.5, 5.0


def _no_persist(name: str, df: DataFrame) -> DataFrame:
    return df


@dataclass(frozen=True)
class Lambdas:
    """Regularization of each effect: a number, or a column over the ``by`` columns of the fit."""

    movie: float | Column = 0.3
    genre: float | Column = 0.3
    user: float | Column = 0.3
    year: float | Column = 0.3

    @classmethod
    def shared(cls, lam: float) -> Lambdas:
        return cls(lam, lam, lam, lam)


# Separate-lambda presets found by the four-way sweep: movie, genre, user, year.
PRESET_SEPARATE = Lambdas(movie=0.5, genre=0.5, user=6.5, year=6.5)


@dataclass
class AdditiveModel:
    """A fitted additive model: ``mu`` and four effect tables, keyed by ``by`` as well."""

    by: tuple[str, ...]
    mu: DataFrame  # by..., mu
    movie: DataFrame  # by..., movie_id, genres, release_year, movie_b, n
    genre: DataFrame  # by..., genres, genre_b, n
    year: DataFrame  # by..., release_year, relyr_b, n
    user: DataFrame  # by..., user_id, user_b, n
    items: DataFrame  # by..., movie_id, item_b  (movie_b + genre_b + relyr_b)
    mu_value: float | None = None  # set when mu is one constant for every group


def with_mu(df: DataFrame, mu: float | DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach ``mu``: a constant, or a small table keyed by ``by`` (broadcast)."""
    if isinstance(mu, (int, float)):
        return df.withColumn("mu", F.lit(float(mu)))
    return join_on(df, F.broadcast(mu.select(*by, "mu")), list(by))


def movie_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per movie (and ``by``): rating sum ``S``, squared sum ``Q`` and count ``N`` of the rows."""
    w = F.col("w")
    return (
        rows.groupBy(*by, "movie_id")
        .agg(
            F.sum(w * F.col("rating")).alias("S"),
            F.sum(w * F.col("rating") * F.col("rating")).alias("Q"),
            F.sum(w).alias("N"),
        )
        .where(F.col("N") > 0)
    )


def totals_without(rows: DataFrame, taken: DataFrame, ids: DataFrame, by: str) -> DataFrame:
    """``movie_totals`` of ``rows`` less the ``taken`` ones, for each value of ``by`` in ``ids``.

    The rows are summed once and each value's taken rows subtracted, so no row is copied.
    """
    less = movie_totals(taken, [by]).select(by, "movie_id", *[(-F.col(c)).alias(c) for c in ("S", "Q", "N")])
    every = movie_totals(rows).crossJoin(F.broadcast(ids.select(by)))
    summed = every.unionByName(less).groupBy(by, "movie_id").agg(*[F.sum(c).alias(c) for c in ("S", "Q", "N")])
    return summed.where(F.col("N") > 0)


def user_sums_without(rows: DataFrame, taken: DataFrame, movie: DataFrame, groups: Sequence[int], by: str) -> DataFrame:
    """Per ``by`` and user: rating sum ``S``, count ``N`` and sum ``B`` of the movie effects of ``rows`` less the ``taken`` ones.

    A movie's effects for all ``groups`` (a handful) stand in one row, so each rating is read once and adds to one sum per
    group. A movie without an effect in a group has no row left there; it adds 0 on both sides.
    """
    w = F.col("w")
    effects = movie.groupBy("movie_id").agg(F.map_from_entries(F.collect_list(F.struct(by, "movie_b"))).alias("effects"))
    known = lambda g: F.coalesce(F.try_element_at("effects", F.lit(g)), F.lit(0.0))
    sums = join_on(rows, effects, ["movie_id"], "left").groupBy("user_id").agg(
        F.sum(w * F.col("rating")).alias("S"), F.sum(w).alias("N"), *[F.sum(w * known(g)).alias(f"__b{g}") for g in groups]
    )
    each = F.explode(F.array(*[F.struct(F.lit(g).cast("int").alias(by), F.col(f"__b{g}").alias("B")) for g in groups]))
    every = sums.select("user_id", "S", "N", each.alias("g")).select(f"g.{by}", "user_id", "S", "N", "g.B")
    less = join_on(taken, movie.select(by, "movie_id", "movie_b"), [by, "movie_id"], "left").groupBy(by, "user_id").agg(
        (-F.sum(w * F.col("rating"))).alias("S"), (-F.sum(w)).alias("N"), (-F.sum(w * F.coalesce("movie_b", F.lit(0.0)))).alias("B")
    )
    return every.unionByName(less).groupBy(by, "user_id").agg(*[F.sum(c).alias(c) for c in ("S", "N", "B")]).where("N > 0")


def totals_before(rows: DataFrame, years: Sequence[int], by: str) -> DataFrame:
    """``movie_totals`` of all ``rows`` before each of ``years``; only per-movie sums are copied into later years."""
    later = F.filter(F.array(*[F.lit(y) for y in years]).cast("array<int>"), lambda y: y > F.col(by))
    sums = movie_totals(rows, [by]).withColumn(by, F.explode(later))
    return sums.groupBy(by, "movie_id").agg(*[F.sum(c).alias(c) for c in ("S", "Q", "N")])


def user_sums_before(rows: DataFrame, movie: DataFrame, years: Sequence[int], by: str) -> DataFrame:
    """Per year and user who rates in it: rating sum ``S``, count ``N`` and sum ``B`` of that year's movie effects of all earlier rows.

    A movie's effects for all ``years`` stand in one row and each rating adds to one sum per later year, so no rating is copied.
    """
    w = F.col("w")
    effects = movie.groupBy("movie_id").agg(F.map_from_entries(F.collect_list(F.struct(by, "movie_b"))).alias("effects"))

    def until(year: int) -> Column:
        total = lambda value: F.sum(F.when(F.col(by) < year, w * value))
        effect = F.try_element_at("effects", F.lit(year))
        sums = [total(F.col("rating")).alias("S"), total(F.lit(1)).alias("N"), total(effect).alias("B")]
        return F.struct(F.lit(year).cast("int").alias(by), *sums, F.max(F.col(by) == year).alias("rates"))

    sums = join_on(rows, effects, ["movie_id"], "left").groupBy("user_id").agg(
        F.array(*[until(y) for y in years]).cast(f"array<struct<{by}:int,S:double,N:bigint,B:double,rates:boolean>>").alias("years")
    )
    return sums.select("user_id", F.explode("years").alias("y")).where("y.rates and y.N > 0").select(f"y.{by}", "user_id", "y.S", "y.N", "y.B")


def global_mean(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean rating ``mu`` and row count ``n_train`` (per ``by`` group)."""
    w = F.col("w")
    return rows.groupBy(*by).agg(
        (F.sum(w * F.col("rating")) / F.sum(w)).alias("mu"), F.sum(w).cast("long").alias("n_train")
    )


def shrunk(total: Column, count: Column, lam: float | Column) -> Column:
    """The shrunk mean ``total / (count + lambda)``."""
    return total / (count + lam)


def _user_effects(rows: DataFrame, movie: DataFrame, mu: float | DataFrame, by: Sequence[str], lam: float | Column) -> DataFrame:
    """Per ``by`` and user: the shrunk mean of what the movie effect leaves."""
    w = F.col("w")
    rows = with_mu(join_on(rows, movie.select(*by, "movie_id", "movie_b"), [*by, "movie_id"]), mu, by)
    sums = rows.groupBy(*by, "user_id").agg(
        F.sum(w * (F.col("rating") - F.col("mu") - F.col("movie_b"))).alias("__resid"), F.sum(w).cast("long").alias("n")
    )
    return sums.where(F.col("n") > 0).select(*by, "user_id", shrunk(F.col("__resid"), F.col("n"), lam).alias("user_b"), "n")


def fit_additive(
    rows: DataFrame,
    keys: DataFrame,
    lambdas: Lambdas = Lambdas(),
    by: Sequence[str] = (),
    mu: float | DataFrame | None = None,
    effect_rows: DataFrame | None = None,
    totals: DataFrame | None = None,
    user_sums: Callable[[DataFrame], DataFrame] | None = None,
    persist: Persist = _no_persist,
    name: str = "additive",
) -> AdditiveModel:
    """Fit the additive model on compact ``rows``.

    ``keys`` maps ``movie_id`` to ``genres`` and ``release_year``; movies it
    lacks fall into the NULL groups. ``mu`` defaults to the weighted mean of
    ``rows``. The movie effect is fitted on ``rows``; the other three on
    ``effect_rows`` when given (rows without a movie effect are dropped),
    otherwise on ``rows`` too. ``totals`` are the ``movie_totals`` of ``rows``
    where the caller has them; with ``effect_rows`` the rows are then not read.
    ``user_sums`` gives the users' sums for the movie effects it is passed, as ``user_sums_without`` and
    ``user_sums_before`` do, so that each rating is read once for all groups; ``rows`` may then lack the ``by`` columns.
    """
    by = list(by)
    totals = movie_totals(rows, by) if totals is None else totals
    if mu is None:
        mu = persist(
            f"{name}_mu",
            totals.groupBy(*by).agg((F.sum("S") / F.sum("N")).alias("mu"), F.sum("N").cast("long").alias("n_train")),
        )
    movie = with_mu(totals, mu, by).withColumn("movie_b", shrunk(F.col("S") - F.col("N") * F.col("mu"), F.col("N"), lambdas.movie))
    movie = join_on(movie, keys.select("movie_id", "genres", "release_year"), ["movie_id"], "left")
    movie = persist(
        f"{name}_movie",
        movie.select(*by, "movie_id", "genres", "release_year", "movie_b", F.col("N").cast("long").alias("n")),
    )

    source = rows if effect_rows is None else effect_rows
    source_totals = totals if effect_rows is None else movie_totals(effect_rows, by)
    per_movie = join_on(
        with_mu(source_totals, mu, by), movie.select(*by, "movie_id", "genres", "release_year", "movie_b"), by + ["movie_id"]
    ).withColumn("resid", F.col("S") - F.col("N") * (F.col("mu") + F.col("movie_b")))
    genre = persist(
        f"{name}_genre",
        per_movie.groupBy(*by, "genres").agg(
            shrunk(F.sum("resid"), F.sum("N"), lambdas.genre).alias("genre_b"), F.sum("N").cast("long").alias("n")
        ),
    )
    year = persist(
        f"{name}_year",
        per_movie.groupBy(*by, "release_year").agg(
            shrunk(F.sum("resid"), F.sum("N"), lambdas.year).alias("relyr_b"), F.sum("N").cast("long").alias("n")
        ),
    )
    if user_sums is not None:
        sums = with_mu(user_sums(movie), mu, by)
        left = F.col("S") - F.col("N") * F.col("mu") - F.col("B")
        user = sums.select(*by, "user_id", shrunk(left, F.col("N"), lambdas.user).alias("user_b"), F.col("N").cast("long").alias("n"))
    else:
        user = _user_effects(source, movie, mu, by, lambdas.user)
    user = persist(f"{name}_user", user)
    items = join_on(movie.select(*by, "movie_id", "genres", "release_year", "movie_b"), genre.select(*by, "genres", "genre_b"), by + ["genres"], null_safe=["genres"])
    items = join_on(items, year.select(*by, "release_year", "relyr_b"), by + ["release_year"], null_safe=["release_year"])
    items = persist(
        f"{name}_items",
        items.select(*by, "movie_id", (F.col("movie_b") + F.col("genre_b") + F.col("relyr_b")).alias("item_b")),
    )
    if isinstance(mu, DataFrame):
        return AdditiveModel(tuple(by), mu, movie, genre, year, user, items)
    mu_df = rows.sparkSession.range(0, 1, 1, numPartitions=1).select(F.lit(float(mu)).alias("mu"))
    return AdditiveModel(tuple(by), mu_df, movie, genre, year, user, items, mu_value=float(mu))


MODEL_TABLES = ("mu", "movie", "genre", "year", "user", "items")


def save_model(model: AdditiveModel, path: str) -> None:
    """Write the model's tables into the new folder ``path``, for later sessions."""
    for name in MODEL_TABLES:
        getattr(model, name).write.parquet(f"{path}/{name}")


def load_model(spark: SparkSession, path: str) -> AdditiveModel:
    """The model that ``save_model`` wrote to ``path``."""
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in MODEL_TABLES}
    by = tuple(c for c in tables["mu"].columns if c not in ("mu", "n_train"))
    return AdditiveModel(by, **tables)


def publish_model(model: AdditiveModel, folder: str) -> None:
    """Save the model as the newest version in ``folder``; versions before it stay."""
    version = f"{folder.rstrip('/')}/{time.time_ns():020d}"
    save_model(model, version)
    spark = model.mu.sparkSession
    spark.createDataFrame([(version,)], "path string").coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/versions")


def published_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """The model that ``publish_model`` saved last; a version counts once all its tables are written."""
    return load_model(spark, spark.read.parquet(f"{folder.rstrip('/')}/versions").agg(F.max("path")).first()[0])


def model_values(model: AdditiveModel) -> DataFrame:
    """A single model's values in one table: ``effect, group_key, value, n``; NULL groups keep a NULL key."""
    values = model.mu.where("n_train > 0").select(
        F.lit("mu").alias("effect"), F.lit(None).cast("string").alias("group_key"), F.col("mu").alias("value"), F.col("n_train").alias("n")
    )
    for effect, key, value in (
        ("movie", "movie_id", "movie_b"), ("genre", "genres", "genre_b"), ("user", "user_id", "user_b"), ("year", "release_year", "relyr_b")
    ):
        table = getattr(model, effect)
        values = values.unionByName(
            table.select(F.lit(effect).alias("effect"), F.col(key).cast("string").alias("group_key"), F.col(value).alias("value"), "n")
        )
    return values


def predict(rows: DataFrame, model: AdditiveModel, clamp: bool = True) -> DataFrame:
    """Add ``prediction`` to rows that have every effect; rows lacking one are dropped.

    The movie, genre and year effects are pre-summed per movie, so scoring is
    a join on ``movie_id`` (a catalogue-sized table) and one on ``user_id``.
    """
    by = list(model.by)
    scored = join_on(rows, model.items, by + ["movie_id"])
    scored = join_on(scored, model.user.select(*by, "user_id", "user_b"), by + ["user_id"])
    scored = with_mu(scored, model.mu if model.mu_value is None else model.mu_value, by)
    raw = F.col("mu") + F.col("item_b") + F.col("user_b")
    pred = clamp_expr(raw, RATING_MIN, RATING_MAX) if clamp else raw
    return scored.withColumn("prediction", pred).drop("mu", "item_b", "user_b")


def error_summary(scored: DataFrame, by: Sequence[str] = (), weight: str | None = "w") -> DataFrame:
    """RMSE, mean error and scored-row count per ``by`` group (copies counted via ``weight``)."""
    w = F.col(weight) if weight else F.lit(1)
    err = F.col("rating") - F.col("prediction")
    return scored.groupBy(*by).agg(
        F.sqrt(F.sum(w * err * err) / F.sum(w)).alias("rmse"),
        (F.sum(w * err) / F.sum(w)).alias("mean_error"),
        F.sum(w).cast("long").alias("n_scored"),
    )
