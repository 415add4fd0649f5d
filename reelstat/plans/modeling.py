"""Queries of the main run: split, fit the additive model at lambda 0.3, score, evaluate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_year
from reelstat.operators import additive, recommend, splits
from reelstat.operators.common import expand_copies, join_on
from reelstat.plans.workspace import RATING_COLUMNS, workspace


def rating_strata_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile cuts of the valid ratings that define the strata of every split."""
    return splits.rating_cuts(workspace(spark, data_dir).valid())


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with its split, 'train' or 'validation' (one row per copy)."""
    s = workspace(spark, data_dir).split()
    parts = s.select(
        *RATING_COLUMNS,
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("n_train").alias("c")),
                F.struct(F.lit("validation").alias("split"), F.col("n_validation").alias("c")),
            )
        ).alias("part"),
    ).select(*RATING_COLUMNS, "part.split", "part.c")
    return expand_copies(parts.where(F.col("c") > 0), "c")


def cold_start_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn hold-out rows sent back to training because their user or movie is otherwise unseen."""
    s = workspace(spark, data_dir).split()
    returned = s.where(F.col("n_returned") > 0).select(*RATING_COLUMNS, "cold_user", "cold_movie", "n_returned")
    return expand_copies(returned, "n_returned")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating ``mu`` and the number of training rows."""
    return additive.global_mean(workspace(spark, data_dir).train())


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized movie effects at lambda 0.3."""
    return workspace(spark, data_dir).model().movie.select("movie_id", "movie_b", "n")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized genre-string effects at lambda 0.3."""
    return workspace(spark, data_dir).model().genre.select("genres", "genre_b", "n")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized user effects at lambda 0.3."""
    return workspace(spark, data_dir).model().user.select("user_id", "user_b", "n")


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized release-year effects at lambda 0.3."""
    return workspace(spark, data_dir).model().year.select("release_year", "relyr_b", "n")


def _scored_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    return ws._once(
        "scored_validation",
        lambda: ws.persist("scored_validation", additive.predict(ws.validation(), ws.model(), clamp=True)),
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clamped prediction for every hold-out rating (one row per copy)."""
    scored = _scored_validation(spark, data_dir)
    return expand_copies(scored.select(*RATING_COLUMNS, "prediction", "w"), "w")


def training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample clamped RMSE of the model over the training rows."""
    ws = workspace(spark, data_dir)
    scored = additive.predict(ws.train(), ws.model(), clamp=True)
    return ws.persist("training_rmse", additive.error_summary(scored).select("rmse", "n_scored"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main run: split, fit at lambda 0.3, report training and hold-out RMSE.

    The split and the fitted model (mu and the four effect tables) are written
    to the workspace; the evaluation row is written too and read back.
    """
    ws = workspace(spark, data_dir)
    mu = ws.mu()
    model = ws.model()
    train_err = additive.error_summary(additive.predict(ws.train(), model)).select(
        F.col("rmse").alias("training_rmse"), F.col("n_scored").alias("n_train_scored")
    )
    valid_err = additive.error_summary(_scored_validation(spark, data_dir)).select(
        F.col("rmse").alias("validation_rmse"), F.col("n_scored").alias("n_validation_scored")
    )
    base = ws.validation().agg(
        F.sqrt(F.sum(F.col("w") * F.pow(F.col("rating") - F.lit(mu), 2)) / F.sum("w")).alias("mu_only_rmse")
    )
    head = additive.global_mean(ws.train())
    row = head.crossJoin(train_err).crossJoin(valid_err).crossJoin(base).select(
        "mu", "n_train", "training_rmse", "n_train_scored", "validation_rmse", "n_validation_scored", "mu_only_rmse"
    )
    return ws.persist("evaluation", row)


def holdout_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE, mean error and scored rows per genre string."""
    ws = workspace(spark, data_dir)
    scored = join_on(_scored_validation(spark, data_dir), ws.keys().select("movie_id", "genres"), ["movie_id"], "left")
    return additive.error_summary(scored, ["genres"]).select("genres", "rmse", "mean_error", "n_scored")


def power_of_two(k: Column) -> Column:
    """``2^k`` as a long (exact for ``0 <= k < 63``)."""
    return F.pow(F.lit(2.0), k).cast("long")


def activity_band(n: Column) -> Column:
    """``k`` with ``2^k <= n < 2^(k+1)`` for a positive count ``n`` (corrected for rounding in log2)."""
    k = F.floor(F.log2(n)).cast("int")
    return F.when(power_of_two(k + 1) <= n, k + 1).when(power_of_two(k) > n, k - 1).otherwise(k)


def holdout_error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the additive model by how many training ratings the user has.

    Users fall into doubling bands of training ratings (1, 2-3, 4-7, ...), which
    shows whether the error comes from thinly observed users, where the shrunk
    user effect carries little information. The hold-out error is summed per
    user first and the training counts are counted per user, so the band step
    joins two user-sized tables rather than rating rows.
    """
    ws = workspace(spark, data_dir)
    w = F.col("w")
    err = F.col("rating") - F.col("prediction")
    per_user = _scored_validation(spark, data_dir).groupBy("user_id").agg(
        F.sum(w * err * err).alias("sse"), F.sum(w * err).alias("se"), F.sum(w).alias("n")
    )
    train_n = ws.train().groupBy("user_id").agg(F.sum(w).cast("long").alias("n_train"))
    banded = join_on(per_user, train_n, ["user_id"]).withColumn("band", activity_band(F.col("n_train")))
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n").cast("long").alias("n_scored"),
        F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
        (F.sum("se") / F.sum("n")).alias("mean_error"),
    ).select(
        power_of_two(F.col("band")).alias("min_train_ratings"),
        (power_of_two(F.col("band") + 1) - 1).alias("max_train_ratings"),
        "n_users",
        "n_scored",
        "rmse",
        "mean_error",
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model forecasts: each year's ratings, predicted from all earlier years alone.

    Ratings are first reduced to distinct (user, movie, rating, year) with
    their number of copies; running sums over the years then fit all models at once.
    """
    ws = workspace(spark, data_dir)
    rows = ws.valid().where("rated_at is not null").withColumn("rated_year", utc_year("rated_at").cast("int"))
    rows = rows.groupBy("user_id", "movie_id", "rating", "rated_year").agg(F.count(F.lit(1)).alias("w"))
    rows = ws.persist("yearly_rows", rows)
    years = sorted(r[0] for r in rows.select("rated_year").distinct().collect())  # calendar years
    earlier = lambda movie: additive.user_sums_before(rows, movie, years, "rated_year")
    totals = ws.persist("yearly_totals", additive.totals_before(rows, years, "rated_year"))
    model = additive.fit_additive(rows, ws.keys(), by=["rated_year"], totals=totals, user_sums=earlier, persist=ws.persist, name="yearly")
    scored = additive.predict(rows, model, clamp=True)
    square = lambda guess: F.sqrt(F.sum(F.col("w") * F.pow(F.col("rating") - guess, F.lit(2))) / F.sum("w"))
    scored = additive.with_mu(scored, model.mu, ["rated_year"])
    errors = scored.groupBy("rated_year").agg(
        F.sum("w").alias("n_scored"), square(F.col("prediction")).alias("rmse"), square(F.col("mu")).alias("mu_rmse")
    )
    counts = rows.groupBy("rated_year").agg(F.sum("w").alias("n_ratings"))
    out = model.mu.join(counts, "rated_year").join(errors, "rated_year", "left")
    return out.select("rated_year", "n_train", "n_ratings", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "rmse", "mu_rmse")


def recommend_movies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """The movies each user has not rated that the saved model predicts they would rate highest."""
    ws = workspace(spark, data_dir)
    model = ws.model()
    items = model.items.join(ws.movies().select("movie_id", "title"), "movie_id")
    return ws.persist("recommendations", recommend.best_unrated(items, ws.valid(), model.user, ws.mu(), ws.persist, count))
