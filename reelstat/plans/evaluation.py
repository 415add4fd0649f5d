"""Resampled evaluation of the additive model and the preference model.

Ten stratified 10% draws of the training split are the resamples. A
resample's drawn rows are its test side and the other training rows its
training side. Two ways of fitting are offered:

* ``"reference"``: ``mu`` over all training rows, the movie effect on the
  training side and the genre, user and year effects on the test side itself;
  this reproduces the published procedure and is optimistic;
* ``"held_out"``: ``mu`` and every effect on the training side only, so test
  ratings never influence their own predictions.

All ten resamples are fitted in one job with ``resample`` as a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import clamp
from reelstat.operators import additive, preference, splits
from reelstat.operators.common import expand_copies
from reelstat.plans.workspace import RATING_COLUMNS, Workspace, workspace

RESAMPLES = 10
# The resample whose training side the preference model is fitted on.
PREFERENCE_RESAMPLE = 1


def stratified_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawn rows of each of ten stratified 10% resamples of the training split (one row per copy)."""
    draws = workspace(spark, data_dir).resamples(RESAMPLES)
    return expand_copies(draws.select("resample", *RATING_COLUMNS, "n_drawn"), "n_drawn")


def resample_scores(ws: Workspace, lambdas: additive.Lambdas, protocol: str, name: str) -> DataFrame:
    """Clamped RMSE and scored rows per resample for one set of lambdas."""
    if protocol not in ("reference", "held_out"):
        raise ValueError(f"unknown protocol {protocol!r}")

    def build():
        ids = splits.resample_ids(ws.spark, RESAMPLES)
        draws = ws.resamples(RESAMPLES)
        tests = draws.select("resample", *RATING_COLUMNS, F.col("n_drawn").alias("w"))
        totals = ws._once("resample_totals", lambda: ws.persist("resample_totals", additive.totals_without(ws.train(), tests, ids, "resample")))
        if protocol == "reference":
            model = additive.fit_additive(
                tests, ws.keys(), lambdas, ["resample"], ws.mu(), effect_rows=tests, totals=totals, persist=ws.persist, name=name
            )
        else:
            left = lambda movie: additive.user_sums_without(ws.train(), tests, movie, range(1, RESAMPLES + 1), "resample")
            model = additive.fit_additive(
                ws.train(), ws.keys(), lambdas, ["resample"], totals=totals, user_sums=left, persist=ws.persist, name=name
            )
        scored = additive.predict(tests, model, clamp=True)
        result = additive.error_summary(scored, ["resample"]).select("resample", "rmse", "n_scored")
        return ws.persist(f"{name}_rmse", result)

    return ws._once(f"resample_scores_{name}", build)


def resample_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped RMSE per resample at lambda 0.3, fitted as the published procedure does."""
    return resample_scores(workspace(spark, data_dir), additive.Lambdas(), "reference", "resample_reference")


def resample_rmse_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped RMSE per resample at lambda 0.3 with everything fitted on the training side only."""
    return resample_scores(workspace(spark, data_dir), additive.Lambdas(), "held_out", "resample_held_out")


def preset_lambdas_resample_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled RMSE for the separate-lambda presets (movie 0.5, genre 0.5, user 6.5, year 6.5)."""
    return resample_scores(workspace(spark, data_dir), additive.PRESET_SEPARATE, "reference", "resample_presets")


def summarize_resamples(scores: DataFrame) -> DataFrame:
    """Unweighted mean, minimum and maximum of per-resample RMSEs."""
    return scores.agg(
        F.avg("rmse").alias("mean_rmse"),
        F.min("rmse").alias("min_rmse"),
        F.max("rmse").alias("max_rmse"),
        F.count(F.lit(1)).cast("int").alias("n_resamples"),
    )


def mean_resample_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain mean of the ten per-resample RMSEs (not a pooled RMSE), with their extremes."""
    return summarize_resamples(resample_rmse(spark, data_dir))


# Preference model -----------------------------------------------------------


def preference_rows(ws: Workspace) -> DataFrame:
    """The training side of resample 1 as signed compact rows."""
    ids = splits.resample_ids(ws.spark, 1, PREFERENCE_RESAMPLE)
    return splits.training_sides(ws.train(), ws.resample(PREFERENCE_RESAMPLE), ids).drop("resample")


def preference_stats(ws: Workspace) -> preference.PreferenceStats:
    return ws._once(
        "preference_stats",
        lambda: preference.residual_stats(preference_rows(ws), ws.keys(), ws.mu(), persist=ws.persist, name="pref"),
    )


def group_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lambda-independent sums, means and counts per movie and per genre string."""
    st = preference_stats(workspace(spark, data_dir))
    movies = st.movie.select(F.lit("movie").alias("kind"), F.col("movie_id").cast("string").alias("group_key"), "s", "m", "n")
    genres = st.genre.select(F.lit("genre").alias("kind"), F.col("genres").alias("group_key"), "s", "m", "n")
    return movies.unionByName(genres)


def user_year_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and release year: sum of deviations from the year's mean rating, mean and count."""
    return preference_stats(workspace(spark, data_dir)).user_year.select("user_id", "release_year", "s", "m", "n")


def genre_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preference model's genre baseline at lambda_data 60."""
    return preference.genre_baseline(preference_stats(workspace(spark, data_dir)), preference.LAMBDA_DATA)


def user_genre_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's shrunk deviation from the genre baseline per genre string (lambda_user 1.5)."""
    return preference.user_genre_preference(preference_stats(workspace(spark, data_dir)))


def user_year_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's shrunk deviation from the release-year mean per year (lambda_user 1.5)."""
    return preference.user_year_preference(preference_stats(workspace(spark, data_dir)))


def _preference_predictions(ws: Workspace, lambda_data: float, lambda_user: float, name: str) -> DataFrame:
    def build():
        tests = ws.resamples(RESAMPLES).select("resample", *RATING_COLUMNS, F.col("n_drawn").alias("w"))
        pred = preference.predict_preferences(tests, ws.keys(), preference_stats(ws), lambda_data, lambda_user)
        with preference.users_together(ws.spark):
            return ws.persist(f"{name}_predictions", pred.select("resample", "user_id", "movie_id", "rating", "prediction", "w"))

    return ws._once(f"pref_predictions_{name}", build)


def predict_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference-model predictions for the test rows of every resample (one row per copy)."""
    ws = workspace(spark, data_dir)
    pred = _preference_predictions(ws, preference.LAMBDA_DATA, preference.LAMBDA_USER, "pref_fit")
    return expand_copies(pred, "w")


def preference_resample_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the once-fitted preference model on each resample's test side."""
    ws = workspace(spark, data_dir)
    pred = _preference_predictions(ws, preference.LAMBDA_DATA, preference.LAMBDA_USER, "pref_fit")
    return additive.error_summary(pred, ["resample"]).select("resample", "rmse", "n_scored")


def preference_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preference model fitted on the whole training split and scored on the untouched hold-out.

    This is the fair counterpart of the resampled preference RMSE, whose test
    sides mostly overlap the fitting rows. Every hold-out row is scored: a
    user-genre or user-year pair the user never rated in training gets the
    zero preference its shrinkage implies, and ``n_fallback`` counts those
    rows. ``clamped_rmse`` clips predictions to the rating scale as the
    additive model does, for a like-for-like comparison.
    """
    ws = workspace(spark, data_dir)

    def build():
        stats = preference.residual_stats(ws.train(), ws.keys(), ws.mu(), persist=ws.persist, name="pref_train")
        scored = preference.predict_preferences(ws.validation(), ws.keys(), stats, fill_missing=True)
        w = F.col("w")
        err = F.col("rating") - F.col("prediction")
        clamped_err = F.col("rating") - clamp(F.col("prediction"), additive.RATING_MIN, additive.RATING_MAX)
        row = scored.agg(
            F.sqrt(F.sum(w * err * err) / F.sum(w)).alias("rmse"),
            F.sqrt(F.sum(w * clamped_err * clamped_err) / F.sum(w)).alias("clamped_rmse"),
            (F.sum(w * err) / F.sum(w)).alias("mean_error"),
            F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n_scored"),
            F.coalesce(F.sum(F.when(F.col("fallback"), w).otherwise(0)), F.lit(0)).cast("long").alias("n_fallback"),
        )
        with preference.users_together(ws.spark):
            return ws.persist("preference_holdout_evaluation", row)

    return ws._once("preference_holdout_evaluation", build)
