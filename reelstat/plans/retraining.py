"""Improving and renewing the additive model: further effects, training from text files, retraining on new files."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import additive, catalogue, cleaning, enrich, extra_effects, ingest, recommend
from reelstat.plans.ingestion import load_movies, load_ratings
from reelstat.plans.workspace import RATING_COLUMNS, source_state, workspace
from reelstat.session import checkpoint_root, table_path
from reelstat.sources import read_movie_text, read_rating_text
from reelstat.sources.current import CurrentTables

# Effects of single users rest on few ratings and are shrunk harder.
EXTRA_LAMBDA, EXTRA_USER_LAMBDA = 0.3, 1.5


def extra_effects_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and hold-out error of the additive model with one more effect each: time, season, movie age, user taste."""
    ws = workspace(spark, data_dir)
    sides = [
        additive.predict(side, ws.model(), clamp=False).withColumn("training", F.lit(flag))
        for side, flag in ((ws.train(), True), (ws.validation(), False))
    ]
    rows = ws.persist("extra_effect_rows", extra_effects.with_groups(sides[0].unionByName(sides[1]), ws.keys()))
    found = [extra_effects.evaluate_effect(rows, "none", [], 0.0, ws.persist)]
    for name, keys in extra_effects.CANDIDATES.items():
        lam = EXTRA_USER_LAMBDA if "user_id" in keys else EXTRA_LAMBDA
        found.append(extra_effects.evaluate_effect(rows, name, keys, lam, ws.persist))
    return ws.persist("extra_effects", reduce(DataFrame.unionByName, found))


def train_from_text(spark: SparkSession, ratings: str, movies: str, model_path: str, quarantine: str) -> DataFrame:
    """Fit the additive model on ``::`` text files, save it to ``model_path`` and return its values as loaded from there.

    Every valid rating line counts, repeats too; rejected ones are written to ``quarantine``. The last line of a
    movie id wins. Both output folders must be new.
    """
    parsed = ingest.parse_rating_lines(read_rating_text(spark, ratings))
    ingest.rejected_lines(parsed).write.parquet(quarantine)
    rows = ingest.loaded_ratings(parsed).groupBy("user_id", "movie_id", "rating").agg(F.count("*").alias("w"))
    releases = catalogue.release_winners(catalogue.parse_movie_lines(read_movie_text(spark, movies)))
    keys = enrich.movie_keys(enrich.movie_attributes(releases))
    steps = f"{model_path.rstrip('/')}-steps-{uuid.uuid4().hex[:12]}"

    def persist(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{steps}/{name}")
        return spark.read.parquet(f"{steps}/{name}")

    additive.save_model(additive.fit_additive(persist("rows", rows), keys, persist=persist), model_path)
    return additive.model_values(additive.load_model(spark, model_path))


def current_tables(spark: SparkSession, data_dir: str) -> CurrentTables:
    """The log, catalogue and model in force for a data folder, also those that an earlier session put in force.

    They lie in the folder that ``spark.checkpoint.dir`` names and start anew once the folder's own tables are replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = hashlib.sha256(repr((str(data_dir).rstrip("/"), source_state(spark, data_dir, ("ratings", "movies")))).encode()).hexdigest()
    folder = f"{root.rstrip('/')}/reelstat-current-{source[:16]}"
    return CurrentTables(spark, folder, table_path(data_dir, "ratings"), table_path(data_dir, "movies"))


def fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take newly landed ratings and the newer catalogue into the current tables, retrain and publish the better model.

    Both models score the same hold-out rows, which are never trained on. Log, catalogue and model are switched in one
    step; taking in the same files again changes none of them.
    """
    ws, current = workspace(spark, data_dir), current_tables(spark, data_dir)
    parts, store = current.version()["ratings"], current.store
    new = store.save("ratings", ingest.missing_ratings(current.ratings(), load_ratings(spark, data_dir)))
    if not new.isEmpty():
        parts = [*parts, store.saved_path("ratings")]
    winners = catalogue.release_winners(load_movies(spark, data_dir))
    movies = store.save("movies", catalogue.upsert_catalogue(current.movies(), winners))
    keys = enrich.movie_keys(enrich.movie_attributes(movies))
    added = current.added_ratings().unionByName(new).select(*RATING_COLUMNS, F.lit(1).cast("long").alias("w"))
    rows = ws.persist("retraining_rows", ws.train().unionByName(added))
    models = {"current": ws.model(), "retrained": additive.fit_additive(rows, keys, persist=ws.persist, name="retrained")}
    scored = []
    for name, model in models.items():
        errors = additive.error_summary(additive.predict(ws.validation(), model))
        scored.append(model.mu.select(F.lit(name).alias("model"), "mu", "n_train").crossJoin(errors))
    result = ws.persist("retraining_scores", reduce(DataFrame.unionByName, scored))
    rmse = {r["model"]: r["rmse"] for r in result.collect()}  # two rows
    better = "retrained" if None not in rmse.values() and rmse["retrained"] < rmse["current"] else "current"
    path = f"{current.folder}/models/{uuid.uuid4().hex}"
    additive.save_model(models[better], path)
    current.switch(parts, store.saved_path("movies"), path)
    result = result.select("model", "mu", "n_train", F.col("rmse").alias("validation_rmse"), "n_scored", (F.col("model") == better).alias("published"))
    return ws.persist("retraining", result)


def retrain_with_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' errors after ``fold_in``, and which of them is published."""
    return fold_in(spark, data_dir)


def recommend_from_current(current: CurrentTables, persist: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Ten unrated movies for every user of the published model, from the current log and catalogue alone."""
    model = current.model()
    items = recommend.scored_catalogue(enrich.movie_attributes(current.movies()), model)
    rated = cleaning.valid_ratings(current.ratings())
    return recommend.best_unrated(items, rated, model.user, model.mu.first()["mu"], persist)


def score_with_published(ratings: DataFrame, current: CurrentTables) -> DataFrame:
    """``ratings`` with the published model's ``prediction``; rows of unknown users or movies are dropped."""
    return additive.predict(ratings, current.model())


def update_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run: take in new files, retrain, publish the better model and recommend ten movies to every user."""
    ws = workspace(spark, data_dir)
    published = fold_in(spark, data_dir).where("published").first()["model"]
    found = recommend_from_current(current_tables(spark, data_dir), ws.persist)
    return ws.persist("nightly_recommendations", found.withColumn("model", F.lit(published)))
