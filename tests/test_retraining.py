"""Training from text files, publishing models, and nested tuning of separate lambdas."""

import hashlib
from itertools import product

import numpy as np
import pandas as pd
import pytest

from reelstat.operators import additive
from reelstat.plans import retraining


def test_train_from_text_files(spark, tmp_path):
    # ratings and titles are made up for the test
    (tmp_path / "a.dat").write_text("1::10::4::946684800\r\n2::10::2.0::946684800\r1::11::5::946684800\n1::11::9::946684800\n")
    (tmp_path / "b.dat").write_text("1::10::4::946684800\n")
    (tmp_path / "movies.txt").write_text("10::Old (1990)::Drama\n10::New (1991)::Comedy\nx::None::\n")
    out = retraining.train_from_text(spark, f"{tmp_path}/*.dat", f"{tmp_path}/movies.txt", f"{tmp_path}/model", f"{tmp_path}/rejected")
    found = {(r.effect, r.group_key): (r.value, r.n) for r in out.collect()}
    mu = 15 / 4
    movie = {10: (10 - 3 * mu) / 3.3, 11: (5 - mu) / 1.3}
    left = {10: 10 - 3 * (mu + movie[10]), 11: 5 - mu - movie[11]}
    assert found["mu", None] == pytest.approx((mu, 4))
    assert found["movie", "10"] == pytest.approx((movie[10], 3))
    assert found["genre", "Comedy"] == found["year", "1991"] == pytest.approx((left[10] / 3.3, 3))
    assert found["genre", None] == found["year", None] == pytest.approx((left[11] / 1.3, 1))
    assert found["user", "2"] == pytest.approx(((2 - mu - movie[10]) / 1.3, 1))
    assert len(found) == 9
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == ["bad_rating"]


def test_the_model_published_last_is_used(spark, tmp_path):
    keys = spark.createDataFrame([(1, "Drama", "1990")], "movie_id long, genres string, release_year string")
    for rating in (2.0, 4.0):
        rows = spark.createDataFrame([(1, 1, rating, 1)], "user_id long, movie_id long, rating double, w long")
        additive.publish_model(additive.fit_additive(rows, keys), str(tmp_path))
    assert additive.published_model(spark, str(tmp_path)).mu.first()["mu"] == 4.0


def effects(rows, lambdas, mu):
    """Four effect tables of plain rows."""
    movie = (rows.rating - mu).groupby(rows.movie_id).sum() / (rows.groupby("movie_id").size() + lambdas[0])
    left = rows.rating - mu - rows.movie_id.map(movie)
    others = [left.groupby(rows[c]).sum() / (rows.groupby(c).size() + lam) for c, lam in zip(("genres", "user_id", "release_year"), lambdas[1:])]
    return [movie, *others]


def error(rows, fitted, mu):
    guess = mu + sum(rows[c].map(e) for c, e in zip(("movie_id", "genres", "user_id", "release_year"), fitted))
    return np.sqrt(((rows.rating - guess) ** 2).mean()), int(guess.notna().sum())
