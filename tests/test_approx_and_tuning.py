"""Queries without a fixed answer: approximate statistics against their error bounds, sweeps against
brute-force refits, and tuning runs against the sweeps they are built on."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelstat.operators import additive
from reelstat.plans import registry
from tests.helpers import duck, sf_dir

SCALES = ["sf0.001", "sf0.01", "odd"]

VALID_SQL = """
SELECT r.user_id, r.movie_id, r.rating, m.genres
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE r.movie_id IS NOT NULL AND r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""


def valid_rows(data_dir):
    return duck(data_dir).sql(VALID_SQL).fetchall()


def rank_range(values, v):
    """1-based ranks a value occupies in the ascending order of ``values``."""
    below = sum(1 for x in values if x < v)
    at = sum(1 for x in values if x == v)
    return below + 1, below + at


@pytest.mark.parametrize("scale", SCALES)
def test_approx_rating_cuts_within_one_percent_rank(spark, scale):
    data_dir = sf_dir(scale)
    ratings = [r[2] for r in valid_rows(data_dir)]
    n = len(ratings)
    out = {r["p"]: r["cut"] for r in registry.QUERIES["approx_rating_cuts"](spark, data_dir).collect()}
    assert sorted(out) == [0.25, 0.5, 0.75]
    for p, cut in out.items():
        lo, hi = rank_range(ratings, cut)
        assert hi >= lo, f"{cut} is not an observed rating"
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_raters_per_genre(spark, scale):
    data_dir = sf_dir(scale)
    users, counts = defaultdict(set), defaultdict(int)
    for user, _, _, genres in valid_rows(data_dir):
        users[genres].add(user)
        counts[genres] += 1
    out = registry.QUERIES["approx_distinct_raters_per_genre"](spark, data_dir).collect()
    assert {r["genres"] for r in out} == set(counts)
    close = 0
    for r in out:
        exact = len(users[r["genres"]] - {None})
        assert r["n_ratings"] == counts[r["genres"]]
        assert r["n_users"] <= r["n_ratings"]
        if abs(r["n_users"] - exact) <= 0.05 * exact:
            close += 1
    assert close >= 0.95 * len(out)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_movie_median_rating(spark, scale):
    data_dir = sf_dir(scale)
    by_movie = defaultdict(list)
    for _, movie, rating, _ in valid_rows(data_dir):
        by_movie[movie].append(rating)
    out = registry.QUERIES["approx_movie_median_rating"](spark, data_dir).collect()
    assert {r["movie_id"] for r in out} == set(by_movie)
    for r in out:
        values = by_movie[r["movie_id"]]
        n = len(values)
        assert r["n"] == n
        lo, hi = rank_range(values, r["median_rating"])
        assert hi >= lo, "the median must be one of the movie's ratings"
        assert lo - (0.01 * n + 1) <= n / 2 <= hi + (0.01 * n + 1)


# Invented compact rows (user, movie, rating, copies). Movie 4 has no catalogue
# entry, movie 3 a NULL genre, and some rows stand for several copies.
FIT_ROWS = [
    (1, 1, 4.0, 1), (1, 2, 3.0, 2), (1, 3, 5.0, 1), (2, 1, 2.0, 1), (2, 2, 2.5, 1),
    (2, 4, 1.0, 3), (3, 1, 4.5, 1), (3, 3, 3.5, 1), (3, 4, 4.0, 1), (4, 2, 0.5, 1),
    (4, 1, 5.0, 2), (5, 3, 3.0, 1),
]
EVAL_ROWS = [(1, 4, 3.0, 1), (2, 3, 4.0, 2), (3, 2, 2.0, 1), (4, 3, 1.5, 1), (9, 1, 3.0, 1), (5, 9, 3.0, 1)]
KEYS = [(1, "Drama", "1995"), (2, "Comedy|Drama", "1995"), (3, None, "2001")]


def _brute_rmse(spark, fit, ev, keys, lambdas, mu):
    model = additive.fit_additive(fit, keys, lambdas, mu=mu)
    scored = additive.predict(ev, model, clamp=False)
    return additive.error_summary(scored).first()["rmse"]


@pytest.fixture(scope="module")
def small_dir():
    return sf_dir("sf0.001")


def test_explore_ratings_report(spark, small_dir):
    report = registry.QUERIES["explore_ratings"](spark, small_dir)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert {"lowest_rated_genres", "highest_rated_genres", "lowest_rated_years", "highest_rated_years"} <= sections
    assert report.where(F.col("section") == "sampled_user").count() == 1
