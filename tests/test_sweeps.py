"""Sweeps over long grids and over held-out draws; all ratings are made up for the tests."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstat.operators import splits
from reelstat.plans import workspace

ROW = "user_id long, movie_id long, rating double, w long"


def made_up(spark):
    chance = random.Random(3)
    rows = [(u, m, chance.randint(1, 10) / 2, chance.randint(1, 2)) for u in range(30) for m in range(12) if chance.random() < 0.5]
    keys = [(m, ["Drama", "Comedy", None][m % 3], str(1990 + m % 4)) for m in range(11)]
    return spark.createDataFrame(rows, ROW), spark.createDataFrame(keys, "movie_id long, genres string, release_year string")


def test_rest_of_a_draw(spark):
    """The rest holds exactly the copies that the draw leaves, repeated rows included."""
    rows = made_up(spark)[0].withColumn("rated_at", F.timestamp_seconds(F.col("movie_id")))
    rows = rows.unionByName(rows.where("user_id < 9")).localCheckpoint()
    copies = lambda df, n: {tuple(r)[:-1]: r[-1] for r in df.groupBy("user_id", "movie_id", "rating").agg(F.sum(n)).collect()}
    every = copies(rows, "w")
    for draw in (4, 5):
        drawn, rest = (splits.stratified_resamples(rows, 2, 0.9, first=4, rest=r).where(F.col("resample") == draw) for r in (False, True))
        a, b = copies(drawn, "n_drawn"), copies(rest, "n_drawn")
        assert {k: a.get(k, 0) + b.get(k, 0) for k in every} == every and 0 < sum(b.values()) < 0.11 * sum(every.values())


@pytest.mark.parametrize("copies_of_one", [1, 30_000])
def test_a_draw_ranks_only_rows_near_its_last_one(spark, copies_of_one):
    """The others are settled as they are written; copies of one row, however many, leave the membership exact."""
    rows = spark.range(20_000).select(
        (F.col("id") % 211).alias("user_id"), F.col("id").alias("movie_id"), (F.col("id") % 10 / 2 + 0.5).alias("rating"), F.timestamp_seconds("id").alias("rated_at"),
        F.when(F.col("id") == 77, copies_of_one).otherwise(1).cast("long").alias("w"),
    )
    for rest in (False, True):
        saved = {}
        draws = splits.stratified_resamples(rows, 2, 0.1, persist=lambda name, df: saved.setdefault(name, []).append(df.localCheckpoint()) or saved[name][-1], rest=rest)
        if copies_of_one == 1 and not rest:
            (written,) = saved["draws"]
            assert 0 < written.where(F.col("side") == splits.NEAR).count() < 0.5 * written.count()
        cuts = splits.cut_values(splits.rating_cuts(rows, "w"))
        held = rows.withColumn("s", splits.stratum(cuts)).withColumn("text", splits.row_text()).collect()
        for draw in (1, 2):
            expected = {}
            for s in {r["s"] for r in held}:
                own = sorted((hashlib.md5(f"25:{draw}:{r['text']}".encode()).hexdigest(), r["movie_id"], r["w"]) for r in held if r["s"] == s)
                left = -(-sum(r[2] for r in own) // 10)
                for _, movie, copies in own:
                    taken = min(left, copies)
                    left -= taken
                    expected[movie] = copies - taken if rest else taken
            found = {r["movie_id"]: r["n_drawn"] for r in draws.where(F.col("resample") == draw).collect()}
            assert found == {k: v for k, v in expected.items() if v}


def test_a_sweep_draws_only_the_resample_it_is_fitted_on(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(splits, "stratified_resamples", lambda rows, times, first=1, **k: drawn.append((times, first)) or rows.withColumn("resample", F.lit(first)))
    ws = workspace.Workspace(spark, "/none")
    ws.train = lambda: made_up(spark)[0]
    assert ws.resample(2).first()["resample"] == 2 and drawn == [(1, 2)]
