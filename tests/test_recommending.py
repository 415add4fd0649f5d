"""Similar movies, quality of recommended lists, and learned tastes."""

import random

import pytest
from pyspark.sql import functions as F
from reelstat.operators.recommend import list_quality

RATED = "user_id long, movie_id long, rating double"


def rmse(df, column):
    return df.agg(F.sqrt(F.avg((F.col("rating") - F.col(column)) ** 2))).first()[0]


def saver(spark, folder):
    def persist(name, df):
        path = f"{folder}/{name}-{random.getrandbits(48):x}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return persist


def test_list_quality(spark):
    lists = spark.createDataFrame(
        [("a", 1, 1, 10), ("a", 1, 2, 11), ("a", 2, 1, 10), ("b", 1, 3, 11)], "recommender string, user_id long, rank int, movie_id long"
    )
    liked = spark.createDataFrame([(1, 11), (1, 12), (2, 13)], "user_id long, movie_id long")
    found = {r.recommender: r[1:] for r in list_quality(lists, liked, ["a", "b"]).collect()}
    ideal = 1 + 1 / 1.5849625007211562
    assert found["a"] == pytest.approx((2, 0.05, 0.25, 1 / 1.5849625007211562 / ideal / 2))
    assert found["b"] == pytest.approx((2, 0.05, 0.25, 0.5 / ideal / 2))
    assert [r[1:] for r in list_quality(lists, liked.limit(0), ["a"]).collect()] == [(0, None, None, None)]
