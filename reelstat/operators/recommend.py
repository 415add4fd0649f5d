"""Lists of unrated movies for every user."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import clamp
from reelstat.operators.additive import RATING_MAX, RATING_MIN, AdditiveModel
from reelstat.operators.common import join_on


def scored_catalogue(attributes: DataFrame, model: AdditiveModel) -> DataFrame:
    """``movie_id, title, item_b`` of the movies whose id, genres and release year all have an effect in ``model``."""
    items = join_on(attributes.select("movie_id", "title", "genres", "release_year"), model.movie.select("movie_id", "movie_b"), ["movie_id"])
    items = join_on(items, model.genre.select("genres", "genre_b"), ["genres"], null_safe=["genres"])
    items = join_on(items, model.year.select("release_year", "relyr_b"), ["release_year"], null_safe=["release_year"])
    return items.select("movie_id", "title", (F.col("movie_b") + F.col("genre_b") + F.col("relyr_b")).alias("item_b"))


def best_unrated(
    items: DataFrame, rated: DataFrame, users: DataFrame, mu: float, persist: Callable[[str, DataFrame], DataFrame], count: int = 10
) -> DataFrame:
    """``user_id, rank, movie_id, title, prediction``: the ``count`` best of ``items`` that each of ``users`` has not ``rated``.

    A user's effect moves all scores alike, so movies have one order for everybody. A user needs the first ``count``
    places that the movies they have rated leave free, and no user is paired with the whole catalogue.
    """
    order = Window.orderBy(F.desc(F.round("item_b", 9)), "movie_id")  # the catalogue alone
    items = persist("ranked_movies", items.withColumn("place", F.row_number().over(order)))
    total = items.count()
    taken = join_on(rated.select("user_id", "movie_id").distinct(), items.select("movie_id", "place"), ["movie_id"])
    taken = taken.groupBy("user_id").agg(F.collect_list("place").alias("taken"))
    users = join_on(users.select("user_id", "user_b"), taken, ["user_id"], "left")
    taken = F.coalesce("taken", F.array().cast("array<int>"))
    free = F.array_except(F.sequence(F.lit(1), F.least(F.lit(total), F.size(taken) + count)), taken) if total else F.array().cast("array<int>")
    places = users.select("user_id", "user_b", F.posexplode(F.slice(free, 1, count)).alias("rank", "place"))
    score = F.lit(mu) + F.col("item_b") + F.col("user_b")
    return join_on(places, items, ["place"]).select(
        "user_id", (F.col("rank") + 1).alias("rank"), "movie_id", "title", clamp(score, RATING_MIN, RATING_MAX).alias("prediction")
    )


def list_quality(recommended: DataFrame, relevant: DataFrame, names: list[str], count: int = 10) -> DataFrame:
    """``recommender, n_users, precision, recall, ndcg`` of lists of ``count`` movies, averaged over the users of ``relevant``.

    ``recommended`` holds ``recommender, user_id, rank, movie_id``, and ``relevant`` distinct ``user_id, movie_id``. Each of
    ``names`` gets a row; the averages are NULL without users.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    found = join_on(recommended, relevant, ["user_id", "movie_id"]).groupBy("recommender", "user_id").agg(
        F.count("*").alias("hits"), F.sum(gain).alias("gain")
    )
    users = relevant.groupBy("user_id").agg(F.count("*").cast("int").alias("n"))
    users = users.withColumn("recommender", F.explode(F.array(*[F.lit(n) for n in names])))
    hits, gained = F.coalesce("hits", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    places = F.sequence(F.lit(1), F.least(F.lit(count), F.col("n")))
    ideal = F.aggregate(places, F.lit(0.0), lambda total, rank: total + 1 / F.log2(rank + 1))
    means = join_on(users, found, ["recommender", "user_id"], "left").groupBy("recommender").agg(
        F.count("*").alias("n_users"), F.avg(hits / count).alias("precision"), F.avg(hits / F.col("n")).alias("recall"), F.avg(gained / ideal).alias("ndcg")
    )
    every = recommended.sparkSession.createDataFrame([(n,) for n in names], "recommender string")
    return join_on(every, means, ["recommender"], "left").withColumn("n_users", F.coalesce("n_users", F.lit(0)).cast("long"))
