"""Further effects on top of the additive model: would one more grouping lower its error?"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import clamp, utc_date
from reelstat.operators.additive import shrunk
from reelstat.operators.common import join_on

Persist = Callable[[str, DataFrame], DataFrame]

# Each candidate's groups; a NULL is a group like any other.
CANDIDATES = {
    "rating_month": ["rated_year", "rated_month"],
    "season": ["rated_month"],
    "genre_season": ["genres", "rated_month"],
    "movie_season": ["movie_id", "rated_month"],
    "movie_age": ["movie_age"],
    "user_genre": ["user_id", "genres"],
    "user_year": ["user_id", "release_year"],
}


def with_groups(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rating rows with the columns that the candidates group by (UTC calendar)."""
    day = utc_date("rated_at")
    dated = rows.withColumns({"rated_year": F.year(day), "rated_month": F.month(day)})
    found = join_on(dated, keys.select("movie_id", "genres", "release_year"), ["movie_id"], "left")
    return found.withColumn("movie_age", F.col("rated_year") - F.col("release_year").cast("int"))


def evaluate_effect(rows: DataFrame, name: str, keys: Sequence[str], lam: float, persist: Persist) -> DataFrame:
    """One row: the clamped errors of the base prediction plus the shrunk mean residual of each group.

    ``rows`` have ``rating``, the unclamped ``prediction``, a weight ``w`` and the flag ``training``. The effect is
    fitted on training rows alone and is 0 for groups that these lack. Without ``keys`` the base is scored as it is.
    """
    w, training = F.col("w"), F.col("training")
    if keys:
        residual = F.sum(w * (F.col("rating") - F.col("prediction")))
        effects = rows.where(training).groupBy(*keys).agg(shrunk(residual, F.sum(w), lam).alias("effect"))
        effects = persist(f"effect_{name}", effects)
        rows, groups = join_on(rows, effects, keys, "left", null_safe=keys), effects.agg(F.count("*").alias("n_groups"))
    else:
        rows, groups = rows.withColumn("effect", F.lit(0.0)), rows.limit(0).agg(F.count("*").alias("n_groups"))
    error = F.col("rating") - clamp(F.col("prediction") + F.coalesce("effect", F.lit(0.0)))
    rmse = lambda side: F.sqrt(F.sum(F.when(side, w * error * error)) / F.sum(F.when(side, w)))
    unseen = F.sum(F.when(~training & F.col("effect").isNull(), w).otherwise(0)).cast("long")
    scored = rows.agg(rmse(training).alias("training_rmse"), rmse(~training).alias("validation_rmse"), unseen.alias("n_unseen"))
    return groups.crossJoin(scored).select(F.lit(name).alias("candidate"), "n_groups", "training_rmse", "validation_rmse", "n_unseen")
