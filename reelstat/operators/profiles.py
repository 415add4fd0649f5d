"""Rating profiles: mean and count per group, extremes with ties, active users, seeded picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import draw_key


def profile(rows: DataFrame, keys: Sequence[str], mean_name: str = "mean_rating", count_name: str = "n") -> DataFrame:
    """Mean rating and row count per group; NULL keys form one group, repeats count."""
    return rows.groupBy(*keys).agg(F.avg("rating").alias(mean_name), F.count(F.lit(1)).alias(count_name))


def top_with_ties(df: DataFrame, order: Column, n: int = 10) -> DataFrame:
    """Rows for which fewer than ``n`` rows come strictly before them in ``order``.

    ``rank() <= n`` keeps every row tied at the n-th place. Spark plans this as
    a per-partition group limit before the single final ranking, so only a few
    rows per partition reach the last step.
    """
    ranked = df.withColumn("__rank", F.rank().over(Window.orderBy(order)))
    return ranked.where(F.col("__rank") <= n).drop("__rank")


def lowest(df: DataFrame, column: str = "mean_rating", n: int = 10) -> DataFrame:
    return top_with_ties(df, F.col(column).asc_nulls_last(), n)


def highest(df: DataFrame, column: str = "mean_rating", n: int = 10) -> DataFrame:
    return top_with_ties(df, F.col(column).desc_nulls_last(), n)


def outliers(df: DataFrame, column: str = "mean_rating", low: float = 2.0, high: float = 4.2) -> DataFrame:
    """Groups whose mean is strictly above ``high`` or strictly below ``low``."""
    c = F.col(column)
    return df.where((c > high) | (c < low))


def active_users(valid: DataFrame, min_ratings: int = 200) -> DataFrame:
    """Users with strictly more than ``min_ratings`` rows, with their counts."""
    return (
        valid.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .where(F.col("n_ratings") > min_ratings)
    )


def pick_by_seed(df: DataFrame, key: str, seed: int, n: int = 1) -> DataFrame:
    """The ``n`` rows whose MD5 of ``'<seed>:' || key`` is smallest; ties go to the smaller key.

    A repeatable draw that does not depend on partitioning. It runs as a
    distributed take-ordered, so no more than ``n`` rows per task move.
    """
    digest = draw_key(f"{seed}:", F.col(key).cast("string"))
    return df.withColumn("__digest", digest).orderBy("__digest", key).limit(n).drop("__digest")
