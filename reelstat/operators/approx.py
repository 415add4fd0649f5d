"""One-pass approximate statistics for very large logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_cuts(rows: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles ``(p, cut)``; each cut is an observed rating, rank error about 1/accuracy."""
    q = rows.agg(F.percentile_approx("rating", [float(p) for p in probs], accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("cut"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.cut").alias("cut")
    )


def approx_distinct_users(rows: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog++) and exact rows per group; the estimate never exceeds the rows."""
    return rows.groupBy(*keys).agg(
        F.approx_count_distinct("user_id", rsd).alias("__users"), F.count(F.lit(1)).alias("n_ratings")
    ).select(*keys, F.least(F.col("__users"), F.col("n_ratings")).alias("n_users"), "n_ratings")


def approx_median(rows: DataFrame, keys: Sequence[str], accuracy: int = 1_000) -> DataFrame:
    """An observed rating near the median of each group, with the exact row count."""
    return rows.groupBy(*keys).agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"), F.count(F.lit(1)).alias("n")
    )
