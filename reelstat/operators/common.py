"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one row beyond this many are generated in chunks spread over tasks.
EXPAND_CHUNK = 100_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Equi-join on ``keys`` keeping one copy of each key column.

    Keys named in ``null_safe`` match NULL to NULL, so a NULL genre or year is
    one group on both sides. Outer joins take each key from whichever side has it.
    """
    keys = list(keys)
    if not keys:
        if how not in ("inner", "cross"):
            raise ValueError("a join without keys must be inner")
        return left.crossJoin(right)
    if not null_safe:
        return left.join(right, keys, how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        lk, rk = left[k], renamed[f"__r_{k}"]
        c = lk.eqNullSafe(rk) if k in null_safe else lk == rk
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(f"__k_{k}", F.coalesce(left[k], renamed[f"__r_{k}"]))
        joined = joined.drop(*[left[k] for k in keys]).drop(*[f"__r_{k}" for k in keys])
        for k in keys:
            joined = joined.withColumnRenamed(f"__k_{k}", k)
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def weighted_sum(value: Column | str, weight: str = "w") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v * F.col(weight))


def expand_copies(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One output row per copy: a row with ``count_col`` = c becomes c rows.

    Rows with at most ``chunk`` copies are expanded where they are. A row with
    more copies (a hot duplicate) is first cut into chunks, the chunks are
    spread over tasks, and each chunk is expanded there, so no single task
    generates an unbounded number of rows.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.where(n.between(1, chunk)).select(*cols, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("__copy"))
    big = (
        df.where(n > chunk)
        .select(*cols, n.alias("__n"), F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("__chunk"))
        .repartition("__chunk", *cols)
        .select(
            *cols,
            F.explode(
                F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("__n") - F.col("__chunk") * chunk).cast("int"))
            ).alias("__copy"),
        )
    )
    return small.unionByName(big).drop("__copy")
