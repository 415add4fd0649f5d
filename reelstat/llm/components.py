"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import Run


def connected_components(edges: DataFrame, run: Run, label: str = "components") -> DataFrame:
    """``id, component`` for every end of an edge (columns ``a, b``); the component is its smallest id.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest neighbour, until the
    edges no longer change. All rounds are joins and sums over edges; nodes with many edges are pre-aggregated.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = both.join(least, "a")
        if larger:
            hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            hung = hung.select(F.explode(F.array(F.struct(F.col("b").alias("a"), "m"), F.struct("a", "m"))).alias("e")).select("e.a", F.col("e.m").alias("b"))
        return hung.where("a <> b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs = run.save(f"{label}-0", pairs)
    now, turn = state(pairs), 0
    while now[0]:
        turn += 1
        pairs = run.save(f"{label}-{turn}", hang(hang(pairs, True), False))
        run.drop(f"{label}-{turn - 1}")
        before, now = now, state(pairs)
        if now == before:
            break
    found = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionByName(pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
