"""Pairs of each text with an edited one, to see how fingerprints follow edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Adds ``next_<column>`` from the next row by descending id; after the last comes the first.

    Rows are dealt to ranges of ids, so that no task orders all of them; the first row of each range is handed to
    the range before it.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    part = F.size(F.filter(cuts, lambda c: c < F.col(id_col)))
    heads = docs.groupBy(part.alias("_range")).agg(F.max(id_col).alias("id")).orderBy(F.desc("_range")).collect()  # one row per range
    before = {h["id"]: heads[i - 1]["_range"] for i, h in enumerate(heads)}  # the range that a first row follows
    first = docs.where(F.col(id_col).isin(list(before))) if before else docs.limit(0)
    owner = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map(F.lit(0).cast("long"), F.lit(0))
    first = first.select(owner[F.col(id_col)].alias("_range"), *[F.col(c).alias(f"_first_{c}") for c in columns])
    order = Window.partitionBy("_range").orderBy(F.desc(id_col))
    placed = docs.withColumn("_range", part)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    placed = placed.withColumns(following | {"_last": F.lead(F.lit(1)).over(order).isNull()})
    joined = placed.join(first, "_range", "left")
    for c in columns:
        joined = joined.withColumn(f"next_{c}", F.when(F.col("_last"), F.col(f"_first_{c}")).otherwise(F.col(f"next_{c}")))
    return joined.drop("_range", "_last", *[f"_first_{c}" for c in columns])


def edited_text(text: str, following: str):
    """``text`` with its last third replaced by as many of the first characters of ``following``."""
    return F.expr(f"concat(left({text}, char_length({text}) - char_length({text}) div 3), left({following}, int(char_length({text}) div 3)))")
