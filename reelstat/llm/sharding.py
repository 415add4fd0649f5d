"""Sharding into near-equal byte sizes with a histogram sort.

Rows are ordered by a hash of their text and, within one text, by a hash of their id: equal texts stay together in one
shard, and only a text whose copies are larger than a shard is divided. Splitters between the shards are found by counting the exact
bytes below evenly spaced candidate keys and narrowing each interval that holds a splitter, until every splitter
is as close to its target as the tolerance asks or lies between two neighbouring keys. Then the rows move once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.common import Run, free_name, same_text

CANDIDATES = 256
#: Rows of a shard that one task numbers, about.
ROWS_PER_BUCKET = 4096
TOP = (1 << 63) - 1


def _positive_hash(col: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(col), 1)


@dataclass
class Interval:
    """Where a splitter lies: keys from ``low`` to ``high``; ``text`` is set once they are ids of one text."""

    target: float
    low: int = 0
    high: int = TOP
    below: int = 0
    text: int | None = None
    found: tuple[int, int] | None = None

    @property
    def step(self) -> int:
        return max(1, -(-(self.high - self.low + 1) // CANDIDATES))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """First key (text hash, id hash) of every shard but the first. ``keys`` has ``text_key, id_key, size``."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    seeking = [Interval(total * s / shards) for s in range(1, shards)]
    allowed = tolerance * total / shards
    while open_ := [x for x in seeking if x.found is None]:
        spans = sorted({(x.text is not None, x.text or 0, x.low, x.high, x.step) for x in open_})
        number, candidate = F.lit(None).cast("int"), F.lit(None).cast("long")
        for i, (by_id, text, low, high, step) in enumerate(spans):
            key = F.col("id_key") if by_id else F.col("text_key")
            hit = key.between(low, high) & (F.col("text_key") == text if by_id else F.lit(True))
            number = F.when(hit, i).otherwise(number)
            candidate = F.when(hit, F.expr(f"({'id_key' if by_id else 'text_key'} - {low}L) div {step}L")).otherwise(candidate)
        counted = keys.select(number.alias("span"), candidate.alias("candidate"), "size", "text_key", "id_key").where("span is not null")
        counted = counted.groupBy("span", "candidate").agg(
            F.sum("size").alias("size"), F.min("text_key").alias("t0"), F.max("text_key").alias("t1"), F.min("id_key").alias("i0"), F.max("id_key").alias("i1")
        )
        histogram: dict[int, list] = {}
        for row in sorted(counted.collect(), key=lambda r: (r["span"], r["candidate"])):  # at most shards x CANDIDATES rows
            histogram.setdefault(row["span"], []).append(row)
        for x in open_:
            by_id = x.text is not None
            below = x.below
            rows = histogram.get(spans.index((by_id, x.text or 0, x.low, x.high, x.step)), [])
            for row in rows:
                if below + row["size"] >= x.target or row is rows[-1]:
                    break
                below += row["size"]
            if not rows:
                x.found = (TOP, TOP)
                continue
            first = (row["t0"], row["i0"] if by_id else 0)
            after = (row["t1"], row["i1"] + 1) if by_id else (row["t1"] + 1, 0)
            near = min((abs(below - x.target), first), (abs(below + row["size"] - x.target), after))
            one_key = row["i0"] == row["i1"] if by_id else row["t0"] == row["t1"] and row["i0"] == row["i1"]
            small_text = not by_id and row["t0"] == row["t1"] and row["size"] <= total / shards
            if near[0] <= allowed and (by_id or row["t0"] != row["t1"]) or one_key or small_text:
                x.found = near[1]
            elif by_id:
                x.low, x.high, x.below = row["i0"], row["i1"], below
            elif row["t0"] == row["t1"]:
                x.text, x.low, x.high, x.below = row["t0"], row["i0"], row["i1"], below
            else:
                x.low, x.high, x.below = row["t0"], row["t1"], below
    return [x.found for x in seeking]


def shard_documents(
    docs: DataFrame, shards: int = 24, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all rows into ``shards`` shards of near-equal size and return them read back.

    Adds ``shard`` and ``slot`` (0, 1, ... without gaps in each shard), replacing columns of those names. A row's
    size is its text's UTF-8 bytes plus 8; a null text has none. Equal texts stay in one shard unless they are larger than it, null and empty ones alike; an
    empty table gives an empty result.
    """
    run = Run(docs.sparkSession, "shards")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "slot")])
    text_key, id_key, bucket = (free_name(docs, f"{c}_key") for c in ("text", "id", "bucket"))
    size = F.octet_length(same_text(text_col)) + F.lit(8).cast("long")
    keyed = docs.withColumns({text_key: _positive_hash(same_text(text_col)), id_key: _positive_hash(F.col(id_col))})
    keys = run.save("keys", keyed.select(F.col(text_key).alias("text_key"), F.col(id_key).alias("id_key"), size.alias("size")))

    splitters = find_splitters(keys, shards, tolerance)

    def placed(df: DataFrame, text: str, id_: str, buckets: int) -> DataFrame:
        shard = F.lit(0)
        for t, i in splitters:
            shard += F.when((F.col(text) > t) | ((F.col(text) == t) & (F.col(id_) >= i)), 1).otherwise(0)
        return df.withColumns({"shard": shard, bucket: (F.col(id_) % buckets).cast("int")})

    buckets = max(1, keys.count() // (shards * ROWS_PER_BUCKET))
    before = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed(keys, "text_key", "id_key", buckets).groupBy("shard", bucket).count()
    first = counts.select("shard", bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slot"))
    order = Window.partitionBy("shard", bucket).orderBy(text_key, id_key)
    rows = placed(keyed, text_key, id_key, buckets).withColumn(id_key, F.row_number().over(order))
    rows = rows.join(first, ["shard", bucket]).withColumn("slot", F.col("slot") + F.col(id_key) - 1)
    return run.save("shards", rows.select(*docs.columns, "shard", "slot"))
