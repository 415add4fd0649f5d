"""Repeatable stratified draws: the hold-out split and the resamples.

A draw orders the rows of each stratum by a seeded MD5 of their canonical
text and takes the first ``ceil(p * n)``. It does not depend on partitioning,
and Spark and SQL engines give the same membership.

Every row has a number of copies ``w``; identical rows may also stay apart.
They have the same text and are interchangeable, so a draw only decides how
many copies it takes. Where that needs a ranking they are merged first, which
keeps a hot duplicate (one row repeated very often) from landing in one task.

Finding the first k rows never sorts a whole stratum: a histogram over the
first hex digits of the digest locates the one bucket that holds the k-th
row; rows in earlier buckets are drawn, rows in later buckets are not, and
only the boundary bucket is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelstat.functions.columns import draw_key, row_text

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
STRATA_PROBS = (0.25, 0.5, 0.75)

Persist = Callable[[str, DataFrame], DataFrame]


def _no_persist(name: str, df: DataFrame) -> DataFrame:
    return df


def rating_cuts(rows: DataFrame, weight: str | None = None, probs: Sequence[float] = STRATA_PROBS) -> DataFrame:
    """Quantile cuts of ``rating``: ``(cut_no, cut)``.

    Each quantile is linearly interpolated at position ``1 + (n - 1) p`` of the
    sorted ratings (copies counted through ``weight``). Repeated cuts are kept
    once, and a cut equal to the minimum rating is dropped. The exact
    percentile aggregate keeps one counter per distinct rating, and ratings
    take only ten values, so it is cheap at any size.
    """
    freq = F.col(weight) if weight else F.lit(1)
    agg = rows.agg(
        F.percentile("rating", F.array(*[F.lit(float(p)) for p in probs]), freq).alias("q"),
        F.min("rating").alias("lo"),
    )
    cuts = (
        agg.select(F.explode("q").alias("cut"), "lo")
        .where(F.col("cut") > F.col("lo"))
        .select("cut")
        .distinct()
    )
    return cuts.select(F.row_number().over(Window.orderBy("cut")).cast("int").alias("cut_no"), "cut")


def cut_values(cuts: DataFrame) -> list[float]:
    """The (at most three) cut values, ascending, as numbers for the stratum expression."""
    return [float(r["cut"]) for r in cuts.orderBy("cut_no").collect()]


def stratum(cuts: Sequence[float], rating: str = "rating") -> Column:
    """Number of the first cut the rating does not exceed, else one past the last."""
    expr = None
    for i, c in enumerate(cuts, start=1):
        cond = F.col(rating) <= F.lit(float(c))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(cuts) + 1)
    return last if expr is None else expr.otherwise(last)


def quota(n: Column, p: float) -> Column:
    """``ceil(p * n)`` in exact decimal arithmetic (0.1 * 120 is 12, not 13)."""
    return F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(str(p)))).cast("long")


def bucket_digits(largest_group: int) -> int:
    """Hex digits of the digest prefix that buckets a draw: about sqrt(n) buckets per group.

    Then both the histogram (buckets per group) and the boundary bucket (rows
    per bucket) stay near sqrt(n): about a thousand at a million rows, about a
    million at a trillion.
    """
    if largest_group <= 1:
        return 1
    return max(1, min(8, round(math.log(largest_group, 16) / 2)))


def draw_first(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight: str,
    quotas: DataFrame,
    prefix_len: int | None = None,
    drawn_only: bool = False,
) -> DataFrame:
    """Count, for each row, how many of its copies are among the first k of its group.

    ``rows`` holds rows with a positive ``weight`` and a hex digest in
    ``order_col``; ``quotas`` gives ``k`` per group (one row per group, a
    small table bounded by the number of groups, with the group size ``n``).
    Adds ``drawn``.

    A first pass counts copies per (group, digest prefix) and locates the
    bucket holding the k-th copy. A second pass takes earlier buckets whole
    and merges and ranks only the rows of that one bucket, so no other row is
    shuffled. With ``drawn_only`` the rows that are not drawn are dropped.
    """
    group_cols = list(group_cols)
    w = F.col(weight)
    if prefix_len is None:
        largest = quotas.agg(F.max("n")).first()[0] or 0
        prefix_len = bucket_digits(int(largest))
    bucketed = rows.withColumn("__bucket", F.substring(F.col(order_col), 1, prefix_len))
    hist = bucketed.groupBy(*group_cols, "__bucket").agg(F.sum(weight).alias("__bw"))
    upto = F.sum("__bw").over(Window.partitionBy(*group_cols).orderBy("__bucket"))
    hist = hist.withColumn("__upto", upto).withColumn("__start", F.col("__upto") - F.col("__bw"))
    # Copies before each boundary bucket come from the histogram, not from a ranking.
    edges = (
        hist.join(F.broadcast(quotas.select(*group_cols, "k")), group_cols)
        .where((F.col("__start") < F.col("k")) & (F.col("__upto") >= F.col("k")))
        .select(*group_cols, F.col("__bucket").alias("__edge"), F.col("__start").alias("__before"), "k")
    )
    found = edges.collect()  # one row for each group
    edges = rows.sparkSession.createDataFrame(found, edges.schema).coalesce(1)
    bucket, edge = F.col("__bucket"), F.col("__edge")
    tagged = bucketed.join(F.broadcast(edges), group_cols, "inner" if drawn_only else "left")
    in_run = Window.partitionBy(*group_cols).orderBy(order_col, *RATING_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_edge = F.greatest(F.lit(0), F.least(w, F.col("k") - (F.col("__before") + F.sum(weight).over(in_run) - w)))
    merged = tagged.where(bucket == edge).groupBy(*[c for c in tagged.columns if c != weight]).agg(F.sum(weight).alias(weight))
    ranked = merged.withColumn("drawn", at_edge.cast("long")).select(*tagged.columns, "drawn")
    whole = tagged.where(bucket < edge if drawn_only else edge.isNull() | (bucket != edge)).withColumn(
        "drawn", F.when(bucket < edge, w).otherwise(F.lit(0)).cast("long")
    )
    both = ranked.unionByName(whole).drop("__bucket", "__edge", "__before", "k")
    return both.where(F.col("drawn") > 0) if drawn_only else both


# Where a row lies in a draw's order: well beyond the last drawn row, near it, or well before it.
BEYOND, NEAR, DRAWN = 0, 1, 2


def stratum_sizes(rows: DataFrame, p: float, rest: bool = False) -> dict[int, Row]:
    """Copies ``n``, rows and the number ``k`` of copies to draw of each stratum (four at most)."""
    k = quota(F.col("n"), p)
    sizes = rows.groupBy("stratum").agg(F.sum("w").cast("long").alias("n"), F.count(F.lit(1)).alias("rows"))
    return {r["stratum"]: r for r in sizes.withColumn("k", F.col("n") - k if rest else k).collect()}


def settle(
    rows: DataFrame,
    groups: Sequence[str],
    sizes: dict[int, Row],
    p: float,
    write: Callable[[DataFrame], DataFrame],
    times: int = 1,
    whole: bool = False,
    rest: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once with their ``side`` in a draw of the first ``p`` of each stratum, in place of their digests.

    Digests are spread evenly, so the last drawn row lies near the share ``p`` of all digests. Rows well before it are
    drawn, rows well beyond are not (they are kept only with ``whole``), and the few between are left to be ranked. Where
    copies of a few rows make a stratum uneven, the margin grows until it holds the last row of every draw, which keeps
    the membership exact. With ``rest`` the draw goes from the last digest backwards. Also returns what is left to draw from
    the rows between, as ``quotas`` of ``draw_first``.
    """
    prefix, slack = F.substring("__key", 1, 8), 6.0
    while True:
        margin = {s: slack * (math.sqrt(p * (1 - p) / r["rows"]) + 1 / r["rows"]) for s, r in sizes.items()}

        def digits(sign: int) -> Column:
            """The digits at the margin of a row's stratum; all digits lie between '' and 'g'."""
            found = F.lit("")
            for s, m in margin.items():
                at = 1 - p - sign * m if rest else p + sign * m
                found = F.when(F.col("stratum") == s, F.lit("" if at <= 0 else "g" if at >= 1 else f"{int(at * 16**8):08x}")).otherwise(found)
            return found

        drawn, within = (prefix > digits(-1), prefix >= digits(1)) if rest else (prefix < digits(-1), prefix <= digits(1))
        part = rows if whole else rows.where(within)
        written = write(part.withColumn("side", drawn.cast("int") + within.cast("int")).drop("__key"))
        copies = lambda s: F.sum(F.when(F.col("side") == s, F.col("w")).otherwise(0)).cast("long")
        found = written.groupBy(*groups).agg(copies(DRAWN).alias("drawn"), copies(NEAR).alias("near")).collect()  # a row per draw and stratum
        left = [(*[r[g] for g in groups], sizes[r["stratum"]]["n"], sizes[r["stratum"]]["k"] - r["drawn"]) for r in found]
        enough = len(found) == times * len(sizes) and all(0 <= k[-1] <= r["near"] for k, r in zip(left, found))
        if enough or min(margin.values(), default=1) >= 1:
            schema = ", ".join([f"{g} int" for g in groups] + ["n long", "k long"])
            return written, rows.sparkSession.createDataFrame(left, schema).coalesce(1)
        slack *= 4


def stratified_holdout(
    valid: DataFrame,
    p: float = 0.1,
    seed: int = 1,
    draw: int = 1,
    persist: Persist = _no_persist,
) -> DataFrame:
    """Split valid ratings with ``w`` copies each into training and a stratified hold-out.

    Within each rating stratum the first ``ceil(p n)`` rows by
    ``md5('<seed>:<draw>:' || row text)`` are drawn. A drawn row whose user or
    movie occurs in no undrawn row goes back to training, so every hold-out
    user and movie is known to the model. Returns, for every row,
    ``n_train``, ``n_validation``, ``n_returned`` copies and the
    ``cold_user`` / ``cold_movie`` flags of returned copies. No row is lost:
    ``n_train + n_validation`` add up to the copies in the input.

    Rows are shuffled once, to lie together by user: later sums per user then
    shrink before they are shuffled.
    """
    cuts = cut_values(rating_cuts(valid, "w"))
    rows = valid.select(*RATING_COLUMNS, "w").withColumn("stratum", stratum(cuts))
    keyed = lambda part: part.withColumn("__key", draw_key(f"{seed}:{draw}:", row_text()))
    sizes = stratum_sizes(rows, p)
    settled, quotas = settle(keyed(rows), ["stratum"], sizes, p, lambda part: persist("holdout_draw", part.repartition("user_id")), whole=True)
    near = draw_first(keyed(settled.where(F.col("side") == NEAR).drop("side")), ["stratum"], "__key", "w", quotas)
    near = persist("holdout_near", near.select(*RATING_COLUMNS, "w", "drawn"))
    taken = F.when(F.col("side") == DRAWN, F.col("w")).otherwise(F.lit(0)).cast("long").alias("drawn")
    drawn = settled.where(F.col("side") != NEAR).select(*RATING_COLUMNS, "w", taken).unionByName(near)

    def cold(key: str) -> DataFrame:
        """The few users or movies all of whose rows are drawn."""
        kept = F.max(F.col("w") > F.col("drawn"))
        return persist(f"cold_{key}", drawn.groupBy(key).agg(kept.alias("__kept")).where(~F.col("__kept")).select(key, F.lit(True).alias(f"__{key}")))

    candidates = drawn.where(F.col("drawn") > 0).join(cold("user_id"), "user_id", "left").join(cold("movie_id"), "movie_id", "left")
    candidates = candidates.withColumns(
        {"cold_user": F.col("__user_id").isNotNull(), "cold_movie": F.col("__movie_id").isNotNull()}
    ).drop("__user_id", "__movie_id")
    candidates = persist("holdout_candidates", candidates)  # a share p of the rows; the others stay where they are written
    settled = drawn.where(F.col("drawn") == 0).withColumn("cold_user", F.lit(False)).withColumn("cold_movie", F.lit(False))
    both = candidates.unionByName(settled)
    returned = F.when(F.col("cold_user") | F.col("cold_movie"), F.col("drawn")).otherwise(F.lit(0)).cast("long")
    return both.select(
        *RATING_COLUMNS,
        (F.col("w") - F.col("drawn") + returned).alias("n_train"),
        (F.col("drawn") - returned).alias("n_validation"),
        returned.alias("n_returned"),
        "cold_user",
        "cold_movie",
    )


def resample_ids(spark, times: int, first: int = 1) -> DataFrame:
    """``times`` resample numbers from ``first`` on as a small table."""
    return spark.range(first, first + times, 1, numPartitions=1).select(F.col("id").cast("int").alias("resample"))


def stratified_resamples(
    train: DataFrame,
    times: int = 10,
    p: float = 0.1,
    seed: int = 25,
    weight: str = "w",
    persist: Persist = _no_persist,
    first: int = 1,
    rest: bool = False,
) -> DataFrame:
    """Independent stratified draws of ``train``, one per resample; resamples are numbered from ``first``.

    Strata are cut from ``train``'s own ratings. For resample r, rows of a
    stratum are ordered by ``md5('<seed>:<r>:' || row text)`` and the first
    ``ceil(p n)`` are drawn; there is no coverage repair. Returns
    ``(resample, user_id, movie_id, rating, rated_at, n_drawn)`` for drawn rows.
    The undrawn rows of a resample are its training side. With ``rest`` the
    rows after the first ``ceil(p n)`` are returned instead.
    """
    spark = train.sparkSession
    cuts = cut_values(rating_cuts(train, weight))
    ids = F.broadcast(resample_ids(spark, times, first))
    base = train.select(*RATING_COLUMNS, F.col(weight).alias("w")).withColumn("stratum", stratum(cuts))

    seeded = lambda text: draw_key(F.concat(F.lit(f"{seed}:"), F.col("resample").cast("string"), F.lit(":")), text)
    rows = base.withColumn("__text", row_text()).crossJoin(ids).withColumn("__key", seeded(F.col("__text"))).drop("__text")
    sizes = stratum_sizes(base, p, rest)
    groups, write = ["resample", "stratum"], lambda part: persist("draws", part)
    settled, quotas = settle(rows, groups, sizes, 1 - p if rest else p, write, times, rest=rest)
    # The last rows in an order are the first ones by complemented digits.
    key = F.translate(seeded(row_text()), "0123456789abcdef", "fedcba9876543210") if rest else seeded(row_text())
    near = settled.where(F.col("side") == NEAR).drop("side").withColumn("__key", key)
    near = draw_first(near, groups, "__key", "w", quotas, drawn_only=True).select("resample", *RATING_COLUMNS, F.col("drawn").alias("n_drawn"))
    sure = settled.where(F.col("side") == DRAWN).select("resample", *RATING_COLUMNS, F.col("w").cast("long").alias("n_drawn"))
    return sure.unionByName(persist("draws_near", near))


def training_sides(train: DataFrame, draws: DataFrame, ids: DataFrame, weight: str = "w") -> DataFrame:
    """The training side of every resample in ``ids`` as signed compact rows.

    Each training row appears once per resample with weight ``+w`` and each
    drawn row with weight ``-n_drawn``. Sums and counts over these rows are
    exactly those of "training rows minus the drawn rows", without joining
    the two on all columns.
    """
    plus = train.select(*RATING_COLUMNS, F.col(weight).alias("w")).crossJoin(F.broadcast(ids))
    minus = draws.join(F.broadcast(ids), "resample", "left_semi").select(
        *RATING_COLUMNS, (-F.col("n_drawn")).alias("w"), "resample"
    )
    return plus.unionByName(minus)


def compact_signed(rows: DataFrame, weight: str = "w") -> DataFrame:
    """Net positive multiplicities of signed compact rows (rows whose copies cancel disappear)."""
    return (
        rows.groupBy(*RATING_COLUMNS)
        .agg(F.sum(weight).alias(weight))
        .where(F.col(weight) > 0)
    )
