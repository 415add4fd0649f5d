"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Statistics of a text (kinds of characters, word lengths, repetition) are mapped to random cosines, whose products
approximate a Gaussian kernel. Tasks sum the normal equations of their rows, the driver solves the total, which
has a fixed size, and the raw scores are calibrated on labelled rows that took no part in the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import split_words, text_bytes

FEATURES = 256
RIDGE = 1.0
#: Width of the kernel, in standard deviations of the statistics.
WIDTH = 4.0
#: Steps into which raw scores are counted for calibration.
STEPS = 1000
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:'\"-()", b"!?", b"|", b"#$%&*@+=/\\<>_~^", b"{}[]"]
ROLE = np.full(256, len(KINDS), np.uint8)
for _kind, _bytes in enumerate(KINDS):
    ROLE[list(_bytes)] = _kind


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; null counts as empty."""
    data, bounds = text_bytes(texts)
    size, kinds, n = np.diff(bounds), len(KINDS) + 1, len(texts)
    of = np.repeat(np.arange(n, dtype=np.int32) * kinds, size)
    of += ROLE[data]
    share = np.bincount(of, minlength=n * kinds)[: n * kinds].reshape(n, kinds) / np.maximum(size, 1)[:, None]
    words = split_words(texts)
    count, text = np.diff(words.first), words.text_of()
    own = words.hash ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.bincount(text[np.unique(own, return_index=True)[1]], minlength=n)
    length = (words.end - words.start).astype(float)
    mean = np.bincount(text, length, n) / np.maximum(count, 1)
    spread = np.sqrt(np.maximum(np.bincount(text, length**2, n) / np.maximum(count, 1) - mean**2, 0))
    marked = np.bincount(text, ROLE[words.data[words.end - 1]] >= 6, n) / np.maximum(count, 1) if len(text) else np.zeros(n)
    return np.column_stack([np.sqrt(share), np.log1p(count), distinct / np.maximum(count, 1), np.log1p(mean), np.log1p(spread), marked])


def statistics_column(text: str | Column = "text") -> Column:
    """The statistics of each text as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = [statistics(texts[at : at + 512]) for at in range(0, len(texts), 512)]
        flat = np.concatenate(rows) if rows else np.zeros((0, 1))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))

    return measured(F.col(text) if isinstance(text, str) else text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(score: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve nearest to the shares of positives at ascending scores."""
    blocks: list[list[float]] = []  # positives, rows, sum of scores
    for s, p, n in zip(score, positive, count):
        blocks.append([p, n, s * n])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


@dataclass
class QualityModel:
    """``score`` gives the calibrated share of good texts among those with like statistics."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        angles = (rows - self.mean) / self.scale @ self.directions + self.shifts
        return np.column_stack([np.cos(angles) * np.sqrt(2 / len(self.shifts)), np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.features(rows) @ self.weights, -0.5, 1.5)

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = self.raw(rows)
        # the small share of the raw score keeps texts in order where the curve is flat
        return 0.99 * np.interp(raw, self.points, self.shares) + 0.01 * (raw + 0.5) / 2


def fit(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "label", seed: int = 11) -> QualityModel | None:
    """A model from rows of statistics and labels 0 or 1; rows with another label or null are passed over.

    Every labelled row counts: three quarters fit the weights, the rest calibrates. Without rows there is no model.
    """
    rows = labelled.select(F.col(statistics_col).alias("x"), F.col(label_col).cast("double").alias("y")).where("y in (0, 1) and x is not null")
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("x"), F.lit(4)))
    width = rows.select(F.size("x")).first()
    if width is None:
        return None
    moments = rows.agg(*[f(F.col("x")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(width[0])]).first()
    mean, scale = np.array(moments, float).reshape(2, -1)
    draw = np.random.default_rng(seed)
    directions = draw.normal(0, 1 / WIDTH, (width[0], FEATURES))
    model = QualityModel(mean, np.maximum(scale, 1e-3), directions, draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    size = FEATURES + 2  # the cosines, the constant and the label

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                z = np.column_stack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()])
                total += z.T @ z
        at = np.triu_indices(size)
        if total.any():
            yield pa.record_batch([pa.array(at[0] * size + at[1]), pa.array(total[at])], names=["cell", "value"])

    fitted = rows.where("fold > 0").select("x", "y").mapInArrow(products, "cell bigint, value double")
    cells = fitted.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()  # a fixed number of cells
    total = np.zeros(size * size)
    total[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    total = total.reshape(size, size)
    total = np.triu(total) + np.triu(total, 1).T
    penalty = np.diag([*np.full(FEATURES, RIDGE / FEATURES), 1e-9])
    model.weights = np.linalg.lstsq(total[:-1, :-1] + penalty, total[:-1, -1], rcond=None)[0]

    def steps(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(np.round(model.raw(_matrix(batch.column(0))) * STEPS).astype(np.int64)), batch.column(1)], names=["step", "y"])

    counted = rows.select("x", "y").where("fold = 0").mapInArrow(steps, "step bigint, y double")
    counted = counted.groupBy("step").agg(F.sum("y").alias("y"), F.count("*").alias("n")).orderBy("step").toArrow()  # at most 2 x STEPS rows
    if len(counted):
        model.points, model.shares = isotonic(*(counted.column(c).to_numpy() / d for c, d in (("step", STEPS), ("y", 1), ("n", 1))))
    else:
        model.points, model.shares = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score(docs: DataFrame, model: QualityModel | None, statistics: str | Column) -> Column:
    """The quality score, 0 to 1, of each row of statistics; 0.5 when there is no model."""
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(_matrix(rows)) if len(rows) else [], pa.float64())

    return scored(F.col(statistics) if isinstance(statistics, str) else statistics)
