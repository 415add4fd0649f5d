"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of character n-grams. All models share sorted arrays of n-gram
keys with one column of log probabilities per language, so one binary search scores a character in every
language. A text gets the language with the lowest cross-entropy per character; how much lower it is gives the
score, and a cross-entropy beyond what known texts show rejects the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import same_text, small_batches

ORDER = 4
PAD = ORDER - 1
DISCOUNT = 0.75
#: Characters of text per language that a model learns from, about.
LEARNED_CHARACTERS = 4_000_000
UNKNOWN = "und"
#: Texts longer than this vary no less than texts of this length when limits are set.
STEADY = 400


def _level(keys: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters of packed n-grams, 16 bits each."""
    return keys & np.uint64((1 << (16 * n)) - 1)


def letters(text: str | Column) -> Column:
    """Lower-case letters with single spaces between words, after as many spaces as the first n-gram needs."""
    return F.concat(F.lit(" " * PAD), F.regexp_replace(F.lower(same_text(text)), r"[^\p{L}]+", " "))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram that ends at each character of the texts, and the bounds of the texts."""
    rows = texts.to_pylist()
    codes = np.frombuffer("".join(rows).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[: len(codes) - back] << np.uint64(16 * back)
    ends = np.cumsum([len(r) for r in rows], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    keep = np.ones(len(keys), bool)
    for i in range(PAD):
        keep[starts + i] = False
    return keys[keep], np.concatenate([[0], ends - PAD * np.arange(1, len(rows) + 1)]).astype(np.int64)


@dataclass
class Models:
    """``keys[n]`` are sorted n-grams, ``logs[n]`` their log probability by language, ``back[n]`` that of leaving a context."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    back: list[np.ndarray]
    limit: tuple[float, float] = (0.0, np.inf)
    sharpness: float = 1.0

    def log_probability(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Log probability of the last character of each n-gram after the others, by language."""
        if n == 0:
            return np.full((len(grams), len(self.languages)), -np.log(65536), np.float32)
        keys = self.keys[n]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.logs[n][at]
        new = np.flatnonzero(keys[at] != grams)
        if len(new):
            context = grams[new] >> np.uint64(16)
            at = np.minimum(np.searchsorted(self.contexts[n], context), len(self.contexts[n]) - 1)
            known = (self.contexts[n][at] == context)[:, None]
            out[new] = np.where(known, self.back[n][at], 0) + self.log_probability(_level(grams[new], n - 1), n - 1)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy by text and language, characters, and letters of each text."""
        grams, bounds = ngrams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        size = np.diff(bounds)
        if len(grams):
            sums = np.add.reduceat(self.log_probability(grams), np.minimum(bounds[:-1], len(grams) - 1), axis=0, dtype=np.float64)
            total[size > 0] = sums[size > 0]
        spaces = np.concatenate([[0], np.cumsum(_level(grams, 1) == 32)])
        return -total / np.maximum(size, 1)[:, None], size, size - (spaces[bounds[1:]] - spaces[bounds[:-1]])

    def excess(self, entropy: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How far a cross-entropy lies above the usual one, in units that do not depend on the length."""
        return (entropy - self.limit[0]) * np.sqrt(np.minimum(size, STEADY))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and acceptance of each text."""
        entropy, size, n_letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        gap = (entropy - least[:, None]) * np.sqrt(np.minimum(size, STEADY))[:, None] * self.sharpness
        score = np.where(n_letters > 0, 1 / np.exp(-np.minimum(gap, 700)).sum(axis=1), 0.0)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, n_letters)]
        return names, score, (n_letters > 0) & (self.excess(least, size) <= self.limit[1])


def kneser_ney(languages: list[str], keys: np.ndarray, counts: np.ndarray) -> Models:
    """Models from the counts (n-gram x language) of distinct n-grams of the highest order.

    Shorter n-grams count the different characters that precede them.
    """
    levels = {ORDER: (keys, counts.astype(np.float64))}
    for n in range(ORDER - 1, 0, -1):
        longer, seen = levels[n + 1]
        shorter, at = np.unique(_level(longer, n), return_inverse=True)
        total = np.zeros((len(shorter), len(languages)))
        np.add.at(total, at, (seen > 0).astype(np.float64))
        levels[n] = (shorter, total)
    models = Models(languages, [np.zeros(0, np.uint64)], [np.zeros((0, len(languages)))], [np.zeros(0, np.uint64)], [np.zeros((0, len(languages)))])
    for n in range(1, ORDER + 1):
        grams, seen = levels[n]
        contexts, at = np.unique(grams >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, at, seen)
        np.add.at(kinds, at, (seen > 0).astype(np.float64))
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(models.log_probability(_level(grams, n - 1), n - 1))
        p = np.where(total[at] > 0, np.maximum(seen - DISCOUNT, 0) / np.maximum(total[at], 1), 0) + left[at] * lower
        for held, value in zip((models.keys, models.logs, models.contexts, models.back), (grams, np.log(p).astype(np.float32), contexts, np.log(left).astype(np.float32))):
            held.append(value)
    return models


def fit(known: DataFrame, text_col: str = "text", lang_col: str = "lang", learned: int = LEARNED_CHARACTERS) -> Models | None:
    """Models of all languages that ``known`` names, from about ``learned`` characters of each.

    Rows with a null language or text are passed over; without any row left there is no model. Texts are drawn by
    a hash of the text; a fifth of the drawn ones sets the limits and is not counted, but one text of each language
    always is.
    """
    known = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    mark = F.xxhash64("text", F.lit(1))
    has_letters = F.col("text").rlike(r"\p{L}")
    totals = known.groupBy("lang").agg(F.sum(F.length("text")).alias("n"), F.min(F.when(has_letters, mark)).alias("first"))
    totals = totals.where("first is not null").collect()  # one row per language
    if not totals:
        return None
    languages = sorted(r["lang"] for r in totals)
    share = F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], min(1.0, learned / r["n"]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    first = mark == F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], r["first"])])[F.col("lang")]
    drawn = known.where(first | (draw < share[F.col("lang")])).withColumn("test", ~first & (F.pmod(mark, F.lit(5)) == 0))
    number = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang")) - 1
    drawn = drawn.select(number.alias("lang"), letters("text").alias("text"), "test")

    def count(batches):
        for batch in batches:
            grams, bounds = ngrams(batch.column(1))
            of = np.repeat(batch.column(0).to_numpy(), np.diff(bounds))
            for lang in np.unique(of):
                keys, n = np.unique(grams[of == lang], return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(keys), lang)), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "key", "n"])

    with small_batches(known.sparkSession):
        counted = drawn.where("not test").drop("test").mapInArrow(count, "lang bigint, key bigint, n bigint")
        table = counted.groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()  # bounded by the characters learned from
    if not len(table):
        return None
    keys, at = np.unique(table.column("key").to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[at, table.column("lang").to_numpy()] = table.column("n").to_numpy()
    models = kneser_ney(languages, keys, counts)
    return calibrate(models, drawn.where("test").select("lang", "text"))


def calibrate(models: Models, known: DataFrame) -> Models:
    """Set the score's sharpness and the limit of rejection by texts that the models have not seen."""
    shared = known.sparkSession.sparkContext.broadcast(models)

    def measure(batches):
        for batch in batches:
            entropy, size, n = shared.value.entropies(batch.column(1))
            keep = n > 0
            own = batch.column(0).to_numpy()[keep]
            yield pa.record_batch([pa.array(own), pa.array(size[keep]), pa.array(entropy[keep].tolist(), pa.list_(pa.float64()))], names=["lang", "size", "entropy"])

    with small_batches(known.sparkSession):
        rows = known.mapInArrow(measure, "lang bigint, size bigint, entropy array<double>").toArrow()
    if not len(rows):
        return models
    lang, size = rows.column("lang").to_numpy(), rows.column("size").to_numpy()
    entropy = np.array(rows.column("entropy").to_pylist())
    least = entropy.min(axis=1)
    scale = np.sqrt(np.minimum(size, STEADY))
    gap = (entropy - least[:, None]) * scale[:, None]
    right = gap[np.arange(len(lang)), lang]
    tries = [0.25, 0.5, 1.0, 2.0, 4.0, 8.0]
    models.sharpness = min(tries, key=lambda s: (right * s + np.log(np.exp(-np.minimum(gap * s, 700)).sum(axis=1))).mean())
    models.limit = (float(np.median(least)), np.inf)
    usual = models.excess(least, size)
    models.limit = (models.limit[0], float(1.5 * np.quantile(usual, 0.999) + np.std(usual)))
    return models


def predict(docs: DataFrame, models: Models | None, text: str | Column = "text") -> Column:
    """A struct ``lang, score, accepted`` for each text.

    A text without letters, an empty or a null one is ``und`` with score 0 and is not accepted; so is every text
    when there are no models.
    """
    if models is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def languages(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), 256):
            names, score, accepted = shared.value.predict(texts[at : at + 256])
            parts.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], names=["lang", "score", "accepted"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))

    return languages(letters(text))
