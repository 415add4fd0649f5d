"""Order MinHash fingerprints of texts, built from SQL functions alone.

Every k-mer (k words in a row) is numbered by how often it has occurred before in the text. One hash deals the
numbered k-mers to bands; in each band the smallest few are kept in the order of the text and hashed as a tuple.
Two texts agree in a band when they share these k-mers in the same order, so edits that move or repeat text
lower the likeness as deleted or added words do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import free_name, same_text

#: A text position takes so many bits of a sort key.
PLACE = 26
MASK = (1 << PLACE) - 1


def with_fingerprint(
    docs: DataFrame, name: str = "fingerprint", text: str | Column = "text", k: int = 2, kept: int = 2, band_bits: int = 6
) -> DataFrame:
    """Adds the array column ``name``: one hash for each band that has k-mers, of ``2 ** band_bits`` bands.

    Equal texts get equal fingerprints. Null counts as empty; a text without words has an empty fingerprint; one of
    fewer than ``k`` words counts as one k-mer. White space other than as a word end plays no part.
    """
    t = {c: free_name(docs, f"_{c}") for c in ("words", "grams", "sorted", "ranked", "low", "text_order")}
    columns = docs.columns

    words = F.filter(F.split(same_text(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    last = F.size(t["words"]) - k
    # hash of each k-mer above its place, so that sorting brings equal k-mers together in the order of the text
    gram = lambda i: F.xxhash64(*[F.get(F.col(t["words"]), i + j) for j in range(k)])
    grams = F.when(F.size(t["words"]) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.shiftleft(gram(i), PLACE).bitwiseOR(i.cast("long")))
    )

    def occurrence(x: Column, i: Column) -> Column:
        """Earlier entries of the same k-mer: equal entries are neighbours, so halving steps find their number."""
        same = lambda back: (i >= back) & (F.shiftright(F.get(F.col(t["sorted"]), i - back), PLACE) == F.shiftright(x, PLACE))
        steps = F.array(*[F.lit(1 << b) for b in range(PLACE - 1, -1, -1)])
        count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
        return F.when(same(F.lit(1)), count).otherwise(0)

    # the band, the rank in it and the place, from high bits to low
    width = 62 - PLACE
    rank = lambda x, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.shiftright(x, PLACE), occurrence(x, i)), 64 - width), PLACE)
    ranked = F.transform(t["sorted"], lambda x, i: rank(x, i).bitwiseOR(x.bitwiseAND(F.lit(MASK))))
    band = lambda x: F.shiftright(x, 62 - band_bits)
    low = F.filter(t["ranked"], lambda x, i: (i < kept) | (band(F.get(F.col(t["ranked"]), i - kept)) != band(x)))
    in_order = F.sort_array(F.transform(t["low"], lambda x: F.shiftleft(band(x), PLACE).bitwiseOR(x.bitwiseAND(F.lit(MASK)))))

    def tuple_hash(x: Column, i: Column) -> Column:
        """At the first entry of a band: the hash of the band's number and its k-mers in the order of the text."""
        own = lambda y: F.shiftright(y, PLACE) == F.shiftright(x, PLACE)
        first = (i == 0) | ~own(F.get(F.col(t["text_order"]), i - 1))
        value = lambda y: F.shiftright(F.get(F.col(t["grams"]), y.bitwiseAND(F.lit(MASK)).cast("int")), PLACE)
        entries = F.filter(F.slice(F.col(t["text_order"]), i + 1, kept), own)
        return F.when(first, F.xxhash64(F.shiftright(x, PLACE), F.transform(entries, value)))

    signature = F.filter(F.transform(t["text_order"], tuple_hash), lambda h: h.isNotNull())
    return (
        docs.withColumn(t["words"], words)
        .withColumn(t["grams"], grams)
        .withColumn(t["sorted"], F.sort_array(t["grams"]))
        .withColumn(t["ranked"], F.sort_array(ranked))
        .withColumn(t["low"], low)
        .withColumn(t["text_order"], in_order)
        .select(*[c for c in columns if c.lower() != name.lower()], signature.alias(name))
    )


def likeness(a: str, b: str) -> Column:
    """Share of the bands in which two fingerprints agree; 1 for two texts without words."""
    used = F.greatest(F.size(a), F.size(b))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def written(fingerprint: str) -> Column:
    """A fingerprint as text: the low half of each hash in hexadecimal."""
    return F.concat_ws("", F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))))
