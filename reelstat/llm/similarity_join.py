"""Documents whose sets of word n-grams are alike, by a grouped prefix join.

N-grams are ordered from rare to frequent, by counts over all documents. Two sets with a Jaccard similarity of at
least t share three n-grams among their first ``n - ceil(t n) + 3``, their prefixes. Documents with the same set
form a class, classes with the same prefix and size a group; only groups that share prefix n-grams are compared.

N-grams with few groups give candidate pairs, which must share three of them. The smaller set of a pair needs a shorter
prefix for that, so its later n-grams pair with no larger set. One with many groups, as a passage
copied with small changes has, chains its groups instead of pairing them. What these candidates connect is a
cluster; its sets meet in one task, or in tasks for each two of its blocks when it is large, and are compared
exactly there. Only links that join two parts of a cluster leave the task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import Run, same_text, small_batches
from reelstat.llm.components import connected_components
from reelstat.llm.words import Words, inside, mix, runs, split_words

SHARED = 3
#: Counters of the n-gram frequencies, a power of two; they only set the order, so collisions lose no pair.
COUNTER_BITS = 21
#: Groups of one n-gram that are paired directly.
PAIRED = 40
#: Turns in which the pairs are counted.
TURNS = 4
#: Bits of the filter that keeps texts without candidates out of the comparison, as a power of two: 2 MB.
FILTER_BITS = 24
#: Classes of a cluster that one task holds of either side.
BLOCK = 500


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams and the text of each; a text of fewer words has its whole sequence as one."""
    text = words.text_of()
    ok = inside(words, n)
    hashes, of = runs(words.hash, n)[ok], text[: len(ok)][ok]
    count = np.diff(words.first)
    for size in range(1, n):
        short = np.flatnonzero(count == size)
        if len(short):
            hashes = np.concatenate([hashes, runs(words.hash, size)[words.first[short]] + np.uint64(size)])
            of = np.concatenate([of, short])
    return hashes, of


def sets(texts: pa.ChunkedArray | pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts in the order of the texts, sorted in each, and the bounds of the texts."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    hashes, of = shingles(split_words(texts, lower=True), n)
    order = np.argsort(hashes)
    order = order[np.argsort(of[order], kind="stable")]
    hashes, of = hashes[order], of[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def narrow(counts: np.ndarray) -> bytes:
    """The counts in the fewest bytes that hold the largest."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """In how many documents the n-grams of each counter occur."""
    size, parts = 1 << COUNTER_BITS, 64
    widen = lambda counts: np.frombuffer(counts, f"u{len(counts) * parts // size}").astype(np.int64)

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount((sets(batch.column(1), n)[0] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=size)
        for part, counts in enumerate(total.reshape(parts, -1)):
            if counts.any():
                yield pa.record_batch([pa.array([part], pa.int64()), pa.array([narrow(counts)])], names=["part", "counts"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + widen(counts)
        for part, total in totals.items():
            yield pa.record_batch([pa.array([part], pa.int64()), pa.array([narrow(total)])], names=["part", "counts"])

    total = np.zeros((parts, size // parts), np.int64)
    counted = texts.mapInArrow(count, "part bigint, counts binary")
    for row in counted.repartition(8, "part").mapInArrow(add, "part bigint, counts binary").collect():  # one row for each part
        total[row["part"]] = widen(row["counts"])
    return np.minimum(total.ravel(), (1 << 31) - 1).astype(np.int32)


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` less most of those whose ``id`` is not in ``ids``, by a bitmap of hashed ids; keeps every one that is.

    Long texts are then not shuffled only to be dropped by a join. The bitmap has a fixed size.
    """
    spark, words = rows.sparkSession, 1 << (FILTER_BITS - 6)
    slot = F.shiftrightunsigned(F.xxhash64("id"), 64 - FILTER_BITS)
    word, bit = F.shiftright(slot, 6).cast("int"), F.pmod(slot, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = np.zeros(words, np.int64)
    for at, value in ids.groupBy(word.alias("word")).agg(F.bit_or(one).alias("bits")).collect():  # `words` rows at most
        bits[at] = value
    bitmap = F.broadcast(spark.createDataFrame([(bits.tolist(),)], "bits array<bigint>"))
    return rows.join(bitmap, F.getbit(F.get("bits", word), bit) == 1, "left_semi")


def similar_documents(
    docs: DataFrame, percent: int = 90, n: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents link when 100 times the common n-grams are at least ``percent`` times those of either. The component
    is the smallest id reachable by links. A-Z count as a-z. Texts without words, null ones too, have no n-grams
    and link with nothing; repeated rows link with each other; an empty table gives no row. ``percent`` is 67 at least:
    below that, sets of two and three n-grams could link.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    spark = docs.sparkSession
    run = Run(spark, "similar")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), same_text(text_col).alias("text"))
    with small_batches(spark, 500):
        order = spark.sparkContext.broadcast(frequencies(texts, n))

        def prefixes(batches):
            for batch in batches:
                grams, first = sets(batch.column(1), n)
                seen = order.value[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                keys, prefix = [], []
                for a, b in zip(first[:-1], first[1:]):
                    own, size = grams[a:b], b - a
                    keys.append((mix(own).sum() ^ np.uint64(size)).astype(np.int64) if size else 0)
                    if size < SHARED:  # only equal sets can link
                        prefix.append(None)
                        continue
                    length = min(size, size - -(-percent * size // 100) + SHARED)
                    prefix.append(own[np.lexsort((own, seen[a:b]))[:length]].view(np.int64))
                columns = [batch.column(0), pa.array(np.diff(first), pa.int64()), pa.array(keys, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["id", "size", "key", "prefix"])

        found = run.save("prefixes", texts.mapInArrow(prefixes, "id bigint, size bigint, key bigint, prefix array<bigint>"))

    # equal sets are one class, named by its smallest id
    classes = run.save("classes", found.where("size > 0").groupBy("key", "size").agg(F.min("id").alias("class")))
    members = classes.join(found.where("prefix is not null").select("id", "prefix"), F.col("class") == F.col("id")).drop("id")
    members = members.withColumn("prefix_key", F.xxhash64("prefix", "size"))
    groups = members.groupBy("prefix_key").agg(F.min("class").alias("group"), F.min("size").alias("size"))
    named = members.join(groups.select("prefix_key", "group"), "prefix_key")
    grams = named.where(F.col("class") == F.col("group")).select("group", "size", F.posexplode("prefix").alias("place", "gram"))
    # sets that link with a larger one have 2 t / (1 + t) of their n-grams in common with it
    early = F.col("place") < F.col("size") - F.ceil(2 * percent * F.col("size") / F.lit(100 + percent)) + SHARED
    grams = run.save("grams", grams.select("gram", "group", "size", early.alias("early")))
    lists = run.save("lists", grams.groupBy("gram").agg(F.count("*").alias("n"), F.min("group").alias("least")).where("n > 1"))
    shared = run.save("shared", grams.join(lists, "gram"))
    run.drop("grams")
    few = shared.where(F.col("n") <= PAIRED).select("gram", "group", "size", "early")
    other = few.select("gram", F.col("group").alias("b"), F.col("size").alias("other"), F.col("early").alias("other_early"))
    candidates = []
    for turn in range(TURNS):  # the counts of one turn's pairs leave the disk before the next
        pairs = few.where(F.pmod(F.xxhash64("group"), F.lit(TURNS)) == turn).withColumnRenamed("group", "a").join(other, "gram").where("a < b")
        pairs = pairs.where("(size > other OR early) AND (size < other OR other_early)")
        pairs = pairs.where(F.col("size") * 100 >= F.col("other") * percent).where(F.col("other") * 100 >= F.col("size") * percent)
        pairs = pairs.groupBy("a", "b").count().where(F.col("count") >= SHARED).select("a", "b")
        candidates.append(run.save(f"pairs-{turn}", pairs))
    # a pair may share some n-grams of either kind, so one in a long list already chains it
    many = shared.where(F.col("n") > PAIRED)
    chained = many.select(F.col("least").alias("a"), F.col("group").alias("b")).where("a <> b")
    same_group = named.where(F.col("class") != F.col("group")).select(F.col("group").alias("a"), F.col("class").alias("b"))
    clusters = connected_components(reduce(DataFrame.unionByName, candidates).unionByName(chained).unionByName(same_group), run, "clusters")
    clusters = run.save("clustered", clusters)

    # a cluster of several blocks is compared block by block
    sizes = clusters.groupBy("component").agg((F.floor((F.count("*") - 1) / BLOCK) + 1).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    block_pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("low"), F.greatest("block", o).alias("high")))
    placed = placed.withColumn("task", F.explode(block_pairs)).select("id", "component", "block", "task.low", "task.high")
    with small_batches(spark):
        compared = rows_with_ids(texts, clusters).join(placed, "id").withColumn("task", F.xxhash64("component", "low", "high"))

        def links(group: pa.Table) -> pa.Table:
            a, b = link_sets(*sets(group.column("text"), n), percent)
            ids = group.column("id").to_numpy()
            return pa.table({"a": ids[a], "b": ids[b]})

        linked = run.save("links", compared.select("task", "id", "text").groupBy("task").applyInArrow(links, "a bigint, b bigint"))
    joined = connected_components(linked, run, "linked").select(F.col("id").alias("class"), "component")
    ids = found.select("id", "size", "key").join(classes, ["key", "size"], "left").join(joined, "class", "left")
    ids = ids.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id"))
    return run.save("components", ids)


def link_sets(grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that link, as many as it takes to connect all that links connect.

    Sets are compared by products of their incidence with the n-grams that at least two of them have.
    """
    size, count = np.diff(first), len(first) - 1
    of = np.repeat(np.arange(count), size)
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    use = times[column] > 1
    of, column = of[use], np.unique(column[use], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((count, count), np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((count, width), np.float32)
        part[of[a:b], column[a:b] - low] = 1
        common += part @ part.T
    close = common * 100 >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(close, False)
    seen, a, b = np.zeros(count, bool), [], []
    for root in range(count):  # a spanning forest of the links
        if seen[root]:
            continue
        seen[root], todo = True, [root]
        while todo:
            at = todo.pop()
            new = np.flatnonzero(close[at] & ~seen)
            seen[new] = True
            a += [at] * len(new)
            b += new.tolist()
            todo += new.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)
