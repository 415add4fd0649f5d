"""The documents that best match each of many query texts, by exact dual-tree search.

A document's score for an item sums, over the item's terms, the term's weight times its impact in the document.
Documents and items each form a hierarchy of batches. A batch of documents knows the highest impact of each term in
it, a batch of items the highest weight, so their product bounds every score between the two. Where that bound
lies below the weakest score that any item of the batch still keeps, none of the batch's documents can enter a
result, and all of its pairs are left out at once.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z; two terms are taken as
equal when their 64-bit hashes are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.common import Run, same_text, small_batches
from reelstat.llm.words import MARKS, split_words

#: Text of the items that are searched in one pass over the documents; more items take more passes.
ITEM_BYTES = 4 << 20
#: Term counts that a task holds before it searches them.
HELD = 4_000_000
#: Documents whose impacts are laid out as one table, and how many of them the two levels of batches join.
TABLE, SMALL, LARGE = 4096, 8, 64
#: Items that share such a table, and those of a batch.
SHARING, BATCH = 256, 8


@dataclass
class Vectors:
    """Sparse rows: row i has the terms and values from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def row(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class Search:
    """The best ``k`` documents of each item among all that ``add`` has seen."""

    def __init__(self, items: Vectors, weights: np.ndarray, k: int):
        self.k, count = k, len(items.first) - 1
        self.score, self.doc, self.found = np.zeros((count, k), np.int64), np.zeros((count, k), np.int64), np.zeros(count, np.int64)
        heaviest = np.full(count, -1)
        order = np.lexsort((weights[items.term], items.row()))
        some = np.diff(items.first) > 0
        heaviest[some] = items.term[order[items.first[1:][some] - 1]]
        order = np.argsort(heaviest, kind="stable")[np.count_nonzero(~some) :]  # items with the same heaviest term side by side
        self.sharing = []
        for at in range(0, len(order), SHARING):
            batches = [order[i : min(i + BATCH, at + SHARING)] for i in range(at, min(at + SHARING, len(order)), BATCH)]
            own = {i: slice(items.first[i], items.first[i + 1]) for i in order[at : at + SHARING]}
            terms = np.unique(np.concatenate([items.term[s] for s in own.values()]))
            asked = {i: (np.searchsorted(terms, items.term[s]), items.value[s] * weights[items.term[s]]) for i, s in own.items()}
            self.sharing.append((terms, [(b, highest(len(terms), [asked[i] for i in b])) for b in batches], asked))
        self.weights = weights

    def add(self, ids: np.ndarray, docs: Vectors) -> None:
        """Search further documents, whose values are impacts below 2^24."""
        row = docs.row()
        promise = np.bincount(row, docs.value * self.weights[docs.term], len(ids))
        place = np.empty(len(ids), np.int64)
        place[np.argsort(-promise)] = np.arange(len(ids))  # the likeliest documents first: they raise what others must reach
        place = place[row]
        for terms, batches, asked in self.sharing:
            column = np.full(len(self.weights), -1)
            column[terms] = np.arange(len(terms))
            use = np.flatnonzero(column[docs.term] >= 0)
            use = use[np.argsort(place[use] // TABLE, kind="stable")]
            cuts = np.searchsorted(place[use] // TABLE, np.arange(-(-len(ids) // TABLE) + 1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                at = use[a:b]
                impact, doc = np.zeros((len(terms), TABLE), np.float32), np.zeros(TABLE, np.int64)
                # the documents of a small batch lie TABLE / SMALL columns apart
                where = place[at] % TABLE // SMALL + place[at] % SMALL * (TABLE // SMALL)
                impact[column[docs.term[at]], where] = docs.value[at]
                doc[where] = ids[row[at]]
                small = impact.reshape(len(terms), SMALL, -1).max(axis=1)
                large = small.reshape(len(terms), -1, LARGE // SMALL).max(axis=2)
                for items, bound in batches:
                    self._search(items, bound, asked, doc, impact, small, large)

    def _search(self, items, bound, asked, doc, impact, small, large) -> None:
        """Search one table for a batch of items: large batches for all items, then small ones and documents for each."""
        kept = np.flatnonzero(product(*bound, large) >= max(1, self.score[items, -1].min()))
        nodes = (kept[:, None] * (LARGE // SMALL) + np.arange(LARGE // SMALL)).ravel()
        for item in items if len(nodes) else ():
            least = max(1, self.score[item, -1])
            near = nodes[product(*asked[item], small, nodes) >= least]
            near = (near + np.arange(SMALL)[:, None] * (TABLE // SMALL)).ravel()
            scores = product(*asked[item], impact, near)
            good, had = scores >= least, self.found[item]
            if good.any():
                ids, scores = np.append(self.doc[item, :had], doc[near[good]]), np.append(self.score[item, :had], scores[good])
                best = np.lexsort((ids, -scores))[: self.k]
                self.found[item] = len(best)
                self.doc[item, : len(best)], self.score[item, : len(best)] = ids[best], scores[best]

    def results(self) -> pa.RecordBatch:
        """``item, doc_id, score`` of all that was found; ``item`` is the number of the item."""
        kept = np.arange(self.k) < self.found[:, None]
        columns = np.repeat(np.arange(len(self.found)), self.found), self.doc[kept], self.score[kept]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])


def highest(terms: int, vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of any of the vectors with their highest values."""
    most = np.zeros(terms, np.int64)
    for term, value in vectors:
        most[term] = np.maximum(most[term], value)
    return np.flatnonzero(most), most[most > 0]


def product(terms: np.ndarray, weights: np.ndarray, impact: np.ndarray, columns: np.ndarray | None = None) -> np.ndarray:
    """The exact weighted sums of the columns of ``impact``."""
    kind = np.float64 if weights.sum() < 1 << 29 else np.int64  # such sums are whole numbers below 2^53
    few = columns is not None and 2 * len(columns) <= impact.shape[1]
    part = impact[terms[:, None], columns] if few else impact[terms]
    found = (weights.astype(kind) @ part.astype(kind)).astype(np.int64)
    return found if few or columns is None else found[columns]


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, Vectors]:
    """All terms of each text with repeats, and how often each term of the sorted ``vocabulary`` occurs in it."""
    words = split_words(texts, lower=True, between=MARKS)
    at = np.minimum(np.searchsorted(vocabulary, words.hash), max(0, len(vocabulary) - 1))
    known = vocabulary[at] == words.hash if len(vocabulary) else np.zeros(len(at), bool)
    found, times = np.unique(words.text_of()[known] * max(1, len(vocabulary)) + at[known], return_counts=True)
    text, term = np.divmod(found, max(1, len(vocabulary)))
    return np.diff(words.first), Vectors(np.searchsorted(text, np.arange(len(texts) + 1)), term, times)


def best_matches(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    With N documents that hold a term, L terms in all of them and n in one, a term in df documents weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. Its impact where it occurs tf times is ``10^9 tf div (1000 tf + 12 m)`` with
    ``m = 75 + 25 n N div L``. A term that an item repeats counts each time. Equal scores rank by ascending ``doc_id``.

    Rows of one item id are one item, and equal ones of them count once. Null and empty texts match nothing; repeated
    documents are found each. Without documents or items the result is empty.
    """
    spark = docs.sparkSession
    run = Run(spark, "lexical")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), same_text(text_col).alias("text"))
    asked = items.groupBy(F.col(item_col).alias("item_id")).agg(F.array_join(F.array_sort(F.collect_set(text_col)), "\n").alias("text"))
    asked = run.save("items", asked)
    passes = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    found = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()  # ITEM_BYTES, about
        best = _search(texts, part.column("text").combine_chunks(), k, run, number)
        named = spark.createDataFrame(part.select(["item_id"]).append_column("item", pa.array(range(len(part)), pa.int64())))
        best = best.join(F.broadcast(named), "item").select("item_id", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(texts: DataFrame, items: pa.Array, k: int, run: Run, number: int) -> DataFrame:
    """The best documents of every task for each of ``items``."""
    spark = texts.sparkSession
    vocabulary = np.unique(split_words(items, lower=True, between=MARKS).hash)
    terms = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, own = count_terms(batch.column(1), terms.value)
            first, keep = pa.array(own.first, pa.int32()), pa.array(n > 0)
            lists = [pa.ListArray.from_arrays(first, pa.array(c, pa.int32())) for c in (own.term, own.value)]
            yield pa.record_batch([batch.column(0), pa.array(n), *lists], names=["id", "n", "terms", "times"]).filter(keep)

    with small_batches(spark):
        counted = run.save(f"counts-{number}", texts.mapInArrow(count, "id bigint, n bigint, terms array<int>, times array<int>"))
    total, length = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms
        weights[row["term"]] = math.floor(1000 * math.log((2 * total + 2) / (2 * row["count"] + 1)))
    wanted = spark.sparkContext.broadcast((count_terms(items, vocabulary)[1], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = Search(*wanted.value, k), [], 0

        def add() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = [table.column(c).combine_chunks() for c in ("terms", "times")]
            term, times = (c.flatten().to_numpy().astype(np.int64) for c in lists)
            first = np.append(0, np.cumsum(lists[0].value_lengths().to_numpy()))
            m = 75 + 25 * table.column("n").to_numpy() * total // length
            impact = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(m, np.diff(first)))
            best.add(table.column("id").to_numpy(), Vectors(first, term, impact))

        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= HELD:
                add()
                held, size = [], 0
        if size:
            add()
        yield best.results()

    matching = counted.where(F.size("terms") > 0)
    return run.save(f"best-{number}", matching.mapInArrow(search, "item bigint, doc_id bigint, score bigint"))
