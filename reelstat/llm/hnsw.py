"""Approximate nearest neighbours by cosine with a hierarchical navigable small-world graph per shard.

Vectors are dealt to shards by a hash. Each shard's graph is stored as flat arrays: one row of neighbour numbers
per vector and layer. Queries search every shard in blocks, and the shards' nearest are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.common import Run

LINKS = 16
CANDIDATES = 48
BREADTH = 96
SHARD_ROWS = 8192
QUERY_BLOCK = 4096


@dataclass
class Graph:
    """``layers[l]`` holds the neighbours of the first ``len(layers[l])`` vectors, -1 where there are fewer."""

    vectors: np.ndarray  # of length 1
    layers: list[np.ndarray]


def _spread(near: np.ndarray, close: np.ndarray, vectors: np.ndarray, links: int) -> np.ndarray:
    """Of candidates in order of nearness, those nearer to the vector than to any chosen one; then the nearest of the rest."""
    known = near >= 0
    between = np.einsum("bcd,bed->bce", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        rival = np.where(chosen, between[:, c], -2).max(axis=1)
        chosen[:, c] = known[:, c] & (rival < close[:, c]) & (chosen.sum(axis=1) < links)
    order = np.argsort(np.where(chosen, 0, np.where(known, 1, 2)), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(np.where(known, near, -1), order, axis=1)


def _layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Link every vector to near ones before it, as if inserted in order, then back, keeping twice as many links."""
    n, ahead = len(vectors), np.full((len(vectors), links), -1)
    for a in range(0, n, 512):
        b = min(n, a + 512)
        close = vectors[a:b] @ vectors[:b].T
        close[np.arange(b)[None, :] >= np.arange(a, b)[:, None]] = -2
        take = min(CANDIDATES, b)
        near = np.argpartition(-close, take - 1, axis=1)[:, :take]
        close = np.take_along_axis(close, near, axis=1)
        order = np.argsort(-close, axis=1)
        near, close = np.take_along_axis(near, order, axis=1), np.take_along_axis(close, order, axis=1)
        ahead[a:b, : min(links, take)] = _spread(np.where(close > -2, near, -1), close, vectors, links)
    own, other = np.nonzero(ahead >= 0)[0], ahead[ahead >= 0]
    source, target = np.concatenate([own, other]), np.concatenate([other, own])
    close = np.einsum("ed,ed->e", vectors[source], vectors[target])
    order = np.lexsort((-close, source))
    source, target, close = source[order], target[order], close[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    keep = place < CANDIDATES + links
    near, value = np.full((n, CANDIDATES + links), -1), np.full((n, CANDIDATES + links), -2.0, np.float32)
    near[source[keep], place[keep]], value[source[keep], place[keep]] = target[keep], close[keep]
    return np.concatenate([_spread(near[a : a + 512], value[a : a + 512], vectors, 2 * links) for a in range(0, n, 512)])


def build(vectors: np.ndarray, links: int = LINKS) -> Graph:
    """A graph over vectors of length 1; each layer holds the first part of the one below."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * links:
        sizes.append(sizes[-1] // links)
    return Graph(vectors, [_layer(vectors[:s], links) for s in sizes])


def search(graph: Graph, queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """Numbers of about the ``breadth`` nearest vectors of each query, -1 where the graph has fewer."""
    vectors, n = graph.vectors, len(queries)
    beam = np.zeros((n, 1), np.int64)
    for layer in reversed(graph.layers):
        wide = min(breadth if layer is graph.layers[0] else 8, len(layer))
        near, rows = np.full((n, wide), -1), np.arange(n)
        close, done = np.full((n, wide), -2.0, np.float32), np.ones((n, wide), bool)
        met = np.zeros((n, len(layer) + 1), bool)
        met[:, -1] = True  # the place of -1
        new = beam[:, :wide]
        while len(rows):
            new = np.where(met[rows[:, None], new], -1, new)
            met[rows[:, None], new] = True
            value = np.where(new >= 0, np.einsum("qd,qmd->qm", queries[rows], vectors[new]), -2)
            all_near, all_close = np.concatenate([near[rows], new], 1), np.concatenate([close[rows], value], 1)
            all_done = np.concatenate([done[rows], new < 0], 1)
            best = np.argsort(-all_close, axis=1, kind="stable")[:, :wide]
            near[rows], close[rows], done[rows] = (np.take_along_axis(x, best, 1) for x in (all_near, all_close, all_done))
            rows = rows[~done[rows].all(axis=1)]
            nxt = np.argmin(done[rows], axis=1)  # the nearest whose neighbours are unseen
            done[rows, nxt] = True
            new = layer[near[rows, nxt]]
        beam = near
    return beam


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return (wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))).astype(np.float32)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows whose vector is neither null nor zero and has only finite components."""
    v = F.col(vector_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("vector")).where(F.coalesce(kept, F.lit(False)))


def build_index(vectors: DataFrame, run: Run, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: ``shard``, and as bytes the vectors, the neighbours by layer and the ids of each vector.

    Equal vectors are one entry, which keeps its ``k + 1`` smallest ids: no query needs more of them.
    """
    order = Window.partitionBy("vector").orderBy("id")
    ranked = vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    entries = run.save("entries", ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-entries.count() // shard_rows))
    dealt = entries.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def index(group: pa.Table) -> pa.Table:
        order = np.argsort(np.array([x[0] for x in group.column("ids").to_pylist()]), kind="stable")
        group = group.take(pa.array(order))
        raw = _vectors(group.column("vector"))
        graph = build(_unit(raw))
        ids = np.full((len(group), k + 1), -1)
        for i, own in enumerate(group.column("ids").to_pylist()):
            ids[i, : len(own)] = own
        layers = [x.astype(np.int32).tobytes() for x in graph.layers]
        row = [group.column("shard")[0].as_py(), len(group), raw.astype(np.float64).tobytes(), layers, ids.tobytes()]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.binary()]
        return pa.table({c: pa.array([v], t) for c, v, t in zip(("shard", "n", "vectors", "layers", "ids"), row, kinds)})

    return run.save("index", dealt.groupBy("shard").applyInArrow(index, "shard int, n int, vectors binary, layers array<binary>, ids binary"))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", breadth: int = BREADTH
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows of ``vectors`` by cosine, itself left out.

    Equal scores go by the smaller id. Null and zero vectors and those with null or non-finite components take no
    part on either side; all others must have one length. Fewer candidates than ``k`` are all returned; an empty
    table gives no row.
    """
    run = Run(vectors.sparkSession, "nearest")
    index = build_index(usable(vectors, id_col, vector_col), run, k)
    asked = run.save("queries", usable(queries, id_col, vector_col))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    shards = index.count()
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(0, shards - 1)))))
    numbered = index.withColumn("shard", F.row_number().over(Window.orderBy("shard")) - 1) if shards else index
    numbered = numbered.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(graph: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(graph) and len(block):
            row = graph.to_pylist()[0]
            raw = np.frombuffer(row["vectors"], np.float64).reshape(row["n"], -1)
            ids = np.frombuffer(row["ids"], np.int64).reshape(row["n"], -1)
            layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row["layers"]]
            shard, length = Graph(_unit(raw), layers), np.sqrt((raw * raw).sum(axis=1))
            own, wanted = block.column("id").to_numpy(), _vectors(block.column("vector")).astype(np.float64)
            for a in range(0, len(own), 512):
                part, mine = wanted[a : a + 512], own[a : a + 512]
                near = search(shard, _unit(part), breadth)
                value = np.einsum("qd,qmd->qm", part, raw[near]) / (length[near] * np.sqrt((part * part).sum(axis=1))[:, None])
                other = np.where(near[:, :, None] >= 0, ids[near], -1).reshape(len(part), -1)
                value = np.repeat(value, ids.shape[1], axis=1)
                value[(other < 0) | (other == mine[:, None])] = -np.inf
                order = np.lexsort((other, -value), axis=1)[:, :k]
                query = np.repeat(mine[:, None], order.shape[1], axis=1)
                other, value = np.take_along_axis(other, order, 1), np.take_along_axis(value, order, 1)
                kept = np.isfinite(value)
                found.append(pa.table({"query_id": query[kept], "vec_id": other[kept], "score": value[kept]}))
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([none, *found])

    pairs = numbered.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = run.save("found", pairs.applyInArrow(find, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
