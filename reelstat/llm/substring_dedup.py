"""Removal of word passages that an earlier document already holds.

Every 50-word window contains a whole block of 25 words that starts at a multiple of 25. These blocks are
indexed, and every rolling run of 25 words probes them. Only windows around a hit are extended: their 50-word
hashes are compared between documents, and neighbouring windows add up to maximal repeats.

Documents are dealt to chunks by a hash of their id. A chunk sends each distinct hash once, packed in sorted
arrays, so a passage that a third of all documents share costs one entry per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from reelstat.llm.common import Run, same_text, small_batches
from reelstat.llm.words import Words, inside, runs, split_words

CHUNK_BYTES = 4 << 20
#: Bytes of text whose hashes meet in one bucket, about.
BUCKET_BYTES = 32 << 20
ANSWER = "chunk int, hashes binary"
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each hash, from its high bits."""
    return ((hashes >> HALF) * np.uint64(count)) >> HALF


def _packed(chunk: int, hashes: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per bucket with the bytes of every column's part; ``hashes`` are sorted."""
    cuts = np.searchsorted(_buckets(hashes, count), np.arange(count + 1))
    keep = np.flatnonzero(np.diff(cuts))
    data = {name: pa.array([v[cuts[b] : cuts[b + 1]].tobytes() for b in keep], pa.binary()) for name, v in columns.items()}
    return pa.table({"bucket": pa.array(keep, pa.int32()), "chunk": pa.array(np.full(len(keep), chunk), pa.int32()), **data})


def _unpacked(group: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a bucket and the row that each comes from."""
    parts = [np.frombuffer(x, kind) for x in group.column(column).to_pylist()]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _answers(group: pa.Table, values: np.ndarray, rows: np.ndarray) -> pa.Table:
    """The given values, packed by the chunk whose row they come from."""
    order = np.argsort(rows, kind="stable")
    values, cuts = values[order], np.searchsorted(rows[order], np.arange(len(group) + 1))
    keep = np.flatnonzero(np.diff(cuts))
    packed = pa.array([values[cuts[r] : cuts[r + 1]].tobytes() for r in keep], pa.binary())
    return pa.table({"chunk": group.column("chunk").take(pa.array(keep)), "hashes": packed})


def _first_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct hash, its smallest id, and the place among them of every given hash."""
    if not len(hashes):
        return hashes, ids, np.zeros(0, np.int64)
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    group_of = np.empty(len(order), np.int64)
    group_of[order] = np.cumsum(new) - 1
    return hashes[order[new]], np.minimum.reduceat(ids[order], np.flatnonzero(new)), group_of


def _kept_text(words: Words, removed: np.ndarray, text: int) -> str:
    """The passages of a text that are left, as written, joined by one space."""
    first, last = words.first[text], words.first[text + 1]
    keep = np.concatenate([[False], ~removed[first:last], [False]])
    starts, ends = np.flatnonzero(keep[1:] & ~keep[:-1]), np.flatnonzero(~keep[1:] & keep[:-1]) - 1
    return b" ".join(words.data[words.start[first + a] : words.end[first + b]].tobytes() for a, b in zip(starts, ends)).decode()


def _hits(answers: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(answers.column("hashes").to_pylist()), np.uint64))


def _among(values: np.ndarray, sorted_: np.ndarray) -> np.ndarray:
    if not len(sorted_):
        return np.zeros(len(values), bool)
    return sorted_[np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)] == values


def remove_repeats(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """``docs`` without the words of every ``window``-word run that also starts in a document with a smaller id.

    Adds ``n_words`` and ``n_removed``, replacing columns of those names. Kept passages keep their white space and
    are joined by one space. Windows are judged on the input. A null text has no words and stays null; rows with
    the same id count as one document; texts shorter than a window stay as they are; an empty table stays empty.
    """
    spark, block = docs.sparkSession, window // 2
    run = Run(spark, "repeats")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_words", "n_removed")])
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks, buckets = max(1, total // chunk_bytes), max(12, total // BUCKET_BYTES)
    chunk = F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks)).cast("int").alias("chunk")
    texts = docs.select(chunk, F.col(id_col).cast("long").alias("id"), same_text(text_col).alias("text"))

    def probe(group: pa.Table) -> pa.Table:
        """Hashes of all rolling runs of a chunk; the low half is sent, the bucket stands for the high bits."""
        words = split_words(group.column("text").combine_chunks())
        ok, hashes = inside(words, block), runs(words.hash, block)
        place = np.arange(len(hashes)) - words.first[words.text_of()[: len(hashes)]]
        found, blocks = np.sort(hashes[ok]), np.unique(hashes[ok & (place % block == 0)])
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        parts = []
        for kind, sent in enumerate((found[new], blocks, np.unique(found[~new]))):  # all, indexed, repeated in here
            rows = _packed(group.column("chunk")[0].as_py(), sent, buckets, {"hashes": sent.astype(np.uint32)})
            parts.append(rows.append_column("kind", pa.array(np.full(len(rows), kind), pa.int32())))
        return pa.concat_tables(parts)

    def match(group: pa.Table) -> pa.Table:
        """Indexed blocks that more than one place holds, sent to every chunk that has them."""
        kinds = group.column("kind").to_numpy()
        all_runs, index, inner = (group.filter(pa.array(kinds == k)) for k in range(3))
        values, rows = _unpacked(all_runs, "hashes", np.uint32)
        order = np.sort(values)
        shared = [order[1:][order[1:] == order[:-1]]] + ([_unpacked(inner, "hashes", np.uint32)[0]] if len(inner) else [])
        blocks = np.unique(_unpacked(index, "hashes", np.uint32)[0]) if len(index) else np.zeros(0, np.uint32)
        hit = _among(values, blocks[_among(blocks, np.sort(np.concatenate(shared)))])
        high = np.uint64(group.column("bucket")[0].as_py()) << HALF
        return _answers(all_runs, values[hit].astype(np.uint64) | high, rows[hit])

    def extend(group: pa.Table, hits: pa.Table) -> pa.Table:
        """Hashes of the windows around a hit, each with the smallest id that holds it in this chunk."""
        words = split_words(group.column("text").combine_chunks() if len(hits) else pa.array([], pa.string()))
        small, large = runs(words.hash, block), runs(words.hash, window)
        hit = _among((small & LOW) | (_buckets(small, buckets) << HALF), _hits(hits)) & inside(words, block)
        counts, at = np.concatenate([[0], np.cumsum(hit)]), np.arange(len(large))
        near = inside(words, window) & (counts[at + window - block + 1] > counts[at]) if len(large) else np.zeros(0, bool)
        ids = group.column("id").to_numpy()[words.text_of()[: len(large)][near]]
        hashes, ids = _first_ids(large[near], ids)[:2]
        chunk = group.column("chunk")[0].as_py() if len(group) else 0
        return _packed(chunk, hashes, buckets, {"hashes": hashes, "ids": ids})

    def earlier(group: pa.Table) -> pa.Table:
        """Windows that another chunk holds in a smaller id than any of this chunk's."""
        values, rows = _unpacked(group, "hashes", np.uint64)
        ids, _ = _unpacked(group, "ids", np.int64)
        _, least, group_of = _first_ids(values, ids)
        later = least[group_of] < ids
        return _answers(group, values[later], rows[later])

    def cut(group: pa.Table, repeated: pa.Table) -> pa.Table:
        """The chunk's rows without the words of repeated windows."""
        words = split_words(group.column("text").combine_chunks())
        large, text, ids = runs(words.hash, window), words.text_of(), group.column("id").to_numpy()
        ok = np.flatnonzero(inside(words, window))
        own = ids[text[ok]]
        _, least, group_of = _first_ids(large[ok], own)
        gone = ok[_among(large[ok], _hits(repeated)) | (least[group_of] < own)]
        change = np.zeros(len(words.hash) + 1, np.int64)
        change[gone] += 1
        change[gone + window] -= 1
        removed = np.cumsum(change[:-1]) > 0
        n_removed = np.bincount(text[removed], minlength=len(group))
        old = group.column("text").combine_chunks()
        new = old.to_pylist() if n_removed.any() else old
        for i in np.flatnonzero(n_removed):
            new[i] = _kept_text(words, removed, i)
        out = pa.table({"text": pa.array(new, pa.string()), "rest": group.column("rest")})
        return out.append_column("n_words", pa.array(np.diff(words.first), pa.int64())).append_column("n_removed", pa.array(n_removed, pa.int64()))

    def cut_chunk(group: pa.Table, repeated: pa.Table) -> pa.Table:
        return cut(group, repeated) if len(group) else empty

    with small_batches(spark):
        probes = texts.groupBy("chunk").applyInArrow(probe, "bucket int, chunk int, hashes binary, kind int")
        hits = run.save("hits", probes.groupBy("bucket").applyInArrow(match, ANSWER))
        windows = texts.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(extend, "bucket int, chunk int, hashes binary, ids binary")
        repeated = run.save("repeated", windows.groupBy("bucket").applyInArrow(earlier, ANSWER))
        # every other column of the input travels in one struct, whatever its name
        rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest")
        whole = docs.select(chunk, F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), rest)
        kind = StructType([whole.schema["text"], whole.schema["rest"], StructField("n_words", LongType()), StructField("n_removed", LongType())])
        empty = to_arrow_schema(kind).empty_table()
        kept = whole.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(cut_chunk, kind)
        result = run.save("kept", kept)
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`").alias(c) for c in docs.columns]
    return result.select(*columns, "n_words", "n_removed")
