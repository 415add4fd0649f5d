"""Packing of tokenized documents into training sequences with bounded-space best fit.

Each task keeps a fixed number of open windows. A document's ids fill whole windows first; the rest goes to the
open window that it fills best. When none has room, the fullest window is closed, after a part of the document
if more than a 64th of it would stay empty, and a new one opened. The windows still open at the end of all tasks are
then merged with each other in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import Run, same_text, small_batches
from reelstat.llm.tokens import encoder

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"
OPEN_WINDOWS = 64


class Windows:
    """A fixed number of open windows; ``place`` says where a piece goes."""

    def __init__(self, size: int, count: int, first: int):
        self.size, self.count = size, count
        self.fill: dict[int, int] = {}
        self._next = first

    def fresh(self) -> int:
        self._next += 1
        return self._next

    def place(self, length: int, least: int = 0) -> list[tuple[int, int, int]]:
        """Sequence, offset and length of each part of a piece of at most ``size`` ids.

        With ``least``, a window that is closed with that much room first takes a part of the piece.
        """
        room = [(self.size - f, w) for w, f in self.fill.items() if f + length <= self.size]
        if room:
            window = min(room)[1]
        elif len(self.fill) == self.count:
            fullest = max(self.fill, key=self.fill.get)
            filled = self.fill.pop(fullest)
            if least and self.size - filled >= least:
                return [(fullest, filled, self.size - filled), *self.place(length - self.size + filled, least)]
            window = self.fresh()
        else:
            window = self.fresh()
        offset = self.fill.get(window, 0)
        self.fill[window] = offset + length
        if self.fill[window] == self.size:
            del self.fill[window]
        return [(window, offset, length)]


def first_number(merging: bool) -> int:
    """Where the sequence numbers of this task begin: no two tasks share one."""
    return 2 * TaskContext.get().partitionId() + merging << 38


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = 4096,
    end_id: int = 2,
    open_windows: int = OPEN_WINDOWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents with their ids and places: one row per piece, every id in exactly one piece.

    Null texts count as empty and give the end id alone; repeated rows are packed each; an empty table gives no
    piece. Longer documents are cut at multiples of ``size``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, end = Windows(size, open_windows, first_number(False)), np.array([end_id], "<u4").tobytes()
        waiting: dict[int, list[tuple]] = {}  # pieces of open windows
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, done = batch.slice(at, 256), []
                for doc, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(part.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    places = (p for at in range(0, total, size) for p in windows.place(min(size, total - at), size // 64))
                    start = 0
                    for window, offset, length in places:
                        piece = (doc, start, length, ids[4 * start : 4 * (start + length)], total, window, offset)
                        waiting.setdefault(window, []).append(piece)
                        start += length
                for window in waiting.keys() - windows.fill.keys():
                    done += [(*p, False) for p in waiting.pop(window)]
                yield rows(done)
        yield rows([(*p, True) for pieces in waiting.values() for p in pieces])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, open_windows, first_number(True))
        for batch in batches:
            placed = [(w, *windows.place(n)[0][:2]) for w, n in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*placed) if placed else ([], [], []))], names=["old", "new", "shift"])

    spark = docs.sparkSession
    run = Run(spark, "packing")
    source = docs.select(F.col(id_col).cast("long").alias("id"), same_text(text_col).alias("text"))
    with small_batches(spark):
        pieces = run.save("pieces", source.mapInArrow(pack, PIECES))
    left = pieces.where("open").groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    # one merging task for the open windows of about 64 tasks; larger windows first, as best fit wants them
    tasks = max(1, pieces.select("sequence_id").where("open").distinct().count() // (64 * open_windows))
    left = left.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("filled"), "sequence_id")
    moved = run.save("moved", left.mapInArrow(merge, "old bigint, new bigint, shift bigint"))
    kept = pieces.where("not open").drop("open")
    merged = pieces.where("open").join(moved, F.col("sequence_id") == F.col("old"))
    merged = merged.withColumns({"sequence_id": F.col("new"), "offset": F.col("offset") + F.col("shift")})
    return kept.unionByName(merged.select(kept.columns))


def rows(pieces: list[tuple]) -> pa.RecordBatch:
    """Pieces as an Arrow batch."""
    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = {"ids": pa.binary(), "open": pa.bool_()}
    columns = zip(*pieces) if pieces else [[] for _ in names]
    return pa.record_batch([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, columns)], names=names)
