"""Token ids of a corpus as Arrow files of equal-length sequences with masks.

Documents are dealt to files by ranges of their id. Each file holds record batches whose columns `ids`
(fixed-size list of unsigned integers, of 16 bits if the vocabulary allows) and `mask` (fixed-size list of
booleans, false where padded) have no offsets: sequence i of a memory-mapped file is a slice of one buffer, read
without copying. A second file
beside it lists where each document starts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.common import Run, same_text, small_batches
from reelstat.llm.tokens import encoder

FILES = "file string, documents_file string, first_id bigint, n_documents bigint, n_tokens bigint"


def sequence_schema(length: int, vocabulary: int) -> pa.Schema:
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


def read_sequences(file: pa.NativeFile | str) -> pa.ipc.RecordBatchFileReader:
    """Opens a sequence file; a path is memory-mapped, so that reading a sequence copies nothing."""
    return pa.ipc.open_file(pa.memory_map(file) if isinstance(file, str) else file)


def sequence(reader: pa.ipc.RecordBatchFileReader, number: int, rows: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Ids and mask of one sequence; all batches but the last hold ``rows`` sequences."""
    batch, row = reader.get_batch(number // rows), number % rows
    length = batch.schema.field("ids").type.list_size
    at = slice((batch.column(0).offset + row) * length, (batch.column(0).offset + row + 1) * length)
    return batch.column(0).values[at].to_numpy(zero_copy_only=True), batch.column(1).values[at]


class _Writer:
    """Cuts a stream of ids into sequences and writes full batches of them."""

    def __init__(self, target: fs.FileSystem, path: str, schema: pa.Schema, rows: int):
        self.schema, self.length = schema, schema.field("ids").type.list_size
        self.size = self.length * rows
        self.stream = target.open_output_stream(path)
        self.file = pa.ipc.new_file(self.stream, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.size:
            ids = np.concatenate(self.waiting)
            full = len(ids) // self.size * self.size
            for at in range(0, full, self.size):
                self._write(ids[at : at + self.size])
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        padded = -(-len(ids) // self.length) * self.length
        mask = np.arange(padded) < len(ids)
        ids = np.concatenate([ids, np.zeros(padded - len(ids), np.uint32)])
        flat = pa.array(ids.astype(self.schema.field("ids").type.value_type.to_pandas_dtype())), pa.array(mask)
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in flat]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        self.file.close()
        self.stream.close()


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; Spark's ``s3a://`` is S3."""
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 2,
    length: int = 2048,
    rows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, append ``end_id`` and write all ids in ascending id order; returns the list of files.

    Null texts count as empty, repeated ids keep all their rows, an empty table gives no file. A task that runs
    twice writes other file names; only the files of the attempt that counted are listed.
    """

    schema = sequence_schema(length, max(end_id + 1, Tokenizer.from_file(tokenizer).get_vocab_size()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = file_system(folder)
        path = f"{base}/{uuid.uuid4().hex}"
        writer, ids, counts = None, [], []
        for batch in batches:
            if writer is None and batch.num_rows:
                target.create_dir(base, recursive=True)
                writer = _Writer(target, f"{path}.arrow", schema, rows)
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                coded = encoder(tokenizer).encode(part.column(1).to_pylist())
                end = np.array([end_id], np.uint32).tobytes()
                writer.add(np.frombuffer(end.join([*coded, b""]), np.uint32))
                counts.append(np.array([len(x) // 4 + 1 for x in coded], np.int64))
            ids.append(batch.column(0))
        if writer is not None:
            writer.close()
            n = np.concatenate(counts)
            table = pa.table({"id": pa.chunked_array(ids), "start": np.cumsum(n) - n, "n_tokens": n})
            with target.open_output_stream(f"{path}.docs.arrow") as out, pa.ipc.new_file(out, table.schema) as file:
                file.write_table(table)
            row = [f"{path}.arrow", f"{path}.docs.arrow", ids[0][0].as_py(), len(n), int(n.sum())]
            yield pa.record_batch([pa.array([v]) for v in row], names=["file", "documents_file", "first_id", "n_documents", "n_tokens"])

    spark = docs.sparkSession
    ranged = docs.select(F.col(id_col).cast("long").alias("id"), same_text(text_col).alias("text"))
    ranged = ranged.repartitionByRange("id").sortWithinPartitions("id")
    with small_batches(spark):
        return Run(spark, "token-files").save("files", ranged.mapInArrow(write, FILES))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document's ids, read back from the files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = file_system(folder)[0]
        for batch in batches:
            for row in batch.to_pylist():
                documents = pa.ipc.open_file(target.open_input_file(row["documents_file"])).read_all()
                reader = read_sequences(target.open_input_file(row["file"]))
                held, at, k = np.zeros(0, np.uint32), 0, 0  # ids not yet given out, and the first one's place
                for part in documents.to_batches(max_chunksize=500):
                    start, n = (part.column(c).to_numpy() for c in (1, 2))
                    parts = [held[start[0] - at :]]
                    have = len(parts[0])
                    while have < n.sum():
                        ids, mask = (c.flatten().to_numpy(zero_copy_only=False) for c in reader.get_batch(k).columns)
                        parts.append(ids[mask].astype(np.uint32))
                        have, k = have + len(parts[-1]), k + 1
                    held, at = np.concatenate(parts), start[0]
                    raw = [held[s : s + c].tobytes() for s, c in zip(start - at, n)]
                    yield pa.record_batch(
                        [part.column(0), pa.array(start + row["before"]), part.column(2), pa.array(raw, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 2), "file")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
