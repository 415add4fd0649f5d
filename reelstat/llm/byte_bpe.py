"""Byte-level BPE by a file of ranks: encoding with offsets, and exact decoding.

A rank file lists byte strings in the order of merging. Each byte is written as one printable character, so
that the `tokenizers` library can merge them; any two neighbours whose joined bytes have a rank may merge,
lowest rank first. Decoding joins the bytes of the ids before it reads characters, since one character's bytes
may lie in several tokens.
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import same_text, small_batches
from reelstat.llm.tokens import BYTE_LEVEL, byte_characters, encoder


#: Encoding and decoding take two workers for each task, and both come to hold words.
REMEMBERED = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file of base64 strings and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def tokenizer_json(ranks: dict[bytes, int], pattern: str = BYTE_LEVEL) -> str:
    """A `tokenizers` definition that merges as the ranks say within each match of ``pattern``."""
    shown = byte_characters()
    word = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        [word[token[:cut]], word[token[cut:]]]
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    return json.dumps(
        {
            "version": "1.0",
            "added_tokens": [],
            "pre_tokenizer": {
                "type": "Sequence",
                "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False},
                    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
                ],
            },
            "model": {"type": "BPE", "vocab": {word[t]: r for t, r in ranks.items()}, "merges": merges, "ignore_merges": True},
        }
    )


@lru_cache(maxsize=1)
def _bytes_of(path: str) -> list[bytes]:
    """The bytes of each id."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode_ids(ids: bytes, table: list[bytes]) -> bytes:
    """The bytes that a row of unsigned 32-bit ids stands for."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_offsets(ids: bytes, table: list[bytes]) -> list[int]:
    """The first code point that each token touches; tokens inside one character share it."""
    numbers = np.frombuffer(ids, "<u4").tolist()
    raw = np.frombuffer(b"".join(table[i] for i in numbers), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    sizes = np.array([len(table[i]) for i in numbers], np.int64)
    return character[np.cumsum(sizes) - sizes].tolist()


def encode_column(docs: DataFrame, ranks_file: str, text: str | Column = "text", offsets: bool = False) -> Column:
    """A struct of ``ids`` (little-endian unsigned 32-bit) and, if asked for, ``offsets`` for every text.

    Null counts as empty and gives no ids. The rank file is read by the driver; its tokenizer goes along with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json(read_ranks(ranks_file)), ranks_file))
    table = docs.sparkSession.sparkContext.broadcast(_bytes_of(ranks_file)) if offsets else None
    kind = "struct<ids: binary, offsets: array<int>>" if offsets else "struct<ids: binary>"

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        ids = [x for at in range(0, len(texts), 256) for x in encoder(shared.value[0], REMEMBERED).encode(texts[at : at + 256].to_pylist())]
        fields = {"ids": pa.array(ids, pa.binary())}
        if table is not None:
            fields["offsets"] = pa.array([token_offsets(x, table.value) for x in ids], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    return encode(same_text(text))


def decode_column(docs: DataFrame, ranks_file: str, ids: str | Column) -> Column:
    """The decoded bytes of a column of ids; null stays null."""
    table = docs.sparkSession.sparkContext.broadcast(_bytes_of(ranks_file))

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([None if x is None else decode_ids(x, table.value) for x in rows.to_pylist()], pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)


@lru_cache(maxsize=1)
def _decimals() -> list[str]:
    """The numbers of 16 bits in decimal, written once per worker."""
    return [str(i) for i in range(1 << 16)]


def decimal_text(ids: bytes) -> str:
    """A row of unsigned 32-bit ids in decimal, joined by one space."""
    numbers = np.frombuffer(ids, "<u4")
    known = _decimals().__getitem__ if not len(numbers) or numbers.max() < 1 << 16 else str
    return " ".join(map(known, numbers.tolist()))


def decimal_ids(ids: str | Column) -> Column:
    """Ids in decimal, joined by one space."""

    @F.arrow_udf("string")
    def written(rows: pa.Array) -> pa.Array:
        return pa.array([decimal_text(x) for x in rows.to_pylist()], pa.string())

    return written(F.col(ids) if isinstance(ids, str) else ids)


__all__ = ["decimal_ids", "decode_column", "decode_ids", "encode_column", "read_ranks", "small_batches", "token_offsets", "tokenizer_json"]
