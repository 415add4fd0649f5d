"""Words of whole Arrow columns as 64-bit hashes, computed on the text bytes with numpy.

A word is a run of bytes other than space and the control characters tab to carriage return. Two words are
taken as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _tables(lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of STEP and of its inverse."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
    powers = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(SLICE, s, np.uint64)])) for s in (STEP, inverse)]
    return values, powers[0], powers[1]


@dataclass
class Words:
    """The words of all texts of a batch, in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # byte bounds of the texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte bounds of its rows; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Words of every text; ``lower`` hashes A-Z as a-z, ``between`` marks the bytes that part words."""
    data, bounds = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = ~between[data]
    before = np.concatenate([[False], word[:-1]]) if len(data) else word
    start = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.concatenate([word[1:], [False]]) if len(data) else word
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    hashes = np.zeros(len(start), np.uint64)
    values, powers, inverse = _tables(lower)
    at = 0
    while at < len(start):  # slices that end between words keep the temporary arrays small
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + SLICE, "right")))
        part = values[data[base : end[to - 1]]]
        if len(part) <= SLICE:
            part *= powers[: len(part)]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part)])
            hashes[at:to] = (total[end[at:to] - base] - total[start[at:to] - base]) * inverse[start[at:to] - base]
        else:  # one word longer than a slice
            for i in range(0, len(part), SLICE):
                piece = part[i : i + SLICE]
                hashes[at] += (piece * powers[: len(piece)]).sum() * np.uint64(pow(int(STEP), i, 1 << 64))
        at = to
    hashes = mix(hashes + (end - start).astype(np.uint64))
    return Words(data, bounds, start, end, hashes, np.searchsorted(start, bounds))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words (runs over the ends of texts included)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, part, size = np.zeros(n, np.uint64), 0, hashes, 1
    while True:  # runs of 1, 2, 4, ... words, joined for the binary digits of length
        if length & size:
            total += part[done : done + n] * np.uint64(pow(int(STEP), done, 1 << 64))
            done += size
        if done == length:
            return mix(total)
        part = part[:-size] + part[size:] * np.uint64(pow(int(STEP), size, 1 << 64))
        size *= 2


def inside(words: Words, length: int) -> np.ndarray:
    """Of the runs of ``runs``: those that lie in one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(n) + length <= last
