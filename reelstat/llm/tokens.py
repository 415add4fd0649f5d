"""Token ids of whole texts with the `tokenizers` library, each distinct word encoded once.

Byte-level BPE never joins two words that white space separates, nor letters and the mark after them, so a
text's ids are its words' ids in a row.
A worker remembers the ids of the words it has met, up to a limit that bounds its memory.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Split pattern of the byte-level pre-tokenizer when it brings no pattern of its own.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run of Latin letters ends at white space or one of these marks; any other word reaches to the next white space.
WORD = re.compile(rf"[{SPACES}]*(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[{SPACES}.,;:!?*$%&#|)]|\Z)|[^{SPACES}]+)|[{SPACES}]+")
#: A worker remembers this many new words before it forgets the ones that it has not met again.
REMEMBERED = 300_000
#: Longer words are encoded each time, so that the memory of a worker stays bounded.
LONGEST = 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _Remembered(dict):
    """Results of a function for the words met lately: of ``limit`` new ones and as many before them."""

    def __init__(self, function: Callable[[str], bytes], limit: int):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if len(key) <= LONGEST:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class WordEncoder:
    """Encodes texts as the given tokenizer does; strings of special tokens count as ordinary text."""

    def __init__(self, tokenizer: Tokenizer, remembered: int = REMEMBERED):
        spec = json.loads(tokenizer.to_str())
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        if steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"] or len(steps) > 2:
            raise ValueError("only byte-level tokenizers without a prefix space are supported")
        if len(steps) == 2 and not (steps[0]["type"] == "Split" and "Regex" in steps[0]["pattern"]):
            raise ValueError("a byte-level tokenizer may have one split pattern besides")
        self._pieces = regex.compile(steps[0]["pattern"]["Regex"] if len(steps) == 2 else BYTE_LEVEL).findall
        self._tokenize = tokenizer.model.tokenize
        self._normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else None
        printable = bytes(range(33, 127)).decode()
        self._lowers = self._normal is not None and self._normal(printable) == printable.lower()
        self._characters = dict(enumerate(byte_characters()))
        self._words = _Remembered(self._word, remembered)

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only the space has another character
            mapped = piece.replace(" ", self._characters[32])
        else:
            mapped = piece.encode("utf-8", "replace").decode("latin-1").translate(self._characters)
        return array("I", [t.id for t in self._tokenize(mapped)]).tobytes()

    def _word(self, word: str) -> bytes:
        if self._lowers and word.isascii() and word.isprintable():
            word = word.lower()
        elif self._normal is not None:
            word = self._normal(word)
        return b"".join(map(self._piece, self._pieces(word)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        known = self._words.__getitem__
        return [b"".join(map(known, WORD.findall(t))) for t in texts]


@lru_cache(maxsize=1)
def encoder(source: str, remembered: int = REMEMBERED) -> WordEncoder:
    """The worker's encoder for a tokenizer file, or for a tokenizer's JSON text."""
    return WordEncoder(Tokenizer.from_str(source) if source.startswith("{") else Tokenizer.from_file(source), remembered)
