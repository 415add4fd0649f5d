"""How many tokens a text has, counted by compiled transducers instead of encoding it.

Two deterministic transducers stand for a byte-level tokenizer. The first reads the kind of each character and marks
where a new word begins. It has few states, so a stretch of text is a map from the state before it to the state after
it; the maps of all stretches are composed by a parallel prefix scan, and every stretch can then be read at once.

The second reads the bytes of a word. Its state holds, for each token that may still be growing, where that token is in
the vocabulary and the token before it; its transitions carry how many tokens the text has more (or fewer, when tokens
merge) after the byte. That is possible because a sequence of tokens is the tokenizer's own exactly if each two
neighbours are. Transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from functools import lru_cache
from struct import iter_unpack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.common import same_text
from reelstat.llm.tokens import byte_characters
from reelstat.llm.words import text_bytes

# Kinds of characters: a letter, a digit, another mark, an apostrophe before an ending of one or two letters ('s, 're),
# a space or other white space before a word, white space before more of it or the end, and a byte within a character.
LETTER, DIGIT, MARK, SHORT, LONG, SPACE, BREAK, GAP, INSIDE, END = range(10)
# States: after a finished word, in a run of letters, digits, marks or white space, after the space that begins a
# word, and before the last one or two letters of an ending.
DONE, LETTERS, DIGITS, MARKS, GAPS, BEGUN, ONE, TWO = range(8)
#: Endings that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Bytes whose state map is one step of the scan.
STRETCH = 64
#: Transitions that a worker keeps before it compiles anew; it bounds the memory.
KEPT = 1 << 19


def word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state by state and kind of character, and whether a word begins there."""
    after = np.zeros((8, 10), np.int8)
    begins = np.ones((8, 10), bool)
    for state in range(8):
        for kind, run in ((LETTER, LETTERS), (DIGIT, DIGITS), (MARK, MARKS), (GAP, GAPS)):
            after[state, kind] = run
            begins[state, kind] = state != run and (state != BEGUN or kind == GAP)
        for kind, left in ((SHORT, ONE), (LONG, TWO)):
            joined = state in (MARKS, BEGUN)
            after[state, kind], begins[state, kind] = (MARKS, False) if joined else (left, True)
        after[state, SPACE], after[state, BREAK], after[state, END] = BEGUN, DONE, DONE
        after[state, INSIDE], begins[state, INSIDE] = state, False
    after[ONE, LETTER], after[TWO, LETTER] = DONE, ONE
    begins[[ONE, TWO], LETTER] = False
    return after, begins


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character: letter, digit, white space (as GAP) or mark."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), MARK, np.int8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT)):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = GAP
    return kinds


def kinds_of_bytes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The kind of the character that begins at each byte, with regard to what follows it in its text."""
    known = character_kinds()
    kinds = known[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    more = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
    one, two, three = (more[lead + i] & 0x3F for i in (1, 2, 3))
    head = more[lead]
    code = np.where(head < 0xE0, (head & 0x1F) << 6 | one, np.where(head < 0xF0, (head & 0x0F) << 12 | one << 6 | two, (head & 7) << 18 | one << 12 | two << 6 | three))
    kinds[(data & 0xC0) == 0x80] = INSIDE
    kinds[lead] = known[code]
    gaps = np.flatnonzero(kinds == GAP)
    if len(gaps):
        size = 1 + (data[gaps] >= 0xC0) + (data[gaps] >= 0xE0)  # no white space has four bytes
        after = gaps + size
        text_end = bounds[np.searchsorted(bounds, gaps, "right")]
        last = (after < text_end) & (np.append(kinds, END)[after] != GAP)
        kinds[gaps[last]] = np.where(data[gaps[last]] == 32, SPACE, BREAK)
    for at in np.split(np.flatnonzero(data == 39), [0])[1:]:
        text_end = bounds[np.searchsorted(bounds, at, "right")]
        for ending in ENDINGS:
            fits = at + len(ending) < text_end
            for i, letter in enumerate(ending.encode(), 1):
                fits &= more[np.minimum(at + i, len(data))] == letter
            kinds[at[fits]] = SHORT if len(ending) == 1 else LONG
    return kinds


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of all texts begin."""
    after, begins = word_transducer()
    kinds = kinds_of_bytes(data, bounds)
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    padded = np.full((-(-len(data) // STRETCH), STRETCH), INSIDE, np.int8)
    padded.ravel()[: len(data)] = kinds
    fresh = np.zeros(padded.shape, bool)
    fresh.ravel()[: len(data)] = first[:-1]
    columns, fresh = padded.T.copy(), fresh.T.copy()
    following = np.zeros((16, 8), np.int8)
    following[:10] = after.T
    following = following.ravel()
    maps = np.tile(np.arange(8, dtype=np.int8), (len(padded), 1))
    for kind, new in zip(columns, fresh):
        maps[new] = DONE
        maps = following.take(maps + (kind * 8)[:, None])
    step = 1
    while step < len(maps):  # maps[i] covers stretches i - step + 1 to i, then twice as many
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.append(np.int8(DONE), maps[:-1, DONE])
    found = np.zeros(columns.shape, bool)
    for i, (kind, new) in enumerate(zip(columns, fresh)):
        state[new] = DONE
        found[i] = begins[state, kind]
        state = after[state, kind]
    return np.flatnonzero(found.T.ravel()[: len(data)])


class TokenTransducer:
    """The tokens of a word by its bytes; state 0 is the beginning of a word."""

    def __init__(self, tokenizer: Tokenizer, kept: int = KEPT):
        self._tokenize, self.kept = tokenizer.model.tokenize, kept
        byte = {c: i for i, c in enumerate(byte_characters())}
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self._name = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special}
        self._below: dict[int, int] = {}  # the vocabulary as a tree: node * 256 + byte to node
        self._token, self._grows = [-1], [True]
        for token, name in self._name.items():
            node = 0
            for character in name:
                self._grows[node] = True
                key = node * 256 + byte[character]
                node = self._below.setdefault(key, len(self._token))
                if node == len(self._token):
                    self._token.append(-1)
                    self._grows.append(False)
            self._token[node] = token
        self.forget()

    def forget(self) -> None:
        """Drop all compiled transitions."""
        start = array("i", (0, -1, 0)).tobytes()
        self._states, self._number, self._pairs = [start], {start: 0}, {}
        self._key = np.full(4 * self.kept, -1, np.int64)
        self._next, self._more, self.size = np.zeros(4 * self.kept, np.int32), np.zeros(4 * self.kept, np.int8), 0

    def _neighbours(self, before: int, token: int) -> bool:
        """Whether the tokenizer gives these two tokens for their joint text."""
        key = before << 32 | token
        found = self._pairs.get(key)
        if found is None:
            both = [token] if before < 0 else [before, token]
            found = [t.id for t in self._tokenize("".join(self._name[t] for t in both))] == both
            self._pairs[key] = found
        return found

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and the change in the number of tokens."""
        growing, last, more = [], None, 0
        for node, before, count in iter_unpack("3i", self._states[state]):
            child = self._below.get(node * 256 + byte)
            if child is None:
                continue
            token = self._token[child]
            if last is None and token >= 0 and self._neighbours(before, token):
                last, more = token, count + 1
            if self._grows[child]:
                growing += child, before, count
        for i in range(2, len(growing), 3):
            growing[i] -= more
        new = array("i", (*growing, 0, last, 0)).tobytes()
        number = self._number.setdefault(new, len(self._states))
        if number == len(self._states):
            self._states.append(new)
        return number, more

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is stored, or the free place for it."""
        mask = len(self._key) - 1
        slot = (keys * 0x9E3779B1 >> 7) & mask
        other = np.flatnonzero((self._key[slot] != keys) & (self._key[slot] >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) & mask
            at = slot[other]
            other = other[(self._key[at] != keys[other]) & (self._key[at] >= 0)]
        return slot

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of each word and the change in its number of tokens."""
        keys = states.astype(np.int64) * 256 + data
        slot = self._slots(keys)
        missing = self._key[slot] < 0
        if missing.any():
            new = np.unique(keys[missing])
            self._store(new, *np.array([self._compile(*divmod(key, 256)) for key in new.tolist()]).T)
            slot = self._slots(keys)
        return self._next[slot], self._more[slot]

    def _store(self, keys: np.ndarray, after: np.ndarray, more: np.ndarray) -> None:
        """Add transitions whose keys are not stored."""
        self.size += len(keys)
        if 2 * self.size > len(self._key):  # one batch needs more than is kept
            old = np.flatnonzero(self._key >= 0)
            keys, after, more = (np.append(a, b[old]) for a, b in ((keys, self._key), (after, self._next), (more, self._more)))
            room = 2 ** int(4 * self.size).bit_length()
            self._key, self._next, self._more = np.full(room, -1, np.int64), np.zeros(room, np.int32), np.zeros(room, np.int8)
        while len(keys):
            slot = self._slots(keys)
            self._key[slot] = keys  # of several keys for one free place the last stays
            kept = self._key[slot] == keys
            self._next[slot[kept]], self._more[slot[kept]] = after[kept], more[kept]
            keys, after, more = keys[~kept], after[~kept], more[~kept]

    def count(self, data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The number of tokens of each word; all words are read side by side."""
        if self.size > self.kept:
            self.forget()
        size = np.diff(np.append(start, len(data)))
        order = np.argsort(-size, kind="stable")
        at, reach = start[order], np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
        total, states = np.zeros(len(start), np.int32), np.zeros(len(start), np.int32)
        for i, active in enumerate(reach.tolist()):
            states, more = self.step(states[:active], data[at[:active] + i])
            total[:active] += more
        found = np.empty(len(start), np.int32)
        found[order] = total
        return found


class TokenCounter:
    """Counts the tokens that a byte-level tokenizer gives, special tokens in a text included."""

    def __init__(self, tokenizer: Tokenizer):
        spec = json.loads(tokenizer.to_str())
        step = spec["pre_tokenizer"]
        if spec["normalizer"] or step["type"] != "ByteLevel" or step["add_prefix_space"] or not step["use_regex"]:
            raise ValueError("only byte-level tokenizers with their usual words are supported")
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens must stand for their own characters alone")
        self._special = "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))
        self._tokens = TokenTransducer(tokenizer)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        texts, first = pc.fill_null(texts, ""), None
        if self._special and pc.any(pc.match_substring_regex(texts, self._special)).as_py():
            parts = pc.split_pattern_regex(texts, self._special)
            first, texts = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy())), parts.flatten()
        data, bounds = text_bytes(texts)
        start = word_starts(data, bounds)
        total = np.append(0, np.cumsum(self._tokens.count(data, start), dtype=np.int64))
        total = total[np.searchsorted(start, bounds)]
        return np.diff(total) if first is None else np.diff(total[first]) + np.diff(first) - 1


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """The worker's counter for a tokenizer file."""
    return TokenCounter(Tokenizer.from_file(path))


def token_count(tokenizer: str, text: str | Column = "text") -> Column:
    """The number of tokens of each text by the tokenizer file; null and empty texts have none."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        found = [counter(tokenizer).count(texts[at : at + 512]) for at in range(0, len(texts), 512)]
        return pa.array(np.concatenate(found) if found else [], pa.int64())

    return count(same_text(text))
