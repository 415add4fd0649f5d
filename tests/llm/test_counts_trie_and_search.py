"""Token counts against the tokenizer; the prefix trie and the lexical search against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelstat.llm import lexical_search, prefix_trie, token_counts
from reelstat.llm.jobs import tokenizer_path

DRAW = random.Random(11)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_token_counts(spark):
    """Made-up texts of pieces where words, endings, white space and special tokens meet."""
    parts = [*"aest'123½!é日😀\n\t", "'s", "'re", "'ll", "''", " ", "  ", "　", "the", "ing", "ER", "'S", "<|endoftext|>", "x" * 70]
    texts = ["".join(DRAW.choices(parts, k=DRAW.randint(0, 14))) for _ in range(3000)] + ["", None, "a" * 3000, " " * 500, "ab" * 5000 + "."]
    path = tokenizer_path("byte_bpe_50k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, count string")
    found = frame.withColumn("n", token_counts.token_count(path)).orderBy("id").collect()
    assert [r["n"] for r in found] == expected
    assert frame.limit(0).select(token_counts.token_count(path)).count() == 0


def test_token_counts_survive_forgetting():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    few = token_counts.TokenCounter(tokenizer)
    few._tokens = token_counts.TokenTransducer(tokenizer, kept=64)
    for _ in range(5):
        texts = ["".join(DRAW.choices("etaoinsh ", k=300)) for _ in range(20)]
        assert few.count(pa.array(texts)).tolist() == [len(tokenizer.encode(t).ids) for t in texts]


def brute_trie(conversations):
    """Every node's row from lists of (role, text) by conversation id."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    rows = set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("span", [4096, 3])
def test_prefix_trie(spark, monkeypatch, span):
    """Made-up chat turns: shared openings, copies, a long shared conversation and some without turns."""
    monkeypatch.setattr(prefix_trie, "SPAN", span)
    say = lambda: (DRAW.choice(["user", "system", ""]), DRAW.choice(["a", "bb", "", "ccc"]))
    made = {c: [say() for _ in range(DRAW.randint(1, 6))] for c in range(10, 90)}
    long = [say() for _ in range(30)]
    made |= {5: long, 7: long[:20], 200: long, 201: long[:25] + [("user", "other")], 202: long[:8], 203: made[20]}
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", 1)], "conv_id bigint, turn bigint, role string, text string, depth int")
    made |= {3: [], 400: []}
    ids = spark.createDataFrame([(3,), (400,), (10,), (None,)], "conv_id bigint")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    assert {tuple(r) for r in found} == brute_trie(made) and len(found) == len(brute_trie(made))


def test_prefix_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    only = prefix_trie.prefix_trie(none, spark.range(4, 6).withColumnRenamed("id", "conv_id")).collect()
    assert {tuple(r) for r in only} == brute_trie({4: [], 5: []})


def brute_search(docs, items, k):
    lower = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    terms = {d: Counter(lower(t)) for d, t in docs.items()}
    terms = {d: c for d, c in terms.items() if c}
    total, length = len(terms), sum(c.total() for c in terms.values())
    held = Counter(t for c in terms.values() for t in c)
    found = set()
    for item, text in items.items():
        scores = []
        for doc, own in terms.items():
            m = 75 + 25 * own.total() * total // length
            score = sum(
                times * math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                for t, times in Counter(lower(text)).items() if t in own
            )
            scores.append((-score, doc))
        found |= {(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return found


def test_lexical_search(spark, monkeypatch):
    """Made-up texts with ties, copies, very frequent terms, and null, empty and markless ones."""
    words = ["".join(DRAW.choices("abcdeÄ日9", k=DRAW.randint(1, 4))) for _ in range(300)]
    often = [DRAW.choice(words[:20]) for _ in range(50)]
    text = lambda n: DRAW.choice([" ", "-", "\n"]).join(DRAW.choice(words + often * 4) for _ in range(n))
    docs = {d: text(DRAW.randint(1, 60)) for d in DRAW.sample(range(100_000), 700)}
    docs |= {100_001: None, 100_002: "", 100_003: " ?!", 100_004: text(20_000)} | {d: docs[min(docs)] for d in range(200_000, 200_030)}
    items = {i: text(DRAW.randint(1, 25)) for i in range(40)} | {50: None, 51: "", 52: "nowhere", 53: words[0].upper() + " " + words[0]}
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs.items()], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items.items(), (1, items[1])], "item_id int, text string")  # a repeated row counts once
    expected = brute_search(docs, items, 20)
    assert {tuple(r) for r in lexical_search.best_matches(frame, asked).collect()} == expected
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 1500)
    monkeypatch.setattr(lexical_search, "HELD", 900)
    assert {tuple(r) for r in lexical_search.best_matches(frame, asked).collect()} == expected
    assert lexical_search.best_matches(frame.limit(0), asked).count() == 0
    assert lexical_search.best_matches(frame, asked.limit(0)).count() == 0


def test_weighted_sums_stay_exact():
    impact = np.full((2, 4096), 999_999, np.float32)
    assert lexical_search.product(np.array([0, 1]), np.array([1 << 33, 1]), impact)[0] == 999_999 * ((1 << 33) + 1)
