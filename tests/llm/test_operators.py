"""Text-corpus operators against brute force on small made-up tables with odd rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelstat.llm import byte_bpe, hnsw, language, order_minhash, packing, quality, sharding, similarity_join, substring_dedup, token_files
from reelstat.llm.jobs import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(1, 6))) for _ in range(400)]


def words(n):
    return [DRAW.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null, long and one-word ones."""
    passage, base = words(70), words(200)
    found = [None, None, "", " \n\t ", "One", "one", "a b", "Ünï cödé 日本 😀 " * 3, "x" * 5000, " ".join(words(9000))]
    found += [" ".join(base), " ".join(base), "\n".join(base).upper()]
    for i in range(60):
        changed = base[:]
        for _ in range(i % 5):
            changed[DRAW.randrange(200)] = DRAW.choice(VOCABULARY)
        found.append(" ".join(changed))
    for _ in range(25):
        own = words(DRAW.randint(1, 120))
        at = DRAW.randrange(len(own))
        found.append(" ".join(own[:at] + passage[DRAW.randrange(15) :] + own[at:]))
    found += [" ".join(words(60) * 3)]
    return dict(zip(DRAW.sample(range(10_000), len(found)), found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, 2) for i, t in texts.items()]
    schema = "doc_id bigint, text string, chunk string, n_words int, shard int"  # names that operators use too
    return spark.createDataFrame(rows, schema).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_passages(docs, none, texts):
    first, expected = {}, {}
    split = {d: WORD.findall(t or "") for d, t in texts.items()}
    for d in sorted(texts):
        for i in range(len(split[d]) - 49):
            first.setdefault(tuple(split[d][i : i + 50]), d)
    for d, own in split.items():
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] < d for j in range(i, i + 50)}
        expected[d] = (len(own), len(gone), [w for j, w in enumerate(own) if j not in gone])
    assert sum(e[1] for e in expected.values()) > 1000
    found = substring_dedup.remove_repeats(docs, chunk_bytes=20_000)
    assert set(found.columns) == set(docs.columns) | {"n_removed"}
    for r in found.collect():
        assert (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) == expected[r["doc_id"]]
        assert r["n_removed"] or r["text"] == texts[r["doc_id"]]
    assert substring_dedup.remove_repeats(none).count() == 0


def components(ids, linked):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("percent, n, paired, block", [(90, 3, 40, 500), (80, 5, 3, 7)])
def test_similar_documents(docs, none, texts, monkeypatch, percent, n, paired, block):
    monkeypatch.setattr(similarity_join, "PAIRED", paired)
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    sets = {}
    for d, t in texts.items():
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()
    ids = sorted(texts)
    alike = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    expected = components(ids, [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if alike(a, b)])
    assert len(set(expected.values())) < len(ids) - 20
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_documents(docs, percent, n).collect()}
    assert found == {d: (len(sets[d]), expected[d]) for d in ids}
    assert similarity_join.similar_documents(none).count() == 0
    with pytest.raises(ValueError):
        similarity_join.similar_documents(docs, percent=60)


def test_shards(docs, none, texts):
    found = sharding.shard_documents(docs, 4).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    size = Counter()
    for s in range(4):
        rows = [r for r in found if r["shard"] == s]
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        size[s] = sum(len((r["text"] or "").encode()) + 8 for r in rows)
    largest = max(len((t or "").encode()) + 8 for t in texts.values())
    assert max(size.values()) - min(size.values()) <= 2 * largest
    assert sharding.shard_documents(none, 4).count() == 0


def test_equal_texts_share_a_shard(spark):
    """Made-up groups of four equal texts, null and empty ones among them."""
    rows = [(i, f"text {i // 4} " + "x" * (i // 4 % 90)) for i in range(4000)] + [(4000, None), (4001, ""), (4002, None)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 24).collect()
    of = {}
    for r in found:
        of.setdefault(r["text"] or "", set()).add(r["shard"])
    assert len(of) == 1001 and all(len(s) == 1 for s in of.values())
    size = Counter()
    for r in found:
        size[r["shard"]] += len(r["text"] or "") + 8
    assert max(size.values()) - min(size.values()) <= 2 * 4 * 110  # each end of a shard is off by half a group at most


def test_shards_of_one_text_are_even(spark):
    same = spark.range(3000).selectExpr("id as doc_id", "'the same text' as text")
    sizes = [r["count"] for r in sharding.shard_documents(same, 7).groupBy("shard").count().collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 3


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(1500, 12)).astype(np.float32)
    rows[100:400] = rows[100]  # a common vector
    table = [(i, v.tolist()) for i, v in enumerate(rows)]
    table += [(2000, None), (2001, [0.0] * 12), (2002, [math.nan] * 12), (2003, [None] + [1.0] * 11), (2004, [math.inf] + [1.0] * 11)]
    frame = spark.createDataFrame(table, "vec_id bigint, embedding array<float>")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    run = hnsw.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 50):
        score = np.round(unit @ unit[q], 9)
        score[q] = -9
        best = np.lexsort((np.arange(1500), -score))[:5].tolist()
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in run if r["query_id"] == q)
        assert [r[0] for r in found] == [1, 2, 3, 4, 5] and [r[2] for r in found] == pytest.approx(score[[r[1] for r in found]], abs=1e-8)
        hits += len(set(best) & {r[1] for r in found})
    assert hits >= 0.95 * 150 and len(run) == 150
    few = frame.where("vec_id in (1, 2, 2001)")
    assert [(r["query_id"], r["vec_id"]) for r in hnsw.nearest(few, few).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert hnsw.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_languages(spark):
    """Two invented languages told apart by their letters."""
    make = lambda letters, n: " ".join("".join(DRAW.choices(letters, k=4)) for _ in range(n))
    known = [(make("aeioubdg", 40), "a") for _ in range(60)] + [(make("kzxwyrsä", 40), "b") for _ in range(60)] + [(None, "a"), ("zzz", None)]
    frame = spark.createDataFrame(known, "text string, lang string")
    models = language.fit(frame)
    asked = [(make("aeioubdg", 5), "a"), (make("kzxwyrsä", 5).upper(), "b"), ("", "und"), (None, "und"), ("12 !?", "und")]
    new = spark.createDataFrame([(t, e, 1) for t, e in asked], "text string, expected string, lang int")
    rows = new.withColumn("found", language.predict(new, models)).collect()
    assert all(r["found"]["lang"] == r["expected"] and 0 <= r["found"]["score"] <= 1 for r in rows)
    assert [r["found"]["accepted"] for r in rows] == [True, True, False, False, False]
    strange = spark.createDataFrame([("日本語文字列 " * 50,)], "text string")
    assert not strange.select(language.predict(strange, models)["accepted"]).first()[0]
    assert language.fit(frame.limit(0)) is None
    assert new.select(language.predict(new, None)["lang"].alias("l")).distinct().first()["l"] == "und"


def test_every_language_is_learned_from_a_single_text(spark):
    """Made-up corpora with one labelled text each."""
    for i in range(12):
        one = spark.createDataFrame([("".join(DRAW.choices("abcdef ", k=60)), f"l{i}"), ("12", "digits")], "text string, lang string")
        assert language.fit(one).languages == [f"l{i}"]


def test_kneser_ney_probabilities_sum_to_one():
    counted = Counter(k for k in language.ngrams(pa.array(["   abab abba ab"]))[0].tolist())
    keys = np.array(sorted(counted), np.uint64)
    models = language.kneser_ney(["x"], keys, np.array([[counted[int(k)]] for k in keys]))
    context = (keys[3] >> np.uint64(16)) << np.uint64(16)
    every = context | np.arange(65536, dtype=np.uint64)
    assert np.exp(models.log_probability(every).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_quality(spark):
    """Made-up good prose and shouted or symbol-ridden junk, held out from the fit."""
    good = [" ".join(words(80)) + "." for _ in range(400)]
    bad = [" ".join(w.upper() + "!!" for w in words(60)) for _ in range(100)] + [" ".join(w + "***" for w in words(60)) for _ in range(100)]
    rows = [(t, y, i % 4) for y, part in ((1, good), (0, bad)) for i, t in enumerate(part)] + [("", None, 0), (None, 1, 0)]
    frame = spark.createDataFrame(rows, "text string, label int, part int").withColumn("statistics", quality.statistics_column()).cache()
    model = quality.fit(frame.where("part > 0"))
    scored = frame.where("part = 0").withColumn("score", quality.score(frame, model, "statistics")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert min(r["score"] for r in scored if r["label"] == 1 and r["text"]) > max(r["score"] for r in scored if r["label"] == 0)
    assert quality.fit(frame.limit(0)) is None


def test_isotonic_is_the_nearest_rising_curve():
    score, share = quality.isotonic(np.arange(5.0), np.array([1.0, 0, 1, 0, 1]), np.ones(5))
    assert score.tolist() == [1.5, 4] and share.tolist() == [0.5, 1]


def test_token_files(docs, none, texts, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, str(tmp_path / "a"), path, length=128, rows=4)
    found = {r["doc_id"]: r for r in token_files.read_token_files(files, str(tmp_path / "a")).collect()}
    start = 0
    for d in sorted(texts):
        ids = [*plain.encode(texts[d] or "", add_special_tokens=False).ids, 2]
        assert (found[d]["start"], found[d]["n_tokens"], found[d]["ids"]) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    reader = token_files.read_sequences(files.orderBy("first_id").first()["file"])
    ids, mask = token_files.sequence(reader, 5, 4)
    assert len(ids) == len(mask) == 128 and not ids.flags.owndata
    empty = token_files.write_token_files(none, str(tmp_path / "b"), path)
    assert token_files.read_token_files(empty, str(tmp_path / "b")).count() == 0


def test_packing(docs, none, texts):
    path = tokenizer_path("word_bpe_49k.json")
    plain, size = Tokenizer.from_file(path), 512
    pieces = packing.pack_documents(docs, path, size=size, open_windows=4).collect()
    for d, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == d)
        assert b"".join(x for _, x in own) == ids and [s * 4 for s, _ in own] == [0, *np.cumsum([len(x) for _, x in own])[:-1]]
    filled = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= size and sum(filled.values()) > 0.95 * size * (len(filled) - 4)
    again = packing.pack_documents(docs, path, size=size, open_windows=4).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, pieces))
    assert packing.pack_documents(none, path).count() == 0


def test_fingerprints(spark, docs, none, texts):
    found = order_minhash.with_fingerprint(docs, "own").collect()
    by_text = {}
    for r in found:
        assert by_text.setdefault(r["text"] or "", r["own"]) == r["own"]
    base = words(300)
    rows = [(" ".join(base), " ".join(base[:-20] + words(20)), " ".join(base[150:] + base[:150]), " ".join(words(300)))]
    frame = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for c in "abcd":
        frame = order_minhash.with_fingerprint(frame, f"f{c}", c)
    same, edited, moved, other = frame.select(*[order_minhash.likeness("fa", f"f{c}") for c in "abcd"]).first()
    assert same == 1 and edited > moved > other
    assert order_minhash.with_fingerprint(none, "own").count() == 0


def test_byte_bpe_round_trip(docs, none, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.BYTE_LEVEL, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    coded = docs.withColumn("coded", byte_bpe.encode_column(docs, path, offsets=True))
    for r in coded.withColumn("back", byte_bpe.decode_column(docs, path, "coded.ids")).collect():
        text = texts[r["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        assert r["coded"]["ids"] == np.array(ids, "<u4").tobytes() and bytes(r["back"]) == text.encode()
        assert r["coded"]["offsets"] == (plain.decode_with_offsets(ids)[1] if ids else [])
    assert none.select(byte_bpe.encode_column(none, path)).count() == 0
    assert byte_bpe.decimal_text(np.array([7, 65535, 65536], "<u4").tobytes()) == "7 65535 65536"
    assert byte_bpe.decimal_text(b"") == ""
