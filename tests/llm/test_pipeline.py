"""The stages of the corpus pipeline on small tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstat.llm import jobs

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def docs(spark):
    """Real documents with two more columns, whose names a stage uses too."""
    return jobs.documents(spark, DATA).withColumns({"n_words": F.lit("own"), "found": F.col("doc_id")}).cache()


def test_stages(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, DATA).cache()
        assert kept.columns == docs.columns, name
        assert kept.join(before, "doc_id", "left_anti").isEmpty()
        if name in ("quality", "near duplicates"):  # these documents are all in known languages
            assert kept.count() < before.count()
        if name != "repeated passages":
            assert kept.exceptAll(before).isEmpty()
    assert kept.where("n_words <> 'own' or found <> doc_id or n_chars <> char_length(text)").isEmpty()
    pieces = corpus_pipeline.packed(spark, kept, DATA)
    assert pieces.select("doc_id").distinct().count() == kept.count()
    assert corpus_pipeline.run(spark, DATA).agg(F.sum("length")).first() == pieces.agg(F.sum("length")).first()


def test_language_stage(spark):
    """Made-up prose of one language, and a text in another script."""
    draw = random.Random(1)
    prose = [(i, " ".join("".join(draw.choices("aeioubdg", k=4)) for _ in range(40)), "x") for i in range(80)]
    table = spark.createDataFrame(prose + [(900, "日本語文字列 " * 50, None), (901, None, None), (902, "", "x")], "doc_id bigint, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, table, "").collect()} == set(range(80))


def test_near_copies_and_repeats(spark):
    """Made-up texts: near copies leave the smallest id, a shared passage stays in the first document alone."""
    draw = random.Random(2)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]
    base, passage, own = words(200), words(60), words(30)
    rows = [(1, base), (2, base[:-1] + ["end"]), (3, words(200)), (4, passage), (5, own + passage), (6, passage[:55]), (7, []), (8, None)]
    table = spark.createDataFrame([(i, None if t is None else " ".join(t), 0) for i, t in rows], "doc_id bigint, text string, n_chars int")
    left = corpus_pipeline.one_of_each(spark, table, "")
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3, 4, 5, 7, 8]
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeats(spark, table, "").collect()}
    assert set(cut) == {1, 2, 3, 4, 5, 7, 8} and cut[5] == " ".join(own) and cut[4] == " ".join(passage) and cut[2] == "end"
