"""Prepares a corpus for training: from raw documents to packed token sequences.

Documents in an unknown language go, then those of low quality, then near copies but one of each group; passages
that an earlier document holds are cut, and what is left is packed. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import jobs, language, packing, similarity_join, substring_dedup
from reelstat.llm.common import Run, free_name, held_out, small_batches
from reelstat.session import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text reads like one of the corpus's languages."""
    found = free_name(docs, "found")
    models = language.fit(docs.where(~held_out()))
    known = docs.withColumn(found, language.predict(docs, models)).where(F.col(f"{found}.accepted")).select(docs.columns)
    with small_batches(spark, 500):
        return Run(spark, "language").save("known", known)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = jobs.scored_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.join(scores.where(F.col("score") >= jobs.GOOD).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; texts without words stay."""
    groups = similarity_join.similar_documents(docs, percent=80, n=5)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one holds; those left empty go."""
    own = [c for c in docs.columns if c.lower() in ("n_words", "n_removed")]  # the operator counts under these names
    names = {c: free_name(docs, f"{c}_given") for c in own}
    kept = substring_dedup.remove_repeats(docs.withColumnsRenamed(names)).where("n_removed = 0 or n_removed < n_words")
    kept = kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return kept.drop("n_words", "n_removed").withColumnsRenamed({new: c for c, new in names.items()}).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, tables = jobs.documents(spark, data_dir), Run(spark, "pipeline")
    for name, stage in STAGES:
        docs = tables.save(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
