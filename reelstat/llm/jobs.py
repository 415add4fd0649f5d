"""Runs the operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import byte_bpe, hnsw, language, lexical_search, order_minhash, packing, quality, sharding, similarity_join, substring_dedup
from reelstat.llm import token_counts, token_files
from reelstat.llm.common import Run, held_out, same_text, small_batches
from reelstat.llm.edited import edited_text, with_next
from reelstat.session import new_work_dir, table_path

#: A text is kept when its score is at least this.
GOOD = 0.3
#: Tokens that a model reads at once.
CONTEXT = 1024


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def scored_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` for every document, learned from the labels of those not held out."""
    with small_batches(docs.sparkSession, 500):
        measured = docs.select("doc_id", held_out().alias("held_out"), quality.statistics_column().alias("statistics"))
        measured = Run(docs.sparkSession, "quality").save("statistics", measured)
    known = measured.where("not held_out").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return measured.select("doc_id", "held_out", quality.score(docs, quality.fit(known), "statistics").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 1 in `predicted` marks those worth keeping."""
    scores = scored_quality(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    shards = sharding.shard_documents(documents(spark, data_dir).select("doc_id", "text"), 24)
    text = same_text()
    return shards.select(
        "doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return hnsw.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    kept = substring_dedup.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(same_text(), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = documents(spark, data_dir)
    models = language.fit(docs.where(~held_out()))
    with small_batches(spark):
        found = docs.select("doc_id", held_out().alias("held_out"), language.predict(docs, models).alias("found"))
        found = Run(spark, "language").save("found", found)
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as Arrow files and describes each document from them."""
    folder = new_work_dir(spark, "tokens")
    files = token_files.write_token_files(documents(spark, data_dir), folder, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return described_pieces(packing.pack_documents(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json")))


def described_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones, and how alike they are."""
    docs = documents(spark, data_dir).select("doc_id", same_text().alias("text"))
    pairs = with_next(order_minhash.with_fingerprint(docs, "own"), ["text", "own"])
    pairs = pairs.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited_text("text", "next_text").alias("edited"), "own", "next_own")
    pairs = order_minhash.with_fingerprint(pairs, "changed", "edited")
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        order_minhash.written("own").alias("fingerprint"), order_minhash.written("changed").alias("edited_fingerprint"),
        order_minhash.likeness("own", "changed").alias("near_edited"), order_minhash.likeness("own", "next_own").alias("near_next"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents by a rank file, and what they decode to."""
    docs, ranks = documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken")
    with small_batches(spark):
        coded = docs.select("doc_id", byte_bpe.encode_column(docs, ranks)["ids"].alias("ids"))
        out = coded.select(
            "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2(byte_bpe.decimal_ids("ids").cast("binary"), 256).alias("ids_sha256"),
            F.sha2(byte_bpe.decode_column(docs, ranks, "ids"), 256).alias("decoded_sha256"),
        )
        return Run(spark, "byte-bpe").save("digests", out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by shared three-word shingles."""
    return similarity_join.similar_documents(documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document; `over_limit` marks those that a model cannot read at once."""
    docs = documents(spark, data_dir)
    with small_batches(spark):
        counted = docs.select(
            "doc_id", F.octet_length(same_text()).cast("long").alias("n_bytes"),
            token_counts.token_count(tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
        )
        counted = Run(spark, "token-counts").save("counts", counted)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to find leaked test questions."""
    return lexical_search.best_matches(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
