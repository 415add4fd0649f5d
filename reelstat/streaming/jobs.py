"""Streaming jobs over the rating log and over landed rating files.

Every job reads its source with a declared schema, keeps its progress in a
checkpoint folder and writes through the idempotent batch sink, so it can be
stopped at any point and restarted. The jobs run with an available-now
trigger: they process what has landed and stop; run them on a schedule, or
with a processing-time trigger, to keep results current.

Aggregations keep their state in Spark's state store without a watermark,
because late ratings must still count in their own day or group; the state
is bounded by the number of groups (genres, users, user-days). It lies in
RocksDB, on the executors' disks, so it need not fit in their memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import is_valid_rating, utc_date
from reelstat.operators import additive, ingest
from reelstat.sources.tables import RATING_LINES_SCHEMA, RATINGS_SCHEMA, numbered, text_lines
from reelstat.streaming import sinks


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and writes its result."""

    checkpoint: str
    output: str
    quarantine: str | None = None


def read_stream(spark: SparkSession, source: str, schema, base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream; ``source`` is a folder or a glob of files, read in arrival order."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def rating_stream(spark: SparkSession, source: str, base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, RATINGS_SCHEMA, base_path, max_files_per_trigger)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _maintain(groups: DataFrame, keys: list[str], paths: StreamPaths) -> None:
    """Run an aggregation that writes its changed groups, then compact what it has written."""
    spark = groups.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        _run(groups, paths, lambda df, bid: sinks.write_batch(df, bid, paths.output))
    finally:
        spark.conf.set(STATE_STORE, before)
    sinks.compact(spark, paths.output, keys)


def _run(query_builder, paths: StreamPaths, handler, output_mode: str = "update") -> None:
    query = (
        query_builder.writeStream.outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def maintain_genre_profile(ratings: DataFrame, movie_keys: DataFrame, paths: StreamPaths) -> None:
    """Keep the mean rating and count per genre string current as ratings arrive.

    A stream-static join attaches genres (unknown movies fall into the NULL
    group). Each batch writes the genres whose totals changed.
    """
    valid = ratings.where(is_valid_rating())
    enriched = valid.join(movie_keys.select("movie_id", "genres"), "movie_id", "left")
    agg = enriched.groupBy("genres").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n"))
    _maintain(agg, ["genres"], paths)


def genre_profile_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = sinks.read_latest(spark, paths.output, ["genres"])
    return latest.select("genres", (F.col("rating_sum") / F.col("n")).alias("mean_rating"), F.col("n").cast("long").alias("n"))


def maintain_daily_counts(ratings: DataFrame, paths: StreamPaths) -> None:
    """Keep per-day rating counts, means and distinct raters current, late rows included.

    State is kept per (day, user) so that distinct users stay exact; there is
    no watermark, so a rating arriving years late still updates its own day.
    """
    valid = ratings.where(is_valid_rating() & F.col("rated_at").isNotNull())
    per_user_day = valid.withColumn("day", utc_date("rated_at")).groupBy("day", "user_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n")
    )
    _maintain(per_user_day, ["day", "user_id"], paths)


def daily_counts_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = sinks.read_latest(spark, paths.output, ["day", "user_id"])
    return latest.groupBy("day").agg(
        F.sum("n").cast("long").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n")).alias("mean_rating"),
        F.count(F.lit(1)).cast("long").alias("n_users"),
    )


def maintain_user_activity(ratings: DataFrame, paths: StreamPaths, active_min: int = 200) -> None:
    """Keep per-user counts, mean rating and first/last rating time current."""
    valid = ratings.where(is_valid_rating())
    agg = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    _maintain(agg, ["user_id"], paths)


def user_activity_result(spark: SparkSession, paths: StreamPaths, active_min: int = 200) -> DataFrame:
    latest = sinks.read_latest(spark, paths.output, ["user_id"])
    return latest.select(
        "user_id",
        F.col("n_ratings").cast("long").alias("n_ratings"),
        (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"),
        "first_rated_at",
        "last_rated_at",
        (F.col("n_ratings") > active_min).alias("is_active"),
    )


def ingest_rating_files(spark: SparkSession, landing: str, paths: StreamPaths, max_files_per_trigger: int = 1, text: bool = False) -> None:
    """Parse landed rating-line files as they arrive into a typed table and a quarantine.

    Each micro-batch parses its lines with the same rules as the batch loader
    and appends valid rows to ``paths.output`` and rejected lines, with their
    reason, to ``paths.quarantine``, both through the idempotent batch sink.
    The files are parquet tables of lines or, with ``text``, plain text files.
    """
    if text:
        lines = text_lines(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(landing))
    else:
        lines = read_stream(spark, landing, RATING_LINES_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_rating_lines(numbered(batch)).persist()
        try:
            sinks.write_batch(ingest.loaded_ratings(parsed), batch_id, paths.output)
            sinks.write_batch(ingest.rejected_lines(parsed), batch_id, paths.quarantine)
        finally:
            parsed.unpersist()

    _run(lines, paths, handle, output_mode="append")


def monitor_model(spark: SparkSession, landing: str, model: additive.AdditiveModel, paths: StreamPaths, max_files_per_trigger: int = 1) -> None:
    """Keep the error of a fixed model on newly landed ratings current, by month of rating time.

    Each micro-batch writes the sums of its own ratings per month, so a late rating still counts in its month and
    neither the order nor the grouping of files matters. Rejected lines go to ``paths.quarantine``.
    """
    lines = read_stream(spark, landing, RATING_LINES_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_rating_lines(batch).persist()
        try:
            sinks.write_batch(ingest.rejected_lines(parsed), batch_id, paths.quarantine)
            loaded = ingest.loaded_ratings(parsed).select("user_id", "movie_id", "rating", F.trunc(utc_date("rated_at"), "month").alias("month"))
            error = F.col("rating") - F.col("prediction")
            scored = additive.predict(loaded, model).select("month", F.lit(0).alias("n_ratings"), F.lit(1).alias("n_scored"), error.alias("error"))
            every = loaded.select("month", F.lit(1).alias("n_ratings"), F.lit(0).alias("n_scored"), F.lit(0.0).alias("error"))
            sums = every.unionByName(scored).groupBy("month").agg(
                F.sum("n_ratings").alias("n_ratings"), F.sum("n_scored").alias("n_scored"),
                F.sum("error").alias("error"), F.sum(F.col("error") * F.col("error")).alias("squared_error"),
            )
            sinks.write_batch(sums, batch_id, paths.output)
        finally:
            parsed.unpersist()

    _run(lines, paths, handle, output_mode="append")


def monitored_errors(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Ratings, scored ratings, RMSE and mean error per month; the errors are NULL where nothing could be scored."""
    schema = "month date, n_ratings bigint, n_scored bigint, error double, squared_error double, batch_id bigint"
    months = sinks.read_all(spark, paths.output, schema).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("n_ratings", "n_scored", "error", "squared_error")]
    )
    n = F.nullif(F.col("n_scored"), F.lit(0))
    return months.select(
        "month", "n_ratings", "n_scored", F.sqrt(F.col("squared_error") / n).alias("rmse"), (F.col("error") / n).alias("mean_error")
    )


LOADED_SCHEMA = "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp"
REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def ingested_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return sinks.read_all(spark, paths.output, LOADED_SCHEMA + ", batch_id bigint")


def quarantined_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return sinks.read_all(spark, paths.quarantine, REJECTED_SCHEMA + ", batch_id bigint")
