"""Typed readers. Every source is read with a declared schema, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MOVIE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The rating log: one row per rating event."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(path)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """The movie catalogue: one row per movie."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(path)


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``userId::movieId::rating::timestamp`` lines of landed rating files."""
    return spark.read.schema(RATING_LINES_SCHEMA).parquet(path)


def read_movie_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``movieId::title::genres`` lines of a catalogue release."""
    return spark.read.schema(MOVIE_LINES_SCHEMA).parquet(path)


def numbered(lines: DataFrame) -> DataFrame:
    """Adds ``line_no`` where it is missing: it rises down each file, with gaps, since files are read in parts."""
    if "line_no" in lines.columns:
        return lines
    return lines.withColumn("line_no", F.monotonically_increasing_id() + 1)


def text_lines(files: DataFrame) -> DataFrame:
    """``file_name`` and ``line`` of text files that Spark has opened, in batch or as a stream."""
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ``userId::movieId::rating::timestamp`` text files, as ``read_rating_lines`` gives them."""
    return numbered(text_lines(spark.read.text(path))).select("file_name", "line_no", "line")


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ``movieId::title::genres`` text files, as ``read_movie_lines`` gives them."""
    return read_rating_text(spark, path).select("line_no", "line")
