"""Shared helpers: tables of one run, documents as Arrow batches, and result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import new_work_dir, settings, sized_by_memory

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Run:
    """Tables that one call of an operator writes under the shared checkpoint folder.

    A written table cuts the lineage, outlives lost executors and is computed once. The shuffle files of
    each write are removed when it ends, so a job needs the disk of its largest step, not of all steps.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root = spark, new_work_dir(spark, label)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return the table read back."""
        path = f"{self.root}/{name}"
        with settings(self.spark, {CLEANUP: "true"}), sized_by_memory(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run has written and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small_batches(spark: SparkSession, rows: int = 2000):
    """Bounds what one Arrow batch of long texts holds."""
    return settings(spark, {ARROW_BYTES: str(8 << 20), ARROW_ROWS: str(rows)})


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def same_text(text: str | Column = "text") -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the rows that is kept for testing and never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
