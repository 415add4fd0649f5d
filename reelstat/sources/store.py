"""A folder of parquet tables written by one run.

Intermediate results that several later steps read (the split, the resample
membership, fitted effect tables) are written once and read back. Writing
cuts the lineage, survives the loss of executors, and gives the planner the
real size of small tables so that it can broadcast them when they fit under
``spark.sql.autoBroadcastJoinThreshold`` and shuffle them otherwise.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstat.session import settings, sized_by_memory

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Bytes of the source files for each partition of a shuffle; their rows take some ten times as much when they are sorted.
SHUFFLED_BYTES = 8 << 20
#: Adaptive execution merges and splits partitions by their compressed bytes. At its default of 64 MB a partition holds so many
#: ratings that every sort spills.
PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLED_BYTES),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * SHUFFLED_BYTES),
}


class TableStore:
    """Writes named tables under one folder; saving a name again writes a new version and leaves the old one readable."""

    def __init__(self, spark: SparkSession, root: str, source_bytes: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}
        self._partitions = source_bytes // SHUFFLED_BYTES

    def path(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_./-]+", name):
            raise ValueError(f"bad table name {name!r}")
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back."""
        path = f"{self.path(name)}/{uuid.uuid4().hex[:12]}"
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        # Adaptive execution merges partitions that turn out small, but can't cut those that don't fit in memory.
        partitions = max(self._partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        with sized_by_memory(self.spark), settings(self.spark, PARTITIONS | {INITIAL_PARTITIONS: str(partitions)}):
            writer.parquet(path)
        self._written[name] = path
        return self.spark.read.parquet(path)

    def saved_path(self, name: str) -> str:
        """Where the table saved last under ``name`` lies."""
        return self._written[name]

    def has(self, name: str) -> bool:
        return name in self._written

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._written.get(name, self.path(name)))
