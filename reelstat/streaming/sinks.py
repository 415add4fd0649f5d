"""An idempotent, exactly-once sink for streaming micro-batches.

Each micro-batch writes its rows to its own folder ``batch_id=<n>`` with
overwrite, so replaying a batch after a restart rewrites the same folder
instead of adding rows. Together with the query's checkpoint (the durable
record of which input was processed) no row is lost or repeated.

For maintained aggregates the batch holds only the groups that changed,
each with its full running value; readers take the latest version of every
group. Each batch therefore writes only what changed, not the whole result.
From time to time a snapshot takes one version of every group out of this
update log, and readers skip the batches before it. Those batches stay in
place, for the store's own retention rule to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.session import sized_by_memory


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to its own partition folder, replacing an earlier attempt.

    Each batch joins anew with the tables it needs, so only those that are small in memory are sent through the driver.
    """
    with sized_by_memory(df.sparkSession):
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def read_all(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row written by every batch (the ``batch_id`` column is dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop("batch_id")


def _snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch that the newest complete snapshot covers, and its folder; -1 and None without one."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_snapshots")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [s.getPath() for s in files.listStatus(folder)] if files.exists(folder) else []
    done = [p for p in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max(((int(p.getName().split("-")[1]), p.toString()) for p in done), default=(-1, None))


def _latest(spark: SparkSession, path: str, keys: Sequence[str], snapshot: tuple[int, str | None]) -> DataFrame:
    """The newest version of each group, with its ``batch_id``, from the snapshot and the batches after it."""
    df = spark.read.parquet(path)
    covered, folder = snapshot
    if folder:
        df = df.where(F.col("batch_id") > covered).unionByName(spark.read.parquet(folder))
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("__rk", F.row_number().over(latest)).where(F.col("__rk") == 1).drop("__rk")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of each group written to an update log."""
    return _latest(spark, path, keys, _snapshot(spark, path)).drop("batch_id")


def compact(spark: SparkSession, path: str, keys: Sequence[str], after: int = 50) -> bool:
    """Write a snapshot once ``after`` batches have come since the last one; call it between runs of the stream."""
    snapshot = _snapshot(spark, path)
    newest = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if newest is None or newest - snapshot[0] < after:
        return False
    _latest(spark, path, keys, snapshot).write.parquet(f"{path.rstrip('/')}/_snapshots/upto-{newest}-{uuid.uuid4().hex[:12]}")
    return True
