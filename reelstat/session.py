"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Times its size on disk that a written table takes as joined rows; columns of ids and counts compress well.
MEMORY_PER_FILE = 10


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def sized_by_memory(spark: SparkSession):
    """Joins planned inside the block broadcast a table by what it takes in memory, not by the size of its compressed files.

    A broadcast is built in the driver, which would otherwise hold many times ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return settings(spark, {"spark.sql.sources.fileCompressionFactor": str(float(MEMORY_PER_FILE))})


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "reelstat") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI, UTC."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must
    be visible to every executor. Only a local session without one gets a
    fresh temporary folder, because a machine-local folder would not survive
    the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelstat jobs")
    folder = tempfile.mkdtemp(prefix="reelstat-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the checkpoint root for the tables of one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/reelstat-{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
