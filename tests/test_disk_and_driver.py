"""What the library leaves on disk and in the driver while it works."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from reelstat.operators import preference
from reelstat.session import new_work_dir, settings, sized_by_memory
from reelstat.sources import TableStore
from reelstat.streaming import sinks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_table_that_compresses_well_is_not_broadcast_by_its_file_size(spark):
    path = new_work_dir(spark, "sizes")
    spark.range(0, 200_000, 1, 1).select("id", (F.col("id") % 3).alias("kind")).write.option("compression", "zstd").parquet(path)
    small, rows = spark.read.parquet(path), spark.range(5_000_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2m"}):
        assert "BroadcastHashJoin" in _plan(rows.join(small, "id"))
        with sized_by_memory(spark):
            assert "BroadcastHashJoin" not in _plan(rows.join(small, "id"))
        assert "BroadcastHashJoin" in _plan(rows.join(small, "id"))


def test_a_micro_batch_is_joined_by_size_in_memory(spark):
    factor = lambda: float(spark.conf.get("spark.sql.sources.fileCompressionFactor"))

    class Batch:
        sparkSession, seen = spark, []
        write = property(lambda self: self)
        mode = lambda self, how: self
        parquet = lambda self, path: self.seen.append((path, factor()))

    before = factor()
    sinks.write_batch(Batch(), 3, "/folder/")
    assert Batch.seen[0][0] == "/folder/batch_id=3" and Batch.seen[0][1] > before == factor()


def test_shuffled_rows_are_merged_into_partitions_that_fit_in_memory(spark):
    store = TableStore(spark, new_work_dir(spark, "parts"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}):
        saved = store.save("rows", spark.range(4_000_000).select(F.xxhash64("id").alias("id")).repartition("id"))
    assert len(saved.inputFiles()) > 1 and saved.count() == 4_000_000


def test_user_genre_preferences_are_not_shuffled_by_genre(spark):
    rows = spark.createDataFrame(
        [(1, 1, 4.0, 1), (1, 2, 2.0, 1), (2, 1, 5.0, 1), (2, 3, 3.0, 2)], "user_id long, movie_id long, rating double, w long"
    )
    keys = spark.createDataFrame([(1, "Drama", 1990), (2, None, 1991)], "movie_id long, genres string, release_year int")
    store = TableStore(spark, new_work_dir(spark, "preferences"))
    found = preference.user_genre_preference(preference.residual_stats(rows, keys, 3.4, persist=store.save))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in _plan(found.select("*"))
    assert {(r.user_id, r.genres) for r in found.collect()} == {(1, "Drama"), (1, None), (2, "Drama"), (2, None)}
