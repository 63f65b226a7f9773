"""Stored tables whose rows are replaced: one row per key, the best one seen so far.

Plain Parquet files cannot be changed, so whole partitions are written anew, and
only those that new rows fall into.  They are first written aside.  A job that
is stopped while it moves them into the table finds them there when it repeats
the batch, and never works from a table that is only half replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.sources.tables import read_written

NUMBER = StructType([StructField("number", LongType())])


def best_rows(rows: DataFrame, key: Sequence[str], rank: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one that is greatest in the ``rank`` columns.

    NULL is a key value of its own.  Copies are dropped map-side, before the shuffle."""
    rest = [c for c in rows.columns if c not in (*key, *rank)]
    best = rows.groupBy(*key).agg(F.max(F.struct(*rank, *rest)).alias("_best"))
    return best.select(*key, "_best.*").select(*rows.columns)


def replace_partitions(work_out: Callable[[], DataFrame], path: str, partition: str, aside: str, number: int) -> None:
    """Replace the partitions of the table at ``path`` that the rows of ``work_out`` fall into.

    ``number`` names the attempt: repeated with the same number, an interrupted
    replacement is completed from the rows kept under ``aside``.  A table that holds
    nothing yet has nothing to lose, and gets its rows directly.  Readers can miss a
    partition for the moment in which it is moved."""
    rows_path, done_path = f"{aside}/rows={number % 2}", f"{aside}/done={number % 2}"
    rows = work_out()
    spark = rows.sparkSession
    kept = rows
    begun = not read_written(spark, done_path, NUMBER).filter(F.col("number") == number).isEmpty()
    if begun or not read_written(spark, path, rows.schema).isEmpty():
        if not begun:
            rows.write.mode("overwrite").parquet(rows_path)
            spark.range(number, number + 1).toDF("number").write.mode("overwrite").parquet(done_path)
        kept = spark.read.schema(rows.schema).parquet(rows_path)
    kept.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def upsert_writer(path: str, aside: str, key: Sequence[str], rank: Sequence[str], partition: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that keeps one row per ``key`` in the table at ``path``.

    The best of several rows does not depend on the order in which they come, so
    neither a retried micro-batch nor another split of the stream changes the table.
    ``partition`` must follow from the key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return

        def merged() -> DataFrame:
            stored = read_written(batch.sparkSession, path, batch.schema).select(*batch.columns)
            touched = stored.join(batch.select(partition).distinct(), partition, "left_semi").select(*batch.columns)
            return best_rows(batch.unionByName(touched), key, rank)

        replace_partitions(merged, path, partition, aside, batch_id)

    return write
