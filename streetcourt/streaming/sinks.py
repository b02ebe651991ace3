"""Idempotent ``foreachBatch`` writers.

A micro-batch can run twice when a query restarts after writing its output but before
recording the batch as done.  Each writer therefore records the batch id with its
output.  Streaming batch ids only grow, so the snapshot writers compare with the newest
commit's id (one small read per batch) and do nothing for an id already committed.
Streams that only append rows need no writer: Spark's own file sink takes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcourt.sources.versioned import VersionedTable

BatchFn = Callable[[DataFrame, int], None]


def snapshot_writer(table_root: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """Publish each batch's complete result (optionally transformed) as the table's new snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_root)
        last = table.last_stream_batch()
        if last is not None and batch_id <= last:
            return
        table.commit(transform(batch) if transform else batch, [str(batch_id)])

    return write


def merge_writer(table_root: str, merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame]) -> BatchFn:
    """Merge each batch into the table's latest snapshot with ``merge_fn(stored, batch)``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, table_root)
        last = table.last_stream_batch()
        if last is not None and batch_id <= last:
            return
        table.commit(merge_fn(table.read(), batch), [str(batch_id)])

    return write


def update_writer(table: str) -> BatchFn:
    """Append each update-mode batch, marked with its number, to the Parquet table at ``table``.

    A replayed batch appends the same values under the same number, which readers take as one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    return write


def newest_updates(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in a table written by :func:`update_writer`."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest")).select(*keys, "newest.*")


def latest_snapshot(spark, table_root: str) -> DataFrame | None:
    return VersionedTable(spark, table_root).read()
