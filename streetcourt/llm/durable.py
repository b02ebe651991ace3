"""Keeping an intermediate table so that later steps survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streetcourt.sources.tables import checkpoint_root


def durable(table: DataFrame) -> DataFrame:
    """``table`` computed once and written to the shared checkpoint folder.

    Steps that read it do not repeat its work, and no executor holds the only copy.
    """
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of queries built and run inside are removed as soon as each query ends.

    For large shuffles that are read once: otherwise they stay on disk beside those of later steps.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
