"""Locating input tables and the shared folder that jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write tables, stream checkpoints and lineage cuts only under this folder, so
    everything they leave behind is on storage every executor can reach.  When the
    setting is absent, a local session uses its warehouse folder instead and registers it as
    the checkpoint folder; on a cluster that folder may exist on one machine only, so the
    setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(warehouse, "_streetcourt_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)
