"""Numbering rows in a global order, and adding the columns of a small table to a large one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.durable import durable

#: monotonically_increasing_id keeps a row's number within its partition in this many bits.
ROW_BITS = 33
#: Tables up to this size are sent to every executor.
SMALL_BYTES = 32_000_000


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``place``, which counts them from 0 in the given order.

    Every task sorts one range of the order and numbers its own rows; only the number of rows
    in each range reaches the driver.  Rows equal in all of ``order`` get their places in any
    order, so name enough columns to tell them apart.
    """
    ranges = durable(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    )
    task = F.shiftright("place", ROW_BITS)
    sizes = {r["task"]: r["rows"] for r in ranges.groupBy(task.alias("task")).agg(F.count("*").alias("rows")).collect()}
    firsts, before = [], 0
    for number in sorted(sizes):
        firsts.append((number, before))
        before += sizes[number]
    starts = F.broadcast(rows.sparkSession.createDataFrame(firsts, "_task long, _first long"))
    within = F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return ranges.join(starts, task == starts["_task"]).withColumn("place", F.col("_first") + within).drop("_task", "_first")


def with_columns_of(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``few``, which has one row for each value of ``key``, null included.

    ``few`` is sent to every executor if its measured size allows, which spares the shuffle of
    ``rows``; beyond that it is an ordinary join, whose hot keys adaptive execution splits.
    """
    measured = few.agg(F.sum(F.coalesce(F.octet_length(F.col(key).cast("string")), F.lit(0)) + 16 * len(few.columns))).first()[0]
    side = few.withColumnRenamed(key, "_key")
    if (measured or 0) <= SMALL_BYTES:
        side = F.broadcast(side)
    return rows.join(side, rows[key].eqNullSafe(side["_key"])).drop("_key")
