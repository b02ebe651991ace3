"""The latest version of each key in a table that keeps every delivered row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key the row with the largest ``order_col``, and in ``versions`` how many distinct values it had.

    A row that is sent again adds nothing.  Rows are merged per key and ``order_col`` first, so
    a key that is sent again and again never gathers its rows in one task.
    """
    others = [c for c in rows.columns if c not in (*keys, order_col)]
    versions = rows.groupBy(*keys, order_col).agg(F.max(F.struct(*others)).alias("row"))
    return (
        versions.groupBy(*keys)
        .agg(F.max(order_col).alias(order_col), F.count(order_col).alias("versions"), F.max_by("row", order_col).alias("row"))
        .select(*keys, order_col, "versions", "row.*")
    )
