"""Ticket counts: per hour, busiest hour, and color counts and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcourt.operators.rates import ratio_column, top_one_per_group


def count_by_hour(tickets: DataFrame, hour_col: str = "hour") -> DataFrame:
    """``(hour, tickets)`` for each non-null hour; partial counts are combined map-side."""
    return (
        tickets.where(F.col(hour_col).isNotNull())
        .groupBy(F.col(hour_col).alias("hour"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def peak_hour(counts: DataFrame) -> DataFrame:
    """The one ``(hour, tickets)`` row with the most tickets, the earliest hour on a tie.

    Empty input gives no rows.  Spark runs this as a top-1 per task followed by one
    merge of the task winners.
    """
    return counts.orderBy(F.desc("tickets"), F.asc("hour")).limit(1).select("hour", "tickets")


def peak_hour_per_group(tickets: DataFrame, group_cols: Sequence[str], hour_col: str = "hour") -> DataFrame:
    """Per group, the hour with the most rows (earliest on a tie) and that count."""
    counts = tickets.groupBy(*group_cols, F.col(hour_col).alias("hour")).agg(F.count(F.lit(1)).alias("tickets"))
    return top_one_per_group(counts, group_cols, [-F.col("tickets"), F.col("hour")], ["hour", "tickets"])


def color_counts(tickets: DataFrame, color: str = "BLACK", color_col: str = "color") -> DataFrame:
    """One row: ``matching`` rows whose color equals ``color`` exactly, and ``total`` rows.

    Both counts come from one conditional aggregate, so the table is scanned once.
    Empty input gives 0 and 0.
    """
    return tickets.agg(
        F.count_if(F.coalesce(F.col(color_col) == F.lit(color), F.lit(False))).alias("matching"),
        F.count(F.lit(1)).alias("total"),
    )


def color_share(counts: DataFrame) -> DataFrame:
    """``share = matching / total`` from :func:`color_counts`; null when there are no tickets."""
    return counts.select(ratio_column("matching", "total").alias("share"))
