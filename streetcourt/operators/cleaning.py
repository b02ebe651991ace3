"""Row filters and the cleaning jobs for tickets and shots.

Everything here is a native Spark expression, so whole-stage code generation covers it
and filters on raw columns reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetcourt.functions.colors import normalize_color
from streetcourt.functions.names import reorder_name, title_case
from streetcourt.functions.numbers import is_finite, parse_decimal, parse_int
from streetcourt.functions.times import ticket_hour

SHOT_MEASURES = ("close_def_dist", "shot_clock", "shot_dist")
SHOT_COLUMNS = ("player_name", "closest_defender", *SHOT_MEASURES, "fgm")
DEFAULT_STREET_CODES = ("34510", "10030", "34050")
STREET_COLUMNS = ("street_code1", "street_code2", "street_code3")


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column of ``subset`` (all columns by default).

    Written as a conjunction of ``IS NOT NULL`` tests, which Spark pushes into the
    Parquet scan, rather than ``dropna``'s single opaque predicate.
    """
    cols = list(subset) if subset else df.columns
    if not cols:
        return df
    return df.where(reduce(and_, [F.col(c).isNotNull() for c in cols]))


def drop_nan_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with NaN in any listed double column; nulls pass."""
    cols = list(cols)
    if not cols:
        return df
    return df.where(~reduce(or_, [F.coalesce(F.isnan(c), F.lit(False)) for c in cols]))


def filter_in_list(df: DataFrame, col: str, values: Iterable[str] | None) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``values`` exactly; ``None`` keeps every row."""
    if values is None:
        return df
    return df.where(F.col(col).isin(list(values)))


def filter_any_in_list(df: DataFrame, cols: Sequence[str], values: Iterable[str]) -> DataFrame:
    """Keep a row once if any of ``cols`` equals one of ``values`` exactly as text."""
    values = list(values)
    # A null code makes its test null, which the filter treats as false; no coalesce is
    # needed, and without one the OR of IN tests reaches the Parquet scan.
    return df.where(reduce(or_, [F.col(c).isin(values) for c in cols]))


def with_ticket_hour(df: DataFrame, strict: bool = False, time_col: str = "violation_time") -> DataFrame:
    """Add ``hour``, the violation time read as an hour of day."""
    return df.withColumn("hour", ticket_hour(time_col, strict=strict))


def with_color(df: DataFrame, aliases: Mapping[str, str] | None = None, color_col: str = "vehicle_color") -> DataFrame:
    """Add ``color``, the normalized vehicle color."""
    return df.withColumn("color", normalize_color(color_col, aliases))


def clean_ticket_table(raw: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Drop rows with any null, then replace the time by its hour and the color by its normal form.

    Every other column passes unchanged and the column order stays that of the input.
    """
    kept = drop_null_rows(raw)
    return kept.withColumns(
        {
            "violation_time": ticket_hour("violation_time"),
            "vehicle_color": normalize_color("vehicle_color", aliases),
        }
    )


def clean_names(rows: DataFrame) -> DataFrame:
    """Title-case shooters and rewrite defenders as ``First Last``; rows left without a name go."""
    named = rows.withColumns({"player_name": title_case("player_name"), "closest_defender": reorder_name("closest_defender")})
    return named.where(F.col("player_name").isNotNull() & F.col("closest_defender").isNotNull())


def clean_shots(raw: DataFrame, null_scope: str = "all", keep: Sequence[str] = ("game_id",)) -> DataFrame:
    """The cleaned shot rows the rate reports and the zone clustering share.

    ``null_scope="all"`` first drops every row with a null in any column of the input,
    as the rate reports do; ``"measures"`` only looks at the six cleaned columns, as the
    clustering does.  Names are title-cased (defenders reordered to ``First Last``),
    the three measures become doubles and ``fgm`` an int; rows where any of the six is
    null, NaN or infinite are dropped.  Repeated rows stay.
    """
    if null_scope not in ("all", "measures"):
        raise ValueError(f"unknown null_scope {null_scope!r}")
    rows = drop_null_rows(raw) if null_scope == "all" else raw
    return measured_shots(clean_names(rows), keep)


def measured_shots(rows: DataFrame, keep: Sequence[str] = ("game_id",)) -> DataFrame:
    """Shots with their measures as doubles and ``fgm`` as an int; names pass as they are."""
    measured = rows.select(
        *[F.col(c) for c in (*keep, "player_name", "closest_defender")],
        *[parse_decimal(c).alias(c) for c in SHOT_MEASURES],
        parse_int("fgm").alias("fgm"),
    )
    return measured.where(reduce(and_, [is_finite(c) for c in SHOT_MEASURES], F.col("fgm").isNotNull()))
