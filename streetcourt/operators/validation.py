"""Row checks that route feed rows to a clean table or a quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetcourt.functions.numbers import is_ascii_digits, is_finite, parse_decimal
from streetcourt.functions.times import ticket_hour
from streetcourt.operators.cleaning import STREET_COLUMNS

_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def valid_issue_date(col: Column | str, first_year: int = 2000, last_year: int = 2029) -> Column:
    """True for a real calendar date written MM/DD/YYYY with a year in the given range."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c, "MM/dd/yyyy")
    return F.coalesce(c.rlike(_DATE) & parsed.isNotNull() & F.year(parsed).between(first_year, last_year), F.lit(False))


def ticket_reason(df: DataFrame) -> Column:
    """The first failing check of a ticket row, or null when it passes every check."""
    bad_code = F.lit(False)
    for c in STREET_COLUMNS:
        bad_code = bad_code | (F.col(c).isNotNull() & ~F.coalesce(is_ascii_digits(c), F.lit(False)))
    return (
        F.when(ticket_hour("violation_time", strict=True).isNull(), F.lit("bad_time"))
        .when(bad_code, F.lit("bad_street_code"))
        .when(~valid_issue_date("issue_date"), F.lit("bad_date"))
    )


def with_ticket_reason(df: DataFrame) -> DataFrame:
    """Add ``reason`` and ``valid`` (true exactly when ``reason`` is null)."""
    out = df.withColumn("reason", ticket_reason(df))
    return out.withColumn("valid", F.col("reason").isNull())


def _finite_text(col: str) -> Column:
    return F.coalesce(is_finite(parse_decimal(col)), F.lit(False))


def shot_reason(player_known: Column, defender_known: Column) -> Column:
    """The first failing check of a shot row, or null.

    ``player_known`` / ``defender_known`` say whether the shooter id and a non-null
    defender id are on the roster.
    """
    clock = F.col("shot_clock")
    clock_value = parse_decimal("shot_clock")
    clock_ok = (
        clock.isNull()
        | (clock == "")
        | (clock == "NaN")
        | F.coalesce(is_finite(clock_value) & clock_value.between(0.0, 24.0), F.lit(False))
    )
    measures_ok = _finite_text("shot_dist") & _finite_text("close_def_dist") & clock_ok
    result_ok = F.coalesce(
        ((F.col("fgm") == "1") & (F.col("shot_result") == "made"))
        | ((F.col("fgm") == "0") & (F.col("shot_result") == "missed")),
        F.lit(False),
    )
    return (
        F.when(~(player_known & defender_known), F.lit("unknown_player"))
        .when(~measures_ok, F.lit("bad_measure"))
        .when(~result_ok, F.lit("bad_result"))
    )
