"""Number parsing for columns that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text as the shot feed writes it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, or NaN.  The patterns end in \z because
# $ also matches before a final line break.
_DECIMAL = r"^(?:NaN|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"


def parse_decimal(col: Column | str) -> Column:
    """Double from decimal text, surrounding blanks ignored; 'NaN' gives NaN, junk gives null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_int(col: Column | str) -> Column:
    """Int from integer text, surrounding blanks ignored; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def is_ascii_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits (the empty string fails)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[0-9]+\z")


def is_finite(col: Column | str) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
