"""Vehicle color normalization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine standard color abbreviations of the ticket feed and their full names.
DEFAULT_COLOR_ALIASES: dict[str, str] = {
    "BL": "BLUE",
    "BK": "BLACK",
    "WH": "WHITE",
    "GY": "GRAY",
    "YW": "YELLOW",
    "OR": "ORANGE",
    "RD": "RED",
    "SIL": "SILVER",
    "TN": "TAN",
}

# Leading or trailing Unicode white space, tabs included (Spark's trim only removes blanks).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalize_color(color_col: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Strip, upper-case and expand abbreviations; null or empty text gives null.

    A value of only white space gives the empty string; values that are not an alias,
    such as ``BLK``, pass through unchanged.
    """
    c = F.col(color_col) if isinstance(color_col, str) else color_col
    aliases = DEFAULT_COLOR_ALIASES if aliases is None else dict(aliases)
    cleaned = F.upper(strip_unicode(c))
    if aliases:
        lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        cleaned = F.coalesce(F.try_element_at(lookup, cleaned), cleaned)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(cleaned)
