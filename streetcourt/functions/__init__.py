"""Native Spark column expressions used by the cleaning jobs."""

from streetcourt.functions.colors import DEFAULT_COLOR_ALIASES, normalize_color
from streetcourt.functions.names import reorder_name, title_case
from streetcourt.functions.numbers import is_ascii_digits, parse_decimal, parse_int
from streetcourt.functions.times import ticket_hour, violation_timestamp

__all__ = [
    "DEFAULT_COLOR_ALIASES",
    "normalize_color",
    "reorder_name",
    "title_case",
    "is_ascii_digits",
    "parse_decimal",
    "parse_int",
    "ticket_hour",
    "violation_timestamp",
]
