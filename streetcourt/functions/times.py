"""Violation-time parsing.

Ticket feeds write the time of a violation as ``hhmmA`` or ``hhmmP``.  The hour is read
from the first two characters and the half of the day from the last one; minutes are
never read and nothing is trimmed.  The feed's quirks are kept on purpose: ``1330P``
becomes 25 and ``-130A`` becomes -1 unless ``strict`` asks for the 0-23 range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two characters that Python's int() accepts: two digits, a sign and a digit, or a
# digit with one blank on either side.
_HOUR_PREFIX = r"^(?:[0-9]{2}|[+-][0-9]|\s[0-9]|[0-9]\s)$"


def ticket_hour(time_col: Column | str, strict: bool = False) -> Column:
    """Hour of day as an int column, or null when the text cannot be read.

    Null when the text is null or shorter than five characters, when its first two
    characters are not an integer, or when its last character is not A, a, P or p.
    With A, 12 becomes 0; with P, any hour other than 12 gains 12.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    prefix = F.substring(t, 1, 2)
    hh = F.when(prefix.rlike(_HOUR_PREFIX), F.trim(prefix).try_cast("int"))
    suffix = F.upper(F.substring(t, -1, 1))
    hour = (
        F.when(F.length(t) < 5, F.lit(None).cast("int"))
        .when(suffix == "A", F.when(hh == 12, F.lit(0)).otherwise(hh))
        .when(suffix == "P", F.when(hh == 12, F.lit(12)).otherwise(hh + 12))
    )
    if strict:
        hour = F.when(hour.between(0, 23), hour)
    return hour.cast("int")


def violation_timestamp(
    date_col: str = "issue_date", time_col: str = "violation_time", loaded_col: str = "loaded_at"
) -> Column:
    """The moment of a violation, from its date, hour and minutes.

    Null when the date or time cannot be read, and when the moment lies after the load time.
    """
    hour = F.lpad(ticket_hour(time_col, strict=True).cast("string"), 2, "0")
    text = F.concat_ws(" ", F.col(date_col), F.concat(hour, F.lit(":"), F.substring(time_col, 3, 2)))
    moment = F.try_to_timestamp(text, F.lit("MM/dd/yyyy HH:mm"))
    return F.when(moment <= F.col(loaded_col), moment)
