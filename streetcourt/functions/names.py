"""Name cleaning: title case by letter runs, and 'Last, First' reordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _title_runs(c: Column) -> Column:
    """Title-case every maximal run of Unicode letters; other runs stay as they are.

    A word starts after any non-letter, so ``o'dell`` becomes ``O'Dell`` and ``j.j.``
    becomes ``J.J.``; Spark's ``initcap`` only starts words after a blank.
    """
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), 0)
    titled = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ).otherwise(w),
    )
    return F.array_join(titled, "")


def title_case(name_col: Column | str, empty_as_null: bool = True) -> Column:
    """Title case of a name; empty text gives null unless ``empty_as_null`` is false."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    titled = _title_runs(c)
    if empty_as_null:
        return F.when(c != "", titled)
    return F.when(c.isNotNull(), titled)


def reorder_name(name_col: Column | str) -> Column:
    """Rewrite ``Last, First`` as title-cased ``First Last``.

    The swap happens only when splitting on comma plus one blank gives exactly two
    parts; anything else is title-cased in place.  Empty text stays empty.
    """
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    parts = F.split(c, ", ", -1)
    swapped = F.concat(
        title_case(F.get(parts, 1), empty_as_null=False),
        F.lit(" "),
        title_case(F.get(parts, 0), empty_as_null=False),
    )
    return F.when(F.size(parts) == 2, swapped).otherwise(title_case(c, empty_as_null=False))
