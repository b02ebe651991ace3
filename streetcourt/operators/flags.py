"""Threshold flags and the rule-based distance quadrants.

A cut such as "half the overall maximum" is one scalar per column.  It is computed
with a single partially aggregated pass and then used as a literal, so the flagging
pass is a plain projection: no join, no unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RULES = {
    # rule name: (aggregate of the column, factor applied to it, flag prefix)
    "half_max": (F.max, 0.5, "above_mid_"),
    "mean": (F.avg, 1.0, "above_mean_"),
    "median": (F.median, 1.0, "above_median_"),
}

ZONE_WORDS = ("closer", "further")


def threshold_cuts(df: DataFrame, cols: Sequence[str], rule: str = "half_max") -> dict[str, float | None]:
    """The cut for each column under ``rule``, over all rows of ``df``.

    ``median`` is exact: Spark's percentile keeps a count per distinct value, which for
    measures with one decimal is a few hundred entries however many rows there are.
    """
    agg, factor, _ = _RULES[rule]
    row = df.agg(*[agg(F.col(c)).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c]) * factor) for c in cols}


def threshold_flags(
    df: DataFrame,
    cols: Sequence[str],
    rule: str = "half_max",
    cuts: dict[str, float | None] | None = None,
) -> DataFrame:
    """Add ``<prefix><col>``: 1 when the value is at least the column's cut, else 0.

    Rules: ``half_max`` (half the overall maximum, prefix ``above_mid_``), ``mean``
    (``above_mean_``) and ``median`` (``above_median_``).  A value equal to the cut gets 1.
    Pass ``cuts`` to reuse cuts computed over another table.
    """
    _, _, prefix = _RULES[rule]
    cuts = threshold_cuts(df, cols, rule) if cuts is None else cuts
    flags: dict[str, Column] = {}
    for c in cols:
        cut = cuts.get(c)
        flag = F.lit(0) if cut is None else F.when(F.col(c) >= F.lit(cut), 1).otherwise(0)
        flags[f"{prefix}{c}"] = flag.cast("int")
    return df.withColumns(flags)


def quadrant_label(shot_flag: Column | str, defender_flag: Column | str) -> Column:
    """``<a>_shooting_<b>_defender`` with ``further`` for flag 1 and ``closer`` for 0."""
    s = F.col(shot_flag) if isinstance(shot_flag, str) else shot_flag
    d = F.col(defender_flag) if isinstance(defender_flag, str) else defender_flag
    def word(f: Column) -> Column:
        return F.when(f == 1, F.lit(ZONE_WORDS[1])).otherwise(F.lit(ZONE_WORDS[0]))

    return F.concat(word(s), F.lit("_shooting_"), word(d), F.lit("_defender"))


def with_quadrant_labels(
    df: DataFrame,
    shot_flag: str = "above_mid_shot_dist",
    defender_flag: str = "above_mid_close_def_dist",
) -> DataFrame:
    """Add ``comfort_zone`` from the shot-distance and defender-distance flags."""
    return df.withColumn("comfort_zone", quadrant_label(shot_flag, defender_flag))
