"""Hit rates, credible pairs and top-1-per-group selection.

Grouped rates are plain ``groupBy().agg()`` so Spark aggregates partially before the
shuffle; a player who takes a third of all shots costs one partial row per task, not a
third of the data in one task.  Top-1 per group uses ``min``/``max`` over a struct for
the same reason: no sort of a whole group is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ("player_name", "closest_defender")


def ratio_column(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double; null when the denominator is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    r = F.try_divide(n.cast("double"), d.cast("double"))
    return r * F.lit(float(scale)) if scale != 1 else r


def hit_rates(
    shots: DataFrame,
    keys: Sequence[str],
    made: str = "made",
    attempts: str = "attempts",
    rate: str = "hit_rate",
    scale: float = 1.0,
) -> DataFrame:
    """Per group of ``keys``: makes (sum of fgm), attempts (rows) and their ratio."""
    return (
        shots.groupBy(*keys)
        .agg(F.sum(F.col("fgm").cast("long")).alias(made), F.count(F.lit(1)).alias(attempts))
        .withColumn(rate, ratio_column(made, attempts, scale))
    )


def pair_hit_rates(shots: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The fear score: makes, attempts and hit rate per shooter and closest defender.

    A lower ``hit_rate`` means a more feared defender.  ``extra_keys`` splits the
    pairs further, for example by ``game_id``.
    """
    keys = [*extra_keys, *PAIR_KEYS]
    return hit_rates(shots, keys).select(*keys, "made", "attempts", "hit_rate")


def credible_pairs(pairs: DataFrame, min_made: int = 3) -> DataFrame:
    """Pairs with at least ``min_made`` makes; the threshold is on makes, not attempts."""
    return pairs.where(F.col("made") >= min_made)


def attach_pair_stats(shots: DataFrame, pairs: DataFrame, how: str = "left") -> DataFrame:
    """Join each shot to its pair's statistics on (player_name, closest_defender).

    ``how="left"`` keeps every shot with null statistics for unmatched pairs;
    ``"inner"`` keeps only shots in listed pairs.  No broadcast hint is given: the pair
    table grows with the data, and adaptive execution broadcasts it only when its
    measured size is under the session's threshold.
    """
    stats = pairs.select(*PAIR_KEYS, "made", "attempts", "hit_rate")
    return shots.join(stats, list(PAIR_KEYS), how)


def top_one_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
) -> DataFrame:
    """The row with the smallest ``order`` tuple in each group, carrying ``carry`` columns.

    ``order`` holds sort keys, smallest first (negate a key to prefer large values);
    ties on all keys resolve by the carried columns in their given order.  This is a
    hash aggregate over a struct, partially aggregated before the shuffle.
    """
    keys = [c.alias(f"_k{i}") for i, c in enumerate(order)]
    best = F.min(F.struct(*keys, *[F.col(c) for c in carry])).alias("_best")
    return df.groupBy(*group_cols).agg(best).select(*group_cols, *[F.col("_best")[c].alias(c) for c in carry])


def lowest_rate_per_player(pairs: DataFrame, player: str = "player_name") -> DataFrame:
    """Per player, the pair with the lowest hit rate; ties go to the first defender name."""
    return top_one_per_group(
        pairs,
        [player],
        [F.col("hit_rate")],
        ["closest_defender", "made", "attempts", "hit_rate"],
    ).select(player, "closest_defender", "made", "attempts", "hit_rate")
