"""Shot-log jobs: cleaned shots, fear scores, rule-based comfort zones and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcourt.functions.names import reorder_name, title_case
from streetcourt.functions.numbers import parse_decimal
from streetcourt.operators import cleaning, flags, profiling, rates
from streetcourt.sources.tables import read_table, shared_work_dir
from streetcourt.sources.versioned import VersionedTable

SHOTS = "shot_logs"
PLAYERS = "players"
FLAG_COLUMNS = ("shot_dist", "close_def_dist", "shot_clock")


def shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHOTS)


def cleaned_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots with no null in any column, names cleaned and measures converted (lazy)."""
    return cleaning.clean_shots(shots(spark, tables_dir), null_scope="all")


def clean_shot_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the cleaned shots as the new version of a table and return it read back."""
    table = VersionedTable(spark, output_path or shared_work_dir(spark, "clean_shot_table"))
    return table.replace(cleaned_shots(spark, tables_dir))


def title_case_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw shooter name with its title case."""
    names = shots(spark, tables_dir).select("player_name").where(F.col("player_name").isNotNull()).distinct()
    return names.select("player_name", title_case("player_name").alias("name"))


def reordered_defender_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw defender name rewritten from 'Last, First' to title-cased 'First Last'."""
    names = shots(spark, tables_dir).select("closest_defender").where(F.col("closest_defender").isNotNull()).distinct()
    return names.select("closest_defender", reorder_name("closest_defender").alias("name"))


def pair_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fear score per shooter and closest defender over the season.

    Shots are counted per pair of raw names first, so only distinct pairs are cleaned.
    """
    counted = rates.pair_hit_rates(cleaning.measured_shots(cleaning.drop_null_rows(shots(spark, tables_dir))))
    totals = cleaning.clean_names(counted).groupBy(*rates.PAIR_KEYS).agg(F.sum("made").alias("made"), F.sum("attempts").alias("attempts"))
    return totals.withColumn("hit_rate", rates.ratio_column("made", "attempts"))


def pair_hit_rates_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fear score per shooter and closest defender within each game."""
    return rates.pair_hit_rates(cleaned_shots(spark, tables_dir), extra_keys=["game_id"])


def credible_pairs(spark: SparkSession, tables_dir: str, min_made: int = 3) -> DataFrame:
    """Pairs with at least ``min_made`` made shots, with their fear scores."""
    return rates.credible_pairs(pair_hit_rates(spark, tables_dir), min_made)


def most_unwanted_defender(spark: SparkSession, tables_dir: str, min_made: int = 3) -> DataFrame:
    """Per shooter, the credible defender with the lowest hit rate (first name on a tie)."""
    return rates.lowest_rate_per_player(credible_pairs(spark, tables_dir, min_made))


def attach_pair_stats(spark: SparkSession, tables_dir: str, min_made: int = 3) -> DataFrame:
    """Every cleaned shot with its credible pair's statistics, null when the pair is not credible."""
    clean = cleaned_shots(spark, tables_dir)
    shots_cols = clean.select("game_id", "player_name", "closest_defender", "shot_dist", "fgm")
    pairs = rates.credible_pairs(rates.pair_hit_rates(clean), min_made)
    joined = rates.attach_pair_stats(shots_cols, pairs, "left")
    return joined.select("game_id", "player_name", "closest_defender", "shot_dist", "fgm", "made", "attempts", "hit_rate")


def credible_shots(spark: SparkSession, tables_dir: str, min_made: int = 3) -> DataFrame:
    """Cleaned shots whose pair is credible, with that pair's statistics (an inner join)."""
    clean = cleaned_shots(spark, tables_dir)
    shots_cols = clean.select("game_id", "player_name", "closest_defender", "shot_dist", "fgm")
    pairs = rates.credible_pairs(rates.pair_hit_rates(clean), min_made)
    joined = rates.attach_pair_stats(shots_cols, pairs, "inner")
    return joined.select("game_id", "player_name", "closest_defender", "shot_dist", "fgm", "made", "attempts", "hit_rate")


def player_shot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shooter: shots, distinct defenders, and sum, mean and exact median of the shot clock.

    The exact median keeps a count per distinct clock value (one decimal, 0-24 s), so
    its state stays small for the busiest shooter too.
    """
    return (
        cleaned_shots(spark, tables_dir)
        .groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.count_distinct("closest_defender").alias("defenders"),
            F.sum("shot_clock").alias("clock_sum"),
            F.avg("shot_clock").alias("clock_mean"),
            F.median("shot_clock").alias("clock_median"),
        )
    )


def approx_player_summary(spark: SparkSession, tables_dir: str, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Per shooter: exact shots, approximate distinct defenders (HyperLogLog++) and median clock.

    Both sketches have fixed-size state per group, so this stays cheap for very large
    logs; ``rsd`` is the distinct-count error and ``accuracy`` the quantile resolution.
    """
    return (
        cleaned_shots(spark, tables_dir)
        .groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.approx_count_distinct("closest_defender", rsd).alias("defenders_approx"),
            F.percentile_approx("shot_clock", 0.5, accuracy).alias("clock_median_approx"),
        )
    )


def approx_shot_dist_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of shot distance over all cleaned shots (one sketch pass)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    qs = cleaned_shots(spark, tables_dir).agg(F.percentile_approx("shot_dist", probs, accuracy).alias("q"))
    return qs.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("v")))
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("shot_dist_q"))


# ---- rule-based comfort zones -------------------------------------------------------


def half_max_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shots with 1/0 flags for being at least half the overall maximum of each measure."""
    clean = cleaned_shots(spark, tables_dir)
    return flags.threshold_flags(clean, FLAG_COLUMNS, "half_max")


def mean_threshold_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shots flagged as at or above the overall mean of each measure."""
    clean = cleaned_shots(spark, tables_dir).drop("fgm")
    return flags.threshold_flags(clean, FLAG_COLUMNS, "mean")


def median_threshold_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shots flagged as at or above the overall exact median of each measure."""
    clean = cleaned_shots(spark, tables_dir).drop("fgm")
    return flags.threshold_flags(clean, FLAG_COLUMNS, "median")


def labeled_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-maximum flags plus the comfort-zone label, all cleaned shots."""
    return flags.with_quadrant_labels(half_max_flags(spark, tables_dir))


def shot_quadrant_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned shot's distance quadrant from its half-maximum flags."""
    return labeled_shots(spark, tables_dir).select(
        "game_id", "player_name", "closest_defender", "above_mid_shot_dist", "above_mid_close_def_dist", "comfort_zone"
    )


def busiest_players(clean: DataFrame, n: int = 4) -> list[str]:
    """The ``n`` cleaned shooter names with the most rows (first name on a tie)."""
    top = clean.groupBy("player_name").agg(F.count(F.lit(1)).alias("shots"))
    return [r["player_name"] for r in top.orderBy(F.desc("shots"), "player_name").limit(n).collect()]


def focus_player_shots(
    spark: SparkSession,
    tables_dir: str,
    players: Sequence[str] | None = None,
    clock_flag: int | None = None,
    top: int = 4,
) -> DataFrame:
    """Flagged cleaned shots of ``players``, optionally only high (1) or low (0) shot clock.

    Without ``players`` the ``top`` busiest shooters are the focus.  The flags keep their
    all-player maxima: the filter runs after they are computed.
    """
    flagged = half_max_flags(spark, tables_dir)
    if players is None:
        players = busiest_players(cleaned_shots(spark, tables_dir), top)
    kept = cleaning.filter_in_list(flagged, "player_name", players)
    if clock_flag is not None:
        kept = kept.where(F.col("above_mid_shot_clock") == int(clock_flag))
    return kept


def _quadrant_rates(labeled: DataFrame, players: Sequence[str] | None) -> DataFrame:
    kept = cleaning.filter_in_list(labeled, "player_name", players)
    return rates.hit_rates(
        kept,
        ["above_mid_shot_clock", "player_name", "comfort_zone"],
        made="total_fgm",
        attempts="total_fga",
        rate="total_hit_rate",
        scale=100.0,
    )


def quadrant_hit_rates(spark: SparkSession, tables_dir: str, players: Sequence[str] | None = None) -> DataFrame:
    """Percent hit rate per shot-clock half, player and quadrant over all cleaned shots."""
    return _quadrant_rates(labeled_shots(spark, tables_dir), players)


def shot_quadrant_report(
    spark: SparkSession, tables_dir: str, players: Sequence[str] | None = None, min_made: int = 3
) -> DataFrame:
    """Percent hit rate per shot-clock half, player and quadrant over credible pairs only.

    Maxima come from all cleaned shots before the pair filter, which is a left-semi
    join against the credible pairs.
    """
    clean = cleaned_shots(spark, tables_dir)
    labeled = flags.with_quadrant_labels(flags.threshold_flags(clean, FLAG_COLUMNS, "half_max"))
    credible = rates.credible_pairs(rates.pair_hit_rates(clean), min_made).select(*rates.PAIR_KEYS)
    kept = labeled.join(credible, list(rates.PAIR_KEYS), "left_semi")
    return _quadrant_rates(kept, players)


def best_quadrant_per_player(
    spark: SparkSession, tables_dir: str, players: Sequence[str] | None = None
) -> DataFrame:
    """Per shot-clock half and player, the quadrant with the best credible-pair hit rate.

    Ties go to more attempts, then the zone name first in code-point order.
    """
    report = shot_quadrant_report(spark, tables_dir, players)
    best = rates.top_one_per_group(
        report,
        ["above_mid_shot_clock", "player_name"],
        [-F.col("total_hit_rate"), -F.col("total_fga"), F.col("comfort_zone")],
        ["comfort_zone", "total_hit_rate", "total_fga"],
    )
    return best.select("above_mid_shot_clock", "player_name", "comfort_zone", "total_hit_rate", "total_fga")


def quadrant_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quadrant: shots and the mean defender distance, shot clock and shot distance."""
    return (
        labeled_shots(spark, tables_dir)
        .groupBy("comfort_zone")
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.avg("close_def_dist").alias("close_def_dist"),
            F.avg("shot_clock").alias("shot_clock"),
            F.avg("shot_dist").alias("shot_dist"),
        )
    )


# ---- profiles and checks -------------------------------------------------------------

MEASURE_TEXT_COLUMNS = ("shot_clock", "touch_time", "shot_dist", "close_def_dist")


def shot_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column; empty or 'NaN' text also counts in the measure columns."""
    return profiling.missing_profile(shots(spark, tables_dir), {c: ["", "NaN"] for c in MEASURE_TEXT_COLUMNS})


def shot_range_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of each numeric measure, ignoring nulls and NaN."""
    df = shots(spark, tables_dir)
    measures = {c: parse_decimal(c) for c in ("close_def_dist", "shot_clock", "shot_dist", "touch_time")}
    measures.update({c: F.col(c) for c in ("dribbles", "final_margin", "pts")})
    return profiling.range_profile(df, measures)


def roster_name_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare cleaned shooter and defender names with the roster name of the same id.

    Per (role, player_id): the roster name, rows, distinct cleaned names and rows whose
    cleaned name is missing or differs from the roster.  The roster is a small
    dimension table joined after aggregation, so only one row per id meets it.
    """
    raw = shots(spark, tables_dir)
    # Count rows per raw name first, then clean the few distinct names that remain.
    shooters = raw.groupBy(F.lit("shooter").alias("role"), F.col("player_id"), F.col("player_name").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    defenders = (
        raw.where(F.col("closest_defender_player_id").isNotNull())
        .groupBy(
            F.lit("defender").alias("role"),
            F.col("closest_defender_player_id").alias("player_id"),
            F.col("closest_defender").alias("raw"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    name = F.when(F.col("role") == "shooter", title_case("raw")).otherwise(reorder_name("raw"))
    per_name = (
        shooters.unionByName(defenders)
        .withColumn("name", name)
        .groupBy("role", "player_id", "name")
        .agg(F.sum("rows").alias("rows"))
    )
    roster = read_table(spark, tables_dir, PLAYERS).select("player_id", F.col("player_name").alias("roster_name"))
    joined = per_name.join(roster, "player_id", "left")
    differs = F.col("name").isNull() | F.col("roster_name").isNull() | (F.col("name") != F.col("roster_name"))
    # roster_name depends on player_id alone (ids are unique on the roster), so grouping
    # by it keeps the aggregate a hash aggregate.
    return joined.groupBy("role", "player_id", "roster_name").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("name").cast("long").alias("names"),
        F.sum(F.when(differs, F.col("rows")).otherwise(0)).cast("long").alias("mismatched"),
    )
