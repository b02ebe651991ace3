"""What makes shots go in: runs of makes, the defender beyond the shot's difficulty, own zones, similar players."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcourt.functions.numbers import is_finite, parse_decimal
from streetcourt.operators import flags, rates
from streetcourt.operators.cleaning import SHOT_MEASURES
from streetcourt.plans.feeds import SHOT_KEYS
from streetcourt.plans.shots import PLAYERS, pair_hit_rates, shots
from streetcourt.plans.zones import FEATURES, shot_points
from streetcourt.sources.tables import checkpoint_root, read_table

#: What a shot's difficulty depends on; the defender's distance is the defender's own work.
DIFFICULTY = ("shot_dist", "shot_clock")
#: Where each player's zones start: defender distance, shot clock and shot distance.
ZONE_STARTS = ((3.0, 6.0, 5.0), (3.0, 18.0, 5.0), (6.0, 6.0, 22.0), (6.0, 18.0, 22.0))
#: Distances closer than this are ties.
TIED = 1e-9
#: Rounds of a mutual rating between two writes of its state.
ROUNDS_AT_A_TIME = 5
RATINGS_BROADCAST = 500_000
#: Players whose profiles are sent to every executor at a time, 100 bytes each.
BLOCK_PLAYERS = 50_000


def hot_hand_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's hit rate by the run of makes (positive) or misses (negative) before the shot.

    Runs stay within a game, and a player's first shot of a game only begins one.
    """
    made = F.coalesce(F.col("shot_result") == "made", F.lit(False))
    taken = shots(spark, tables_dir).select(*SHOT_KEYS, made.alias("hit")).dropDuplicates(list(SHOT_KEYS))
    in_order = Window.partitionBy("game_id", "player_id").orderBy("shot_number")
    turned = F.coalesce(F.col("hit") != F.lag("hit").over(in_order), F.lit(True))
    placed = taken.withColumns({"place": F.row_number().over(in_order), "turned": turned})
    began = F.last(F.when(F.col("turned"), F.col("place")), ignorenulls=True).over(in_order)
    length = F.col("place") - F.col("began") + 1
    runs = placed.withColumn("began", began).withColumn("run", F.when(F.col("hit"), length).otherwise(-length))
    after = runs.select("player_id", F.col("hit").cast("int").alias("fgm"), F.lag("run").over(in_order).alias("streak"))
    totals = rates.hit_rates(after.where(F.col("streak").isNotNull()), ["player_id", "streak"])
    roster = read_table(spark, tables_dir, PLAYERS).select("player_id", "player_name")
    return totals.join(roster, "player_id", "left").select(
        "player_id", "player_name", "streak", "attempts", "made", "hit_rate"
    )


def hit_chance(taken: DataFrame, difficulty: Sequence[str] = DIFFICULTY) -> Column:
    """The chance that a shot of ``taken`` goes in, by logistic regression on its difficulty.

    Equal shots are fitted as one weighted row, so the fit reads far fewer rows than there are
    shots.  If all shots share one result, that result is every chance.
    """
    same = taken.groupBy(*difficulty, "fgm").agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    try:
        low, high = same.agg(F.min("fgm"), F.max("fgm")).first()
        if low == high:
            return F.lit(low).cast("double")
        rows = VectorAssembler(inputCols=list(difficulty), outputCol="features").transform(same)
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol="fgm", weightCol="weight", regParam=0.0, maxIter=50, tol=1e-12
        ).fit(rows)
    finally:
        same.unpersist()
    logit = F.lit(float(model.intercept))
    for name, slope in zip(difficulty, model.coefficients, strict=True):
        logit = logit + F.lit(float(slope)) * F.col(name)
    return 1 / (1 + F.exp(-logit))


def defender_made_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots made against each defender, beside what the difficulty of those shots predicts."""
    taken = shot_points(shots(spark, tables_dir)).where(F.col("fgm").isin(0, 1))
    totals = taken.groupBy("closest_defender").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("fgm").alias("made"), F.sum(hit_chance(taken)).alias("expected_made")
    )
    ratio = F.when(F.col("expected_made") > 0, F.col("made") / F.col("expected_made"))
    return totals.withColumn("ratio", ratio)


def _next_round(points: DataFrame, zones: DataFrame, k: int) -> DataFrame:
    """Each player's shots assigned to the nearest of the player's centers, and these moved to their means.

    One row per player: centers, attempts and made of each zone, and whether a center moved.
    """
    def distance(j: int) -> Column:
        return F.sqrt(sum((F.pow(F.col(f) - F.col("centers")[j][i], 2) for i, f in enumerate(FEATURES)), F.lit(0.0)))

    measured = points.join(zones.select("player_name", "centers"), "player_name").withColumns(
        {f"distance{j}": distance(j) for j in range(k)}
    )
    least = F.array_min(F.array(*[f"distance{j}" for j in range(k)]))
    nearest = F.coalesce(*[F.when(F.col(f"distance{j}") - least < TIED, j) for j in range(k)])
    sums = [*FEATURES, "attempts", "made"]
    totals = (
        measured.withColumn("zone", nearest)
        .groupBy("player_name", "centers")
        .agg(
            *[
                F.sum(F.when(F.col("zone") == j, F.col(c) * (F.col("attempts") if c in FEATURES else 1)).otherwise(0)).alias(f"{c}{j}")
                for j in range(k)
                for c in sums
            ]
        )
    )
    centers = F.array(
        *[
            F.when(F.col(f"attempts{j}") > 0, F.array(*[F.col(f"{f}{j}") / F.col(f"attempts{j}") for f in FEATURES])).otherwise(F.col("centers")[j])
            for j in range(k)
        ]
    )
    steps = F.zip_with(F.flatten("centers"), F.flatten("moved_to"), lambda old, new: F.abs(old - new))
    return totals.withColumn("moved_to", centers).select(
        "player_name",
        F.col("moved_to").alias("centers"),
        *[F.array(*[f"{c}{j}" for j in range(k)]).alias(c) for c in ("attempts", "made")],
        (F.array_max(steps) > TIED).alias("moved"),
    )


def player_own_zones(
    spark: SparkSession, tables_dir: str, starts: Sequence[Sequence[float]] = ZONE_STARTS, rounds: int = 20
) -> DataFrame:
    """Each player's own comfort zones, with the best one marked.

    All players are clustered at once: a round is one aggregation that combines partially, so
    a player with a third of all shots needs no task of their own.  Centers start at ``starts``
    and move until they rest, at most ``rounds`` times.  Zones without shots are left out.
    """
    checkpoint_root(spark)
    taken = shot_points(shots(spark, tables_dir))
    points = taken.groupBy("player_name", *FEATURES).agg(F.count(F.lit(1)).alias("attempts"), F.sum("fgm").alias("made")).persist()
    first = F.array(*[F.array(*[F.lit(float(x)) for x in center]) for center in starts])
    zones = points.select("player_name").distinct().withColumn("centers", first)
    for _ in range(rounds):
        zones = _next_round(points, zones, len(starts)).checkpoint()
        if zones.where("moved").isEmpty():
            break
    points.unpersist()
    each = zones.select("player_name", F.posexplode(F.arrays_zip("centers", "attempts", "made")).alias("cluster", "zone"))
    rated = each.where("zone.attempts > 0").select(
        "player_name",
        "cluster",
        *[F.col("zone.centers")[i].alias(f) for i, f in enumerate(FEATURES)],
        "zone.made",
        "zone.attempts",
        rates.ratio_column("zone.made", "zone.attempts").alias("hit_rate"),
    )
    best_first = Window.partitionBy("player_name").orderBy(F.desc("hit_rate"), F.desc("attempts"), "cluster")
    return rated.withColumn("best", F.row_number().over(best_first) == 1)


def defender_strength(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """How easily shots go in against each defender, given the skill of the shooters; 1 is average.

    A pair's expected makes are attempts * skill * ease.  Each round fits every shooter's skill to
    the defenders' ease and then every defender's ease to the shooters' new skill.  Shooters
    without a make have no skill, and a defender who met only such shooters keeps an ease of 1.

    Ratings of up to RATINGS_BROADCAST names are sent to the pairs, which are then shuffled once a
    rating and not twice.
    """
    checkpoint_root(spark)
    pairs = pair_hit_rates(spark, tables_dir).select("player_name", "closest_defender", "made", "attempts").persist()
    names = pairs.agg(F.count_distinct("player_name") + F.count_distinct("closest_defender")).first()[0]
    sent = F.broadcast if names <= RATINGS_BROADCAST else lambda ratings: ratings

    def rated(other: DataFrame, other_name: str, rating: str, name: str, new_rating: str, if_none: float) -> DataFrame:
        expected = F.sum(F.col("attempts") * F.col(rating))
        ratio = F.coalesce(F.try_divide(F.sum("made").cast("double"), expected), F.lit(if_none))
        return pairs.join(sent(other), other_name).groupBy(name).agg(ratio.alias(new_rating))

    eases = pairs.select("closest_defender").distinct().withColumn("ease", F.lit(1.0))
    for number in range(1, rounds + 1):
        skills = rated(eases, "closest_defender", "ease", "player_name", "skill", 0.0)
        eases = rated(skills, "player_name", "skill", "closest_defender", "ease", 1.0)
        if number % ROUNDS_AT_A_TIME == 0 or number == rounds:
            eases = eases.checkpoint()
    met = pairs.groupBy("closest_defender").agg(F.sum("attempts").alias("attempts"), F.sum("made").alias("made"))
    strength = met.join(eases, "closest_defender").checkpoint()
    pairs.unpersist()
    mean = strength.agg(F.sum(F.col("ease") * F.col("attempts")) / F.sum("attempts")).first()[0]
    return strength.withColumn("ease", F.try_divide("ease", F.lit(mean).cast("double")))


def shot_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's shots and the shares of eight kinds: each measure at least its median, or less."""
    measures = [parse_decimal(c).alias(c) for c in SHOT_MEASURES]
    taken = shots(spark, tables_dir).select(*SHOT_KEYS, *measures).dropDuplicates(list(SHOT_KEYS))
    taken = taken.where(reduce(and_, [is_finite(c) for c in SHOT_MEASURES])).drop("game_id", "shot_number").persist()
    try:
        cuts = flags.threshold_cuts(taken, SHOT_MEASURES, "median")
    finally:
        taken.unpersist()
    kind = sum((F.when(F.col(c) >= F.lit(cuts[c]), 2**i).otherwise(0) for i, c in enumerate(SHOT_MEASURES)), F.lit(0))
    shares = [F.count_if(F.col("kind") == k) / F.count(F.lit(1)) for k in range(2 ** len(SHOT_MEASURES))]
    return taken.withColumn("kind", kind).groupBy("player_id").agg(F.count(F.lit(1)).alias("shots"), F.array(*shares).alias("profile"))


def nearest_profiles(profiles: DataFrame, n: int, block_players: int = BLOCK_PLAYERS) -> DataFrame:
    """(player_id, rank, similar_player_id, distance): the ``n`` nearest others to each of ``profiles``.

    The profiles are sent out in blocks of about ``block_players``, and all players are compared with
    each block; only the ``n`` nearest of a block are kept, so memory is bounded and no pairs are joined.
    """
    schema = "player_id long, similar_player_id long, shots long, distance double"
    blocks = -(-profiles.count() // block_players)
    block_of = F.pmod(F.xxhash64("player_id"), F.lit(max(blocks, 1)))
    near = profiles.sparkSession.createDataFrame([], schema)
    for number in range(blocks):
        others = profiles.where(block_of == number).orderBy("player_id").collect()
        ids, taken = (np.array([r[c] for r in others], np.int64) for c in ("player_id", "shots"))
        shares = np.array([r["profile"] for r in others]).reshape(len(others), -1)

        def compare(batches: Iterator[pa.RecordBatch], ids=ids, taken=taken, shares=shares) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for player, profile in zip(batch.column("player_id").to_pylist(), batch.column("profile").to_pylist(), strict=True):
                    distances = np.round(np.sqrt(((shares - np.array(profile)) ** 2).sum(1)), 9)
                    order = np.lexsort((ids, -taken, distances))
                    order = order[ids[order] != player][:n]
                    columns = [np.full(len(order), player), ids[order], taken[order], distances[order]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["player_id", "similar_player_id", "shots", "distance"])

        near = near.union(profiles.select("player_id", "profile").mapInArrow(compare, schema))
    nearest_first = Window.partitionBy("player_id").orderBy("distance", F.desc("shots"), "similar_player_id")
    return near.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= n).drop("shots")


def similar_shooters(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For each player the ``n`` players whose mix of shots is nearest, those with more shots first on a tie."""
    checkpoint_root(spark)
    near = nearest_profiles(shot_profiles(spark, tables_dir).checkpoint(), n)
    roster = read_table(spark, tables_dir, PLAYERS).select("player_id", "player_name")
    others = roster.toDF("similar_player_id", "similar_player_name")
    return near.join(roster, "player_id", "left").join(others, "similar_player_id", "left").select(
        "player_id", "player_name", "rank", "similar_player_id", "similar_player_name", "distance"
    )
