"""Forecasts of shots in later games, learned from earlier ones."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcourt.functions.numbers import is_finite, parse_decimal
from streetcourt.plans.feeds import SHOT_KEYS
from streetcourt.plans.shots import shots

#: The measures a forecast looks at, and the range in which they tell shots apart.
RANGES = {
    "shot_dist": (0.0, 40.0),
    "close_def_dist": (0.0, 15.0),
    "shot_clock": (0.0, 24.0),
    "touch_time": (0.0, 24.0),
    "dribbles": (0.0, 30.0),
}
#: Where the effect of a measure may change its slope.
BENDS = {"shot_dist": (8.0, 16.0, 23.0), "close_def_dist": (2.0, 4.0)}
#: A person's own effect counts half once their shots carry this much information, about 4 times as many shots.
HALF_TRUST = 25.0
#: How many shots' worth of doubt holds the slopes back, so that few earlier shots give cautious forecasts.
DOUBT = 2.0


def game_date(matchup: Column | str) -> Column:
    """The date that a matchup such as ``OCT 22, 2024 - AAA @ BBB`` begins with, or null."""
    text = F.regexp_extract(matchup, r"^[A-Za-z]{3} [0-9]{2}, [0-9]{4}", 0)
    return F.try_to_timestamp(text, F.lit("MMM dd, yyyy")).cast("date")


def _features(measure: str) -> dict[str, Column]:
    """``measure`` within its range, how far it is beyond each bend, and whether it is missing; all from 0 to 1."""
    low, high = RANGES[measure]
    value = parse_decimal(F.col(measure).cast("string"))
    known = is_finite(value)
    held = F.when(known, F.greatest(F.least(value, F.lit(high)), F.lit(low))).otherwise(0.0)
    beyond = {f"{measure}_{i}": F.greatest(held - bend, F.lit(0.0)) / (high - bend) for i, bend in enumerate(BENDS.get(measure, ()))}
    return {f"{measure}_held": held / high, **beyond, f"{measure}_missing": F.when(known, 0.0).otherwise(1.0)}


def _chance(margin: str) -> Column:
    return 1 / (1 + F.exp(-F.col(margin)))


def _with_effect(earlier: DataFrame, later: DataFrame, person: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``margin`` moved by what each ``person`` adds to the earlier shots' chances.

    The effect is one Newton step from none, held back for people with few shots.
    """
    chance = _chance("margin")
    information = F.sum(chance * (1 - chance)) + HALF_TRUST
    effects = earlier.where(F.col(person).isNotNull()).groupBy(person).agg((F.sum(F.col("made") - chance) / information).alias("effect"))
    moved = F.col("margin") + F.coalesce("effect", F.lit(0.0))
    first, second = (t.join(effects, person, "left").withColumn("margin", moved).drop("effect") for t in (earlier, later))
    return first, second


def shot_make_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each shot of the last fifth of all game dates goes in, beside its result.

    A logistic regression on how the shot was taken learns from the games before, and so do the
    effects of the shooter and the defender.  If all shots before have one result, every chance
    is their hit rate with one make and one miss added; without any it is one half.
    """
    measures = {name: column for measure in RANGES for name, column in _features(measure).items()}
    measures["three"] = F.when(F.col("pts_type") == 3, 1.0).otherwise(0.0)
    taken = (
        shots(spark, tables_dir)
        .where(F.col("fgm").isin("0", "1"))
        .withColumn("date", game_date("matchup"))
        .where(F.col("date").isNotNull())
        .dropDuplicates(list(SHOT_KEYS))
        .select(*SHOT_KEYS, "closest_defender_player_id", "date", F.col("fgm").cast("int").alias("made"), *[c.alias(n) for n, c in measures.items()])
    )
    dates = [r["date"] for r in taken.select("date").distinct().orderBy("date").collect()]
    if not dates:
        return taken.select(*SHOT_KEYS, "made", F.lit(0.5).alias("chance"))
    first_later = F.lit(dates[-(-(-len(dates) // 5))])
    rows = VectorAssembler(inputCols=list(measures), outputCol="features").transform(taken).drop(*measures)
    later = rows.where(F.col("date") >= first_later)
    earlier = rows.where(F.col("date") < first_later).persist()
    try:
        made, attempts = earlier.agg(F.coalesce(F.sum("made"), F.lit(0)), F.count(F.lit(1))).first()
        if made in (0, attempts):
            return later.select(*SHOT_KEYS, "made", F.lit((made + 1) / (attempts + 2)).alias("chance"))
        model = GeneralizedLinearRegression(
            family="binomial", labelCol="made", linkPredictionCol="margin", regParam=DOUBT / attempts
        ).fit(earlier)
    finally:
        earlier.unpersist()
    people = ("player_id", "closest_defender_player_id")
    earlier, later = (
        model.transform(t).select(*SHOT_KEYS, "closest_defender_player_id", "made", "margin") for t in (earlier, later)
    )
    for person in people:
        earlier, later = _with_effect(earlier, later, person)
    return later.select(*SHOT_KEYS, "made", _chance("margin").alias("chance"))
