"""Tickets over time: versions and what they correct, vehicles ticketed again, and what they are ticketed for."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetcourt.functions.colors import normalize_color
from streetcourt.functions.times import ticket_hour, violation_timestamp
from streetcourt.plans.feeds import utc_day
from streetcourt.plans.tickets import tickets
from streetcourt.sources.tables import shared_work_dir

UNREADABLE_PLATE = "BLANKPLATE"
CORRECTED_FIELDS = ("vehicle_color", "violation_code")
VEHICLE = ("plate_id", "registration_state")
PLACE_AND_HOUR = ("violation_county", "violation_precinct", "hour")
#: A day's sketch takes about 2 ** SKETCH_BITS bytes at most and errs by 1.6 %, one standard deviation.
SKETCH_BITS = 12
#: MLlib rounds the least number of rows up; a little less keeps it from rounding a whole number up.
SUPPORT_SLACK = 1 - 1e-9


def readable_plate() -> Column:
    """True where a ticket names its vehicle."""
    return F.col("plate_id").rlike(r"\S") & (F.col("plate_id") != UNREADABLE_PLATE)


def vehicle_tickets(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """One row per summons of a readable plate: its vehicle, violation time and the columns ``more``.

    A summons counts as its latest version.  Those without a violation time before their
    load time are left out.  The time is a column of its own before versions are compared: in a
    filter or a condition Spark would work it out several times, and its texts would be shuffled.
    """
    timed = tickets(spark, tables_dir).withColumn("time", violation_timestamp())
    version = F.struct(*VEHICLE, "time", *more)
    latest = timed.groupBy("summons_number").agg(F.max_by(version, "loaded_at").alias("version"))
    return latest.select("version.*").where(readable_plate() & F.col("time").isNotNull())


def amendment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many amendments change the color, the violation code, or any other column.

    An amendment is compared with the version of the same summons loaded just before it.
    Few summonses have a second version, so only their rows are put in order.
    """
    feed = tickets(spark, tables_dir)
    loads = feed.groupBy("summons_number").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    amended = loads.where(F.col("first") < F.col("last")).select("summons_number")
    versions = feed.join(amended, "summons_number", "left_semi").distinct()
    others = [c for c in feed.columns if c not in ("summons_number", "loaded_at", *CORRECTED_FIELDS)]
    fields = {**{c: F.col(c) for c in CORRECTED_FIELDS}, "other": F.struct(*others)}
    in_order = Window.partitionBy("summons_number").orderBy("loaded_at")
    compared = versions.select(
        F.lag("loaded_at").over(in_order).isNotNull().alias("amends"),
        *[(~value.eqNullSafe(F.lag(value).over(in_order))).alias(name) for name, value in fields.items()],
    )
    changes = compared.where("amends").agg(*[F.count_if(name).alias(name) for name in fields])
    return changes.unpivot([], list(fields), "field", "amendments")


def repeat_offender_plates(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Vehicles with two tickets or more, and the most they collected within any ``days`` days.

    Each summons counts once, as its latest version.  The fullest window begins with a ticket, and
    holds all tickets up to its end but those before it: two running totals, which Spark extends
    row by row however many tickets a window has.
    Tickets of the same minute are counted together first, so the busiest vehicle has no more
    rows to put in order than there are minutes.
    """
    minutes = vehicle_tickets(spark, tables_dir).groupBy(*VEHICLE, "time").agg(F.count(F.lit(1)).alias("tickets"))
    before = F.sum("tickets").over(Window.partitionBy(*VEHICLE).orderBy("time").rowsBetween(Window.unboundedPreceding, -1))
    # both ends of a window count; only SQL takes an interval as the end of a range
    until_end = F.expr(
        f"sum(tickets) OVER (PARTITION BY {', '.join(VEHICLE)} ORDER BY time "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{days}' DAY FOLLOWING)"
    )
    return (
        minutes.withColumn("in_window", until_end - F.coalesce(before, F.lit(0)))
        .groupBy(*VEHICLE)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("in_window").alias("most_in_window"),
        )
        .where("tickets > 1")
    )


def version_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version of each summons that was valid when each month ended, UTC.

    The last version loaded in a month holds until the end of the month before the next one's.
    Only these are put in order, so a summons sent again and again has one row for each month.
    The months that loaded anything, a few for each year, reach the driver.
    """
    month = F.trunc(utc_day("loaded_at", spark), "month").alias("month")
    feed = tickets(spark, tables_dir).select("summons_number", "loaded_at", *CORRECTED_FIELDS, month)
    months = [r["month"] for r in feed.select("month").distinct().orderBy("month").collect()]
    last = feed.groupBy("summons_number", "month").agg(F.max_by(F.struct("loaded_at", *CORRECTED_FIELDS), "loaded_at").alias("version"))
    replaced = F.lead("month").over(Window.partitionBy("summons_number").orderBy("month"))
    ends = F.filter(
        F.array(*[F.lit(m) for m in months]).cast("array<date>"),
        lambda end: (end >= F.col("month")) & (F.col("replaced").isNull() | (end < F.col("replaced"))),
    )
    held = last.withColumn("replaced", replaced).select("summons_number", F.explode(ends).alias("month"), "version.*")
    return held.select("summons_number", "month", "loaded_at", *CORRECTED_FIELDS)


def plate_sessions(spark: SparkSession, tables_dir: str, gap_days: int = 7) -> DataFrame:
    """Bursts of two or more tickets on one vehicle, each at most ``gap_days`` after the one before.

    A ticket begins a burst if the one before lies further back, and bursts are numbered by their
    beginnings.  Tickets that stand alone are left out before bursts are added up.
    """
    minutes = vehicle_tickets(spark, tables_dir).groupBy(*VEHICLE, "time").agg(F.count(F.lit(1)).alias("tickets"))
    in_order = Window.partitionBy(*VEHICLE).orderBy("time")
    gap = F.make_dt_interval(F.lit(gap_days))
    begins = F.coalesce(F.col("time") > F.lag("time").over(in_order) + gap, F.lit(True))
    ends = F.coalesce(F.lead("time").over(in_order) > F.col("time") + gap, F.lit(True))
    burst = F.count_if("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        minutes.withColumns({"begins": begins, "ends": ends})
        .withColumn("burst", burst)
        .where("tickets > 1 OR NOT (begins AND ends)")
        .groupBy(*VEHICLE, "burst")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.sum("tickets").alias("tickets"))
        .drop("burst")
    )


def ticket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets by county, precinct and hour, with every subtotal and the grand total.

    ``by_...`` tells which columns a row is split by, so a null there is a group and elsewhere
    means all.  Tickets are counted once, and the subtotals add these counts up.
    """
    rows = tickets(spark, tables_dir).withColumn("hour", ticket_hour("violation_time"))
    finest = rows.groupBy(*PLACE_AND_HOUR).agg(F.count(F.lit(1)).alias("tickets"))
    split_by = {name: name.removeprefix("violation_") for name in PLACE_AND_HOUR}
    totals = finest.cube(*PLACE_AND_HOUR).agg(
        F.sum("tickets").alias("tickets"), *[(F.grouping(name) == 0).alias(f"by_{short}") for name, short in split_by.items()]
    )
    return totals.select(*[f"by_{short}" for short in split_by.values()], *PLACE_AND_HOUR, "tickets")


def store_vehicle_sketches(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write one sketch of the ticketed vehicles for each day to the new folder ``path``: day, sketch.

    Sketches have a limited size and can be merged, whatever vehicles their days share.
    """
    named = tickets(spark, tables_dir).where(readable_plate()).withColumn("time", violation_timestamp())
    state = F.coalesce(F.concat(F.lit("="), F.col("registration_state")), F.lit(""))
    vehicles = named.where(F.col("time").isNotNull()).select(
        F.to_date("time").alias("day"), F.concat("plate_id", F.lit("\n"), state).alias("vehicle")
    )
    vehicles.groupBy("day").agg(F.hll_sketch_agg("vehicle", SKETCH_BITS).alias("sketch")).write.parquet(path)
    return spark.read.parquet(path)


def distinct_vehicles(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day) with ``vehicles``, the estimated number of different ones ticketed.

    Only the stored ``sketches`` are read.  A period without tickets is left out.
    """
    days = periods.distinct().select(
        "first_day", "last_day", F.explode(F.sequence("first_day", "last_day", F.expr("interval 1 day"))).alias("day")
    )
    merged = days.join(sketches, "day").groupBy("first_day", "last_day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("first_day", "last_day", F.hll_sketch_estimate("sketch").cast("double").alias("vehicles"))


def distinct_plates_any_period(
    spark: SparkSession, tables_dir: str, days: int = 30, sketches_path: str | None = None
) -> DataFrame:
    """For each day with tickets, the different vehicles ticketed on it or the ``days`` - 1 days before."""
    path = sketches_path or shared_work_dir(spark, "vehicle_sketches")
    sketches = store_vehicle_sketches(spark, tables_dir, path)
    periods = sketches.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    return distinct_vehicles(sketches, periods).select(F.col("last_day").alias("day"), "vehicles")


def violation_baskets(spark: SparkSession, tables_dir: str, min_share: float = 0.02) -> DataFrame:
    """Violations and colors found together on at least ``min_share`` of the vehicles ticketed more than once.

    ``lift`` says how much more often they meet than if each came on its own.  Only the single
    items that are frequent enough reach the driver, at most 1 / ``min_share`` for each item
    that a vehicle has on average.
    """
    code = F.when(F.col("violation_code").rlike(r"\S"), F.concat(F.lit("code "), F.col("violation_code")))
    color = normalize_color("vehicle_color")
    color = F.when(color != "", F.concat(F.lit("color "), color))
    baskets = (
        vehicle_tickets(spark, tables_dir, "violation_code", "vehicle_color")
        .groupBy(*VEHICLE)
        .agg(F.count(F.lit(1)).alias("tickets"), F.concat(F.collect_set(code), F.collect_set(color)).alias("items"))
        .where("tickets > 1")
        .select("items")
        .persist()
    )
    try:
        vehicles = baskets.count()
        found = FPGrowth(minSupport=min_share * SUPPORT_SLACK).fit(baskets).freqItemsets.persist()
    finally:
        baskets.unpersist()
    frequent = found.where(F.col("freq") / F.lit(max(vehicles, 1)) >= min_share)
    shares = {r["items"][0]: r["freq"] / vehicles for r in frequent.where(F.size("items") == 1).collect()}
    share_of = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.lit(None).cast("map<string,double>")
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.element_at(share_of, item))
    return frequent.where(F.size("items") > 1).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("vehicles"), (F.col("freq") / F.lit(max(vehicles, 1)) / by_chance).alias("lift")
    )


def violation_sequences(spark: SparkSession, tables_dir: str, min_share: float = 0.02) -> DataFrame:
    """Lists of violations that follow each other on at least ``min_share`` of the vehicles ticketed more than once.

    Other violations may lie between them, and violations of the same minute follow in no order.
    """
    code = F.when(F.col("violation_code").rlike(r"\S"), F.col("violation_code"))
    minutes = (
        vehicle_tickets(spark, tables_dir, "violation_code")
        .groupBy(*VEHICLE, "time")
        .agg(F.count(F.lit(1)).alias("tickets"), F.collect_set(code).alias("codes"))
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("time", "codes"))), lambda minute: minute["codes"])
    histories = (
        minutes.groupBy(*VEHICLE)
        .agg(F.sum("tickets").alias("tickets"), in_order.alias("sequence"))
        .where("tickets > 1")
        .select(F.filter("sequence", lambda codes: F.size(codes) > 0).alias("sequence"))
        .persist()
    )
    try:
        # the longest history bounds the length of what can follow
        vehicles, longest = histories.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
        miner = PrefixSpan(minSupport=min_share * SUPPORT_SLACK, maxPatternLength=max(longest or 1, 1))
        found = miner.findFrequentSequentialPatterns(histories).persist()
        found.count()
    finally:
        histories.unpersist()
    one_by_one = (F.size("sequence") > 1) & F.forall("sequence", lambda codes: F.size(codes) == 1)
    return found.where(one_by_one & (F.col("freq") / F.lit(max(vehicles, 1)) >= min_share)).select(
        F.flatten("sequence").alias("codes"), F.col("freq").alias("vehicles")
    )
