"""Ticket jobs: hours, colors, peak hours, color shares, street filters and profiles.

All jobs read the ``parking_tickets`` table from ``tables_dir`` and select only the
columns they use, so the Parquet scan reads just those columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcourt.functions.colors import normalize_color, strip_unicode
from streetcourt.functions.times import ticket_hour
from streetcourt.operators import cleaning, counts, profiling
from streetcourt.sources.tables import read_table, shared_work_dir
from streetcourt.sources.versioned import VersionedTable

TICKETS = "parking_tickets"


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TICKETS)


def ticket_hours(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each ticket's violation time read as an hour of day, with the raw text beside it."""
    return tickets(spark, tables_dir).select(
        "summons_number", "loaded_at", "violation_time", ticket_hour("violation_time", strict).alias("hour")
    )


def normalized_colors(spark: SparkSession, tables_dir: str, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Each ticket's vehicle color stripped, upper-cased and expanded, with the raw text beside it."""
    return tickets(spark, tables_dir).select(
        "summons_number", "loaded_at", "vehicle_color", normalize_color("vehicle_color", aliases).alias("color")
    )


def ticket_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per hour of day over every row, re-sends included; hours like 25 are kept."""
    hours = tickets(spark, tables_dir).select(ticket_hour("violation_time").alias("hour"))
    return counts.count_by_hour(hours)


def approx_ticket_hour_counts_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Hourly ticket counts estimated from a seeded Bernoulli sample of the feed.

    Every row enters the sample on its own with probability ``fraction``; each hour's
    estimate is its sampled rows divided by ``fraction``.  Only the sampled rows reach
    the aggregation, so the cost after the scan shrinks with the fraction.
    """
    sampled = tickets(spark, tables_dir).select("violation_time").sample(withReplacement=False, fraction=fraction, seed=seed)
    counts_ = counts.count_by_hour(sampled.select(ticket_hour("violation_time").alias("hour")))
    return counts_.select("hour", F.col("tickets").alias("sampled"), (F.col("tickets") / F.lit(float(fraction))).alias("estimate"))


def peak_ticket_hour(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The hour with the most tickets (earliest on a tie) and its count; no valid hour, no row.

    ``partitions`` spreads the raw rows over that many partitions first.  The answer
    does not depend on it: ties are broken by hour, not by partition order.
    """
    raw = tickets(spark, tables_dir).select("violation_time")
    if partitions:
        raw = raw.repartition(int(partitions))
    hours = raw.select(ticket_hour("violation_time").alias("hour"))
    return counts.peak_hour(counts.count_by_hour(hours))


def peak_hour_parallel_sweep(
    spark: SparkSession, tables_dir: str, partition_counts: Sequence[int] = (2, 3, 4, 5)
) -> DataFrame:
    """Run the peak-hour job at several partition counts and check that the answers agree.

    Each run uses its count both for spreading the input and for the shuffle.  Every
    run's answer is saved as its own small table under the shared checkpoint folder;
    the job raises if two runs disagree.  Returns one row per count.
    """
    out_dir = shared_work_dir(spark, "peak_hour_parallel_sweep")
    saved_shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    answers = []
    try:
        for p in partition_counts:
            spark.conf.set("spark.sql.shuffle.partitions", str(p))
            run = peak_ticket_hour(spark, tables_dir, partitions=p).select(
                F.lit(int(p)).alias("partitions"), "hour", "tickets"
            )
            path = f"{out_dir}/partitions={int(p)}"
            run.coalesce(1).write.parquet(path)
            answers.append([tuple(r) for r in spark.read.parquet(path).select("hour", "tickets").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved_shuffle)
    if any(a != answers[0] for a in answers):
        raise RuntimeError(f"peak hour differs between partition counts: {dict(zip(partition_counts, answers))}")
    return spark.read.option("basePath", out_dir).parquet(
        *[f"{out_dir}/partitions={int(p)}" for p in partition_counts]
    ).select(F.col("partitions").cast("int"), F.col("hour").cast("int"), F.col("tickets").cast("long"))


def black_ticket_counts(spark: SparkSession, tables_dir: str, color: str = "BLACK") -> DataFrame:
    """Tickets whose normalized color is ``color`` and all tickets, in one scan."""
    colored = tickets(spark, tables_dir).select(normalize_color("vehicle_color").alias("color"))
    return counts.color_counts(colored, color)


def black_ticket_share(spark: SparkSession, tables_dir: str, color: str = "BLACK") -> DataFrame:
    """Share of all tickets that went to cars of ``color``; null when there are no tickets."""
    return counts.color_share(black_ticket_counts(spark, tables_dir, color))


def peak_hour_by_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized color, the hour with the most tickets (earliest on a tie) and its count."""
    rows = tickets(spark, tables_dir).select(
        normalize_color("vehicle_color").alias("color"), ticket_hour("violation_time").alias("hour")
    )
    rows = rows.where(F.col("hour").isNotNull() & F.col("color").isNotNull())
    return counts.peak_hour_per_group(rows, ["color"]).select("color", "hour", "tickets")


def target_street_tickets(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES
) -> DataFrame:
    """Tickets with any of ``codes`` in any street-code column, exact text, each row once."""
    cols = ["summons_number", "loaded_at", *cleaning.STREET_COLUMNS]
    return cleaning.filter_any_in_list(tickets(spark, tables_dir).select(*cols), cleaning.STREET_COLUMNS, codes)


def peak_hour_on_streets(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = cleaning.DEFAULT_STREET_CODES
) -> DataFrame:
    """The busiest hour among tickets on ``codes``; no valid row gives no rows."""
    raw = tickets(spark, tables_dir).select("violation_time", *cleaning.STREET_COLUMNS)
    on_streets = cleaning.filter_any_in_list(raw, cleaning.STREET_COLUMNS, codes)
    hours = on_streets.select(ticket_hour("violation_time").alias("hour"))
    return counts.peak_hour(counts.count_by_hour(hours))


def black_share_by_hour(spark: SparkSession, tables_dir: str, color: str = "BLACK") -> DataFrame:
    """Per hour: all tickets, those for ``color`` cars, and their share."""
    rows = tickets(spark, tables_dir).select(
        ticket_hour("violation_time").alias("hour"), normalize_color("vehicle_color").alias("color")
    )
    return (
        rows.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.coalesce(F.col("color") == color, F.lit(False))).alias("black"),
        )
        .select("hour", "total", "black", (F.col("black") / F.col("total")).alias("share"))
    )


def clean_ticket_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Drop rows with any null, read the time as an hour and normalize the color; write it.

    The cleaned rows become the new version of the table at ``output_path`` (a new
    folder under the shared checkpoint folder by default), replacing the previous
    version without deleting it; the returned frame reads the table back.
    """
    table = VersionedTable(spark, output_path or shared_work_dir(spark, "clean_ticket_table"))
    return table.replace(cleaning.clean_ticket_table(tickets(spark, tables_dir)))


def ticket_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the ticket feed: null rows and blank (empty or white-space) rows."""
    return profiling.null_profile(tickets(spark, tables_dir))


def ticket_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` tickets by summons number, then load time."""
    cols = ["summons_number", "loaded_at", "violation_time", "vehicle_color", *cleaning.STREET_COLUMNS]
    return profiling.preview_rows(tickets(spark, tables_dir), n, ["summons_number", "loaded_at"], cols)


def street_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The street that each ``street_code1`` stands for: the name most tickets with the code carry.

    Case and outer white space of a name do not matter; on a tie the first name wins.  ``named`` counts
    the tickets with that name, ``tickets`` all with the code.  Tickets are counted per code and
    name first, so a busy street sends few rows on.
    """
    name = F.upper(strip_unicode(F.col("street_name")))
    placed = tickets(spark, tables_dir).select(F.col("street_code1").alias("street_code"), name.alias("street_name"))
    known = (strip_unicode(F.col("street_code")) != "") & (F.col("street_code") != "0") & (F.col("street_name") != "")
    counted = placed.where(known).groupBy("street_code", "street_name").agg(F.count(F.lit(1)).alias("named"))
    most_first = F.struct((-F.col("named")).alias("rest"), "street_name", "named")
    return (
        counted.groupBy("street_code")
        .agg(F.min(most_first).alias("most"), F.sum("named").alias("tickets"))
        .select("street_code", "most.street_name", "most.named", "tickets")
    )
