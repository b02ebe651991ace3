"""Feed maintenance: validation with quarantine, re-send removal, daily upserts and shapes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcourt.operators import merge, profiling, validation
from streetcourt.sources.csv import csv_scan, csv_scan_typed
from streetcourt.sources.tables import read_table, shared_work_dir, table_path
from streetcourt.sources.versioned import VersionedTable
from streetcourt.streaming import feeds as streams

TICKET_TEXT_COLUMNS = (
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date", "violation_code",
    "vehicle_body_type", "vehicle_make", "issuing_agency", "street_code1", "street_code2", "street_code3",
    "violation_precinct", "issuer_code", "violation_time", "violation_county", "house_number", "street_name",
    "vehicle_color", "vehicle_year", "violation_description",
)
SHOT_KEYS = ("game_id", "player_id", "shot_number")
# Rosters up to this many rows are broadcast to the shot join; larger ones are shuffled.
ROSTER_BROADCAST_ROWS = 1_000_000
# Rows of the ticket feed that one task compares in memory, about.
TICKETS_IN_PARTITION = 200_000


def _route(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write rows split into ``status=clean`` and ``status=quarantine`` in one pass.

    The two partitions of the new table version are the clean table and the quarantine;
    the returned frame reads the version back.
    """
    status = F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    return VersionedTable(spark, path).replace(df.withColumn("status", status), partition_by=["status"])


def validate_tickets(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Check every ticket row; valid rows go to the clean table, failing rows to the quarantine.

    Both tables are written in one pass as the two partitions of ``output_path``
    (``status=clean`` and ``status=quarantine``); the result lists every row's verdict.
    """
    path = output_path or shared_work_dir(spark, "validated_tickets")
    checked = validation.with_ticket_reason(read_table(spark, tables_dir, "parking_tickets"))
    return _route(spark, checked, path).select("summons_number", "loaded_at", "valid", "reason")


def roster_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct roster ids, broadcast when the roster is small enough to ship to every task."""
    ids = read_table(spark, tables_dir, "players").select("player_id").distinct()
    return F.broadcast(ids) if ids.count() <= ROSTER_BROADCAST_ROWS else ids


def with_shot_reason(shots: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``reason`` and ``valid`` to shot rows, checking both player ids against ``roster``."""
    shooters = roster.select(F.col("player_id").alias("_pid"), F.lit(True).alias("_player_known"))
    defenders = roster.select(F.col("player_id").alias("_did"), F.lit(True).alias("_defender_known"))
    joined = shots.join(shooters, shots["player_id"] == shooters["_pid"], "left").join(
        defenders, shots["closest_defender_player_id"] == defenders["_did"], "left"
    )
    player_known = F.coalesce(F.col("_player_known"), F.lit(False))
    defender_known = F.col("closest_defender_player_id").isNull() | F.coalesce(F.col("_defender_known"), F.lit(False))
    out = joined.withColumn("reason", validation.shot_reason(player_known, defender_known))
    return out.drop("_pid", "_did", "_player_known", "_defender_known").withColumn("valid", F.col("reason").isNull())


def validate_shots(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Check every shot row (known players, usable measures, consistent result) and route it."""
    path = output_path or shared_work_dir(spark, "validated_shots")
    checked = with_shot_reason(read_table(spark, tables_dir, "shot_logs"), roster_ids(spark, tables_dir))
    return _route(spark, checked, path).select("game_id", "player_id", "shot_number", "valid", "reason")


def dedupe_ticket_feed(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Collapse exact re-sends to one row with a ``copies`` count and write the distinct rows.

    Rows count as the same only when every column is equal, so an amendment (same
    summons, later load) stays a row of its own.  Copies meet by summons and load time, in as
    many tasks as the feed needs, so that a task's memory does not grow with the feed.
    """
    feed = read_table(spark, tables_dir, "parking_tickets")
    feed = feed.repartition(-(-feed.count() // TICKETS_IN_PARTITION) or 1, "summons_number", "loaded_at")
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    table = VersionedTable(spark, output_path or shared_work_dir(spark, "distinct_tickets"))
    return table.replace(distinct_rows).select("summons_number", "loaded_at", "copies")


# ---- feeds taken in file by file --------------------------------------------------------------------


def utc_day(col: str, spark: SparkSession) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(F.col(col), tz))


def feed_days(spark: SparkSession, feed: DataFrame, time_col: str = "loaded_at") -> dict[dt.date, int]:
    """The rows of each UTC load date of a feed, oldest first (one row per day reaches the driver)."""
    days = feed.groupBy(utc_day(time_col, spark).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return {r["day"]: r["rows"] for r in days.where(F.col("day").isNotNull()).orderBy("day").collect()}


def feed_history(spark: SparkSession, tables_dir: str, name: str, table_root: str | None = None) -> DataFrame:
    """All rows of the feed ``name`` that have arrived, after taking in the files that are new since the last run.

    The table at ``table_root`` only grows.  Its stream checkpoint knows which files were taken in,
    so a run that was stopped goes on where it was, and running again adds nothing.
    """
    root = table_root or shared_work_dir(spark, name)
    schema = read_table(spark, tables_dir, name).schema
    source = table_path(tables_dir, f"[{name[0]}]{name[1:]}")  # a stream takes a single file only by a pattern
    paths = streams.StreamPaths(checkpoint=f"{root}/checkpoint", table=f"{root}/rows")
    streams.run_to_end(streams.start_feed_table(spark, source, schema, paths))
    return spark.read.schema(schema).parquet(paths.table)


def latest_ticket_versions(history: DataFrame) -> DataFrame:
    """The latest version of each summons among all rows ever delivered, in whatever order they came."""
    rows = history.select("summons_number", "loaded_at", "vehicle_color", "violation_code")
    return merge.latest_versions(rows, ["summons_number"], "loaded_at").select(
        "summons_number", "loaded_at", "versions", "vehicle_color", "violation_code"
    )


def upsert_ticket_amendments(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Take in the ticket files that are new and return the latest version of each summons."""
    return latest_ticket_versions(feed_history(spark, tables_dir, "parking_tickets", table_root))


def shot_feed_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Take in the shot files that are new; per game, the shots known and the rows received for them."""
    history = feed_history(spark, tables_dir, "shot_logs", table_root)
    shots = history.groupBy(*SHOT_KEYS).agg(F.count(F.lit(1)).alias("deliveries"))
    return shots.groupBy("game_id").agg(F.count(F.lit(1)).alias("shots"), F.sum("deliveries").alias("received"))


def ticket_load_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets by the number of days between the violation date and its UTC load date.

    Shows how late the feed delivers, which sizes the lateness allowance of the windowed
    stream.  Rows whose issue date is not a valid MM/DD/YYYY date (2000-2029) fall in
    the ``delay_days`` null group.  Every row counts, re-sends included.
    """
    feed = read_table(spark, tables_dir, "parking_tickets").select("issue_date", "loaded_at")
    issued = F.when(validation.valid_issue_date("issue_date"), F.try_to_date("issue_date", "MM/dd/yyyy"))
    delay = F.datediff(utc_day("loaded_at", spark), issued)
    return feed.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("tickets"))


# ---- shapes and file loads ------------------------------------------------------------


def table_profile(
    spark: SparkSession,
    tables_dir: str,
    tables: Sequence[str] = ("parking_tickets", "shot_logs", "players", "vector_lines"),
) -> DataFrame:
    """Rows, columns, cells and sorted column names of each input table."""
    shapes = [profiling.table_shape(read_table(spark, tables_dir, t), t) for t in tables]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def load_tickets_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Ticket CSV files (a file or a folder) read as text, columns bound by header name."""
    return csv_scan(spark, csv_path).select(*TICKET_TEXT_COLUMNS)


def load_shots_typed(spark: SparkSession, csv_path: str) -> DataFrame:
    """Shot CSV files with inferred column types, timestamps read as UTC."""
    return csv_scan_typed(spark, csv_path, time_zone="UTC")
