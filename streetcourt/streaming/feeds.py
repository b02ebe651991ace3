"""Streaming jobs over the ticket feed and the shot feed.

Every job takes the landing folder of feed files (Parquet, one file per delivery) and
its schema; ``trigger`` defaults to processing what has landed and stopping, the way a
scheduled incremental job runs.  Pass ``{"processingTime": "1 minute"}`` to keep it
running.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streetcourt.functions.colors import normalize_color
from streetcourt.functions.times import ticket_hour, violation_timestamp
from streetcourt.operators import cleaning, clustering, counts, rates, validation
from streetcourt.streaming import sinks

AVAILABLE_NOW = {"availableNow": True}


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and publishes its table."""

    checkpoint: str
    table: str


def feed_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet feed files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(df: DataFrame, paths: StreamPaths, writer, mode: str, trigger: Mapping | None, name: str) -> StreamingQuery:
    trigger = dict(trigger or AVAILABLE_NOW)
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(writer)
        .trigger(**trigger)
        .start()
    )


def append_rows(
    rows: DataFrame, paths: StreamPaths, trigger: Mapping | None, name: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to the Parquet table at ``paths.table``; Spark's file sink writes each micro-batch exactly once."""
    return (
        rows.writeStream.queryName(name)
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", paths.table)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**dict(trigger or AVAILABLE_NOW))
        .start()
    )


def start_ticket_hour_counts(
    spark, source_dir, schema, paths: StreamPaths, trigger=None, max_files_per_trigger=None
) -> StreamingQuery:
    """Hourly ticket counts kept in the state store; the full count table is published per batch."""
    hours = feed_stream(spark, source_dir, schema, max_files_per_trigger).select(ticket_hour("violation_time").alias("hour"))
    agg = counts.count_by_hour(hours)
    return _start(agg, paths, sinks.snapshot_writer(paths.table), "complete", trigger, "ticket_hour_counts")


def start_peak_hour(spark, source_dir, schema, paths: StreamPaths, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Per-hour counts in the state store; the current busiest hour is published per batch."""
    hours = feed_stream(spark, source_dir, schema, max_files_per_trigger).select(ticket_hour("violation_time").alias("hour"))
    agg = counts.count_by_hour(hours)
    writer = sinks.snapshot_writer(paths.table, counts.peak_hour)
    return _start(agg, paths, writer, "complete", trigger, "peak_hour")


def start_black_share(
    spark, source_dir, schema, paths: StreamPaths, color: str = "BLACK", trigger=None, max_files_per_trigger=None
) -> StreamingQuery:
    """Running counts of ``color`` tickets and all tickets, published with their share."""
    colored = feed_stream(spark, source_dir, schema, max_files_per_trigger).select(
        normalize_color("vehicle_color").alias("color")
    )
    agg = counts.color_counts(colored, color)
    writer = sinks.snapshot_writer(
        paths.table, lambda b: b.select("matching", "total", rates.ratio_column("matching", "total").alias("share"))
    )
    return _start(agg, paths, writer, "complete", trigger, "black_share")


def start_pair_hit_rates(spark, source_dir, schema, paths: StreamPaths, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Fear scores per pair kept in the state store; each batch appends the pairs it changed.

    Read the current scores with ``sinks.newest_updates(spark, paths.table, rates.PAIR_KEYS)``.
    """
    clean = cleaning.clean_shots(feed_stream(spark, source_dir, schema, max_files_per_trigger), null_scope="all")
    agg = clean.groupBy(*rates.PAIR_KEYS).agg(
        F.sum(F.col("fgm").cast("long")).alias("made"), F.count(F.lit(1)).alias("attempts")
    )
    agg = agg.withColumn("hit_rate", rates.ratio_column("made", "attempts"))
    return _start(agg, paths, sinks.update_writer(paths.table), "update", trigger, "pair_hit_rates")


def start_ticket_quarantine(spark, source_dir, schema, paths: StreamPaths, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Validate each ticket row and append it to the clean table or the quarantine."""
    checked = validation.with_ticket_reason(feed_stream(spark, source_dir, schema, max_files_per_trigger))
    checked = checked.withColumn("status", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine")))
    return append_rows(checked, paths, trigger, "ticket_quarantine", ["status"])


def start_feed_table(spark, source_dir, schema, paths: StreamPaths, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Append the rows of every new feed file, as they are, to a table that keeps the feed's history."""
    return append_rows(feed_stream(spark, source_dir, schema, max_files_per_trigger), paths, trigger, "feed_table")


def start_zone_scoring(
    spark, source_dir, schema, paths: StreamPaths, centers: clustering.Centers, trigger=None, max_files_per_trigger=None
) -> StreamingQuery:
    """Assign streaming shots to fixed zone centers and keep shots and makes per zone."""
    from streetcourt.plans.zones import shot_points

    points = shot_points(feed_stream(spark, source_dir, schema, max_files_per_trigger))
    assigned = clustering.assign_clusters(points, centers)
    agg = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("shots"), F.sum(F.col("fgm").cast("long")).alias("made"))
    return _start(agg, paths, sinks.snapshot_writer(paths.table), "complete", trigger, "zone_scoring")


def start_windowed_ticket_counts(
    spark,
    source_dir,
    schema,
    paths: StreamPaths,
    lateness: str = "14 days",
    trigger=None,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Tickets per violation day, each day closed once the watermark passes it.

    The watermark trails the latest violation time seen by ``lateness``; rows for a day
    that has already closed are dropped, and rows whose violation time cannot be read or
    lies after their load time are never counted.  They are dropped behind the watermark, which
    they cannot move, so that each violation time is read once: a filter before it would read
    the time over again.  Closed days are appended to a Parquet table whose own log makes the
    output exactly once.
    """
    feed = feed_stream(spark, source_dir, schema, max_files_per_trigger).withColumn("event_ts", violation_timestamp())
    daily = (
        feed.withWatermark("event_ts", lateness)
        .where(F.col("event_ts").isNotNull())
        .groupBy(F.window("event_ts", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"))
        .select(F.to_date(F.col("day.start")).alias("violation_day"), "tickets")
    )
    return append_rows(daily, paths, trigger, "windowed_ticket_counts")


def start_streaming_kmeans(
    spark,
    source_dir,
    schema,
    paths: StreamPaths,
    initial_centers: clustering.Centers | None = None,
    decay: float = 0.9,
    k: int = 4,
    seed: int = 20250512,
    trigger=None,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Move shot-zone centers with every micro-batch; older shots weigh ``decay`` less per batch.

    The state is k rows (center and weight) kept as a versioned table; each batch
    assigns its shots to the current centers and blends in their means:
    ``c' = (decay * w * c + sum) / (decay * w + m)``, ``w' = decay * w + m``.
    Without ``initial_centers`` the first micro-batch is clustered with k-means to
    start, and the zones keep that numbering (by shot distance, clock, defender distance).
    """
    from streetcourt.plans.zones import FEATURES, shot_points, zone_order_key

    points = shot_points(feed_stream(spark, source_dir, schema, max_files_per_trigger)).select("features")
    dim = len(FEATURES)

    def update(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        sp = batch.sparkSession
        if stored is None or stored.isEmpty():  # also after batches without a shot
            if initial_centers:
                centers = [list(c) for c in initial_centers]
            else:
                centers = clustering.fit_kmeans(batch, k, seed, zone_order_key).centers
            weights = [0.0] * len(centers)
            seen = 0
        else:
            rows = sorted(stored.collect(), key=lambda r: r["cluster"])
            centers = [list(r["center"]) for r in rows]
            weights = [float(r["weight"]) for r in rows]
            seen = int(rows[0]["batches"]) if rows else 0
        stats, _ = clustering.cluster_stats(
            clustering.assign_clusters(batch, centers), dim, F.col("cluster")
        )
        new_rows = []
        for j, c in enumerate(centers):
            m = stats.count.get(j, 0)
            w = decay * weights[j]
            if m:
                s = stats.sums[j]
                c = [(w * c[i] + s[i]) / (w + m) for i in range(dim)]
            new_rows.append((j, [float(x) for x in c], float(w + m), seen + 1))
        return sp.createDataFrame(new_rows, "cluster int, center array<double>, weight double, batches int")

    writer = sinks.merge_writer(paths.table, update)
    return _start(points, paths, writer, "append", trigger, "streaming_kmeans")


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and raise its error, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
