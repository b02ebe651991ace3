"""Streaming jobs that remember earlier tickets: repeat offenders and amendments.

The feed must arrive in the order of ``loaded_at``: no micro-batch may hold a row loaded before one
of an earlier micro-batch.  Within a micro-batch the order does not matter.  Results are appended to
a Parquet table by Spark's own file sink, whose log writes every micro-batch exactly once.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from streetcourt.functions.times import violation_timestamp
from streetcourt.plans.ticket_histories import CORRECTED_FIELDS, VEHICLE, readable_plate
from streetcourt.streaming.feeds import StreamPaths, append_rows, feed_stream

#: A micro-batch is searched for first versions in so many parts.
BATCH_PARTS = 64
DAY_SECONDS = 86_400
#: Vehicles are remembered in so many groups.
VEHICLE_GROUPS = 1024
#: What a group remembers: the violation times of each vehicle, or one row once it is reported.
HISTORY = pa.schema(
    [("plate_id", pa.string()), ("registration_state", pa.string()), ("second", pa.int64()), ("reported", pa.bool_())]
)


def first_versions(feed: DataFrame, *columns: str) -> DataFrame:
    """Each summons of the stream once, as the version loaded first: summons_number, loaded_at and ``columns``.

    Of the versions in one micro-batch the earliest is picked; the state store then remembers
    the summonses for good, so later versions and re-sends never come through.
    """
    kept = ["summons_number", "loaded_at", *columns]
    rows = feed.select(*kept)

    def earliest(versions: pa.Table) -> pa.Table:
        ordered = versions.select(kept).sort_by([("summons_number", "ascending"), ("loaded_at", "ascending")])
        numbers = ordered.column("summons_number").to_pandas()
        return ordered.filter(pa.array(~numbers.duplicated()))

    part = F.pmod(F.xxhash64("summons_number"), F.lit(BATCH_PARTS)).alias("part")
    return rows.withColumn("part", part).groupBy("part").applyInArrow(earliest, rows.schema).dropDuplicates(["summons_number"])


def _remembered(state: GroupState) -> pd.DataFrame:
    """The rows of VEHICLE, second and reported that a group's state holds."""
    if not state.exists:
        return pd.DataFrame({"plate_id": [], "registration_state": [], "second": [], "reported": []})
    (packed,) = state.get
    return pa.ipc.open_stream(packed).read_pandas()


def _remember(state: GroupState, rows: pd.DataFrame) -> None:
    table = pa.Table.from_pandas(rows, HISTORY, preserve_index=False)
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, table.schema) as stream:
        stream.write_table(table)
    state.update((packed.getvalue().to_pybytes(),))


def repeat_offenders(feed: DataFrame, tickets: int = 3, days: int = 30) -> DataFrame:
    """Each vehicle once it has ``tickets`` tickets within ``days`` days: VEHICLE, reported_at.

    ``reported_at`` is when the last ticket that was needed arrived, whatever their order.  A
    vehicle's violation times are remembered until it is reported and only that fact from then
    on.  Before, no window of ``days`` days has ``tickets`` of them, so they stay few.  Vehicles
    share their state in groups: a call for each of millions of vehicles would take far longer
    than the search itself.
    """
    longest = days * DAY_SECONDS

    def report(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(batches), ignore_index=True).drop(columns="vehicles").sort_values("loaded_at")
        rows = pd.concat([_remembered(state).assign(loaded_at=pd.NaT), arrived.assign(reported=False)], ignore_index=True)
        vehicle = rows.groupby(list(VEHICLE), dropna=False, sort=False).ngroup().to_numpy()
        second = rows["second"].to_numpy(np.int64)
        reported = np.bincount(vehicle, rows["reported"].to_numpy(bool)) > 0

        # Whoever has enough tickets close together by now is reported; then their order of arrival tells when.
        order = np.lexsort((second, vehicle))
        order = order[~reported[vehicle[order]]]
        first, last = order[: len(order) - tickets + 1], order[tickets - 1 :]
        due = np.zeros(len(reported), bool)
        due[vehicle[first[(vehicle[first] == vehicle[last]) & (second[last] - second[first] <= longest)]]] = True
        known: dict[int, list[int]] = {v: [] for v in np.flatnonzero(due).tolist()}
        found = []
        at = np.flatnonzero(due[vehicle])
        for row, v, moment in zip(at.tolist(), vehicle[at].tolist(), second[at].tolist(), strict=True):
            if v in known:
                insort(known[v], moment)
                if any(end - start <= longest for start, end in zip(known[v], known[v][tickets - 1 :], strict=False)):
                    found.append(row)
                    del known[v]

        rows["reported"] = (reported | due)[vehicle]
        again = rows["reported"].to_numpy() & pd.Series(vehicle).duplicated().to_numpy()
        _remember(state, rows.loc[~again, HISTORY.names])
        if found:
            yield rows.loc[found, [*VEHICLE, "loaded_at"]].rename(columns={"loaded_at": "reported_at"})

    first = first_versions(feed, *VEHICLE, "issue_date", "violation_time").where(readable_plate())
    timed = first.select(*VEHICLE, "loaded_at", F.unix_timestamp(violation_timestamp()).alias("second"))
    return (
        timed.where(F.col("second").isNotNull())
        .withColumn("vehicles", F.pmod(F.xxhash64(*VEHICLE), F.lit(VEHICLE_GROUPS)))
        .groupBy("vehicles")
        .applyInPandasWithState(
            report,
            "plate_id string, registration_state string, reported_at timestamp",
            "history binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def joined_amendments(feed: DataFrame, disorder: str = "1 day") -> DataFrame:
    """Each amendment beside the ticket it corrects, as first reported.

    Tickets are remembered for good, since an amendment may come any time later.  Amendments are
    forgotten once the feed is ``disorder`` past them: no earlier version can follow by then.
    """
    tickets = first_versions(feed, *CORRECTED_FIELDS).select(
        F.col("summons_number").alias("ticket_number"),
        F.col("loaded_at").alias("ticket_loaded_at"),
        *[F.col(name).alias(f"ticket_{name}") for name in CORRECTED_FIELDS],
    )
    versions = (
        feed.select("summons_number", "loaded_at", *CORRECTED_FIELDS)
        .withWatermark("loaded_at", disorder)
        .dropDuplicates(["summons_number", "loaded_at"])
    )
    same = (F.col("summons_number") == F.col("ticket_number")) & (F.col("loaded_at") > F.col("ticket_loaded_at"))
    joined = versions.join(tickets.withWatermark("ticket_loaded_at", disorder), same)
    pairs = [column for name in CORRECTED_FIELDS for column in (f"ticket_{name}", name)]
    return joined.select("summons_number", "loaded_at", "ticket_loaded_at", *pairs)


def start_repeat_offenders(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    paths: StreamPaths,
    tickets: int = 3,
    days: int = 30,
    trigger: Mapping | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append vehicles to the table at ``paths.table`` as soon as they are repeat offenders."""
    feed = feed_stream(spark, source_dir, schema, max_files_per_trigger)
    return append_rows(repeat_offenders(feed, tickets, days), paths, trigger, "repeat_offenders")


def start_joined_amendments(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    paths: StreamPaths,
    trigger: Mapping | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append amendments and their tickets to the table at ``paths.table`` as they arrive."""
    feed = feed_stream(spark, source_dir, schema, max_files_per_trigger)
    return append_rows(joined_amendments(feed), paths, trigger, "joined_amendments")
