"""Streaming jobs over a landing folder filled in two steps, with a stop and restart between."""

import datetime as dt

import pytest

from streetcourt.plans import feeds
from streetcourt.streaming import feeds as streams
from streetcourt.streaming import sinks

SCHEMA = "summons_number long, violation_code string, violation_time string, vehicle_color string, issue_date string, street_code1 string, street_code2 string, street_code3 string, loaded_at timestamp"


def _tickets(spark, day, rows):
    ts = dt.datetime(2024, 7, day, 12, tzinfo=dt.timezone.utc)
    data = [(n, "21", t, c, "07/01/2024", "34510", "0", "0", ts) for n, t, c in rows]
    return spark.createDataFrame(data, SCHEMA)


# Made-up ticket deliveries: repeated rows, bad times and odd colors included.
DELIVERIES = [
    [(1, "0900A", "BK"), (2, "0915A", "WH"), (2, "0915A", "WH"), (3, "1330P", "black")],
    [(4, "0100P", "BLK"), (5, "bad", None), (6, "0945A", " bk ")],
    [(7, "0100P", "RD"), (8, "0130P", "BK"), (9, "0950A", "GY")],
    [(10, "0100P", ""), (1, "0900A", "BK")],
]


def _replay(spark, scratch, start, **kw):
    landing = f"{scratch}/landing"
    paths = streams.StreamPaths(checkpoint=f"{scratch}/checkpoint", table=f"{scratch}/table")
    for phase in (DELIVERIES[:2], DELIVERIES[2:]):
        for day, rows in enumerate(phase, start=1):
            _tickets(spark, day, rows).coalesce(1).write.mode("append").parquet(landing)
        streams.run_to_end(start(spark, landing, _tickets(spark, 1, []).schema, paths, max_files_per_trigger=1, **kw))
    everything = spark.read.parquet(landing)
    return paths, everything


def test_hour_counts_survive_restart(spark, scratch):
    paths, everything = _replay(spark, scratch, streams.start_ticket_hour_counts)
    from streetcourt.functions import ticket_hour
    from streetcourt.operators import counts

    expected = counts.count_by_hour(everything.select(ticket_hour("violation_time").alias("hour")))
    got = sinks.latest_snapshot(spark, paths.table)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert sum(r["tickets"] for r in got.collect()) == 11


def test_peak_hour_and_black_share_streams(spark, scratch):
    paths, _ = _replay(spark, f"{scratch}/peak", streams.start_peak_hour)
    assert [tuple(r) for r in sinks.latest_snapshot(spark, paths.table).collect()] == [(9, 6)]
    paths, _ = _replay(spark, f"{scratch}/share", streams.start_black_share)
    row = sinks.latest_snapshot(spark, paths.table).first()
    assert (row["matching"], row["total"]) == (5, 12)
    assert row["share"] == pytest.approx(5 / 12)


def test_quarantine_stream_routes_each_row_once(spark, scratch):
    paths, everything = _replay(spark, scratch, streams.start_ticket_quarantine)
    routed = spark.read.parquet(paths.table)
    assert routed.count() == everything.count()
    assert sorted(r["summons_number"] for r in routed.where("status = 'quarantine'").collect()) == [3, 5]


def test_latest_versions_stream_matches_batch_merge(spark, scratch):
    paths, everything = _replay(spark, scratch, streams.start_feed_table)
    got = feeds.latest_ticket_versions(spark.read.parquet(paths.table))
    rows = {r["summons_number"]: r for r in got.collect()}
    assert len(rows) == 10
    assert rows[1]["versions"] == 2 and rows[2]["versions"] == 1


def test_snapshot_writer_skips_replayed_batch(spark, scratch):
    write = sinks.snapshot_writer(f"{scratch}/snap")
    first = spark.createDataFrame([(1,)], "x int")
    write(first, 0)
    write(spark.createDataFrame([(2,)], "x int"), 0)
    assert [r["x"] for r in sinks.latest_snapshot(spark, f"{scratch}/snap").collect()] == [1]


SHOT_SCHEMA = (
    "game_id long, matchup string, location string, w string, final_margin int, shot_number int, period int, "
    "game_clock string, shot_clock string, dribbles int, touch_time string, shot_dist string, pts_type int, "
    "shot_result string, closest_defender string, closest_defender_player_id long, close_def_dist string, "
    "fgm string, pts int, player_name string, player_id long, loaded_at timestamp"
)


def _shot(game, n, shooter, defender, made, day, clock="10.0"):
    ts = dt.datetime(2024, 11, day, 9, tzinfo=dt.timezone.utc)
    result = "made" if made == "1" else "missed"
    return (game, "NOV 01, 2024 - AAA vs. BBB", "H", "W", 3, n, 1, "5:00", clock, 0, "1.0", "12.0", 2,
            result, defender, 7, "3.5", made, 2 if made == "1" else 0, shooter, 8, ts)


# Made-up shot deliveries with mixed-case names, a repeated row and a shot with no clock.
SHOT_DELIVERIES = [
    [_shot(1, 1, "ann lee", "Ray, Bo", "1", 1), _shot(1, 2, "ANN LEE", "ray, bo", "0", 1)],
    [_shot(2, 1, "ann lee", "Ray, Bo", "1", 2), _shot(2, 1, "ann lee", "Ray, Bo", "1", 2)],
    [_shot(3, 1, "cy dee", "Ray, Bo", "1", 3), _shot(3, 2, "cy dee", "Ray, Bo", "1", 3, clock=None)],
    [_shot(4, 1, "ann lee", "Vale, Al", "0", 4)],
]


def test_pair_rate_stream_keeps_current_totals(spark, scratch):
    landing = f"{scratch}/shots"
    paths = streams.StreamPaths(checkpoint=f"{scratch}/ck", table=f"{scratch}/pairs")
    schema = spark.createDataFrame([], SHOT_SCHEMA).schema
    for phase in (SHOT_DELIVERIES[:2], SHOT_DELIVERIES[2:]):
        for rows in phase:
            spark.createDataFrame(rows, SHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        streams.run_to_end(streams.start_pair_hit_rates(spark, landing, schema, paths, max_files_per_trigger=1))
    got = {(r["player_name"], r["closest_defender"]): (r["made"], r["attempts"]) for r in
           sinks.newest_updates(spark, paths.table, ["player_name", "closest_defender"]).collect()}
    assert got == {("Ann Lee", "Bo Ray"): (3, 4), ("Cy Dee", "Bo Ray"): (1, 1), ("Ann Lee", "Al Vale"): (0, 1)}


def test_windowed_counts_close_days_and_drop_late_rows(spark, scratch):
    landing = f"{scratch}/feed"
    paths = streams.StreamPaths(checkpoint=f"{scratch}/ck", table=f"{scratch}/days")

    def tickets_on(issue, load_day, n, time="0900A"):
        ts = dt.datetime(2024, 7, load_day, 12, tzinfo=dt.timezone.utc)
        rows = [(i, "21", time, "BK", issue, "1", "0", "0", ts) for i in range(n)]
        return spark.createDataFrame(rows, SCHEMA)

    # Made-up deliveries: day 07/01 (3 tickets), day 07/25 (2 tickets, pushes the watermark
    # past 07/01 with a 14-day allowance), then a late ticket for 07/01 that must be dropped.
    deliveries = [
        tickets_on("07/01/2024", 2, 3),
        tickets_on("07/25/2024", 26, 2),
        tickets_on("07/01/2024", 27, 1),
        tickets_on("07/30/2024", 30, 1),
    ]
    schema = deliveries[0].schema
    for phase in (deliveries[:2], deliveries[2:]):
        for d in phase:
            d.coalesce(1).write.mode("append").parquet(landing)
        streams.run_to_end(
            streams.start_windowed_ticket_counts(spark, landing, schema, paths, lateness="14 days", max_files_per_trigger=1)
        )
    days = {r["violation_day"].isoformat(): r["tickets"] for r in spark.read.parquet(paths.table).collect()}
    assert days.get("2024-07-01") == 3
    assert "2024-07-30" not in days


def test_windowed_counts_read_each_violation_time_once(spark, scratch, capsys):
    """Made-up tickets: one has no readable time, and a delivery of such tickets alone comes last."""
    landing = f"{scratch}/feed"
    paths = streams.StreamPaths(checkpoint=f"{scratch}/ck", table=f"{scratch}/days")
    loaded = dt.datetime(2024, 7, 30, 12, tzinfo=dt.timezone.utc)
    for times in ([("07/01/2024", "0900A"), ("07/01/2024", "bad")], [("07/25/2024", "0900A")], [("07/26/2024", None)]):
        rows = [(i, "21", time, "BK", issue, "1", "0", "0", loaded) for i, (issue, time) in enumerate(times)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    query = streams.start_windowed_ticket_counts(spark, landing, schema, paths, max_files_per_trigger=1)
    streams.run_to_end(query)
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("MM/dd/yyyy HH:mm") == plan.count("AS event_ts") * 2 > 0  # compared with the load time, and returned
    assert [(r["violation_day"].isoformat(), r["tickets"]) for r in spark.read.parquet(paths.table).collect()] == [("2024-07-01", 1)]


def test_a_replayed_update_changes_nothing(spark, scratch):
    """Made-up totals: the second batch is written twice, as after a restart."""
    write = sinks.update_writer(f"{scratch}/totals")
    first, second = (spark.createDataFrame(rows, "name string, made long") for rows in ([("a", 1), ("b", 1)], [("a", 3)]))
    for number, batch in ((0, first), (1, second), (1, second)):
        write(batch, number)
    assert sorted(map(tuple, sinks.newest_updates(spark, f"{scratch}/totals", ["name"]).collect())) == [("a", 3), ("b", 1)]


def test_batches_without_a_usable_row(spark, scratch):
    """Made-up shots: the first and third deliveries hold none that can be read."""
    landing = f"{scratch}/shots"
    schema = spark.createDataFrame([], SHOT_SCHEMA).schema
    bad = [_shot(1, 1, "ann lee", "Ray, Bo", "x", 1)]
    good = [_shot(2, n, "ann lee", "Ray, Bo", "1", 2, clock=f"{n}.0") for n in range(1, 9)]
    pairs = streams.StreamPaths(checkpoint=f"{scratch}/ck", table=f"{scratch}/pairs")
    zones = streams.StreamPaths(checkpoint=f"{scratch}/ck2", table=f"{scratch}/zones")
    for rows in (bad, good, bad):
        spark.createDataFrame(rows, SHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        streams.run_to_end(streams.start_pair_hit_rates(spark, landing, schema, pairs))
        streams.run_to_end(streams.start_streaming_kmeans(spark, landing, schema, zones, k=2))
    found = sinks.newest_updates(spark, pairs.table, ["player_name", "closest_defender"]).collect()
    assert [(r["made"], r["attempts"]) for r in found] == [(8, 8)]
    assert sinks.latest_snapshot(spark, zones.table).count() == 2
