"""Bursts, sketches and mined patterns of tickets against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from streetcourt.functions.colors import normalize_color
from streetcourt.plans import ticket_histories


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def histories(spark, tables_dir):
    """The tickets of each vehicle with more than one: (time, code, color)."""
    rows = ticket_histories.vehicle_tickets(spark, tables_dir, "violation_code", "vehicle_color")
    found = defaultdict(list)
    for r in rows.withColumn("color", normalize_color("vehicle_color")).collect():
        found[r["plate_id"], r["registration_state"]].append((r["time"], r["violation_code"], r["color"]))
    return [sorted(tickets, key=lambda t: t[0]) for tickets in found.values() if len(tickets) > 1]


TICKETS = "summons_number long, plate_id string, registration_state string, issue_date string, violation_time string, loaded_at timestamp"


def test_each_violation_time_is_read_once(spark, scratch):
    """Made-up tickets: sent twice, amended, without an id, and with plates or times that cannot be read."""
    first, second = (dt.datetime(2024, 9, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    rows = [
        (1, "ABC", "NY", "08/01/2024", "0900A", first),
        (1, "ABC", "NY", "08/01/2024", "0900A", first),
        (2, "ABC", None, "08/02/2024", "0900A", first),
        (2, "ABC", None, "08/02/2024", "bad", second),
        (3, "ABC", None, "08/03/2024", "bad", first),
        (3, "ABC", None, "08/03/2024", "0130P", second),
        (4, "ABC", "NY", "08/04/2024", "0900A", first),
        (4, "BLANKPLATE", "NY", "08/04/2024", "0900A", second),
        (5, None, "NY", "08/05/2024", "0900A", first),
        (6, " ", "NY", "08/05/2024", "0900A", first),
        (7, "ABC", "NY", "09/05/2024", "0900A", first),
        (None, "XYZ", "NY", "08/06/2024", "0900A", first),
        (None, "XYZ", "NY", "08/07/2024", "0900A", second),
    ]
    spark.createDataFrame(rows, TICKETS).write.parquet(f"{scratch}/parking_tickets.parquet")
    found = ticket_histories.vehicle_tickets(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MM/dd/yyyy HH:mm") == 2  # compared with the load time, and returned
    assert sorted(map(tuple, found.collect()), key=lambda ticket: ticket[2]) == [
        ("ABC", "NY", dt.datetime(2024, 8, 1, 9)),
        ("ABC", None, dt.datetime(2024, 8, 3, 13, 30)),
        ("XYZ", "NY", dt.datetime(2024, 8, 7, 9)),
    ]


@pytest.mark.parametrize("days", [1, 30])
def test_fullest_windows_match_a_count_from_every_ticket(spark, scratch, days):
    """Made-up tickets: exactly ``days`` apart, a minute more, several in one minute, and a vehicle without a state."""
    start, minute, length = dt.datetime(2024, 1, 1, 9), dt.timedelta(minutes=1), dt.timedelta(days=days)
    vehicles = {
        ("EDGE", "NY"): [start, start + length],
        ("LATE", "NY"): [start, start + length + minute],
        ("SAME", "NY"): [start, start, start + length, start + length + minute, start + length + minute],
        ("EDGE", None): [start + i * i * length / 48 for i in range(12)],
        ("ONCE", None): [start],
    }
    loaded = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    tickets = [(*vehicle, time) for vehicle, times in vehicles.items() for time in times]
    rows = [
        (i, plate, state, time.strftime("%m/%d/%Y"), time.strftime("%I%M%p")[:5], loaded) for i, (plate, state, time) in enumerate(tickets)
    ]
    spark.createDataFrame(rows, TICKETS).write.parquet(f"{scratch}/parking_tickets.parquet")
    expected = {}
    for vehicle, times in vehicles.items():
        times = [time.replace(second=0, microsecond=0) for time in times]
        fullest = max(sum(begin <= time <= begin + length for time in times) for begin in times)
        if len(times) > 1:
            expected[vehicle] = (len(times), min(times), max(times), fullest)
    found = ticket_histories.repeat_offender_plates(spark, scratch, days)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()  # no ticket is shuffled twice over
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == expected


def test_bursts_end_after_a_longer_gap(spark, scratch):
    """Made-up tickets of one vehicle: seven days apart, then seven days and a minute."""
    times = [dt.datetime(2024, 8, 1, 9), dt.datetime(2024, 8, 8, 9), dt.datetime(2024, 8, 15, 9, 1), dt.datetime(2024, 8, 15, 9, 1)]
    rows = [
        (i, "ABC", None, t.strftime("%m/%d/%Y"), t.strftime("%H%MA"), dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc))
        for i, t in enumerate(times)
    ]
    spark.createDataFrame(rows, TICKETS).write.parquet(f"{scratch}/parking_tickets.parquet")
    bursts = ticket_histories.plate_sessions(spark, scratch).orderBy("first_time").collect()
    assert [tuple(b) for b in bursts] == [("ABC", None, times[0], times[1], 2), ("ABC", None, times[2], times[3], 2)]


def test_bursts_are_found_among_tickets_that_stand_alone(spark, scratch):
    """Made-up tickets: two bursts around a lone ticket, two in one minute, and a vehicle without a state."""
    vehicles = {("ABC", "NY"): [1, 8, 15, 23, 31, 38], ("ABC", None): [1, 9, 9, 17], ("XYZ", "NY"): [1, 9]}
    loaded = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    days = [(*vehicle, dt.datetime(2024, 8, 1, 9) + dt.timedelta(days=day - 1)) for vehicle, days in vehicles.items() for day in days]
    rows = [(i, plate, state, day.strftime("%m/%d/%Y"), "0900A", loaded) for i, (plate, state, day) in enumerate(days)]
    spark.createDataFrame(rows, TICKETS).write.parquet(f"{scratch}/parking_tickets.parquet")
    bursts = ticket_histories.plate_sessions(spark, scratch)
    plan = bursts._jdf.queryExecution().executedPlan().toString()
    assert "session_window" not in plan  # tickets are shuffled as they are, without a session for each
    assert {tuple(b) for b in bursts.collect()} == {
        ("ABC", "NY", dt.datetime(2024, 8, 1, 9), dt.datetime(2024, 8, 15, 9), 3),
        ("ABC", "NY", dt.datetime(2024, 8, 31, 9), dt.datetime(2024, 9, 7, 9), 2),
        ("ABC", None, dt.datetime(2024, 8, 9, 9), dt.datetime(2024, 8, 9, 9), 2),
    }


def test_sketches_count_vehicles_of_any_period(spark, tables_dir, scratch):
    sketches = ticket_histories.store_vehicle_sketches(spark, tables_dir, f"{scratch}/sketches")
    rows = ticket_histories.tickets(spark, tables_dir).where(ticket_histories.readable_plate())
    seen = defaultdict(set)
    for r in rows.select("plate_id", "registration_state", ticket_histories.violation_timestamp().alias("time")).collect():
        if r["time"]:
            seen[r["time"].date()].add((r["plate_id"], r["registration_state"]))

    def exact(first, last):
        return len(set().union(*[seen[d] for d in list(seen) if first <= d <= last]))

    found = {r["day"]: r["vehicles"] for r in ticket_histories.distinct_plates_any_period(spark, tables_dir).collect()}
    assert set(found) == {d for d in seen if seen[d]}
    for day, vehicles in found.items():
        assert vehicles == pytest.approx(exact(day - dt.timedelta(days=29), day), rel=0.1)
    first, last = dt.date(2024, 8, 3), dt.date(2025, 2, 1)
    period = spark.createDataFrame([(first, last)], "first_day date, last_day date")
    assert ticket_histories.distinct_vehicles(sketches, period).first()["vehicles"] == pytest.approx(exact(first, last), rel=0.1)


def test_baskets_match_counted_subsets(spark, tables_dir, histories):
    baskets = []
    for tickets in histories:
        codes = {f"code {code}" for _, code, _ in tickets if code and code.strip()}
        baskets.append(codes | {f"color {color}" for _, _, color in tickets if color})
    least = 0.05 * len(baskets)
    singles = Counter(item for basket in baskets for item in basket)
    counts = {(item,): n for item, n in singles.items() if n >= least}
    expected, size = {}, 2
    while len(counts) and size < 9:
        common = {item for items in counts for item in items}
        found = Counter(items for basket in baskets for items in combinations(sorted(basket & common), size))
        counts = {items: n for items, n in found.items() if n >= least}
        expected.update(counts)
        size += 1
    found = {tuple(r["items"]): r for r in ticket_histories.violation_baskets(spark, tables_dir, 0.05).collect()}
    assert expected and {items: r["vehicles"] for items, r in found.items()} == expected
    for items, r in found.items():
        chance = 1.0
        for item in items:
            chance *= singles[item] / len(baskets)
        assert r["lift"] == pytest.approx(r["vehicles"] / len(baskets) / chance)


def _shows(tickets, codes):
    after = None
    for code in codes:
        after = next((time for time, found, _ in tickets if found == code and (after is None or time > after)), None)
        if after is None:
            return False
    return True


def test_sequences_match_a_search_of_every_history(spark, tables_dir, histories):
    codes = {code for tickets in histories for _, code, _ in tickets if code and code.strip()}
    least, expected = 0.03 * len(histories), {}
    grown = [(code,) for code in codes if sum(_shows(t, (code,)) for t in histories) >= least]
    singles = [codes[0] for codes in grown]
    while grown:
        counted = {(*codes, code): sum(_shows(t, (*codes, code)) for t in histories) for codes in grown for code in singles}
        grown = [codes for codes, n in counted.items() if n >= least]
        expected.update({codes: counted[codes] for codes in grown})
    found = ticket_histories.violation_sequences(spark, tables_dir, 0.03).collect()
    assert expected and {tuple(r["codes"]): r["vehicles"] for r in found} == expected


def test_sequences_pass_once_over_the_histories_to_size_them(spark, scratch, monkeypatch):
    """Made-up tickets without codes: a vehicle is counted, and no violation follows another."""
    loaded = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "ABC", None, f"08/0{i}/2024", "0900A", loaded, code) for i, code in ((1, None), (2, " "))]
    for kept in (rows, []):
        spark.createDataFrame(kept, f"{TICKETS}, violation_code string").write.parquet(f"{scratch}/{len(kept)}/parking_tickets.parquet")
    sized = []
    first = DataFrame.first
    monkeypatch.setattr(DataFrame, "first", lambda rows: sized.append(first(rows)) or sized[-1])
    assert [ticket_histories.violation_sequences(spark, f"{scratch}/{n}").collect() for n in (2, 0)] == [[], []]
    assert [tuple(size) for size in sized] == [(1, 0), (0, None)]
