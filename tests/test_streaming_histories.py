"""Repeat offenders and amendments while the feed arrives, against plain Python over all of it."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from streetcourt.streaming import feeds as streams
from streetcourt.streaming import histories

SCHEMA = (
    "summons_number long, plate_id string, registration_state string, issue_date string, violation_time string, "
    "vehicle_color string, violation_code string, loaded_at timestamp"
)
START = dt.datetime(2024, 7, 1, 6)


def _made_up_feed():
    """Made-up tickets of few vehicles, with re-sends, late loads and amendments that change the plate too."""
    dice = random.Random(3)
    rows = []
    for number in range(400):
        violation = START + dt.timedelta(days=dice.randrange(300), minutes=dice.randrange(700))
        loaded = violation + dt.timedelta(days=dice.choice([1, 1, 2, 50]), hours=dice.randrange(9))
        plate = dice.choice([f"P{dice.randrange(70)}", "BLANKPLATE", " ", None] if dice.random() < 0.1 else [f"P{dice.randrange(70)}"])
        time = violation.strftime("%I%M") + violation.strftime("%p")[0]
        version = (number, plate, dice.choice(["NY", None]), violation.strftime("%m/%d/%Y"), time, "BK", "21", loaded)
        rows.append(version)
        for _ in range(dice.choice([0, 0, 0, 1, 2])):
            loaded += dt.timedelta(days=dice.choice([0, 3, 90]), hours=1)
            rows.append((number, f"P{dice.randrange(70)}", *version[2:5], dice.choice(["WH", None]), dice.choice(["21", "40"]), loaded))
        if dice.random() < 0.1:
            rows.append(rows[-1])
    return sorted(rows, key=lambda r: r[-1])


FEED = _made_up_feed()


@pytest.fixture(params=[1, 3])
def delivered(request, spark, scratch):
    """The table that a stream writes when it is stopped and restarted between deliveries."""

    def run(start, schema):
        paths = streams.StreamPaths(checkpoint=f"{scratch}/checkpoint", table=f"{scratch}/table")
        size = -(-len(FEED) // request.param)
        for first in range(0, len(FEED), size):
            utc = [(*r[:-1], r[-1].replace(tzinfo=dt.timezone.utc)) for r in FEED[first : first + size]]
            batch = spark.createDataFrame(random.Random(first).sample(utc, len(utc)), SCHEMA)
            batch.repartition(3).write.mode("append").parquet(f"{scratch}/landing")
            streams.run_to_end(start(spark, f"{scratch}/landing", batch.schema, paths))
        return spark.read.schema(schema).parquet(paths.table).collect()

    return run


def test_vehicles_are_reported_with_their_third_ticket(delivered):
    first, expected = {}, {}
    vehicles = defaultdict(list)
    for row in FEED:
        first.setdefault(row[0], row)
    for row in first.values():
        if row[1] and row[1].strip() and row[1] != "BLANKPLATE":
            hour = int(row[4][:2]) % 12 + 12 * (row[4][-1] == "P")
            time = dt.datetime.strptime(row[3], "%m/%d/%Y") + dt.timedelta(hours=hour, minutes=int(row[4][2:4]))
            if time <= row[-1]:
                vehicles[row[1], row[2]].append((time, row[-1]))
    for vehicle, tickets in vehicles.items():
        close = [three for three in combinations(tickets, 3) if max(three)[0] - min(three)[0] <= dt.timedelta(days=30)]
        if close:
            expected[vehicle] = min(max(loaded for _, loaded in three) for three in close)
    rows = delivered(histories.start_repeat_offenders, "plate_id string, registration_state string, reported_at timestamp")
    assert len(rows) == len(expected) > 5 and {(r[0], r[1]): r[2] for r in rows} == expected


def test_vehicles_share_their_state(spark, scratch):
    rows = [(n, f"P{n}", "NY", "07/01/2024", "0800A", None, None, START + dt.timedelta(days=1)) for n in range(3000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/landing")
    paths = streams.StreamPaths(checkpoint=f"{scratch}/checkpoint", table=f"{scratch}/table")
    query = histories.start_repeat_offenders(spark, f"{scratch}/landing", spark.createDataFrame([], SCHEMA).schema, paths)
    streams.run_to_end(query)
    remembered = {op["operatorName"]: op["numRowsTotal"] for op in query.lastProgress["stateOperators"]}
    assert 0 < remembered["applyInPandasWithState"] <= 1024


def test_amendments_meet_the_ticket_first_loaded(delivered):
    first, expected = {}, set()
    for row in FEED:
        ticket = first.setdefault(row[0], row)
        if row[-1] > ticket[-1]:
            expected.add((row[0], row[-1], ticket[-1], ticket[5], row[5], ticket[6], row[6]))
    schema = (
        "summons_number long, loaded_at timestamp, ticket_loaded_at timestamp, ticket_vehicle_color string, "
        "vehicle_color string, ticket_violation_code string, violation_code string"
    )
    rows = delivered(histories.start_joined_amendments, schema)
    assert len(rows) == len(expected) > 50 and {tuple(r) for r in rows} == expected
