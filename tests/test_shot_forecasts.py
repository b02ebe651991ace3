"""Forecasts of later shots: which shots they cover, how good they are, and what they may not look at."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from streetcourt.plans import shot_forecasts


def _loss(rows, chance):
    return -sum(math.log(chance(r) if r["made"] else 1 - chance(r)) for r in rows) / len(rows)


def _write(shots, folder):
    shots.write.parquet(f"{folder}/shot_logs.parquet")
    return folder


def _forecast(spark, folder):
    return {tuple(r)[:3]: (r["made"], r["chance"]) for r in shot_forecasts.shot_make_forecast(spark, folder).collect()}


def test_forecasts_beat_the_hit_rate_of_earlier_shots(spark, mid_dir):
    shots = spark.read.parquet(f"{mid_dir}/shot_logs.parquet").where("fgm in ('0', '1')")
    shots = shots.withColumn("day", shot_forecasts.game_date("matchup")).dropDuplicates(["game_id", "player_id", "shot_number"])
    days = sorted(r[0] for r in shots.select("day").distinct().collect())
    first = days[-math.ceil(len(days) / 5)]
    rate = shots.where(F.col("day") < first).agg(F.avg(F.col("fgm").cast("int"))).first()[0]
    found = shot_forecasts.shot_make_forecast(spark, mid_dir).collect()
    expected = {(r["game_id"], r["player_id"], r["shot_number"]): int(r["fgm"]) for r in shots.where(F.col("day") >= first).collect()}
    assert len(found) == len(expected) and {tuple(r)[:3]: r["made"] for r in found} == expected
    assert _loss(found, lambda r: r["chance"]) < 0.98 * _loss(found, lambda r: rate)


def test_results_of_later_shots_do_not_change_their_forecasts(spark, small_dir, scratch):
    shots = spark.read.parquet(f"{small_dir}/shot_logs.parquet").where("fgm in ('0', '1')")
    before = _forecast(spark, small_dir)
    later = spark.createDataFrame(list(before), "game_id long, player_id long, shot_number int").withColumn("later", F.lit(True))
    turned = shots.join(later, ["game_id", "player_id", "shot_number"], "left").withColumn(
        "fgm", F.when(F.col("later"), (1 - F.col("fgm").cast("int")).cast("string")).otherwise(F.col("fgm"))
    )
    after = _forecast(spark, _write(turned.drop("later"), scratch))
    assert set(after) == set(before)
    for shot, (made, chance) in before.items():
        assert after[shot] == (1 - made, pytest.approx(chance, abs=1e-9))


def test_without_earlier_shots_or_with_one_result(spark, small_dir, scratch):
    shots = spark.read.parquet(f"{small_dir}/shot_logs.parquet").where("fgm in ('0', '1')")
    one_day = _write(shots.withColumn("matchup", F.lit("OCT 22, 2024 - AAA @ BBB")), f"{scratch}/day")
    assert {chance for _, chance in _forecast(spark, one_day).values()} == {0.5}
    all_made = _forecast(spark, _write(shots.withColumn("fgm", F.lit("1")), f"{scratch}/made"))
    assert len({chance for _, chance in all_made.values()}) == 1 and 0.9 < next(iter(all_made.values()))[1] < 1
    assert _forecast(spark, _write(shots.limit(0), f"{scratch}/none")) == {}


def test_dates_must_exist(spark):
    """Made-up matchups."""
    texts = ["OCT 22, 2024 - AAA @ BBB", "FEB 30, 2025 - AAA @ BBB", "XYZ 01, 2025 - AAA @ BBB", " OCT 22, 2024", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "place int, matchup string").orderBy("place")
    assert [r[0] for r in rows.select(shot_forecasts.game_date("matchup")).collect()] == [date(2024, 10, 22)] + [None] * 5
