"""Table-level edge cases with small hand-built tables."""

import pytest
from pyspark.sql import functions as F

from streetcourt.operators import cleaning, counts, flags, rates
from streetcourt.plans import ticket_clusters


def _shots(spark, spec):
    """spec: {(player, defender): (made, attempts)} -> one row per shot."""
    rows = []
    for (p, d), (made, attempts) in spec.items():
        rows += [(p, d, 1)] * made + [(p, d, 0)] * (attempts - made)
    return spark.createDataFrame(rows, "player_name string, closest_defender string, fgm int")


def test_peak_hour_ties_and_empty(spark):
    df = spark.createDataFrame([(9,), (9,), (14,), (14,), (None,)], "hour int")
    assert [tuple(r) for r in counts.peak_hour(counts.count_by_hour(df)).collect()] == [(9, 2)]
    assert counts.peak_hour(counts.count_by_hour(df.where("hour is null"))).count() == 0


def test_most_unwanted_defender_threshold_on_makes(spark):
    shots = _shots(spark, {("P", "A"): (0, 20), ("P", "B"): (3, 6), ("P", "C"): (4, 8), ("P", "D"): (3, 4),
                           ("Q", "X"): (2, 2)})
    pairs = rates.credible_pairs(rates.pair_hit_rates(shots))
    best = rates.lowest_rate_per_player(pairs).collect()
    # B and C tie at 0.5; the first name in code-point order wins; Q has no credible pair
    assert [tuple(r) for r in best] == [("P", "B", 3, 6, 0.5)]


def test_attach_and_credible_shots(spark):
    shots = _shots(spark, {("P", "A"): (0, 20), ("P", "B"): (3, 6), ("P", "C"): (4, 8), ("P", "D"): (3, 4)})
    pairs = rates.credible_pairs(rates.pair_hit_rates(shots))
    left = rates.attach_pair_stats(shots, pairs, "left")
    assert left.count() == 38
    assert left.where(F.col("made").isNull()).count() == 20
    assert rates.attach_pair_stats(shots, pairs, "inner").count() == 18


def test_half_max_flags_cut_is_inclusive(spark):
    df = spark.createDataFrame([(10.0,), (19.9,), (20.0,), (40.0,)], "x double")
    out = flags.threshold_flags(df, ["x"], "half_max").orderBy("x").collect()
    assert [r["above_mid_x"] for r in out] == [0, 0, 1, 1]


def test_mean_and_median_flags(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    mean = flags.threshold_flags(df, ["x"], "mean").orderBy("x").collect()
    median = flags.threshold_flags(df, ["x"], "median").orderBy("x").collect()
    assert [r["above_mean_x"] for r in mean] == [0, 0, 0, 1]
    assert [r["above_median_x"] for r in median] == [0, 0, 1, 1]


def test_quadrant_labels(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (1, 1)], "s int, d int")
    labels = [r[0] for r in df.select(flags.quadrant_label("s", "d")).collect()]
    assert labels == [
        "closer_shooting_closer_defender",
        "further_shooting_closer_defender",
        "closer_shooting_further_defender",
        "further_shooting_further_defender",
    ]


def test_street_filter_exact_text_once(spark):
    df = spark.createDataFrame(
        [("34510", "10030", "0"), ("010030", "0", "0"), (None, None, "34050"), ("10030 ", None, None)],
        "street_code1 string, street_code2 string, street_code3 string",
    )
    kept = cleaning.filter_any_in_list(df, cleaning.STREET_COLUMNS, cleaning.DEFAULT_STREET_CODES).collect()
    assert [tuple(r) for r in kept] == [("34510", "10030", "0"), (None, None, "34050")]


def test_color_share(spark):
    df = spark.createDataFrame([("BLACK",), ("BLACK",), ("BLK",), ("WHITE",)], "color string")
    assert counts.color_share(counts.color_counts(df)).first()["share"] == 0.5
    empty = df.where(F.lit(False))
    assert tuple(counts.color_counts(empty).first()) == (0, 0)
    assert counts.color_share(counts.color_counts(empty)).first()["share"] is None


def test_color_index_and_one_hot(spark):
    colors = ["z", "z", "z", "a", "a", "b", "b", "c"]
    df = spark.createDataFrame([(c,) for c in colors], "color string")
    index = ticket_clusters.color_index(df)
    assert {r["color"]: r["color_idx"] for r in index.collect()} == {"z": 0, "a": 1, "b": 2, "c": 3}
    encoded = ticket_clusters.one_hot(df.join(index, "color"), 4)
    got = {r["color"]: r["color_encoded"] for r in encoded.collect()}
    assert got["z"] == [1.0, 0.0, 0.0] and got["c"] == [0.0, 0.0, 0.0]
    single = ticket_clusters.one_hot(df.where("color = 'c'").join(ticket_clusters.color_index(df.where("color = 'c'")), "color"), 1)
    assert single.first()["color_encoded"] == []


def test_clean_shots_scopes(spark):
    rows = [
        ("a b", "c, d", "1.0", "NaN", "3.0", "1", "x"),
        ("a b", "c, d", "1.0", "2.0", "3.0", "1", None),
        ("a b", "c, d", "1.0", "2.0", "inf", "0", "x"),
        ("a b", "c, d", " 1.5 ", "2", "3", "0", "x"),
    ]
    df = spark.createDataFrame(
        rows, "player_name string, closest_defender string, close_def_dist string, shot_clock string, shot_dist string, fgm string, game_id string"
    )
    assert cleaning.clean_shots(df, "all").count() == 1
    assert cleaning.clean_shots(df, "measures").count() == 2
    row = cleaning.clean_shots(df, "all").first()
    assert (row["player_name"], row["closest_defender"], row["close_def_dist"]) == ("A B", "D C", 1.5)


def test_row_helpers(spark):
    df = spark.createDataFrame(
        [(1.0, "0745P", " bk "), (float("nan"), "1205A", "WH"), (None, "bad", None)],
        "x double, violation_time string, vehicle_color string",
    )
    assert cleaning.drop_nan_rows(df, ["x"]).count() == 2
    assert cleaning.drop_null_rows(df).count() == 2
    out = cleaning.with_color(cleaning.with_ticket_hour(df)).orderBy("violation_time").collect()
    assert [(r["hour"], r["color"]) for r in out] == [(19, "BLACK"), (0, "WHITE"), (None, None)]


def test_each_statement_loads():
    from streetcourt.plans.sql import all_result_sql, result_sql

    assert all(result_sql(name) == sql for name, sql in all_result_sql().items())
