"""Clustering and approximate jobs against brute force, laws and error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streetcourt.operators import cleaning
from streetcourt.plans import shots, ticket_clusters, tickets, vectors


def _silhouette(x, labels):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    ids = sorted(set(labels))
    if len(ids) < 2:
        return None
    scores = []
    for i, c in enumerate(labels):
        own = labels == c
        n = own.sum()
        if n == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (n - 1)
        b = min(d[i, labels == k].mean() for k in ids if k != c)
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_vector_cluster_laws(spark, small_dir):
    valid = np.array([r["features"] for r in vectors.load_libsvm_vectors(spark, small_dir).collect()])
    rows = vectors.vector_clusters(spark, small_dir).orderBy("cluster").collect()
    c = np.array([r["center"] for r in rows])
    assign = ((valid[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(axis=1)
    assert sum(r["size"] for r in rows) == len(valid)
    assert [tuple(r["center"]) for r in rows] == sorted(tuple(r["center"]) for r in rows)
    for j, r in enumerate(rows):
        assert r["size"] == (assign == j).sum()
        assert list(c[j]) == pytest.approx(list(valid[assign == j].mean(axis=0)), rel=1e-4, abs=1e-9)


def test_ticket_cluster_laws(spark, small_dir):
    raw = ticket_clusters.tickets(spark, small_dir)
    kept = ticket_clusters.kept_street_tickets(raw)
    n, black = kept.count(), kept.where("color = 'BLACK'").count()
    per = ticket_clusters.street_ticket_clusters(spark, small_dir).collect()
    assert sum(r["tickets"] for r in per) == n and sum(r["black_tickets"] for r in per) == black
    centers = ticket_clusters.ticket_cluster_centers(spark, small_dir).orderBy("cluster").collect()
    assert sum(r["tickets"] for r in centers) == n
    keys = [(r["street_code1"], r["street_code2"], r["street_code3"]) for r in centers]
    assert keys == sorted(keys)
    by_code = ticket_clusters.cluster_street_counts(spark, small_dir).groupBy("cluster").agg(F.sum("tickets").alias("t")).collect()
    sizes = {r["cluster"]: r["tickets"] for r in per}
    assert all(r["t"] >= sizes[r["cluster"]] for r in by_code)
    feats = np.array([r["features"] for r in ticket_clusters.ticket_feature_vectors(spark, small_dir).collect()])
    slots = len(centers[0]["color_slots"])
    assert feats.shape[1] == slots + 4


def test_approximate_summaries_within_bounds(spark, small_dir):
    exact = {r["player_name"]: r for r in shots.player_shot_summary(spark, small_dir).collect()}
    clocks = {}
    for r in shots.cleaned_shots(spark, small_dir).select("player_name", "shot_clock").collect():
        clocks.setdefault(r[0], []).append(r[1])
    for r in shots.approx_player_summary(spark, small_dir).collect():
        e = exact[r["player_name"]]
        assert r["shots"] == e["shots"]
        assert abs(r["defenders_approx"] - e["defenders"]) <= 0.05 * e["defenders"]
        values = sorted(clocks[r["player_name"]])
        ranks = [i for i, v in enumerate(values, start=1) if v == r["clock_median_approx"]]
        middle = (len(values) + 1) / 2
        assert ranks and min(abs(k - middle) for k in ranks) <= 0.01 * len(values) + 1
    dists = sorted(r[0] for r in shots.cleaned_shots(spark, small_dir).select("shot_dist").collect())
    n = len(dists)
    quantiles = shots.approx_shot_dist_quantiles(spark, small_dir).orderBy("p").collect()
    assert [q["shot_dist_q"] for q in quantiles] == sorted(q["shot_dist_q"] for q in quantiles)
    for q in quantiles:
        ranks = [i for i, v in enumerate(dists, start=1) if v == q["shot_dist_q"]]
        assert ranks and min(abs(k - q["p"] * n) for k in ranks) <= 0.001 * n + 1


def test_focus_players_keep_all_player_maxima(spark, small_dir):
    flagged = shots.half_max_flags(spark, small_dir)
    focus = shots.focus_player_shots(spark, small_dir)
    top = shots.busiest_players(shots.cleaned_shots(spark, small_dir), 4)
    assert {r[0] for r in focus.select("player_name").distinct().collect()} == set(top)
    assert focus.count() == flagged.where(F.col("player_name").isin(top)).count()
    high = shots.focus_player_shots(spark, small_dir, players=top, clock_flag=1)
    assert high.where("above_mid_shot_clock != 1").count() == 0
    assert high.count() == flagged.where(F.col("player_name").isin(top) & (F.col("above_mid_shot_clock") == 1)).count()


def _street_tickets(spark, rows):
    """Made-up tickets on a target street: (number, time, color)."""
    data = [(n, None, time, color, "34510", "0", str(n % 7)) for n, time, color in rows]
    columns = "summons_number long, loaded_at timestamp, violation_time string, vehicle_color string"
    return spark.createDataFrame(data, f"{columns}, street_code1 string, street_code2 string, street_code3 string")


def test_ticket_clusters_with_many_colors(spark):
    raw = _street_tickets(spark, [(i, f"{1 + i % 11:02d}00A", f"color {i % 700}") for i in range(2100)])
    fitted = ticket_clusters.fit_ticket_clusters(raw)
    rows = fitted.assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.avg("hour").alias("hour")).collect()
    assert {r["cluster"]: r["n"] for r in rows} == dict(enumerate(fitted.sizes))
    for r in rows:
        assert fitted.centers[r["cluster"]][3] == pytest.approx(r["hour"], abs=1e-4)
        assert len(fitted.centers[r["cluster"]]) == 4 + 699
    assert -1 <= fitted.silhouette() <= 1


def test_ticket_clusters_without_readable_rows_or_with_one_color(spark):
    none = ticket_clusters.fit_ticket_clusters(_street_tickets(spark, [(1, "bad", "BK"), (2, None, "WH")]))
    assert (none.centers, none.assigned.count(), none.silhouette()) == ([], 0, None)
    one = ticket_clusters.fit_ticket_clusters(_street_tickets(spark, [(i, f"{1 + i % 11:02d}00A", "BK") for i in range(50)]))
    assert sum(one.sizes) == 50 and len(one.centers[0]) == 4


def test_cleaning_shots_starts_no_job(spark, small_dir):
    spark.sparkContext.setJobGroup("building", "building a report")
    raw = shots.shots(spark, small_dir)
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup("building"))
    cleaning.clean_shots(raw)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) == before


def test_many_tickets_are_clustered_in_parts_of_bounded_size(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(ticket_clusters, "TICKETS_IN_PARTITION", 50)
    fitted = ticket_clusters.fit_ticket_clusters(tickets.tickets(spark, mid_dir))
    parts = [r["count"] for r in fitted.assigned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == sum(fitted.sizes) > 100 and max(parts) < 60


def test_tickets_of_one_color_are_not_gathered_in_one_task(spark, monkeypatch):
    """Made-up tickets, nearly all black, in a session that joins no table by broadcast unless told to."""
    monkeypatch.setattr(ticket_clusters, "TICKETS_IN_PARTITION", 50)
    raw = _street_tickets(spark, [(i, f"{1 + i % 11:02d}00A", "WH" if i % 100 == 0 else "BK") for i in range(1000)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fitted = ticket_clusters.fit_ticket_clusters(raw)
        parts = [r["count"] for r in fitted.assigned.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(parts) == 1000 and max(parts) < 60
