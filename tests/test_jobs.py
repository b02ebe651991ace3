"""Jobs over the given tables against pandas brute force (odd rows: nulls, repeats, repeated keys)."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from streetcourt.plans import feeds, shots, tickets
from streetcourt.functions import normalize_color, reorder_name, ticket_hour, title_case


@pytest.fixture(scope="module")
def odd_frames():
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = pd.read_parquet(f"{base}/parking_tickets.parquet")
    s = pd.read_parquet(f"{base}/shot_logs.parquet")
    p = pd.read_parquet(f"{base}/players.parquet")
    return t, s, p


def _float(text):
    if text is None:
        return None
    try:
        v = float(text.strip(" "))
    except ValueError:
        return None
    return v


def _cleaned(values, expression):
    """A pandas column with each distinct value cleaned by a Spark expression (tested on their own)."""
    raw = [(v,) for v in values.dropna().unique()]
    rows = SparkSession.getActiveSession().createDataFrame(raw, "v string").select("v", expression("v")).collect()
    found = {r[0]: r[1] for r in rows}
    return values.map(lambda v: found.get(v)).astype(object)


def _clean_shots(s):
    s = s.dropna(how="any")
    out = pd.DataFrame(
        {
            "game_id": s["game_id"],
            "player_name": s["player_name"].pipe(_cleaned, title_case),
            "closest_defender": s["closest_defender"].pipe(_cleaned, reorder_name),
            "close_def_dist": s["close_def_dist"].map(_float),
            "shot_clock": s["shot_clock"].map(_float),
            "shot_dist": s["shot_dist"].map(_float),
            "fgm": s["fgm"].map(lambda x: int(x) if x.strip(" ").lstrip("+-").isdigit() else None),
        }
    )
    out = out.dropna()
    num = out[["close_def_dist", "shot_clock", "shot_dist"]].astype(float)
    finite = num.apply(lambda c: c.map(lambda v: v == v and abs(v) != float("inf"))).all(axis=1)
    return out[finite].astype({"fgm": int})


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ticket_hour_counts_and_peak(spark, odd_dir, odd_frames):
    t, _, _ = odd_frames
    hours = t["violation_time"].pipe(_cleaned, ticket_hour).dropna().astype(int)
    expected = hours.value_counts()
    got = {r["hour"]: r["tickets"] for r in tickets.ticket_hour_counts(spark, odd_dir).collect()}
    assert got == expected.to_dict()
    top = max(expected.items(), key=lambda kv: (kv[1], -kv[0]))
    assert [tuple(r) for r in tickets.peak_ticket_hour(spark, odd_dir, partitions=3).collect()] == [top]


def test_peak_hour_by_color_and_black_share(spark, odd_dir, odd_frames):
    t, _, _ = odd_frames
    df = pd.DataFrame({"hour": t["violation_time"].pipe(_cleaned, ticket_hour), "color": t["vehicle_color"].pipe(_cleaned, normalize_color)})
    df = df[df["hour"].notna()]
    by_hour = df.groupby("hour").agg(total=("color", "size"), black=("color", lambda c: int((c == "BLACK").sum())))
    got = {r["hour"]: (r["total"], r["black"]) for r in tickets.black_share_by_hour(spark, odd_dir).collect()}
    assert got == {int(h): (int(r.total), int(r.black)) for h, r in by_hour.iterrows()}
    colored = df[df["color"].notna()]
    per = colored.groupby(["color", "hour"]).size().reset_index(name="n")
    per = per.sort_values(["color", "n", "hour"], ascending=[True, False, True]).groupby("color").head(1)
    expected = {(r.color, int(r.hour), int(r.n)) for r in per.itertuples()}
    assert set(_rows(tickets.peak_hour_by_color(spark, odd_dir), ["color", "hour", "tickets"])) == expected


def test_pair_rates_and_most_unwanted(spark, odd_dir, odd_frames):
    _, s, _ = odd_frames
    clean = _clean_shots(s)
    pairs = clean.groupby(["player_name", "closest_defender"]).agg(made=("fgm", "sum"), attempts=("fgm", "size")).reset_index()
    got = _rows(shots.pair_hit_rates(spark, odd_dir), ["player_name", "closest_defender", "made", "attempts"])
    assert got == sorted((r.player_name, r.closest_defender, int(r.made), int(r.attempts)) for r in pairs.itertuples())
    cred = pairs[pairs["made"] >= 3].copy()
    cred["rate"] = cred["made"] / cred["attempts"]
    best = cred.sort_values(["player_name", "rate", "closest_defender"]).groupby("player_name").head(1)
    got = _rows(shots.most_unwanted_defender(spark, odd_dir), ["player_name", "closest_defender"])
    assert got == sorted((r.player_name, r.closest_defender) for r in best.itertuples())


def test_quadrant_reports(spark, odd_dir, odd_frames):
    _, s, _ = odd_frames
    clean = _clean_shots(s).copy()
    for c in ("shot_dist", "close_def_dist", "shot_clock"):
        clean[f"f_{c}"] = (clean[c] >= clean[c].max() / 2).astype(int)
    word = {0: "closer", 1: "further"}
    clean["zone"] = [f"{word[a]}_shooting_{word[b]}_defender" for a, b in zip(clean["f_shot_dist"], clean["f_close_def_dist"])]
    grouped = clean.groupby(["f_shot_clock", "player_name", "zone"])["fgm"].agg(["sum", "size"]).reset_index()
    expected = sorted((int(r.f_shot_clock), r.player_name, r.zone, int(r.sum), int(r.size)) for r in grouped.itertuples())
    cols = ["above_mid_shot_clock", "player_name", "comfort_zone", "total_fgm", "total_fga"]
    assert _rows(shots.quadrant_hit_rates(spark, odd_dir), cols) == expected
    made = clean.groupby(["player_name", "closest_defender"])["fgm"].transform("sum")
    credible = clean[made >= 3]
    grouped = credible.groupby(["f_shot_clock", "player_name", "zone"])["fgm"].agg(["sum", "size"]).reset_index()
    expected = sorted((int(r.f_shot_clock), r.player_name, r.zone, int(r.sum), int(r.size)) for r in grouped.itertuples())
    assert _rows(shots.shot_quadrant_report(spark, odd_dir), cols) == expected


def test_player_summary_median(spark, odd_dir, odd_frames):
    _, s, _ = odd_frames
    clean = _clean_shots(s)
    g = clean.groupby("player_name").agg(
        shots=("fgm", "size"), defenders=("closest_defender", "nunique"), med=("shot_clock", "median")
    )
    got = {r["player_name"]: (r["shots"], r["defenders"], r["clock_median"]) for r in shots.player_shot_summary(spark, odd_dir).collect()}
    assert set(got) == set(g.index)
    for name, r in g.iterrows():
        assert got[name][:2] == (r.shots, r.defenders)
        assert got[name][2] == pytest.approx(r.med)


def test_dedupe_and_latest_versions(spark, odd_dir, odd_frames, scratch):
    t, _, _ = odd_frames
    copies = t.groupby(list(t.columns), dropna=False).size()
    got = feeds.dedupe_ticket_feed(spark, odd_dir, output_path=f"{scratch}/distinct")
    assert got.count() == len(copies)
    assert got.agg({"copies": "sum"}).first()[0] == len(t)
    latest = t.sort_values("loaded_at").groupby("summons_number").tail(1).set_index("summons_number")
    versions = t.groupby("summons_number")["loaded_at"].nunique()
    result = feeds.upsert_ticket_amendments(spark, odd_dir, table_root=f"{scratch}/latest")
    rows = {r["summons_number"]: r for r in result.collect()}
    assert set(rows) == set(latest.index)
    for key, r in rows.items():
        assert r["versions"] == versions[key]
        assert r["vehicle_color"] == latest.loc[key, "vehicle_color"]
        assert r["violation_code"] == latest.loc[key, "violation_code"]


def test_upsert_resumes_and_ignores_reruns(spark, small_dir, scratch):
    """The feed arrives in two parts, each run takes in what is new, and a further run nothing."""
    feed = spark.read.parquet(f"{small_dir}/parking_tickets.parquet")
    middle = feed.selectExpr("percentile_approx(loaded_at, 0.5)").first()[0]
    for part in (feed.where(feed["loaded_at"] < middle), feed.where(feed["loaded_at"] >= middle)):
        part.write.mode("append").parquet(f"{scratch}/parking_tickets.parquet")
        taken = sorted(map(tuple, feeds.upsert_ticket_amendments(spark, scratch, table_root=f"{scratch}/table").collect()))
    files = spark.read.parquet(f"{scratch}/table/rows").inputFiles()
    again = feeds.upsert_ticket_amendments(spark, scratch, table_root=f"{scratch}/table")
    assert sorted(map(tuple, again.collect())) == taken
    assert sorted(spark.read.parquet(f"{scratch}/table/rows").inputFiles()) == sorted(files)
    assert sorted(map(tuple, feeds.upsert_ticket_amendments(spark, small_dir).collect())) == taken


def test_shot_feed_upsert(spark, odd_dir, odd_frames, scratch):
    _, s, _ = odd_frames
    keys = s.drop_duplicates(["game_id", "player_id", "shot_number"]).groupby("game_id").size()
    received = s.groupby("game_id").size()
    got = {r["game_id"]: (r["shots"], r["received"]) for r in feeds.shot_feed_upsert(spark, odd_dir, table_root=f"{scratch}/shots").collect()}
    assert got == {g: (int(keys[g]), int(received[g])) for g in received.index}


def test_validate_tickets_routes_every_row_once(spark, odd_dir, odd_frames, scratch):
    t, _, _ = odd_frames
    out = f"{scratch}/validated"
    result = feeds.validate_tickets(spark, odd_dir, output_path=out)
    assert result.count() == len(t)
    written = feeds.VersionedTable(spark, out).read()
    clean = written.where("status = 'clean'").count()
    quarantine = written.where("status = 'quarantine'")
    assert clean + quarantine.count() == len(t)
    assert quarantine.where("reason is null").count() == 0
    bad_time = t["violation_time"].pipe(_cleaned, lambda c: ticket_hour(c, strict=True)).isna().sum()
    assert result.where("reason = 'bad_time'").count() == bad_time


def test_roster_name_check(spark, odd_dir, odd_frames):
    _, s, p = odd_frames
    roster = dict(zip(p["player_id"], p["player_name"]))
    got = {(r["role"], r["player_id"]): r for r in shots.roster_name_check(spark, odd_dir).collect()}
    shooter = s.assign(name=s["player_name"].pipe(_cleaned, title_case))
    for pid, g in shooter.groupby("player_id"):
        r = got[("shooter", pid)]
        names = g["name"].dropna()
        mism = sum(1 for n in g["name"] if n is None or pid not in roster or n != roster[pid])
        assert (r["rows"], r["names"], r["mismatched"]) == (len(g), names.nunique(), mism)


def test_table_profile_and_preview(spark, odd_dir, odd_frames):
    t, _, _ = odd_frames
    prof = {r["table_name"]: r for r in feeds.table_profile(spark, odd_dir).collect()}
    assert prof["parking_tickets"]["row_count"] == len(t)
    assert prof["parking_tickets"]["column_names"] == sorted(t.columns)
    preview = tickets.ticket_preview(spark, odd_dir).collect()
    expected = t.sort_values(["summons_number", "loaded_at"]).head(20)
    assert [r["summons_number"] for r in preview] == list(expected["summons_number"])


def test_sampled_hour_counts_within_error(spark, small_dir):
    import math

    exact = {r["hour"]: r["tickets"] for r in tickets.ticket_hour_counts(spark, small_dir).collect()}
    est = tickets.approx_ticket_hour_counts_sample(spark, small_dir, fraction=0.5, seed=42).collect()
    assert est and all(r["hour"] in exact for r in est)
    for r in est:
        c = exact[r["hour"]]
        assert r["estimate"] == r["sampled"] / 0.5
        assert abs(r["estimate"] - c) <= 5 * math.sqrt(c * 0.5 / 0.5) + 2
    again = tickets.approx_ticket_hour_counts_sample(spark, small_dir, fraction=0.5, seed=42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, est))


def test_rows_added_to_an_applied_day_arrive(spark, scratch):
    """Made-up tickets: a second delivery on the same day, with re-sends, comes twice."""
    schema = "summons_number long, loaded_at timestamp, vehicle_color string, violation_code string"
    noon, evening = (dt.datetime(2024, 7, 1, hour, tzinfo=dt.timezone.utc) for hour in (12, 18))
    first = [(1, noon, "BK", "21"), (2, noon, "WH", "21")]
    later = [*first, (2, noon, "WH", "21"), (2, evening, "RD", "21"), (3, evening, "GY", "40")]
    for rows in (first, later, later):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/parking_tickets.parquet")
        latest = feeds.upsert_ticket_amendments(spark, scratch, table_root=f"{scratch}/table").collect()
    found = {r["summons_number"]: (r["versions"], r["vehicle_color"]) for r in latest}
    assert found == {1: (1, "BK"), 2: (2, "RD"), 3: (1, "GY")}


def test_shots_added_to_an_applied_day_count_once(spark, scratch):
    """Made-up shots: the day's second file holds a re-send and a new shot; the last run finds no new file."""
    schema = "game_id long, player_id long, shot_number int, loaded_at timestamp"
    day = dt.datetime(2024, 11, 1, 9, tzinfo=dt.timezone.utc)
    for rows, expected in (([(1, 8, 1, day)], (1, 1, 1)), ([(1, 8, 1, day), (1, 8, 2, day)], (1, 2, 3)), ([], (1, 2, 3))):
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/shot_logs.parquet")
        games = feeds.shot_feed_upsert(spark, scratch, table_root=f"{scratch}/table").collect()
        assert [tuple(r) for r in games] == [expected]


def test_copies_of_tickets_meet_in_parts_of_bounded_size(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(feeds, "TICKETS_IN_PARTITION", 1000)
    found = feeds.dedupe_ticket_feed(spark, mid_dir)
    parts = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
    assert sum(parts) > 10_000 and max(parts) < 1300
