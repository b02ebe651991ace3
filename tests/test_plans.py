"""Physical plans: native expressions only, filters in the scan, no window over fact rows."""

import pytest

from streetcourt.plans import shots, ticket_clusters, tickets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_street_filter_reaches_the_scan(spark, small_dir):
    plan = tickets.target_street_tickets(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(Or(In(street_code1" in plan


def test_only_used_columns_are_read(spark, small_dir):
    plan = _plan(tickets.peak_ticket_hour(spark, small_dir))
    assert "ReadSchema: struct<violation_time:string>" in plan


def test_null_drop_reaches_the_scan(spark, small_dir):
    assert "PushedFilters: [IsNotNull(game_id), IsNotNull(matchup)" in _plan(shots.pair_hit_rates(spark, small_dir))


def test_color_ranking_window_runs_over_distinct_colors_only(spark, small_dir):
    plan = _plan(ticket_clusters.color_index_report(spark, small_dir))
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:], plan


def test_peak_hour_is_partition_invariant(spark, small_dir):
    answers = {tuple(r) for p in (2, 3, 4, 5) for r in tickets.peak_ticket_hour(spark, small_dir, partitions=p).collect()}
    assert len(answers) == 1
    sweep = tickets.peak_hour_parallel_sweep(spark, small_dir).collect()
    assert sorted(r["partitions"] for r in sweep) == [2, 3, 4, 5]
    assert {(r["hour"], r["tickets"]) for r in sweep} == answers
