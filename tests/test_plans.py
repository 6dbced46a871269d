"""Physical plans: filters reach the scan, the reference list is broadcast, unused columns are not read."""

import datetime as dt

from boardfeed.plans import board, feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_capture_filter_reaches_the_scan(spark, sf001):
    plan = _plan(board.current_board(spark, sf001))
    assert "PushedFilters: [IsNotNull(mtime), EqualTo(mtime," in plan


def test_look_back_filter_reaches_the_scan(spark, sf001):
    cutoff = dt.datetime(2026, 3, 2, 12, 0, 0)
    plan = _plan(feed.change_history_new(spark, sf001, cutoff=cutoff))
    assert "GreaterThanOrEqual(mtime,2026-03-02T10:00" in plan


def test_reference_list_join_is_broadcast(spark, sf001):
    plan = _plan(board.league_exclude(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_change_feed_reads_only_needed_columns(spark, sf001):
    plan = _plan(feed.change_detect_by_fixture(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("loaded_at" not in s and "ko:" not in s for s in schemas), schemas
