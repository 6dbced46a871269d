import pytest

from boardfeed.plans import board, quality

JOBS = [
    board.late_capture_audit,
    board.snapshot_rows_dedup,
    quality.feed_quality,
    board.league_enrich,
    quality.wanted_leagues_without_forecasts,
    board.entity_key_clash,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_whole_rows_are_shuffled_before_they_are_compared(spark, sf001, job):
    """Comparing them where they are read would hold nearly all rows of a large piece of the table."""
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("REPARTITION_BY_COL")
    scan = plan.index("FileScan parquet", dealt)
    assert "Aggregate" not in plan[dealt:scan]
