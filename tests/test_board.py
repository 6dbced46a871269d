import pytest

from boardfeed.plans import board
from tests.oracle import assert_same_rows

JOBS = [
    (board.latest_capture, board.LATEST_CAPTURE_SQL),
    (board.league_enrich, board.LEAGUE_ENRICH_SQL),
    (board.league_exclude, board.LEAGUE_EXCLUDE_SQL),
    (board.league_wanted_only, board.LEAGUE_WANTED_ONLY_SQL),
    (board.live_scored_unfinished, board.LIVE_SCORED_UNFINISHED_SQL),
    (board.current_board, board.CURRENT_BOARD_SQL),
    (board.ongoing_games, board.ONGOING_GAMES_SQL),
    (board.ongoing_count_by_league, board.ONGOING_COUNT_BY_LEAGUE_SQL),
    (board.reference_list_load, board.REFERENCE_LIST_LOAD_SQL),
    (board.league_list_build, board.LEAGUE_LIST_BUILD_SQL),
    (board.forecasts_in_horizon, board.FORECASTS_IN_HORIZON_SQL),
    (board.season_strip, board.SEASON_STRIP_SQL),
    (board.score_parse, board.SCORE_PARSE_SQL),
    (board.high_water_mark, board.HIGH_WATER_MARK_SQL),
    (board.snapshot_rows_dedup, board.SNAPSHOT_ROWS_DEDUP_SQL),
    (board.capture_clock_check, board.CAPTURE_CLOCK_CHECK_SQL),
    (board.late_capture_audit, board.LATE_CAPTURE_AUDIT_SQL),
    (board.entity_key_clash, board.ENTITY_KEY_CLASH_SQL),
    (board.watermark_read, board.WATERMARK_READ_SQL),
    (board.watermark_commit, board.WATERMARK_COMMIT_SQL),
    (board.report_status, board.REPORT_STATUS_SQL),
    (board.forecast_fanout, board.FORECAST_FANOUT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_league_list_csv_round_trip(spark, request, which, scratch_dir):
    import os

    base = request.getfixturevalue(which)
    out = os.path.join(scratch_dir, "league_list_csv")
    back = board.write_league_list(spark, base, out)
    built = board.league_list_build(spark, base)
    assert sorted(back.collect(), key=str) == sorted(built.collect(), key=str)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "league,info"


def test_reference_csv_keeps_blanks_and_reads_empty_as_null(spark, scratch_dir):
    import os

    from boardfeed.operators import reference

    # made-up list rows: padded name, empty name, NULL name, comma and quote in a pattern
    rows = [(" ESP D1 ", "no"), ("", "no"), (None, "no"), ("ENG PR", 'eng_premier|"x",y')]
    df = spark.createDataFrame(rows, "league string, info string")
    out = os.path.join(scratch_dir, "ref_csv")
    reference.write_reference_list(df, out)
    back = sorted(reference.read_reference_list(spark, out).collect(), key=str)
    expected = [(" ESP D1 ", "no"), (None, "no"), (None, "no"), ("ENG PR", 'eng_premier|"x",y')]
    assert back == sorted(spark.createDataFrame(expected, "league string, info string").collect(), key=str)
