import re
from collections import Counter

import pytest

from boardfeed.plans import quality
from tests.oracle import assert_same_rows, duck

JOBS = [
    (quality.feed_quality, quality.FEED_QUALITY_SQL),
    (quality.forecast_competition_leagues, quality.FORECAST_COMPETITION_LEAGUES_SQL),
    (quality.wanted_leagues_without_forecasts, quality.WANTED_LEAGUES_WITHOUT_FORECASTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def _expected_list_checks(rows):
    ws = " \t\n\r\f\v"
    keys = Counter(league.strip(ws) for league, _ in rows)
    lower = Counter(k.lower() for k in keys)
    out = set()
    for league, info in rows:
        k = league.strip(ws)
        info = info.strip(ws)
        if keys[k] > 1:
            out.add(("duplicate_key", k, keys[k]))
        if lower[k.lower()] > 1:
            out.add(("case_variant", k, keys[k]))
        if league != k:
            out.add(("padded", k, keys[k]))
        if re.search("_20[0-9].(-20..)?", info):
            out.add(("season_pattern", k, keys[k]))
        if any(ord(c) > 127 for c in k):
            out.add(("not_ascii", k, keys[k]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reference_list_quality_by_hand(spark, request, which):
    base = request.getfixturevalue(which)
    rows = duck(base).sql("SELECT league, info FROM league_list").fetchall()
    got = {tuple(r) for r in quality.reference_list_quality(spark, base).collect()}
    assert {g for g in got if g[0] != "invalid_pattern"} == _expected_list_checks(rows)


def test_invalid_patterns_are_flagged_and_match_nothing(spark):
    from boardfeed.operators import quality as ops

    # made-up list and forecast names: one broken pattern, one good one
    ll = spark.createDataFrame([("AAA D1", "aaa_(league"), ("BBB D1 ", "bbb_league"), ("BBB D1", "no")], "league string, info string")
    fc = spark.createDataFrame([("aaa_(league_2025-2026",), ("bbb_league_2026",)], "fname string")
    checks = {(r.check, r.league) for r in ops.reference_list_quality(ll).collect()}
    assert ("invalid_pattern", "AAA D1") in checks and ("padded", "BBB D1") in checks and ("duplicate_key", "BBB D1") in checks
    got = {(r.fname, r.league) for r in ops.competition_leagues(fc, ll).collect()}
    assert got == {("bbb_league_2026", "BBB D1")}


def test_broadcast_only_after_size_check(spark):
    from boardfeed.operators.storage import broadcast_if_small

    small = spark.range(10)
    big = spark.range(50)
    joined_small = spark.range(1000).join(broadcast_if_small(small, max_rows=20), "id")
    joined_big = spark.range(1000).join(broadcast_if_small(big, max_rows=20), "id")
    assert joined_small.count() == 10 and joined_big.count() == 50
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()
