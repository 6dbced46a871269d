import pytest
from pyspark.sql import functions as F

from boardfeed.operators import changes
from boardfeed.plans import feed
from tests.oracle import assert_same_rows

JOBS = [
    (feed.change_detect_lag, feed.CHANGE_DETECT_LAG_SQL),
    (feed.change_detect_both, feed.CHANGE_DETECT_BOTH_SQL),
    (feed.change_detect_by_fixture, feed.CHANGE_DETECT_BY_FIXTURE_SQL),
    (feed.change_history_new, feed.CHANGE_HISTORY_NEW_SQL),
    (feed.collapse_runs, feed.COLLAPSE_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


# score, status per observation of one game, and whether each rule keeps it.
CASES = [
    ("0 - 0", "12'", False, False),
    ("0 - 0", "13'", False, True),
    ("1 - 0", "14'", True, True),
    ("1 - 0", "15'", False, False),
    ("1 - 0", "FT", True, True),
    ("1 - 0", "FT", False, False),
]


def _game(spark, minutes_apart=1):
    rows = [
        (f"snap/a001/c{i}.rds", 1, f"2026-03-02 10:{i * minutes_apart:02d}:00", "ESP D1", "Home", "Away", sc, st)
        for i, (sc, st, _, _) in enumerate(CASES)
    ]
    df = spark.createDataFrame(rows, "path string, row_no int, ts string, league string, t1 string, t2 string, score string, status string")
    return df.withColumn("mtime", F.col("ts").cast("timestamp_ntz")).drop("ts").withColumn("time", F.lit("x"))


@pytest.mark.parametrize("bucket_seconds", [3600, 60, 120])
def test_change_rules_on_one_game(spark, bucket_seconds):
    df = _game(spark, minutes_apart=1)
    lag = changes.detect_changes(df, mode="lag", bucket_seconds=bucket_seconds)
    both = changes.detect_changes(df, mode="both", bucket_seconds=bucket_seconds)
    kept_lag = sorted(r.path for r in lag.collect())
    kept_both = sorted(r.path for r in both.collect())
    assert kept_lag == [f"snap/a001/c{i}.rds" for i, c in enumerate(CASES) if c[2]]
    assert kept_both == [f"snap/a001/c{i}.rds" for i, c in enumerate(CASES) if c[3]]


def test_single_observation_is_never_a_change(spark):
    df = _game(spark).limit(1)
    assert changes.detect_changes(df, mode="lag").count() == 0
    assert changes.detect_changes(df, mode="both").count() == 0


def test_neighbours_cross_bucket_edges_exactly(spark, sf001):
    from boardfeed.sources import tables

    rows = tables.snap_rows(spark, sf001)
    fine = changes.detect_changes(rows, mode="both", bucket_seconds=60).drop("prev_score", "prev_status")
    coarse = changes.detect_changes(rows, mode="both", bucket_seconds=10**9).drop("prev_score", "prev_status")
    assert fine.exceptAll(coarse).count() == 0 and coarse.exceptAll(fine).count() == 0


@pytest.mark.parametrize("job", [feed.change_detect_lag, feed.change_detect_both, feed.change_detect_by_fixture])
def test_change_feed_reads_the_table_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize("want_next", [False, True])
def test_bucketed_neighbours_equal_one_window_per_entity(spark, want_next):
    import datetime as dt
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from boardfeed.functions.columns import strip
    from boardfeed.operators import changes

    # made-up observations: padded and NULL entity parts, NULL capture times,
    # NULL scores and long silences that leave buckets empty
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = []
    for i in range(600):
        league = rnd.choice(["L1", " L1", "L2", None])
        t1 = rnd.choice(["A", "A ", "B", None])
        mtime = None if rnd.random() < 0.03 else base + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 900), rnd.randint(5000, 9000)]))
        rows.append((f"p{i % 40}", i, mtime, league, t1, rnd.choice(["0 - 0", "1 - 0", None]), rnd.choice(["FT", "12'", None])))
    df = spark.createDataFrame(rows, "path string, row_no int, mtime timestamp_ntz, league string, t1 string, score string, status string")
    got = changes.with_neighbours(df, ["league", "t1"], ["score", "status"], want_next=want_next, bucket_seconds=60)
    w = Window.partitionBy(strip("league"), strip("t1")).orderBy("mtime", "row_no", "path")
    exp = df.select(
        "*", F.lag("score").over(w).alias("prev_score"), F.lag("status").over(w).alias("prev_status"),
        *([F.lead("score").over(w).alias("next_score"), F.lead("status").over(w).alias("next_status")] if want_next else []),
    )
    cols = exp.columns
    assert sorted(got.select(*cols).collect()) == sorted(exp.collect())
