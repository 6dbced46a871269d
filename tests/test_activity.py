import pytest

from boardfeed.plans import activity
from tests.oracle import assert_same_rows

JOBS = [
    (activity.capture_gaps, activity.CAPTURE_GAPS_SQL),
    (activity.league_activity, activity.LEAGUE_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_activity_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_capture_gaps_across_hour_buckets(spark):
    from pyspark.sql import functions as F

    from boardfeed.operators import changes

    # made-up captures of two agents; the 40-minute silence crosses an hour boundary
    rows = spark.createDataFrame(
        [("snap/a1/x1", "2026-03-01 10:50:00"), ("snap/a1/x2", "2026-03-01 10:52:00"),
         ("snap/a1/x3", "2026-03-01 11:32:00"), ("snap/a2/y1", "2026-03-01 11:00:00"),
         ("snap/a2/y2", "2026-03-01 11:02:00")],
        "path string, t string",
    ).select("path", F.col("t").cast("timestamp_ntz").alias("mtime"))
    caps = rows.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("agent"), "path", "mtime")
    out = changes.with_neighbours(caps, ["agent"], ["mtime"], order=["mtime", "path"], trim_entity=False, bucket_seconds=600)
    prev = {r.path: r.prev_mtime for r in out.collect()}
    assert prev["snap/a1/x1"] is None and prev["snap/a2/y1"] is None
    assert str(prev["snap/a1/x3"]) == "2026-03-01 10:52:00"


def test_league_activity_shuffles_whole_rows_once(spark, sf001):
    df = activity.league_activity(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    whole = [line for line in plan.splitlines() if "hashpartitioning" in line and "Reused" not in line and "_b#" in line]
    assert len(whole) == 1 and "ReusedExchange" in plan


def test_league_activity_counts_copies_once_across_hours_and_nulls(spark, scratch_dir):
    from pyspark.sql import functions as F

    # made-up captures: a copy, a padded league, a missing away team and a goal across the hour
    seen = [
        ("c1", 1, "10:58", "L", "A", "B", "0 - 0"), ("c1", 1, "10:58", "L", "A", "B", "0 - 0"), ("c1", 2, "10:58", "L ", "C", None, "0 - 0"),
        ("c2", 1, "11:02", "L", "A", "B", "1 - 0"), ("c2", 2, "11:02", "L", "C", None, "0 - 0"), ("c2", 3, "11:02", None, "D", "E", "0 - 0"),
    ]
    rows = spark.createDataFrame(seen, "path string, row_no int, clock string, league string, t1 string, t2 string, score string")
    at = F.to_timestamp_ntz(F.concat(F.lit("2026-03-01 "), "clock", F.lit(":00")), F.lit("yyyy-MM-dd HH:mm:ss"))
    full = rows.select("path", "row_no", at.alias("mtime"), F.col("clock").alias("time"), "league", F.lit("10:00").alias("ko"),
                       F.lit("1'").alias("status"), "t1", "score", "t2", at.alias("loaded_at"))
    full.write.parquet(f"{scratch_dir}/snap_rows.parquet")
    got = {r.league: tuple(r)[2:] for r in activity.league_activity(spark, scratch_dir).collect()}
    assert got == {"L": (4, 2, 2, 1), None: (1, 1, 1, 0)}
