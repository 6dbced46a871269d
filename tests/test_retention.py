import datetime as dt

import pytest

from boardfeed.plans import retention
from tests.oracle import assert_same_rows

JOBS = [
    (retention.snapshot_retention, retention.SNAPSHOT_RETENTION_SQL),
    (retention.snapshot_age_histogram, retention.SNAPSHOT_AGE_HISTOGRAM_SQL),
    (retention.parsed_partition_expiry, retention.PARSED_PARTITION_EXPIRY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retention_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_histogram_edges(spark):
    from pyspark.sql import functions as F

    from boardfeed.operators.retention import age_histogram

    now = F.lit("2026-03-10 00:00:00").cast("timestamp_ntz")
    one = spark.createDataFrame([("a", dt.datetime(2026, 3, 1))], "path string, mtime timestamp_ntz")
    rows = age_histogram(one, now).orderBy("bin").collect()
    assert len(rows) == 12 and rows[0].n == 1 and sum(r.n for r in rows) == 1 and rows[0].lo == rows[0].hi
    empty = one.where("false")
    assert age_histogram(empty, now).count() == 0
    two = spark.createDataFrame([("a", dt.datetime(2026, 3, 1)), ("b", dt.datetime(2026, 3, 7))], "path string, mtime timestamp_ntz")
    rows = age_histogram(two, now).orderBy("bin").collect()
    assert rows[0].n == 1 and rows[11].n == 1 and sum(r.n for r in rows) == 2


def test_other_files_are_never_selected(spark, sf001):
    out = retention.snapshot_retention(spark, sf001, now=dt.datetime(2030, 1, 1))
    assert out.where("NOT path LIKE '%.html%'").count() == 0
    assert out.count() > 0
