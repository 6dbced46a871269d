import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from boardfeed.operators.daytable import expire_days, merge_days, stored_rows
from boardfeed.plans import pages
from boardfeed.sources import tables
from tests.oracle import rows_of_spark


def _files(root):
    return {str(p) for p in Path(root, "rows").rglob("*.parquet")}


def _day(path):
    return next(part for part in Path(path).parts if part.startswith("day="))


def test_merge_stores_what_the_query_returns_and_repeats_change_nothing(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    assert pages.update_stored_rows(spark, odd, root).count() > 0
    stored = rows_of_spark(stored_rows(spark, root))
    assert sorted(stored, key=str) == sorted(rows_of_spark(pages.snapshot_rows_merge(spark, odd)), key=str)
    files = _files(root)
    assert pages.update_stored_rows(spark, odd, root).count() == 0 and _files(root) == files


def test_only_touched_days_are_written_and_expired_days_go(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    rows = tables.snap_rows(spark, sf001)
    merge_days(spark, root, rows, pages.merge_rows)
    before, files = stored_rows(spark, root).count(), _files(root)
    last = rows.agg(F.max(F.to_date("mtime"))).first()[0]
    # made-up capture of the last day, and a correction of a stored row
    one = rows.where(F.to_date("mtime") == F.lit(last)).limit(1)
    later = one.withColumns({"score": F.lit("9 - 9"), "loaded_at": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")})
    changed = merge_days(spark, root, later.union(later.withColumn("path", F.lit("made up"))), pages.merge_rows)
    assert [r.day for r in changed.collect()] == [last]
    added = _files(root) - files
    assert files <= _files(root) and {_day(f) for f in added} == {f"day={last}"}
    assert stored_rows(spark, root).count() == before + 1
    assert stored_rows(spark, root).where("score = '9 - 9'").count() == 2

    days = {r[0] for r in rows.select(F.to_date("mtime")).distinct().collect()}
    now = dt.datetime.combine(last, dt.time()) + dt.timedelta(hours=1)
    gone = {r.day for r in expire_days(spark, root, F.lit(now).cast("timestamp_ntz"), 0).collect()}
    assert gone == {d for d in days if d < last}
    assert {r[0] for r in stored_rows(spark, root).select(F.to_date("mtime")).distinct().collect()} == days - gone
    assert expire_days(spark, root, F.lit(now).cast("timestamp_ntz"), 0).count() == 0


def test_table_before_its_first_write(spark, scratch_dir):
    assert stored_rows(spark, os.path.join(scratch_dir, "none")).count() == 0
