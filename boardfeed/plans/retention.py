"""Retention jobs: capture pages and parsed capture days past the keep period.

``now`` defaults to ``keep_days`` after the middle of the observed period
of the table being aged, so that on any capture history part of the data
is due and part is kept; pass ``now`` explicitly for a real run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.operators import params, retention, snapshots
from boardfeed.operators.storage import broadcast_if_small
from boardfeed.sources import tables

KEEP_DAYS = 7


def _as_of(df: DataFrame, keep_days: float, now: dt.datetime | None) -> dt.datetime | None:
    if now is not None:
        return now
    mid = params.observed_midpoint(df)
    return None if mid is None else mid + dt.timedelta(days=keep_days)


def snapshot_retention(spark: SparkSession, base: str, now: dt.datetime | None = None, keep_days: float = KEEP_DAYS) -> DataFrame:
    """Page files older than ``keep_days`` at ``now``, with their age in days."""
    listing = tables.snap_files(spark, base)
    as_of = _as_of(retention.html_files(listing), keep_days, now)
    return retention.expired_files(listing, params.ts_lit(as_of), keep_days)


def snapshot_age_histogram(spark: SparkSession, base: str, now: dt.datetime | None = None, keep_days: float = KEEP_DAYS) -> DataFrame:
    """Ages of all page files in twelve equal-width bins, as shown before retention."""
    files = retention.html_files(tables.snap_files(spark, base))
    return retention.age_histogram(files, params.ts_lit(_as_of(files, keep_days, now)))


def parsed_partition_expiry(spark: SparkSession, base: str, now: dt.datetime | None = None, keep_days: float = KEEP_DAYS) -> DataFrame:
    """Capture days of the parsed-rows table whose end is more than ``keep_days`` before ``now``."""
    rows = tables.snap_rows(spark, base)
    return snapshots.expired_days(rows, params.ts_lit(_as_of(rows, keep_days, now)), keep_days)


def run_retention(spark: SparkSession, base: str, out: str, now: dt.datetime | None = None, keep_days: float = KEEP_DAYS) -> None:
    """Write the retention decision: expired page files, the age histogram and expired parsed days."""
    snapshot_retention(spark, base, now, keep_days).write.mode("overwrite").parquet(f"{out.rstrip('/')}/expired_files")
    snapshot_age_histogram(spark, base, now, keep_days).write.mode("overwrite").parquet(f"{out.rstrip('/')}/age_histogram")
    parsed_partition_expiry(spark, base, now, keep_days).write.mode("overwrite").parquet(f"{out.rstrip('/')}/expired_days")


def keep_unexpired_days(parsed: DataFrame, expired_days: DataFrame) -> DataFrame:
    """The parsed rows of days that are not expired (input of a rewrite of the table)."""
    return parsed.withColumn("_day", F.to_date("mtime")).join(
        broadcast_if_small(expired_days.select(F.col("day").alias("_day"))), "_day", "left_anti"
    ).drop("_day")


_HTML = """(SELECT path, max(mtime) AS mtime FROM snap_files
  WHERE contains(regexp_extract(path, '([^/]*)$', 1), '.html') GROUP BY path)"""
_AS_OF_HTML = f"((SELECT min(mtime) + (max(mtime) - min(mtime)) / 2 FROM {_HTML}) + INTERVAL 7 DAY)"
_DAYS_OLD = f"date_diff('microsecond', mtime, {_AS_OF_HTML}) / 86400000000.0"

SNAPSHOT_RETENTION_SQL = f"""
SELECT path, mtime, {_DAYS_OLD} AS days_old FROM {_HTML} h WHERE {_DAYS_OLD} > 7
"""

SNAPSHOT_AGE_HISTOGRAM_SQL = f"""
WITH a AS (SELECT {_DAYS_OLD} AS d FROM {_HTML} h),
s AS (SELECT min(d) AS lo, (max(d) - min(d)) / 12 AS w FROM a),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(floor((a.d - s.lo) / s.w) + 1, 12) END AS bin FROM a, s)
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lo, s.lo + g.bin * s.w AS hi, coalesce(c.n, 0) AS n
FROM range(1, 13) g(bin), s LEFT JOIN (SELECT bin, count(*) AS n FROM b GROUP BY bin) c ON c.bin = g.bin
WHERE s.lo IS NOT NULL
"""

_AS_OF_ROWS = "((SELECT min(mtime) + (max(mtime) - min(mtime)) / 2 FROM snap_rows) + INTERVAL 7 DAY)"
PARSED_PARTITION_EXPIRY_SQL = f"""
SELECT CAST(mtime AS DATE) AS day, count(*) AS n_rows, count(DISTINCT path) AS n_captures FROM snap_rows
WHERE mtime IS NOT NULL GROUP BY 1
HAVING date_diff('microsecond', CAST(CAST(mtime AS DATE) + INTERVAL 1 DAY AS TIMESTAMP), {_AS_OF_ROWS}) / 86400000000.0 > 7
"""
