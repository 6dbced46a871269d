"""Operators over the parsed snapshot table (one row per board row per capture)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardfeed.functions.columns import days_between, local_clock, micros_between, strip

SNAP_COLUMNS = ["path", "row_no", "mtime", "time", "league", "ko", "status", "t1", "score", "t2", "loaded_at"]


def copies_together(rows: DataFrame) -> DataFrame:
    """The rows dealt out so that copies meet, for an aggregation over whole rows.

    Few rows have copies and the files compress well, so an aggregation before
    the shuffle would hold nearly every row of a large piece of the table.
    """
    return rows.repartition("path", "row_no")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop repeated rows (a capture read twice gives identical rows)."""
    return copies_together(rows).distinct()


def latest_capture(rows: DataFrame) -> DataFrame:
    """All distinct rows whose capture time equals the newest one (ties kept).

    The newest capture time is resolved first (a max over the ``mtime``
    column alone) and then used as a literal, so the filter reaches the
    Parquet scan and row groups of older captures are skipped by their
    statistics; no global rank window, no task ever holds the whole table.
    """
    newest = rows.agg(F.max("mtime")).first()[0]
    if newest is None:
        return rows.where(F.lit(False)).distinct()
    return rows.where(F.col("mtime") == F.lit(newest).cast("timestamp_ntz")).distinct()


def high_water_mark(rows: DataFrame, since: Column | None = None) -> DataFrame:
    """Largest capture time, optionally over rows with ``mtime >= since``."""
    src = rows if since is None else rows.where(F.col("mtime") >= since)
    return src.agg(F.max("mtime").alias("last_get"))


def dedup_with_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct capture row; earliest arrival and number of copies."""
    keys = [c for c in SNAP_COLUMNS if c != "loaded_at"]
    return copies_together(rows).groupBy(*keys).agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_copies")
    ).select(*keys, "loaded_at", "n_copies")


def clock_check(rows: DataFrame) -> DataFrame:
    """Recompute the clock text from the capture time and compare it with the stored one."""
    base = rows.select("path", "mtime", "time").distinct()
    clock = local_clock("mtime")
    return base.select(
        "path", "mtime", "time", clock.alias("clock"),
        F.when(F.col("time").isNull() | F.col("mtime").isNull(), F.lit(None).cast("boolean"))
        .otherwise(clock == F.col("time")).alias("agrees"),
    )


def late_captures(rows: DataFrame, max_delay_seconds: float = 7200.0) -> DataFrame:
    """Captures whose first row reached the table more than ``max_delay`` after capture."""
    per_capture = (
        distinct_rows(rows.where(F.col("mtime").isNotNull() & F.col("loaded_at").isNotNull()))
        .groupBy("path", "mtime")
        .agg(F.min("loaded_at").alias("first_loaded"), F.count(F.lit(1)).alias("n_rows"))
    )
    delay = micros_between("mtime", "first_loaded").cast("double") / F.lit(1_000_000.0)
    return (
        per_capture.withColumn("delay_s", delay)
        .where(F.col("delay_s") > F.lit(float(max_delay_seconds)))
        .select("path", "mtime", "first_loaded", "delay_s", "n_rows")
    )


def home_team_clashes(rows: DataFrame) -> DataFrame:
    """Home teams facing more than one opponent in one league on one UTC day."""
    base = distinct_rows(rows).select(
        strip("league").alias("league"), strip("t1").alias("t1"),
        F.to_date("mtime").alias("day"), strip("t2").alias("t2"),
    )
    # count(DISTINCT) ignores NULL; a NULL opponent counts as a value of its own.
    return (
        base.groupBy("league", "t1", "day")
        .agg(
            (F.countDistinct("t2") + F.max(F.col("t2").isNull().cast("int"))).alias("n_opponents"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_opponents") > 1)
        .select("league", "t1", "day", F.col("n_opponents").cast("bigint"), "n_rows")
    )


def expired_days(rows: DataFrame, now: Column, keep_days: int = 7) -> DataFrame:
    """Capture days (UTC date of mtime) whose end lies more than ``keep_days`` before ``now``.

    A day ends at the midnight after it. Returns the day, its rows (repeats
    counted) and its distinct capture files.
    """
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    return (
        rows.where(F.col("mtime").isNotNull())
        .withColumn("day", F.to_date("mtime"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("path").alias("n_captures"))
        .where(days_between(day_end, now) > F.lit(float(keep_days)))
        .select("day", "n_rows", "n_captures")
    )
