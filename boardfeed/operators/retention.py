"""Retention of capture files and parsed partitions.

Ages are fractional days (microseconds / 86,400,000,000) between a file's
modification time and the run time ``now``.

The jobs here decide *what* is due and write that decision as a manifest
(a table of paths or days). Removing the files themselves is left to the
storage layer that owns them (a lifecycle rule or a separate deleter fed by
the manifest); this library deletes nothing it did not create in the same
run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardfeed.functions.columns import days_between

BINS = 12


def html_files(listing: DataFrame) -> DataFrame:
    """Distinct page files (name contains '.html'), each with its latest mtime."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return listing.where(name.contains(".html")).groupBy("path").agg(F.max("mtime").alias("mtime"))


def file_ages(files: DataFrame, now: Column) -> DataFrame:
    return files.withColumn("days_old", days_between("mtime", now))


def expired_files(listing: DataFrame, now: Column, keep_days: float = 7) -> DataFrame:
    """Page files strictly older than ``keep_days``: path, mtime, days_old."""
    aged = file_ages(html_files(listing), now)
    return aged.where(F.col("days_old") > F.lit(float(keep_days))).select("path", "mtime", "days_old")


def age_histogram(files: DataFrame, now: Column, bins: int = BINS) -> DataFrame:
    """Equal-width histogram of file ages over [min, max]: bin, lo, hi, n (empty bins included).

    The maximum falls in the last bin; when all ages are equal every file is
    in bin 1 with width 0. No rows when there are no files. The range is
    resolved first (one small aggregate), then every file is binned by
    arithmetic and the counts are joined to the fixed list of bins.
    """
    aged = file_ages(files, now)
    lo, hi = aged.agg(F.min("days_old"), F.max("days_old")).first()
    spark = files.sparkSession
    schema = "bin int, lo double, hi double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    if width == 0:
        bin_of = F.lit(1)
    else:
        bin_of = F.least(F.floor((F.col("days_old") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    counts = aged.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
