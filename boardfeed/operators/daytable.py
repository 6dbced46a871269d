"""Board rows stored by capture day, changed one day at a time.

A change writes the new content of the days it alters to a folder of its own
and then adds one line for each of them to the table's history. The last line
of a day names the folder that holds it, or none once the day has expired. So a
stopped change leaves the table as it was, other days keep their files, and no
file is ever rewritten; folders that the history no longer names can be cleared
by whoever owns the storage. One job at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.operators.snapshots import expired_days
from boardfeed.operators.storage import broadcast_if_small, written
from boardfeed.sources import tables

HISTORY = "day date, step long, folder string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``, or no rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root.rstrip('/')}/history", HISTORY)


def _record(spark: SparkSession, root: str, days: DataFrame, folder: str | None) -> None:
    step = (_history(spark, root).agg(F.max("step")).first()[0] or 0) + 1
    lines = days.select("day", F.lit(step).cast("long").alias("step"), F.lit(folder).cast("string").alias("folder"))
    lines.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/history")


def stored_rows(spark: SparkSession, root: str, days: DataFrame | None = None) -> DataFrame:
    """The table's rows, or those of some ``days(day)``; only the folders that hold them are read."""
    now = _history(spark, root).groupBy("day").agg(F.max_by("folder", "step").alias("folder")).where("folder is not null")
    if days is not None:
        now = now.join(days.select(F.col("day").alias("_d")), F.col("day").eqNullSafe(F.col("_d")), "left_semi")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tables.SNAP_ROWS.fields)
    rows = _read(spark, f"{root.rstrip('/')}/rows", f"{columns}, folder string, day date")
    current = broadcast_if_small(now.select(F.col("folder").alias("_f"), F.col("day").alias("_d")))
    return rows.join(current, (F.col("folder") == F.col("_f")) & F.col("day").eqNullSafe(F.col("_d")), "left_semi").drop("folder", "day")


def _by_day(rows: DataFrame, name: str) -> DataFrame:
    """A fingerprint of each day's rows, whatever their order."""
    return rows.groupBy(F.to_date("mtime").alias(f"{name}_day")).agg(F.struct(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).alias(name))


def merge_days(spark: SparkSession, root: str, incoming: DataFrame, merge) -> DataFrame:
    """Merge ``incoming`` board rows into the table under ``root`` and return the days that changed.

    ``merge(existing, incoming)`` decides between rows of one key; a key must
    not move from one day to another. Only days of ``incoming`` are read, and
    only those that come out different are written, so repeating a merge
    changes nothing.
    """
    incoming = written(incoming)
    before = stored_rows(spark, root, incoming.select(F.to_date("mtime").alias("day")).distinct())
    merged = written(merge(before, incoming).select(*[f.name for f in tables.SNAP_ROWS.fields]))
    old, new = _by_day(before, "old"), _by_day(merged, "new")
    changed = new.join(old, F.col("new_day").eqNullSafe(F.col("old_day")), "left").where(~F.col("new").eqNullSafe(F.col("old")))
    changed = written(changed.select(F.col("new_day").alias("day")))
    if not changed.isEmpty():
        folder = f"change-{uuid.uuid4().hex}"
        rows = merged.withColumns({"folder": F.lit(folder), "day": F.to_date("mtime")})
        rows = rows.join(broadcast_if_small(changed.withColumnRenamed("day", "_d")), F.col("day").eqNullSafe(F.col("_d")), "left_semi")
        rows.write.mode("append").partitionBy("folder", "day").parquet(f"{root.rstrip('/')}/rows")
        _record(spark, root, changed, folder)
    return changed


def expire_days(spark: SparkSession, root: str, now: Column, keep_days: float) -> DataFrame:
    """Take days that ended more than ``keep_days`` before ``now`` out of the table; returns them with their counts."""
    gone = written(expired_days(stored_rows(spark, root), now, keep_days))
    if not gone.isEmpty():
        _record(spark, root, gone, None)
    return gone
