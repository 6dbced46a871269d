"""Capture pages landing as files: batch and streaming readers.

Capture agents write ``board_YYYYmmdd_HHMMSS.html`` pages into their own
folders under one root. These readers list them with Spark's ``binaryFile``
source, so listing, the time cutoff and reading stay distributed, and return
the page-table shape the parsers take: ``path, mtime, length, html``.

``mtime`` is the file's modification time as a zone-less UTC timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_GLOB = "board_*.html"
# Pages that one batch of a stream takes.
MAX_FILES = 1000
# Columns of Spark's binaryFile source (declared, as file streams require).
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_EPOCH = "1970-01-01 00:00:00"


def _utc_ntz(ts: str) -> Column:
    """An instant (TIMESTAMP) as a zone-less UTC timestamp, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(ts)), F.lit(_EPOCH).cast("timestamp_ntz"))


def _pages(files: DataFrame) -> DataFrame:
    return files.select(
        "path", _utc_ntz("modificationTime").alias("mtime"), F.col("length").cast("bigint").alias("length"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
    )


def read_page_files(spark: SparkSession, root: str, since: dt.datetime | None = None, glob: str = PAGE_GLOB) -> DataFrame:
    """Pages under ``root`` (all agent folders) whose modification time is at or after ``since`` (UTC).

    The listing itself skips older files (``modifiedAfter``, which is strict,
    so it is asked for one second earlier) and the exact ``>=`` cutoff is
    applied on the listed times; a page exactly at the cutoff is kept.
    """
    reader = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
    )
    if since is None:
        return _pages(reader.load(root))
    listed_after = (since - dt.timedelta(seconds=1)).strftime("%Y-%m-%dT%H:%M:%S")
    reader = reader.option("timeZone", "UTC").option("modifiedAfter", listed_after)
    return _pages(reader.load(root)).where(F.col("mtime") >= F.lit(since).cast("timestamp_ntz"))


def stream_page_files(spark: SparkSession, root: str, glob: str = PAGE_GLOB, max_files: int | None = MAX_FILES) -> DataFrame:
    """Pages landing under ``root`` as a stream (each file once, tracked by the query's checkpoint).

    A batch takes at most ``max_files`` pages, so that a backlog doesn't arrive at once.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _pages(reader.load(root))
