"""Declared schemas of the capture tables and a reader that applies them.

Schemas are never inferred: board cells stay text, capture times are
zone-less timestamps holding UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, T, B = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType(), BooleanType()

BOARD_CELLS = ["league", "ko", "status", "t1", "score", "t2"]

SNAP_ROWS = _schema(
    ("path", S), ("row_no", I), ("mtime", T), ("time", S), ("league", S), ("ko", S),
    ("status", S), ("t1", S), ("score", S), ("t2", S), ("loaded_at", T),
)
SNAP_PAGES = _schema(("path", S), ("mtime", T), ("length", L), ("html", S))
SNAP_FILES = _schema(("path", S), ("mtime", T), ("size", L))
FORECASTS = _schema(
    ("fname", S), ("ko", T), ("t1", S), ("t2", S), ("r1", S), ("r2", S),
    ("w2", D), ("w1", D), ("w0", D), ("s1", S), ("s2", S),
)
LEAGUE_LIST = _schema(("league", S), ("info", S))
OLD_LIST = _schema(("not_these", S))
MARKS = _schema(("run_id", L), ("run_at", T), ("last_get", T))

SCHEMAS: dict[str, StructType] = {
    "snap_rows": SNAP_ROWS,
    "agent_rows": SNAP_ROWS,
    "snap_pages": SNAP_PAGES,
    "snap_files": SNAP_FILES,
    "forecasts": FORECASTS,
    "league_list": LEAGUE_LIST,
    "old_list": OLD_LIST,
    "marks": MARKS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def snap_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snap_rows")


def agent_rows(spark: SparkSession, base: str) -> DataFrame:
    """Board rows of the helping agents, who watch the same games for some hours at a time."""
    return read_table(spark, base, "agent_rows")


def snap_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snap_pages")


def snap_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snap_files")


def forecasts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forecasts")


def league_list(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "league_list")


def old_list(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "old_list")


def marks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "marks")
