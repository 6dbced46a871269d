"""Run parameters resolved from the tables: report time, saved marks, cutoffs.

A parameter is a single value, resolved with one small aggregate and then
used as a literal so that filters on capture time reach the Parquet scan
(``PushedFilters``) and prune files and row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets applied to the saved mark: strict advance (default) and overlap re-read.
STRICT_ADVANCE = dt.timedelta(seconds=1)
OVERLAP_REREAD = dt.timedelta(seconds=-30)
# How far before the cutoff a run re-reads captures to see each game's previous state.
LOOK_BACK = dt.timedelta(hours=2)
# Forecasts of games kicking off later than this after "now" are not candidates.
HORIZON = dt.timedelta(hours=3)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (None when NULL)."""
    row = df.first()
    return None if row is None else row[0]


def ts_lit(value: dt.datetime | None) -> Column:
    return F.lit(value).cast("timestamp_ntz") if value is not None else F.lit(None).cast("timestamp_ntz")


def newest_capture(rows: DataFrame) -> dt.datetime | None:
    return scalar(rows.agg(F.max("mtime")))


def saved_mark(marks: DataFrame) -> dt.datetime | None:
    """Largest non-NULL saved mark; an earlier mark that regressed does not matter."""
    return scalar(marks.agg(F.max("last_get")))


def cutoff_from_mark(marks: DataFrame, offset: dt.timedelta = STRICT_ADVANCE) -> dt.datetime | None:
    mark = saved_mark(marks)
    return None if mark is None else mark + offset


def observed_midpoint(df: DataFrame, column: str = "mtime") -> dt.datetime | None:
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return None
    return lo + (hi - lo) / 2
