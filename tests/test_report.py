import math
import os

import pytest

from boardfeed.plans import feed


def test_title_time_is_local_clock_and_day(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from boardfeed.functions.columns import title_time

    # 19:05 UTC on 2 March 2026 is 14:05 in Toronto (EST); 3:30 UTC on 9 March is 23:30 on the 8th (EDT)
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 19, 5, 0),), (dt.datetime(2026, 3, 9, 3, 30, 0),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(title_time(F.col("t"))).collect()]
    assert got == ["14:05 02 Mar", "23:30 08 Mar", None]


def _tables_without(spark, base, scratch_dir, **replaced):
    """A copy of the report's tables with some of them replaced."""
    copy = os.path.join(scratch_dir, "tables")
    os.makedirs(copy)
    for name in ("snap_rows", "forecasts", "league_list", "marks"):
        source, target = os.path.join(base, f"{name}.parquet"), os.path.join(copy, f"{name}.parquet")
        rows = spark.read.parquet(source)
        replaced.get(name, lambda df: df)(rows).coalesce(1).write.parquet(target)
    return copy
