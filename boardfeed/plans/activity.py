"""Capture coverage and league activity: how well the board was observed, and where.

A capture agent writes into its own folder; its capture history is the union
of the parsed captures (``snap_rows``) and the raw pages not yet parsed
(``snap_pages``). One agent holds a large share of all captures, so the
per-agent ordering goes through the hour-bucketed neighbour operator instead
of one window per agent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.functions.columns import micros_between, strip
from boardfeed.operators import changes
from boardfeed.plans.sqltext import t
from boardfeed.sources import tables

# Captures run every two minutes, three after a failed try; a silence longer
# than this many seconds means board time was lost.
MAX_GAP_SECONDS = 600.0


def capture_times(rows: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Distinct ``(agent, path, mtime)`` of every capture, parsed or raw.

    ``agent`` is the capture folder: the path up to its last '/'.
    """
    agent = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    parsed = rows.select("path", "mtime")
    raw = raw_pages.groupBy("path").agg(F.max("mtime").alias("mtime"))
    return parsed.unionByName(raw).where(F.col("mtime").isNotNull()).select(agent.alias("agent"), "path", "mtime").distinct()


def capture_gaps(spark: SparkSession, base: str, max_gap_seconds: float = MAX_GAP_SECONDS) -> DataFrame:
    """Per capture agent, silences longer than ``max_gap_seconds`` between consecutive captures."""
    captures = capture_times(tables.snap_rows(spark, base), tables.snap_pages(spark, base))
    ordered = changes.with_neighbours(captures, ["agent"], ["mtime"], order=["mtime", "path"], trim_entity=False)
    gap = micros_between("prev_mtime", "mtime").cast("double") / F.lit(1_000_000.0)
    return (
        ordered.where(F.col("prev_mtime").isNotNull())
        .select("agent", F.col("prev_mtime").alias("gap_start"), F.col("mtime").alias("gap_end"), gap.alias("gap_s"))
        .where(F.col("gap_s") > F.lit(float(max_gap_seconds)))
    )


CAPTURE_GAPS_SQL = """
WITH c AS (SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS agent, path, mtime
           FROM (SELECT path, mtime FROM snap_rows UNION ALL SELECT path, max(mtime) FROM snap_pages GROUP BY path)
           WHERE mtime IS NOT NULL),
g AS (SELECT agent, lag(mtime) OVER (PARTITION BY agent ORDER BY mtime, path) AS gap_start, mtime AS gap_end FROM c)
SELECT agent, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1000000.0 AS gap_s
FROM g WHERE gap_start IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) / 1000000.0 > 600
"""


def league_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per trimmed league and UTC capture day: distinct rows, captures, games and score changes.

    A game is a distinct (trimmed home, trimmed away) pair, NULL teams
    counting as a value; changes are the previous-only change feed's rows.
    """
    rows = tables.snap_rows(spark, base)
    of_day = [strip("league").alias("league"), F.to_date("mtime").alias("day")]
    # A league's rows of an hour stay together: copies meet there, and so do most
    # neighbouring observations. Whole rows are therefore shuffled only once.
    whole = changes.with_buckets(rows, changes.GAME).repartition("_e0", "_b").distinct()
    # copies don't change these; most repeats go before the shuffle
    captures = rows.select(*of_day, "path").distinct()
    games = rows.select(*of_day, strip("t1").alias("_t1"), strip("t2").alias("_t2")).distinct()
    counts = {
        "n_rows": (whole.select(*of_day), F.count(F.lit(1))),
        "n_captures": (captures, F.count("path")),
        "n_games": (games, F.count(F.lit(1))),
        "n_changes": (changes.detect_changes(whole).select(*of_day), F.count("day")),
    }
    parts = [df.groupBy("league", "day").agg(n.alias(c)) for c, (df, n) in counts.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("league", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


_GAME = f"PARTITION BY {t('league')}, {t('t1')} ORDER BY mtime, row_no, path"
LEAGUE_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM snap_rows),
a AS (SELECT {t('league')} AS league, CAST(mtime AS DATE) AS day, count(*) AS n_rows, count(DISTINCT path) AS n_captures,
             count(DISTINCT {{'h': {t('t1')}, 'a': {t('t2')}}}) AS n_games FROM d GROUP BY 1, 2),
w AS (SELECT *, lag(score) OVER ({_GAME}) AS ps, lag(status) OVER ({_GAME}) AS pst FROM d),
c AS (SELECT {t('league')} AS league, CAST(mtime AS DATE) AS day, count(*) AS n FROM w
      WHERE score <> ps OR (status = 'FT' AND pst <> 'FT') GROUP BY 1, 2)
SELECT a.league, a.day, a.n_rows, a.n_captures, a.n_games, coalesce(c.n, 0) AS n_changes
FROM a LEFT JOIN c ON a.league IS NOT DISTINCT FROM c.league AND a.day = c.day
"""
