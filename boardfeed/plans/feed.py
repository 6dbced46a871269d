"""Change-feed jobs over the parsed snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.operators import changes, params, reference
from boardfeed.plans.sqltext import MARK, REF_PAIRS, t
from boardfeed.sources import tables

LAG_COLS = ["path", "row_no", "mtime", "league", "t1", "t2", "time", "status", "score", "prev_score", "prev_status"]


def change_detect_lag(spark: SparkSession, base: str) -> DataFrame:
    """Observations whose score differs from the game's previous one, or that first show full time."""
    return changes.detect_changes(tables.snap_rows(spark, base), changes.GAME, "lag").select(*LAG_COLS)


_W = "PARTITION BY {p} ORDER BY mtime, row_no, path"
_GAME = _W.format(p=f"{t('league')}, {t('t1')}")

CHANGE_DETECT_LAG_SQL = f"""
WITH w AS (SELECT *, lag(score) OVER ({_GAME}) AS prev_score, lag(status) OVER ({_GAME}) AS prev_status
           FROM (SELECT DISTINCT * FROM snap_rows))
SELECT path, row_no, mtime, league, t1, t2, time, status, score, prev_score, prev_status FROM w
WHERE score <> prev_score OR (status = 'FT' AND prev_status <> 'FT')
"""


def change_detect_both(spark: SparkSession, base: str) -> DataFrame:
    """Observations just before and just after each score change, and first full-time rows."""
    out = changes.detect_changes(tables.snap_rows(spark, base), changes.GAME, "both")
    return out.select("path", "row_no", "mtime", "league", "t1", "t2", "time", "status", "score")


CHANGE_DETECT_BOTH_SQL = f"""
WITH w AS (SELECT *, lag(score) OVER ({_GAME}) AS ps, lag(status) OVER ({_GAME}) AS pst, lead(score) OVER ({_GAME}) AS ns
           FROM (SELECT DISTINCT * FROM snap_rows))
SELECT path, row_no, mtime, league, t1, t2, time, status, score FROM w
WHERE score <> ns OR score <> ps OR (status = 'FT' AND pst <> 'FT')
"""


def change_detect_by_fixture(spark: SparkSession, base: str) -> DataFrame:
    """Previous-only change feed keyed by league and both teams."""
    out = changes.detect_changes(tables.snap_rows(spark, base), changes.FIXTURE, "lag")
    return out.select("path", "row_no", "mtime", "league", "t1", "t2", "status", "score")


_FIXTURE = _W.format(p=f"{t('league')}, {t('t1')}, {t('t2')}")
CHANGE_DETECT_BY_FIXTURE_SQL = f"""
WITH w AS (SELECT *, lag(score) OVER ({_FIXTURE}) AS ps, lag(status) OVER ({_FIXTURE}) AS pst
           FROM (SELECT DISTINCT * FROM snap_rows))
SELECT path, row_no, mtime, league, t1, t2, status, score FROM w
WHERE score <> ps OR (status = 'FT' AND pst <> 'FT')
"""


def history_feed(spark: SparkSession, base: str, cutoff, look_back=params.LOOK_BACK, until=None) -> DataFrame:
    """Changes within the look-back before ``cutoff``, with the whole history of games that have a new one.

    Captures after ``until`` are left for a later run.
    """
    rows = tables.snap_rows(spark, base).where(F.col("mtime") >= params.ts_lit(cutoff - look_back))
    if until is not None:
        rows = rows.where(F.col("mtime") <= params.ts_lit(until))
    enriched = reference.exclude_unwanted(rows, tables.league_list(spark, base)).drop("league_key")
    return changes.changes_with_history(enriched, params.ts_lit(cutoff))


HISTORY_COLS = ["path", "row_no", "mtime", "info", "time", "status", "t1", "score", "t2", "league", "is_new", "key"]


def change_history_new(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """New changes since ``cutoff`` (default: saved mark + 1 s) with each game's earlier changes."""
    if cutoff is None:
        cutoff = params.cutoff_from_mark(tables.marks(spark, base))
    if cutoff is None:
        return spark.createDataFrame([], history_schema())
    return history_feed(spark, base, cutoff).select(*HISTORY_COLS)


def history_schema() -> str:
    return (
        "path string, row_no int, mtime timestamp_ntz, info string, time string, status string, "
        "t1 string, score string, t2 string, league string, is_new string, key string"
    )


_CUT = f"({MARK} + INTERVAL 1 SECOND)"
_ENTITY_INFO = _W.format(p=f"{t('league')}, {t('t1')}, info")


def history_sql(cutoff: str, with_window_rows: str = "") -> str:
    return f"""
WITH e AS (SELECT d.*, r.info FROM (SELECT DISTINCT * FROM snap_rows WHERE mtime >= {cutoff} - INTERVAL 2 HOUR) d
           LEFT JOIN {REF_PAIRS} r ON {t('d.league')} = r.league WHERE r.info IS NULL OR r.info <> 'no'),
w AS (SELECT *, lag(score) OVER ({_ENTITY_INFO}) AS ps, lag(status) OVER ({_ENTITY_INFO}) AS pst FROM e),
k AS (SELECT *, CASE WHEN mtime >= {cutoff} THEN 'new' ELSE '' END AS is_new FROM w
      WHERE score <> ps OR (status = 'FT' AND pst <> 'FT')),
c AS (SELECT *, bool_or(is_new = 'new') OVER (PARTITION BY {t('league')}, {t('t1')}, info) AS any_new FROM k)
SELECT path, row_no, mtime, info, time, status, t1, score, t2, league, is_new, t1 || ' - ' || t2 AS key
FROM c WHERE any_new
"""


CHANGE_HISTORY_NEW_SQL = history_sql(_CUT)


def collapse_runs(spark: SparkSession, base: str) -> DataFrame:
    """Previous-only change feed with team names blanked where they repeat the row above."""
    feed = changes.detect_changes(tables.snap_rows(spark, base), changes.GAME, "lag")
    return changes.collapse_runs(feed)


COLLAPSE_RUNS_SQL = f"""
WITH w AS (SELECT *, lag(score) OVER ({_GAME}) AS ps, lag(status) OVER ({_GAME}) AS pst
           FROM (SELECT DISTINCT * FROM snap_rows)),
f AS (SELECT * FROM w WHERE score <> ps OR (status = 'FT' AND pst <> 'FT'))
SELECT path, row_no, league,
  CASE WHEN t1 IS NOT DISTINCT FROM lag(t1) OVER (PARTITION BY {t('league')} ORDER BY {t('t1')}, mtime, row_no, path)
       THEN NULL ELSE t1 END AS t1_shown,
  CASE WHEN t2 IS NOT DISTINCT FROM lag(t2) OVER ({_GAME}) THEN NULL ELSE t2 END AS t2_shown,
  score, status, mtime
FROM f
"""
