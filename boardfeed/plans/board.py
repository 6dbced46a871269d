"""Jobs over the newest capture, the reference list and single tables.

Every job takes the SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.functions.columns import game_key, strip, strip_season
from boardfeed.functions.scores import score_parts
from boardfeed.operators import params, reference, snapshots
from boardfeed.plans.sqltext import MARK, NOW, REF_PAIRS, clock, strip_season as sql_strip_season, t
from boardfeed.sources import tables

ROW_COLS = ["path", "row_no", "mtime", "league", "t1", "t2", "status", "score", "info"]


def latest_capture(spark: SparkSession, base: str) -> DataFrame:
    """All distinct rows of the newest capture (ties on capture time kept)."""
    return snapshots.latest_capture(tables.snap_rows(spark, base))


LATEST_CAPTURE_SQL = "SELECT DISTINCT * FROM snap_rows WHERE mtime = (SELECT max(mtime) FROM snap_rows)"


def league_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Distinct snapshot rows with the reference info of their trimmed league."""
    rows = snapshots.distinct_rows(tables.snap_rows(spark, base))
    out = reference.with_league_info(rows, tables.league_list(spark, base))
    return out.select("path", "row_no", "mtime", "league", "league_key", "t1", "t2", "status", "score", "info")


LEAGUE_ENRICH_SQL = f"""
SELECT s.path, s.row_no, s.mtime, s.league, {t('s.league')} AS league_key, s.t1, s.t2, s.status, s.score, r.info
FROM (SELECT DISTINCT * FROM snap_rows) s LEFT JOIN {REF_PAIRS} r ON {t('s.league')} = r.league
"""


def league_exclude(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rows of wanted or unknown leagues."""
    # filtering first leaves fewer rows for the distinct's shuffle; distinct
    # rows joined to distinct pairs are the distinct joined rows
    rows = tables.snap_rows(spark, base)
    return reference.exclude_unwanted(rows, tables.league_list(spark, base)).distinct().select(*ROW_COLS)


_ENRICHED = f"""(SELECT s.*, r.info FROM (SELECT DISTINCT * FROM snap_rows) s
 LEFT JOIN {REF_PAIRS} r ON {t('s.league')} = r.league)"""

LEAGUE_EXCLUDE_SQL = f"""
SELECT path, row_no, mtime, league, t1, t2, status, score, info FROM {_ENRICHED} e
WHERE info IS NULL OR info <> 'no'
"""


def league_wanted_only(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rows of leagues marked wanted, one row per matching pattern."""
    rows = tables.snap_rows(spark, base)
    return reference.keep_wanted(rows, tables.league_list(spark, base)).distinct().select(*ROW_COLS)


LEAGUE_WANTED_ONLY_SQL = f"""
SELECT path, row_no, mtime, league, t1, t2, status, score, info FROM {_ENRICHED} e
WHERE info IS NOT NULL AND info <> 'no'
"""


def _live(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("score").contains(" - ") & (F.col("status") != F.lit("FT")))


def live_scored_unfinished(spark: SparkSession, base: str) -> DataFrame:
    """Rows of wanted or unknown leagues showing a running score, not finished."""
    rows = tables.snap_rows(spark, base)
    out = reference.exclude_unwanted(_live(rows), tables.league_list(spark, base)).distinct()
    return out.select(*ROW_COLS)


LIVE_SCORED_UNFINISHED_SQL = f"""
SELECT path, row_no, mtime, league, t1, t2, status, score, info FROM {_ENRICHED} e
WHERE (info IS NULL OR info <> 'no') AND contains(score, ' - ') AND status <> 'FT'
"""


def current_board(spark: SparkSession, base: str) -> DataFrame:
    """Scored games of the newest capture with league info, unwanted leagues hidden."""
    latest = snapshots.latest_capture(tables.snap_rows(spark, base))
    scored = latest.where(~F.col("score").isin("-", ""))
    out = reference.exclude_unwanted(scored, tables.league_list(spark, base))
    return out.select("path", "row_no", "time", "league", "ko", "status", "t1", "score", "t2", "info")


_LATEST = "(SELECT DISTINCT * FROM snap_rows WHERE mtime = (SELECT max(mtime) FROM snap_rows))"

CURRENT_BOARD_SQL = f"""
SELECT s.path, s.row_no, s.time, s.league, s.ko, s.status, s.t1, s.score, s.t2, r.info
FROM {_LATEST} s LEFT JOIN {REF_PAIRS} r ON {t('s.league')} = r.league
WHERE s.score NOT IN ('-', '') AND (r.info IS NULL OR r.info <> 'no')
"""


def ongoing_games(spark: SparkSession, base: str) -> DataFrame:
    """Unfinished games of wanted leagues in the newest capture, by kick-off."""
    latest = snapshots.latest_capture(tables.snap_rows(spark, base))
    out = reference.keep_wanted(latest, tables.league_list(spark, base)).where(F.col("status") != F.lit("FT"))
    return out.select("path", "row_no", "info", "time", "status", "t1", "score", "t2", "ko", "league").orderBy(
        F.col("ko").asc_nulls_last(), "path", "row_no"
    )


ONGOING_GAMES_SQL = f"""
SELECT s.path, s.row_no, r.info, s.time, s.status, s.t1, s.score, s.t2, s.ko, s.league
FROM {_LATEST} s JOIN {REF_PAIRS} r ON {t('s.league')} = r.league
WHERE r.info <> 'no' AND s.status <> 'FT'
"""


def ongoing_count_by_league(spark: SparkSession, base: str) -> DataFrame:
    """Games in play per trimmed league in the newest capture (wanted and unknown leagues)."""
    latest = snapshots.latest_capture(tables.snap_rows(spark, base))
    live = reference.exclude_unwanted(_live(latest), tables.league_list(spark, base))
    return live.groupBy(F.col("league_key").alias("league")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct(strip("t1").alias("a"), strip("t2").alias("b"))).alias("n_games"),
    )


ONGOING_COUNT_BY_LEAGUE_SQL = f"""
WITH live AS (
  SELECT {t('s.league')} AS league, {t('s.t1')} AS a, {t('s.t2')} AS b
  FROM {_LATEST} s LEFT JOIN {REF_PAIRS} r ON {t('s.league')} = r.league
  WHERE (r.info IS NULL OR r.info <> 'no') AND contains(s.score, ' - ') AND s.status <> 'FT')
SELECT l.league, l.n_rows, g.n_games FROM
 (SELECT league, count(*) AS n_rows FROM live GROUP BY league) l
 JOIN (SELECT league, count(*) AS n_games FROM (SELECT DISTINCT league, a, b FROM live) GROUP BY league) g
 ON l.league IS NOT DISTINCT FROM g.league
"""


def reference_list_load(spark: SparkSession, base: str) -> DataFrame:
    """The league list as a clean lookup of distinct trimmed pairs."""
    return reference.load_reference_list(tables.league_list(spark, base))


REFERENCE_LIST_LOAD_SQL = f"SELECT * FROM {REF_PAIRS} WHERE league <> ''"


def league_list_build(spark: SparkSession, base: str) -> DataFrame:
    """Reference list built from the older raw exclusion list; every league unwanted."""
    return reference.build_reference_list(tables.old_list(spark, base))


def write_league_list(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Build the reference list from the older exclusion list and write it as CSV (header league,info).

    Returns the list as read back from the written file.
    """
    reference.write_reference_list(league_list_build(spark, base), out)
    return reference.read_reference_list(spark, out)


LEAGUE_LIST_BUILD_SQL = f"SELECT NULLIF({t('not_these')}, '') AS league, 'no' AS info FROM old_list"


def forecasts_in_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts kicking off no later than three hours after the newest capture, with key."""
    from boardfeed.operators.matching import forecasts_in_horizon as in_horizon

    now = params.newest_capture(tables.snap_rows(spark, base))
    return in_horizon(tables.forecasts(spark, base), now)


FORECASTS_IN_HORIZON_SQL = f"""
SELECT *, t1 || ' - ' || t2 AS key FROM forecasts WHERE ko <= {NOW} + INTERVAL 3 HOUR
"""


def season_strip(spark: SparkSession, base: str) -> DataFrame:
    """Distinct competition file names with their first season removed."""
    names = tables.forecasts(spark, base).select("fname").distinct()
    return names.withColumn("fname_no_year", strip_season("fname"))


SEASON_STRIP_SQL = f"SELECT fname, {sql_strip_season('fname')} AS fname_no_year FROM (SELECT DISTINCT fname FROM forecasts)"


def score_parse(spark: SparkSession, base: str) -> DataFrame:
    """Distinct score texts split into home and away numbers."""
    scores = tables.snap_rows(spark, base).select("score").distinct()
    s1, s2 = score_parts("score")
    return scores.select("score", s1.alias("s1"), s2.alias("s2"))


_NORM = "CASE WHEN score IN ('-', 'Lineup') THEN '0 - 0' ELSE score END"
SCORE_PARSE_SQL = f"""
WITH p AS (SELECT score, string_split({_NORM}, '-') AS parts FROM (SELECT DISTINCT score FROM snap_rows))
SELECT score,
  CASE WHEN score IS NULL OR score = '' OR len(parts) > 2 THEN NULL ELSE TRY_CAST({t('parts[1]')} AS DOUBLE) END AS s1,
  CASE WHEN score IS NULL OR score = '' OR len(parts) <> 2 THEN NULL ELSE TRY_CAST({t('parts[2]')} AS DOUBLE) END AS s2
FROM p
"""


def high_water_mark(spark: SparkSession, base: str, since=None) -> DataFrame:
    """Newest capture time, optionally among captures at or after ``since``."""
    return snapshots.high_water_mark(tables.snap_rows(spark, base), None if since is None else params.ts_lit(since))


HIGH_WATER_MARK_SQL = "SELECT max(mtime) AS last_get FROM snap_rows"


def snapshot_rows_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct capture row with its first arrival and number of copies."""
    return snapshots.dedup_with_copies(tables.snap_rows(spark, base))


SNAPSHOT_ROWS_DEDUP_SQL = """
SELECT path, row_no, mtime, time, league, ko, status, t1, score, t2, min(loaded_at) AS loaded_at, count(*) AS n_copies
FROM snap_rows GROUP BY path, row_no, mtime, time, league, ko, status, t1, score, t2
"""


def capture_clock_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored clock text against the one recomputed from the capture time."""
    return snapshots.clock_check(tables.snap_rows(spark, base))


CAPTURE_CLOCK_CHECK_SQL = f"""
SELECT path, mtime, time, {clock('mtime')} AS clock,
  CASE WHEN time IS NULL OR mtime IS NULL THEN NULL ELSE {clock('mtime')} = time END AS agrees
FROM (SELECT DISTINCT path, mtime, time FROM snap_rows)
"""


def late_capture_audit(spark: SparkSession, base: str, max_delay_seconds: float = 7200.0) -> DataFrame:
    """Captures that reached the table more than ``max_delay`` (default two hours) after capture."""
    return snapshots.late_captures(tables.snap_rows(spark, base), max_delay_seconds)


LATE_CAPTURE_AUDIT_SQL = """
SELECT path, mtime, min(loaded_at) AS first_loaded,
  date_diff('microsecond', mtime, min(loaded_at)) / 1000000.0 AS delay_s, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM snap_rows WHERE mtime IS NOT NULL AND loaded_at IS NOT NULL)
GROUP BY path, mtime HAVING date_diff('microsecond', mtime, min(loaded_at)) / 1000000.0 > 7200
"""


def entity_key_clash(spark: SparkSession, base: str) -> DataFrame:
    """Home teams with more than one opponent in one league on one day."""
    return snapshots.home_team_clashes(tables.snap_rows(spark, base))


ENTITY_KEY_CLASH_SQL = f"""
WITH b AS (SELECT {t('league')} AS league, {t('t1')} AS t1, CAST(mtime AS DATE) AS day, {t('t2')} AS t2
           FROM (SELECT DISTINCT * FROM snap_rows))
SELECT league, t1, day, count(DISTINCT t2) + max(CASE WHEN t2 IS NULL THEN 1 ELSE 0 END) AS n_opponents, count(*) AS n_rows
FROM b GROUP BY league, t1, day
HAVING count(DISTINCT t2) + max(CASE WHEN t2 IS NULL THEN 1 ELSE 0 END) > 1
"""


def watermark_read(spark: SparkSession, base: str, offset=params.STRICT_ADVANCE) -> DataFrame:
    """Saved high-water mark and the cutoff of the next run (mark + offset)."""
    m = tables.marks(spark, base).agg(F.max("last_get").alias("last_get"))
    seconds = offset.total_seconds()
    return m.select("last_get", (F.col("last_get") + F.make_dt_interval(secs=F.lit(seconds))).alias("cutoff"))


WATERMARK_READ_SQL = f"SELECT {MARK} AS last_get, {MARK} + INTERVAL 1 SECOND AS cutoff"


def watermark_commit(spark: SparkSession, base: str, marks: DataFrame | None = None) -> DataFrame:
    """Mark to save after a run: the newest processed capture, never moving back."""
    rows = tables.snap_rows(spark, base)
    old = params.saved_mark(tables.marks(spark, base) if marks is None else marks)
    if old is None:
        newest = rows.agg(F.max("mtime").alias("new_mark"))
        return newest.select(F.lit(None).cast("timestamp_ntz").alias("old_mark"), "new_mark")
    cutoff = old + params.STRICT_ADVANCE
    processed = rows.where(F.col("mtime") >= params.ts_lit(cutoff - params.LOOK_BACK)).agg(F.max("mtime").alias("m"))
    old_lit = params.ts_lit(old)
    return processed.select(
        old_lit.alias("old_mark"),
        F.when(F.col("m").isNull(), old_lit).otherwise(F.greatest(old_lit, F.col("m"))).alias("new_mark"),
    )


WATERMARK_COMMIT_SQL = f"""
SELECT {MARK} AS old_mark,
  CASE WHEN {MARK} IS NULL THEN (SELECT max(mtime) FROM snap_rows)
       ELSE greatest({MARK}, coalesce((SELECT max(mtime) FROM snap_rows
            WHERE mtime >= {MARK} + INTERVAL 1 SECOND - INTERVAL 2 HOUR), {MARK})) END AS new_mark
"""


def report_status(spark: SparkSession, base: str) -> DataFrame:
    """Status block of a report run: the cutoff used and the mark that will be saved."""
    rows = tables.snap_rows(spark, base)
    cutoff = params.cutoff_from_mark(tables.marks(spark, base))
    if cutoff is None:
        last = rows.where(F.lit(False)).agg(F.max("mtime").alias("time"))
    else:
        last = rows.where(F.col("mtime") >= params.ts_lit(cutoff - params.LOOK_BACK)).agg(F.max("mtime").alias("time"))
    status_cutoff = spark.range(1).select(F.lit("cutoff").alias("status"), params.ts_lit(cutoff).alias("time"))
    return status_cutoff.unionByName(last.select(F.lit("last get").alias("status"), "time"))


REPORT_STATUS_SQL = f"""
SELECT 'cutoff' AS status, {MARK} + INTERVAL 1 SECOND AS time
UNION ALL
SELECT 'last get', (SELECT max(mtime) FROM snap_rows WHERE mtime >= {MARK} + INTERVAL 1 SECOND - INTERVAL 2 HOUR)
"""


def forecast_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Forecast keys carrying more than one forecast."""
    fc = tables.forecasts(spark, base).withColumn("key", game_key()).where(F.col("key").isNotNull())
    return (
        fc.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("fname").alias("n_fname"), F.countDistinct("ko").alias("n_ko"))
        .where(F.col("n_rows") > 1)
    )


FORECAST_FANOUT_SQL = """
SELECT t1 || ' - ' || t2 AS key, count(*) AS n_rows, count(DISTINCT fname) AS n_fname, count(DISTINCT ko) AS n_ko
FROM forecasts WHERE t1 || ' - ' || t2 IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
