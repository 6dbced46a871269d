"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardfeed.operators import quality
from boardfeed.plans.sqltext import REF_PAIRS, strip_season, t
from boardfeed.sources import tables


def feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of the snapshot defects the change feed and scoring silently absorb."""
    return quality.feed_quality(tables.snap_rows(spark, base), tables.league_list(spark, base))


_PARTS = "string_split(score, '-')"
_NUM = "TRY_CAST({x} AS DOUBLE) IS NOT NULL"
FEED_QUALITY_SQL = f"""
WITH s AS (SELECT *, {t('league')} AS lk FROM snap_rows)
SELECT 'repeated_row' AS check, (SELECT count(*) FROM snap_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM snap_rows)) AS n
UNION ALL SELECT 'null_entity', count(*) FROM s WHERE league IS NULL OR {t('league')} = '' OR t1 IS NULL OR {t('t1')} = ''
UNION ALL SELECT 'unparsed_score', count(*) FROM s WHERE NOT coalesce(score IN ('-', 'Lineup'), false)
  AND NOT coalesce(len({_PARTS}) = 2 AND {_NUM.format(x=t(_PARTS + '[1]'))} AND {_NUM.format(x=t(_PARTS + '[2]'))}, false)
UNION ALL SELECT 'untrimmed_text', count(*) FROM s WHERE coalesce(league <> {t('league')}, false)
  OR coalesce(t1 <> {t('t1')}, false) OR coalesce(t2 <> {t('t2')}, false)
UNION ALL SELECT 'unknown_league', count(*) FROM s WHERE lk IS NULL OR lk NOT IN (SELECT league FROM {REF_PAIRS})
UNION ALL SELECT 'bad_clock', count(*) FROM s WHERE NOT coalesce(regexp_full_match(time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'), false)
"""


def reference_list_quality(spark: SparkSession, base: str) -> DataFrame:
    """Reference-list entries that cannot work as intended."""
    return quality.reference_list_quality(tables.league_list(spark, base))


def forecast_competition_leagues(spark: SparkSession, base: str) -> DataFrame:
    """For each forecast file, the reference leagues whose pattern accepts its season-free name."""
    return quality.competition_leagues(tables.forecasts(spark, base), tables.league_list(spark, base))


FORECAST_COMPETITION_LEAGUES_SQL = f"""
WITH n AS (SELECT DISTINCT fname, {strip_season('fname')} AS name_no_year FROM forecasts WHERE fname IS NOT NULL),
p AS (SELECT * FROM {REF_PAIRS} WHERE info IS NOT NULL AND info <> 'no')
SELECT n.fname, n.name_no_year, p.league, p.info FROM n JOIN p ON regexp_matches(n.name_no_year, p.info)
"""


def wanted_leagues_without_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Wanted leagues on the board that no forecast file covers."""
    return quality.wanted_without_forecasts(
        tables.snap_rows(spark, base), tables.forecasts(spark, base), tables.league_list(spark, base)
    )


WANTED_LEAGUES_WITHOUT_FORECASTS_SQL = f"""
WITH p AS (SELECT * FROM {REF_PAIRS} WHERE info IS NOT NULL AND info <> 'no'),
seen AS (SELECT {t('league')} AS league, count(*) AS n_rows FROM (SELECT DISTINCT * FROM snap_rows) GROUP BY 1),
names AS (SELECT DISTINCT {strip_season('fname')} AS nn FROM forecasts WHERE fname IS NOT NULL)
SELECT p.league, p.info, seen.n_rows FROM p JOIN seen ON p.league = seen.league
WHERE NOT EXISTS (SELECT 1 FROM names WHERE regexp_matches(names.nn, p.info))
"""
