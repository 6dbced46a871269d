"""Reference SQL (DuckDB) of the linking jobs, given a table ``best_keys(key, bm, sim)``.

The best forecast key per game key cannot be stated in plain SQL at a
reasonable cost, so these statements take it as an input table computed
independently; everything around it (feed, joins, season strip, pattern
check) is stated here.
"""

from boardfeed.plans.sqltext import NOW, REF_PAIRS, strip_season, t

_ENTITY = f"PARTITION BY {t('league')}, {t('t1')}, info ORDER BY mtime, row_no, path"

LINKED_FEED_GIVEN_BEST_SQL = f"""
WITH e AS (SELECT d.*, r.info FROM (SELECT DISTINCT * FROM snap_rows) d
           LEFT JOIN {REF_PAIRS} r ON {t('d.league')} = r.league WHERE r.info IS NULL OR r.info <> 'no'),
w AS (SELECT *, lag(score) OVER ({_ENTITY}) AS ps, lag(status) OVER ({_ENTITY}) AS pst FROM e),
f AS (SELECT *, t1 || ' - ' || t2 AS key FROM w WHERE score <> ps OR (status = 'FT' AND pst <> 'FT')),
c AS (SELECT *, t1 || ' - ' || t2 AS ckey FROM forecasts WHERE ko <= {NOW} + INTERVAL 3 HOUR)
SELECT f.* EXCLUDE (ko), b.bm, c.fname, c.t1 AS pred_t1, c.t2 AS pred_t2, c.ko, c.r1, c.r2, c.w2, c.w1, c.w0,
  regexp_replace(f.score, '(?s)^(.*?) - ', '\\1-') AS score0,
  {strip_season('c.fname')} AS fname_no_year,
  regexp_matches({strip_season('c.fname')}, f.info) AS mtch
FROM f LEFT JOIN best_keys b ON f.key = b.key LEFT JOIN c ON c.ckey = b.bm
"""

MATCH_FEED_GIVEN_BEST_SQL = f"""
SELECT path, row_no, league, info, t1, t2, score, status, key, bm, fname, pred_t1, pred_t2, ko, w2, w1, w0,
  score0, fname_no_year, mtch FROM ({LINKED_FEED_GIVEN_BEST_SQL})
"""

RECOGNISE_LATEST_GIVEN_BEST_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM snap_rows WHERE mtime = (SELECT max(mtime) FROM snap_rows)),
e AS (SELECT s.*, r.info, s.t1 || ' - ' || s.t2 AS key FROM s JOIN {REF_PAIRS} r ON {t('s.league')} = r.league
      WHERE r.info <> 'no')
SELECT e.path, e.row_no, e.league, e.info, e.t1, e.t2, e.score, e.key, b.bm, b.sim
FROM e LEFT JOIN best_keys b ON e.key = b.key
"""

_PARTS = "string_split(CASE WHEN score IN ('-', 'Lineup') THEN '0 - 0' ELSE score END, '-')"
_H = f"TRY_CAST({t(_PARTS + '[1]')} AS DOUBLE)"
_A = f"TRY_CAST({t(_PARTS + '[2]')} AS DOUBLE)"
_PARSED = f"coalesce(len({_PARTS}) = 2 AND {_H} IS NOT NULL AND {_A} IS NOT NULL, false)"
_W = f"CASE WHEN {_H} > {_A} THEN w2 WHEN {_H} = {_A} THEN w1 ELSE w0 END"
_TOP = "CASE WHEN w2 IS NULL OR w1 IS NULL OR w0 IS NULL THEN NULL ELSE greatest(w2, w1, w0) END"
SURPRISE_SQL = f"""CASE WHEN NOT {_PARSED} THEN -100.0
  WHEN {_TOP} IS NULL OR {_W} IS NULL THEN NULL
  WHEN {_W} = 0 AND {_TOP} = 0 THEN 'nan'::DOUBLE
  WHEN {_W} = 0 THEN 'inf'::DOUBLE
  ELSE round_even(100 * ln({_TOP} / {_W}), 0) END"""
PROBABILITY_SQL = f"CASE WHEN {_PARSED} THEN {_W} ELSE -1.0 END"
SECTION_SQL = "CASE WHEN mtch THEN 'matched' WHEN NOT mtch THEN 'league_only' ELSE 'unknown_league' END"

REPORT_SECTIONS_GIVEN_BEST_SQL = f"""
SELECT section, path, row_no, fname, ko, time, t1, t2, pred_t1, pred_t2, r1, r2, status, score, league, w2, w1, w0,
  CASE WHEN section = 'matched' THEN {SURPRISE_SQL} END AS like
FROM (SELECT *, {SECTION_SQL} AS section FROM ({LINKED_FEED_GIVEN_BEST_SQL}))
"""


def link_given_best(feed_sql: str) -> str:
    """Link a feed (with ``key``) to current forecasts through ``best_keys``."""
    return f"""
WITH f AS ({feed_sql}),
c AS (SELECT *, t1 || ' - ' || t2 AS ckey FROM forecasts WHERE ko <= {NOW} + INTERVAL 3 HOUR),
l AS (SELECT f.*, b.bm, c.fname, c.t1 AS pred_t1, c.t2 AS pred_t2, c.ko, c.r1, c.r2, c.w2, c.w1, c.w0,
        regexp_matches({strip_season('c.fname')}, f.info) AS mtch
      FROM f LEFT JOIN best_keys b ON f.key = b.key LEFT JOIN c ON c.ckey = b.bm)
SELECT *, {SECTION_SQL} AS section FROM l
"""


_OVERLAP_CUT = "((SELECT max(last_get) FROM marks) - INTERVAL 30 SECOND)"
_GAME = f"PARTITION BY {t('league')}, {t('t1')} ORDER BY mtime, row_no, path"
OVERLAP_FEED_SQL = f"""
SELECT w.* EXCLUDE (ps, pst, ns, ko), r.info, w.t1 || ' - ' || w.t2 AS key FROM
 (SELECT *, lag(score) OVER ({_GAME}) AS ps, lag(status) OVER ({_GAME}) AS pst, lead(score) OVER ({_GAME}) AS ns
  FROM (SELECT DISTINCT * FROM snap_rows WHERE mtime >= {_OVERLAP_CUT})) w
 LEFT JOIN {REF_PAIRS} r ON {t('w.league')} = r.league
WHERE (w.score <> w.ns OR w.score <> w.ps OR (w.status = 'FT' AND w.pst <> 'FT')) AND (r.info IS NULL OR r.info <> 'no')
"""

CHANGE_REPORT_OVERLAP_GIVEN_BEST_SQL = f"""
SELECT section, path, row_no, mtime, league, info, time, status, t1, score, t2, key, bm, fname, ko, w2, w1, w0,
  CASE WHEN section = 'matched' THEN {SURPRISE_SQL} END AS like
FROM ({link_given_best(OVERLAP_FEED_SQL)})
"""

CHANGE_REPORT_FIRST_GIVEN_BEST_SQL = f"""
SELECT section, path, row_no, league, info, time, status, t1, score, t2, bm, fname, ko, w2, w1, w0,
  {PROBABILITY_SQL} AS prob
FROM ({link_given_best(OVERLAP_FEED_SQL)})
"""


def change_report_given_best(history_sql: str) -> str:
    return f"""
SELECT section, path, row_no, mtime, league, info, time, status, t1, score, t2, is_new, key, bm, fname, pred_t1,
  pred_t2, ko, w2, w1, w0, CASE WHEN section = 'matched' THEN {SURPRISE_SQL} END AS like
FROM ({link_given_best(history_sql)})
"""


def report_document_given_best(history_sql: str) -> str:
    """All sections of the report and the ongoing games, numbered in reading order."""
    changes = f"SELECT * FROM ({link_given_best(history_sql)})"
    order = f"info NULLS LAST, {t('league')} NULLS LAST, {t('t1')} NULLS LAST, mtime, row_no, path, fname NULLS LAST, ko NULLS LAST"
    columns = "path, row_no, mtime, info, league, t1, t2, status, score"
    return f"""
SELECT section, row_number() OVER (PARTITION BY section ORDER BY {order}) AS position, {columns}, fname, ko FROM ({changes})
UNION ALL
SELECT 'ongoing', row_number() OVER (ORDER BY path, row_no, info), {columns}, NULL, NULL
FROM (SELECT s.*, r.info FROM (SELECT DISTINCT * FROM snap_rows WHERE mtime = {NOW}) s
      JOIN {REF_PAIRS} r ON {t('s.league')} = r.league WHERE r.info <> 'no' AND s.status <> 'FT')
"""
