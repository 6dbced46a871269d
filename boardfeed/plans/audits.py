"""Audits across captures: agents that contradict each other, changes that no report showed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardfeed.functions.columns import strip
from boardfeed.functions.scores import normalised_score
from boardfeed.operators import changes
from boardfeed.operators.storage import broadcast_if_small
from boardfeed.plans.sqltext import t
from boardfeed.sources import tables


def agent_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Games for which capture agents showed different scores within the same two minutes.

    One row per agent, with its latest score of the window as stored; agents
    that agree with each other are listed too. '-' and 'Lineup' count as nil-nil.
    """
    game = ["window_start", "league", "t1", "t2"]
    rows = tables.snap_rows(spark, base).unionByName(tables.agent_rows(spark, base)).where(strip("score") != "")
    seen = rows.select(
        F.window("mtime", "2 minutes")["start"].alias("window_start"), *[strip(c).alias(c) for c in game[1:]],
        F.regexp_replace("path", r"/[^/]*\z", "").alias("agent"), F.struct("mtime", "path", "row_no", "score").alias("row"),
    ).dropna(subset=game[1:])
    # dealt out by game, so that one shuffle serves the agents' latest rows and their comparison
    latest = seen.repartition(*game).groupBy(*game, "agent").agg(F.max("row").alias("row")).withColumn("plain", normalised_score(strip("row.score")))
    together = Window.partitionBy(*game)
    apart = latest.withColumn("differ", F.min("plain").over(together) != F.max("plain").over(together)).where("differ")
    return apart.select(*game, "agent", "row.score", "row.mtime")


AGENT_DISAGREEMENT_SQL = f"""
WITH r AS (SELECT time_bucket(INTERVAL 2 MINUTE, mtime, TIMESTAMP '2000-01-01') AS window_start, {t('league')} AS league, {t('t1')} AS t1, {t('t2')} AS t2,
                  regexp_extract(path, '^(.*)/[^/]*$', 1) AS agent, score, mtime, path, row_no
           FROM (SELECT * FROM snap_rows UNION ALL BY NAME SELECT * FROM agent_rows)
           WHERE league IS NOT NULL AND t1 IS NOT NULL AND t2 IS NOT NULL AND {t('score')} <> ''),
l AS (SELECT *, CASE WHEN {t('score')} IN ('-', 'Lineup') THEN '0 - 0' ELSE {t('score')} END AS plain FROM r
      QUALIFY row_number() OVER (PARTITION BY window_start, league, t1, t2, agent ORDER BY mtime DESC, path DESC, row_no DESC) = 1)
SELECT window_start, league, t1, t2, agent, score, mtime FROM l
WHERE (window_start, league, t1, t2) IN (SELECT (window_start, league, t1, t2) FROM l GROUP BY ALL HAVING count(DISTINCT plain) > 1)
"""


def unreported_changes(spark: SparkSession, base: str) -> DataFrame:
    """Score changes that no report run showed as new, since they arrived after the mark had passed them.

    A run covers the captures after the marks of all earlier runs, from one
    second later, up to its own. ``run_id`` is the run that should have shown
    the change: the first whose mark reaches it. Changes beyond the last mark
    are still due. Leagues listed only as unwanted are left out.
    """
    league = strip("league")
    listed = tables.league_list(spark, base).groupBy(league.alias("listed"))
    unwanted = listed.agg(F.max(strip("info") != "no").alias("wanted")).where("not wanted")
    changed = changes.detect_changes(tables.snap_rows(spark, base), changes.GAME, "lag").dropDuplicates(["path", "row_no"])
    changed = changed.join(unwanted, league == F.col("listed"), "left_anti")

    earlier = Window.orderBy("run_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = tables.marks(spark, base).where("last_get is not null").withColumn("before", F.max("last_get").over(earlier))
    runs = runs.where("before is null or last_get > before").select("run_id", "run_at", "last_get", "before")
    covering = (F.col("mtime") <= F.col("last_get")) & (F.col("before").isNull() | (F.col("mtime") > F.col("before")))
    shown = (F.col("before").isNull() | (F.col("mtime") >= F.col("before") + F.expr("INTERVAL 1 SECOND"))) & (F.col("loaded_at") <= F.col("run_at"))
    missed = changed.join(broadcast_if_small(runs), covering).where(~shown)
    return missed.select("path", "row_no", "mtime", "loaded_at", "league", "t1", "t2", "status", "score", "run_id")


_GAME = f"PARTITION BY {t('league')}, {t('t1')} ORDER BY mtime, row_no, path"
UNREPORTED_CHANGES_SQL = f"""
WITH w AS (SELECT *, lag(score) OVER ({_GAME}) AS ps, lag(status) OVER ({_GAME}) AS pst FROM (SELECT DISTINCT * FROM snap_rows)),
c AS (SELECT * FROM w WHERE (score <> ps OR (status = 'FT' AND pst <> 'FT'))
        AND NOT coalesce({t('league')} IN (SELECT {t('league')} FROM league_list GROUP BY 1 HAVING bool_and({t('info')} = 'no')), false)),
m AS (SELECT *, row_number() OVER (ORDER BY run_at, run_id) AS n FROM marks WHERE last_get IS NOT NULL),
r AS (SELECT a.*, (SELECT max(b.last_get) FROM m b WHERE b.n < a.n) + INTERVAL 1 SECOND AS cutoff FROM m a)
SELECT path, row_no, mtime, loaded_at, league, t1, t2, status, score,
       (SELECT min({{'n': n, 'id': run_id}}).id FROM r WHERE last_get >= mtime) AS run_id
FROM c WHERE mtime <= (SELECT max(last_get) FROM marks)
  AND NOT EXISTS (SELECT 1 FROM r WHERE (cutoff IS NULL OR mtime >= cutoff) AND mtime <= last_get AND loaded_at <= run_at)
"""
