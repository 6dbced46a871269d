"""Goals of every game, and when each was scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardfeed.functions.columns import strip
from boardfeed.plans.results import CLOCK, KICKOFF_ROWS_SQL, kickoff_time
from boardfeed.sources import tables

GOALS = r"^[0-9]{1,2} - [0-9]{1,2}\z"
GAME = ["league", "t1", "t2", "kickoff"]


def goal_log(spark: SparkSession, base: str) -> DataFrame:
    """Every goal that stood: game, side, number, and the capture that first showed it for good.

    A goal that the board takes back later doesn't count until it is shown
    again. For each capture the fewest goals shown from then on are those that
    stand; where they rise, goals were scored. Goals first seen together share
    a capture.
    """
    named = F.col("league").isNotNull() & F.col("t1").isNotNull() & F.col("t2").isNotNull()
    rows = tables.snap_rows(spark, base).where(named & F.col("ko").rlike(CLOCK) & F.col("score").rlike(GOALS))
    shown = rows.select(
        *[strip(c).alias(c) for c in GAME[:3]], kickoff_time().alias("kickoff"), "mtime", "path", "row_no", "status", "score"
    ).distinct()
    order = Window.partitionBy(*GAME).orderBy("mtime", "path", "row_no")
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    goals = F.split("score", " - ")
    stand = shown.withColumns({side: F.min(goals[k].cast("int")).over(onwards) for k, side in enumerate(("home", "away"))})
    risen = stand.withColumns({f"{side}_before": F.lag(side, 1, 0).over(order) for side in ("home", "away")})
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_before").alias("before"), F.col(s).alias("now")) for s in ("home", "away")])
    new = risen.select("*", F.inline(sides)).where("now > before")
    return new.select(*GAME, "side", F.explode(F.sequence(F.col("before") + 1, "now")).alias("goal_no"), "mtime", "status", "score")


GOAL_LOG_SQL = f"""
WITH g AS (SELECT DISTINCT league, t1, t2, kickoff, {{'m': mtime, 'p': path, 'r': row_no}} AS place, mtime, status, score
           FROM ({KICKOFF_ROWS_SQL}) WHERE regexp_full_match(score, '[0-9]{{1,2}} - [0-9]{{1,2}}')),
s AS (SELECT g.*, side, CAST(string_split(score, ' - ')[n] AS INTEGER) AS goals FROM g, (VALUES ('home', 1), ('away', 2)) v(side, n)),
e AS (SELECT league, t1, t2, kickoff, side, arg_max(goals, place) AS final FROM s GROUP BY ALL),
n AS (SELECT e.*, unnest(range(1, final + 1)) AS goal_no FROM e),
f AS (SELECT n.*, (SELECT max(place) FROM s WHERE (s.league, s.t1, s.t2, s.kickoff, s.side) = (n.league, n.t1, n.t2, n.kickoff, n.side)
                   AND s.goals < n.goal_no) AS missing FROM n)
SELECT league, t1, t2, kickoff, side, goal_no, v.mtime AS mtime, v.status AS status, v.score AS score FROM (
SELECT f.league, f.t1, f.t2, f.kickoff, f.side, CAST(f.goal_no AS INTEGER) AS goal_no, arg_min({{'mtime': s.mtime, 'status': s.status, 'score': s.score}}, place) AS v
FROM f JOIN s ON (s.league, s.t1, s.t2, s.kickoff, s.side) = (f.league, f.t1, f.t2, f.kickoff, f.side) AND (f.missing IS NULL OR s.place > f.missing)
GROUP BY ALL)
"""
