"""Jobs linking live games to forecasts by team-name similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardfeed.functions.columns import game_key, regex_found, strip, strip_season
from boardfeed.operators import changes, matching, params, reference, snapshots
from boardfeed.operators.storage import materialize
from boardfeed.sources import tables


def _keys(df: DataFrame) -> DataFrame:
    return df.select(game_key().alias("key"))


def pair_similarity(spark: SparkSession, base: str, min_sim: float = 0.8) -> DataFrame:
    """Pairs of live game key and forecast key with similarity at least ``min_sim``."""
    return matching.pair_similarity(_keys(tables.snap_rows(spark, base)), _keys(tables.forecasts(spark, base)), min_sim)


def best_match_keys(spark: SparkSession, base: str) -> DataFrame:
    """Most similar forecast key for every live game key, without a threshold."""
    return matching.best_match_keys(_keys(tables.snap_rows(spark, base)), _keys(tables.forecasts(spark, base)))


def match_keys_blocked(spark: SparkSession, base: str) -> DataFrame:
    """Most similar forecast key for every live game key, scoring only pairs that share a q-gram.

    Keys without any candidate are matched exactly against all forecast keys.
    """
    return matching.blocked_best_match_keys(_keys(tables.snap_rows(spark, base)), _keys(tables.forecasts(spark, base)))


def _now(spark: SparkSession, base: str, now):
    return params.newest_capture(tables.snap_rows(spark, base)) if now is None else now


def recognise_latest(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Wanted-league games of the newest capture with their most similar current forecast key."""
    now = _now(spark, base, now)
    latest = snapshots.latest_capture(tables.snap_rows(spark, base))
    wanted = reference.keep_wanted(latest, tables.league_list(spark, base)).withColumn("key", game_key())
    cands = matching.forecasts_in_horizon(tables.forecasts(spark, base), now)
    best = matching.best_match_keys(wanted.select("key"), cands.select("key")).withColumnRenamed("key", "_k")
    out = wanted.join(best, wanted["key"] == best["_k"], "left")
    return out.select("path", "row_no", "league", "info", "t1", "t2", "score", "key", "bm", "sim")


def linked_feed(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Previous-only change feed of wanted or unknown leagues, linked to current forecasts."""
    now = _now(spark, base, now)
    rows = tables.snap_rows(spark, base)
    enriched = reference.exclude_unwanted(rows, tables.league_list(spark, base)).drop("league_key")
    feed = changes.detect_changes(enriched, changes.GAME + ["info"], "lag").withColumn("key", game_key())
    cands = matching.forecasts_in_horizon(tables.forecasts(spark, base), now)
    return matching.link_forecasts(feed, cands)


MATCH_FEED_COLS = [
    "path", "row_no", "league", "info", "t1", "t2", "score", "status", "key", "bm", "fname", "pred_t1",
    "pred_t2", "ko", "w2", "w1", "w0", "score0", "fname_no_year", "mtch",
]


def match_feed(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Change feed linked to forecasts: best key, all its forecasts, competition check."""
    return linked_feed(spark, base, now).select(*MATCH_FEED_COLS)


def team_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """How forecasts spell the board's teams, learned from linked games.

    Every game of a league with a competition pattern is linked to the most
    similar forecast key. Where the forecast's competition fits the league, the
    game votes for the spelling of both its teams. One row per league, team and
    forecast_name with n_games, its votes; ``preferred`` marks each team's
    spelling with most votes, ties to the smallest. Joining on it links known
    teams without comparing texts.
    """
    rows = reference.keep_wanted(tables.snap_rows(spark, base), tables.league_list(spark, base))
    named = rows.select(F.col("league_key").alias("league"), strip("t1").alias("t1"), strip("t2").alias("t2"), "info").dropna().distinct()
    games = materialize(named.withColumn("key", game_key()))
    forecasts = tables.forecasts(spark, base).select(strip("t1").alias("name1"), strip("t2").alias("name2"), strip_season("fname").alias("competition"))
    forecasts = forecasts.withColumn("bm", game_key("name1", "name2")).distinct()
    best = matching.best_match_keys(games.select("key"), forecasts.select(F.col("bm").alias("key"))).select("key", "bm")
    linked = games.join(best, "key").join(forecasts, "bm")
    # each pattern is held against each competition once, not once a game
    fitting = linked.select("info", "competition").distinct().where(regex_found("competition", "info"))
    spelled = F.array(*[F.struct(F.col(t).alias("team"), F.col(n).alias("forecast_name")) for t, n in (("t1", "name1"), ("t2", "name2"))])
    votes = linked.join(fitting, ["info", "competition"], "left_semi").select("league", "t1", "t2", F.inline(spelled)).distinct()
    counted = votes.groupBy("league", "team", "forecast_name").agg(F.count("*").alias("n_games"))
    order = Window.partitionBy("league", "team").orderBy(F.desc("n_games"), "forecast_name")
    return counted.withColumn("preferred", F.row_number().over(order) == 1)
