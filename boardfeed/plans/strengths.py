"""Forecasts of coming games from earlier results on the board.

Expected goals follow from a general level, a home advantage and the attack and
defence of both teams, fitted to all results at once. Only the first two are
common to all leagues. For given values of these, leagues are independent: each
task fits the teams of its leagues and answers with five numbers, from which the
next common values follow. So no step holds more than the teams of some leagues.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.functions.columns import BOARD_ZONE, strip
from boardfeed.operators.storage import written
from boardfeed.plans.chances import result_chances
from boardfeed.plans.results import CLOCK, FINAL_SCORE, kickoff_time
from boardfeed.sources import tables

# Weight of the squared strengths, which draws teams with few results towards the average.
PENALTY = 5.0
# Pairs of teams that one task fits together.
PAIRS_AT_ONCE = 20_000
EXACT = 1e-11
GAME = ["league", "t1", "t2"]


def _solved(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Conjugate gradients: the x for which ``product(x)`` is ``target``."""
    x, rest = np.zeros_like(target), target.copy()
    ahead = near = rest / diagonal
    size = rest @ near
    for _ in range(10 * len(target)):
        if np.abs(rest).max(initial=0) <= 1e-13 * max(1.0, np.abs(target).max(initial=0)):
            break
        through = product(ahead)
        step = size / (ahead @ through)
        x, rest = x + step * ahead, rest - step * through
        near = rest / diagonal
        size, before = rest @ near, size
        ahead = near + size / before * ahead
    return x


class Teams:
    """The teams of some leagues and the goals they scored against each other."""

    def __init__(self, pairs: pd.DataFrame) -> None:
        both = pd.concat([pairs[["league", c]].set_axis(["league", "team"], axis=1) for c in ("t1", "t2")])
        number = both.groupby(["league", "team"], sort=False).ngroup().to_numpy()
        self.names = both.drop_duplicates().reset_index(drop=True)
        self.home, self.away = np.split(number, 2)
        self.games, self.goals1, self.goals2 = (pairs[c].to_numpy(float) for c in ("games", "goals1", "goals2"))

    def _by_team(self, at_home: np.ndarray, away: np.ndarray) -> np.ndarray:
        """Sums over goals of each side, for the attack of who scores and against the defence of who concedes."""
        n = len(self.names)
        scored = np.bincount(self.home, at_home, n) + np.bincount(self.away, away, n)
        return np.concatenate([scored, -np.bincount(self.away, at_home, n) - np.bincount(self.home, away, n)])

    def _by_pair(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        attack, defence = np.split(x, 2)
        return attack[self.home] - defence[self.away], attack[self.away] - defence[self.home]

    def fit(self, level: float, advantage: float) -> None:
        """Find the strengths that fit the results best for these common values."""

        def expected(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            one, two = self._by_pair(x)
            return self.games * np.exp(level + advantage + one), self.games * np.exp(level + two)

        def loss(x: np.ndarray) -> float:
            one, two = self._by_pair(x)
            return sum(e.sum() for e in expected(x)) - self.goals1 @ one - self.goals2 @ two + PENALTY * x @ x

        self.strengths = np.zeros(2 * len(self.names))
        while True:
            self.expected1, self.expected2 = expected(self.strengths)
            slope = self._by_team(self.expected1 - self.goals1, self.expected2 - self.goals2) + 2 * PENALTY * self.strengths
            step = -self.curved(slope)
            if np.abs(step).max(initial=0) < EXACT:
                return
            now = loss(self.strengths)
            while np.abs(step).max() > 1e-6 and loss(self.strengths + step) > now:
                step /= 2
            self.strengths = self.strengths + step

    def curved(self, target: np.ndarray) -> np.ndarray:
        """The change of all strengths that changes the slope by ``target``."""

        def product(x: np.ndarray) -> np.ndarray:
            one, two = self._by_pair(x)
            return self._by_team(self.expected1 * one, self.expected2 * two) + 2 * PENALTY * x

        scored, conceded = np.split(self._by_team(self.expected1, self.expected2), 2)
        return _solved(product, np.concatenate([scored, -conceded]) + 2 * PENALTY, target)

    def common(self) -> list[float]:
        """Slope and curvature of the best fit in level and advantage."""
        one, two = self.expected1, self.expected2
        by_level, by_advantage = self._by_team(one, two), self._by_team(one, 0 * two)
        moved = self.curved(by_level)
        return [
            (one - self.goals1 + two - self.goals2).sum(), (one - self.goals1).sum(),
            one.sum() + two.sum() - by_level @ moved, one.sum() - by_advantage @ moved,
            one.sum() - by_advantage @ self.curved(by_advantage),
        ]


def _common_answer(level: float, advantage: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def answer(pairs: pd.DataFrame) -> pd.DataFrame:
        teams = Teams(pairs)
        teams.fit(level, advantage)
        return pd.DataFrame([teams.common()], columns=list("abcde"))

    return answer


def team_strengths(results: DataFrame) -> tuple[float, float, DataFrame]:
    """Fit ``results(league, t1, t2, goals1, goals2)``.

    Returns the logarithms of the general level and of the home advantage, and
    league, team, attack and defence of every team with results.
    """
    pairs = results.groupBy(*GAME).agg(F.count("*").alias("games"), F.sum("goals1").alias("goals1"), F.sum("goals2").alias("goals2"))
    pairs = written(pairs)
    packs = 1 + pairs.count() // PAIRS_AT_ONCE
    packed = pairs.groupBy(F.pmod(F.xxhash64("league"), F.lit(packs)))
    common = np.zeros(2)
    while True:
        answers = packed.applyInPandas(_common_answer(*common.tolist()), "a double, b double, c double, d double, e double")
        a, b, c, d, e = answers.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in "abcde"]).first()
        step = np.linalg.solve(np.array([[c, d], [d, e]]) + 2 * PENALTY * np.eye(2), -np.array([a, b]) - 2 * PENALTY * common)
        common = common + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    level, advantage = common.tolist()

    def strengths(pairs: pd.DataFrame) -> pd.DataFrame:
        teams = Teams(pairs)
        teams.fit(level, advantage)
        attack, defence = np.split(teams.strengths, 2)
        return teams.names.assign(attack=attack, defence=defence)

    return level, advantage, packed.applyInPandas(strengths, "league string, team string, attack double, defence double")


def board_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Expected goals and chances of every game on the board that starts after the last report.

    ``s1`` and ``s2`` are the expected goals at home and away, ``w2``, ``w1`` and
    ``w0`` the chances of home win, draw and away win. Results count as they were
    known at the last report; teams without any are taken as average. Without a
    report there is nothing to forecast from and no row.
    """
    now = tables.marks(spark, base).agg(F.max("last_get")).first()[0]
    now = F.lit(now).cast("timestamp_ntz")
    rows = tables.snap_rows(spark, base).dropna(subset=GAME).where(F.col("ko").rlike(CLOCK))
    games = rows.select(*[strip(c).alias(c) for c in GAME], kickoff_time().alias("kickoff"), "score", "status", "mtime", "path", "row_no")
    final = games.where((F.col("mtime") <= now) & (F.col("status") == "FT") & F.col("score").rlike(FINAL_SCORE))
    final = final.groupBy(*GAME, "kickoff").agg(F.max(F.struct("mtime", "path", "row_no", "score")).alias("last"))
    goals = F.split("last.score", " - ")
    level, advantage, teams = team_strengths(final.select(*GAME, goals[0].cast("double").alias("goals1"), goals[1].cast("double").alias("goals2")))
    teams = written(teams)
    coming = games.where(F.col("kickoff") > F.convert_timezone(F.lit("UTC"), F.lit(BOARD_ZONE), now)).select(*GAME, "kickoff").distinct()
    for side in ("t1", "t2"):
        own = teams.select("league", F.col("team").alias(side), F.col("attack").alias(f"attack_{side}"), F.col("defence").alias(f"defence_{side}"))
        coming = coming.join(own, ["league", side], "left").fillna(0.0, [f"attack_{side}", f"defence_{side}"])
    expected = coming.withColumns({
        "s1": F.exp(F.lit(level + advantage) + F.col("attack_t1") - F.col("defence_t2")),
        "s2": F.exp(F.lit(level) + F.col("attack_t2") - F.col("defence_t1")),
    }).withColumn("chance", result_chances("s1", "s2", F.lit(0)))
    return expected.select(*GAME, "kickoff", "s1", "s2", F.col("chance.home_win").alias("w2"), F.col("chance.draw").alias("w1"), F.col("chance.away_win").alias("w0"))
