"""Team strengths and forecasts against a dense fit of all parameters at once."""

import math

import numpy as np
from boardfeed.plans.strengths import board_forecasts, team_strengths


def dense_fit(results):
    """Level, advantage and {(league, team): (attack, defence)} by Newton steps over every parameter."""
    teams = sorted({(lg, t) for lg, a, b, *_ in results for t in (a, b)})
    at = {t: 2 + 2 * i for i, t in enumerate(teams)}
    x, y = np.zeros((2 * len(results), 2 + 2 * len(teams))), []
    for i, (lg, a, b, g1, g2) in enumerate(results):
        x[2 * i, [0, 1]], x[2 * i + 1, 0] = 1, 1
        for row, own, other in ((2 * i, a, b), (2 * i + 1, b, a)):
            x[row, at[lg, own]] += 1
            x[row, at[lg, other] + 1] -= 1
        y += [g1, g2]
    w = np.zeros(x.shape[1])
    for _ in range(60):
        e = np.exp(x @ w)
        step = np.linalg.solve((x.T * e) @ x + 10 * np.eye(len(w)), x.T @ (e - y) + 10 * w)
        w -= np.clip(step, -1, 1)
    return w[0], w[1], {t: (w[i], w[i + 1]) for t, i in at.items()}


def test_strengths_equal_a_dense_fit(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # results made up for the test: three leagues, one team that always wins high, repeated pairs
    results = [(f"L{k % 3}", f"T{rng.integers(6)}", f"U{rng.integers(6)}", float(rng.poisson(1.6)), float(rng.poisson(1.1))) for k in range(300)]
    results += [("L0", "T0", "U1", 9.0, 0.0)] * 12
    level, advantage, teams = dense_fit(results)
    for most in (20_000, 20):  # the small one fits the leagues in several tasks
        monkeypatch.setattr("boardfeed.plans.strengths.PAIRS_AT_ONCE", most)
        got = team_strengths(spark.createDataFrame(results, "league string, t1 string, t2 string, goals1 double, goals2 double"))
        assert np.allclose(got[:2], (level, advantage), atol=1e-8)
        found = {(r.league, r.team): (r.attack, r.defence) for r in got[2].collect()}
        assert found.keys() == teams.keys() and all(np.allclose(found[t], teams[t], atol=1e-8) for t in teams)
