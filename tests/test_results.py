import datetime as dt
import math
import re
from collections import defaultdict

import pytest
from boardfeed.plans import audits
from tests import brute
from tests.oracle import duck


def _trim(text):
    return text.strip(" \t\n\r\f\v")


def _linked(base, where):
    """Each distinct forecast with its most similar board row, by comparing all of them."""
    con = duck(base)
    rows = con.sql(f"SELECT DISTINCT mtime, path, row_no, league, t1, t2, score FROM snap_rows WHERE league IS NOT NULL AND t1 IS NOT NULL AND t2 IS NOT NULL AND {where}").fetchall()
    asked = con.sql("SELECT DISTINCT * FROM forecasts").fetchall()
    by_key = defaultdict(list)
    for r in rows:
        by_key[f"{_trim(r[4])} - {_trim(r[5])}"].append(r)
    keys = list(by_key)
    for f in asked:
        shown = [(k, [r for r in by_key[k] if f[1] <= r[0] <= f[1] + dt.timedelta(hours=3)]) for k in keys]
        shown = [(k, rs) for k, rs in shown if rs]
        sims = brute.sims([(f"{_trim(f[2])} - {_trim(f[3])}", k) for k, _ in shown]) if shown else []
        yield f, max(((s, *max(rs)) for s, (_, rs) in zip(sims, shown)), default=None)


def _patterns(base):
    found = defaultdict(set)
    for league, info in duck(base).sql("SELECT league, info FROM league_list").fetchall():
        found[_trim(league)].add(_trim(info))
    return found


def _competition(fname):
    return re.sub(r"_20[0-9].(-20..)?", "", fname, count=1)


FINISHED = "status = 'FT' AND regexp_full_match(score, '[0-9]+ - [0-9]+')"


def test_agents_are_compared_after_one_shuffle(spark, sf001):
    plan = audits.agent_disagreement(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
