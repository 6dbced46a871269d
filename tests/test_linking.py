import math
import random

import pytest

from boardfeed.functions import lcs
from boardfeed.functions.lcs import best_matches, close_pairs, lcs_similarity, lcs_with_all, pair_similarities
from boardfeed.plans import linking
from boardfeed.plans.linking_sql import MATCH_FEED_GIVEN_BEST_SQL, RECOGNISE_LATEST_GIVEN_BEST_SQL
from tests import brute
from tests.oracle import duck


def _keys(base, table, where=""):
    q = f"SELECT DISTINCT t1 || ' - ' || t2 FROM {table} {where}"
    return [r[0] for r in duck(base).sql(q).fetchall()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_best_match_keys_equals_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.key: (r.bm, r.sim) for r in linking.best_match_keys(spark, base).collect()}
    left = _keys(base, "snap_rows")
    look = [k for k in _keys(base, "forecasts") if k is not None]
    exp = brute.best([k for k in left if k is not None], look)
    assert set(got) == set(left)
    for k in left:
        if k is None:
            assert got[k] == (None, None)
        else:
            assert got[k][0] == exp[k][0] and math.isclose(got[k][1], exp[k][1]), k


def test_pair_similarity_equals_brute_force(spark, sf001):
    got = {(r.live_key, r.pred_key): r.sim for r in linking.pair_similarity(spark, sf001).collect()}
    left = [k for k in _keys(sf001, "snap_rows") if k is not None]
    look = [k for k in _keys(sf001, "forecasts") if k is not None]
    pairs = [(a, b) for a in left for b in look]
    exp = {p: float(s) for p, s in zip(pairs, brute.sims(pairs)) if s >= 0.8}
    assert set(got) == set(exp)
    assert all(math.isclose(got[p], exp[p]) for p in exp)


def test_similarity_edge_cases():
    assert lcs_similarity("", "") == 1.0
    assert lcs_similarity("abc", "") == 0.0
    assert lcs_similarity("Kelpraul Villa", "Kelpraul Villa") == 1.0
    assert lcs_similarity("ab", "ba") == lcs_similarity("ba", "ab") == 0.5
    # code points, not bytes: one accented letter is one character
    assert lcs_similarity("Törbántör", "Torbantor") == pytest.approx(2 * 6 / 18)


def _register_best(base, con_sql_candidates, left_sql):
    con = duck(base)
    look = [r[0] for r in con.sql(con_sql_candidates).fetchall() if r[0] is not None]
    left = [r[0] for r in con.sql(left_sql).fetchall() if r[0] is not None]
    b = brute.best(left, look)
    con.execute("CREATE TABLE best_keys(key VARCHAR, bm VARCHAR, sim DOUBLE)")
    if b:
        con.executemany("INSERT INTO best_keys VALUES (?, ?, ?)", [(k, v[0], v[1]) for k, v in b.items()])
    return con


CANDS = "SELECT DISTINCT t1 || ' - ' || t2 FROM forecasts WHERE ko <= (SELECT max(mtime) FROM snap_rows) + INTERVAL 3 HOUR"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_match_feed_given_brute_force_best(spark, request, which):
    from collections import Counter

    from tests.oracle import _norm, rows_of_spark

    base = request.getfixturevalue(which)
    con = _register_best(base, CANDS, "SELECT DISTINCT t1 || ' - ' || t2 FROM snap_rows")
    exp = Counter(tuple(_norm(x) for x in r) for r in con.sql(MATCH_FEED_GIVEN_BEST_SQL).fetchall())
    got = Counter(rows_of_spark(linking.match_feed(spark, base)))
    assert got == exp


def test_recognise_latest_given_brute_force_best(spark, sf001):
    from collections import Counter

    from tests.oracle import _norm, rows_of_spark

    con = _register_best(sf001, CANDS, "SELECT DISTINCT t1 || ' - ' || t2 FROM snap_rows")
    exp = Counter(tuple(_norm(x) for x in r) for r in con.sql(RECOGNISE_LATEST_GIVEN_BEST_SQL).fetchall())
    got = Counter(rows_of_spark(linking.recognise_latest(spark, sf001)))
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_blocked_match_equals_the_exact_one(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.key: r for r in linking.match_keys_blocked(spark, base).collect()}
    left = _keys(base, "snap_rows")
    look = [k for k in _keys(base, "forecasts") if k is not None]
    exp = brute.best([k for k in left if k is not None], look)
    assert set(got) == set(left)
    for k in left:
        r = got[k]
        if k is None:
            assert (r.bm, r.sim, r.method) == (None, None, None)
            continue
        # the reported pair is scored exactly, never better than the exact best
        assert r.bm in look and math.isclose(r.sim, float(brute.sims([(k, r.bm)])[0]))
        assert r.sim <= exp[k][1] + 1e-12
        if r.method == "exact":
            assert (r.bm, r.n_candidates) == (exp[k][0], len(set(look)))
    assert {k: got[k].bm for k in exp} == {k: exp[k][0] for k in exp}


def _trim(text):
    return None if text is None else text.strip(" \t\n\r\f\v")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_team_crosswalk_equals_counting_every_game(spark, request, which):
    import re
    from collections import defaultdict

    base = request.getfixturevalue(which)
    con = duck(base)
    infos = defaultdict(set)
    for league, info in con.sql("SELECT league, info FROM league_list").fetchall():
        if _trim(info) not in ("no", None):
            infos[_trim(league)].add(_trim(info))
    games = {tuple(map(_trim, g)) for g in con.sql("SELECT DISTINCT league, t1, t2 FROM snap_rows").fetchall()}
    games = [g for g in games if None not in g and g[0] in infos]
    spelled = defaultdict(set)
    for fname, t1, t2 in con.sql("SELECT DISTINCT fname, t1, t2 FROM forecasts").fetchall():
        spelled[f"{_trim(t1)} - {_trim(t2)}"].add((re.sub("_20[0-9].(-20..)?", "", fname, count=1), _trim(t1), _trim(t2)))
    best = brute.best({f"{a} - {b}" for _, a, b in games}, list(spelled))
    votes = defaultdict(set)
    for league, t1, t2 in games:
        for competition, name1, name2 in spelled[best[f"{t1} - {t2}"][0]]:
            if any(re.search(i, competition) for i in infos[league]):
                votes[league, t1, name1].add((league, t1, t2))
                votes[league, t2, name2].add((league, t1, t2))
    top = {}
    for (league, team, name), seen in sorted(votes.items(), key=lambda v: (-len(v[1]), v[0][2])):
        top.setdefault((league, team), name)
    want = {(*k, len(seen), top[k[:2]] == k[2]) for k, seen in votes.items()}
    got = [tuple(r) for r in linking.team_crosswalk(spark, base).select("league", "team", "forecast_name", "n_games", "preferred").collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def _words(seed, n):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcé ") for _ in range(rnd.choice([0, 1, 3, 20, 63, 64, 65, 130]))) for _ in range(n)]


def test_one_text_against_all_patterns():
    patterns, texts = [w for w in _words(1, 40) if len(w) <= 64], sorted(_words(2, 40))
    for text, found in zip(texts, lcs_with_all(patterns, texts), strict=True):
        total = [len(p) + len(text) for p in patterns]
        assert [2 * n / t if t else 1.0 for n, t in zip(found.tolist(), total, strict=True)] == [lcs_similarity(p, text) for p in patterns]
    sims = {(a, b): lcs_similarity(a, b) for a in patterns for b in texts}
    best, _ = best_matches(patterns, texts)
    assert best == [min(texts, key=lambda b: (-sims[a, b], b)) for a in patterns]


def test_close_pairs_of_long_and_short_texts():
    left, lookup = sorted(set(_words(3, 40))), sorted(set(_words(4, 40)))
    exact = {(a, b, lcs_similarity(a, b)) for a in left for b in lookup}
    assert set(zip(*close_pairs(left, lookup, 0.5), strict=True)) == {p for p in exact if p[2] >= 0.5}


def test_repeated_and_single_pairs_score_alike():
    left, lookup = _words(5, 12), _words(6, 9)
    every = [(a, b) for a in left for b in lookup]
    for pairs in (every, list(zip(left, lookup, strict=False))):
        assert pair_similarities(*zip(*pairs, strict=True)).tolist() == [lcs_similarity(a, b) for a, b in pairs]


def test_only_pairs_that_share_enough_characters_are_aligned(monkeypatch):
    # made-up names: each resembles one name of the other side and no other
    left = [chr(97 + i) * 12 + " - " + chr(97 + i) * 9 for i in range(26)]
    lookup = [name[1:] for name in left]
    aligned, score = [], lcs._Texts.score

    def counted(self, rows, masks, i, j):
        aligned.append(len(i))
        return score(self, rows, masks, i, j)

    monkeypatch.setattr(lcs._Texts, "score", counted)
    assert lcs.best_matches(left, lookup)[0] == lookup
    assert len(lcs.close_pairs(left, lookup, 0.8)[0]) == 26
    assert sum(aligned) <= 4 * 26


def test_pairs_are_bounded_once(monkeypatch):
    left, lookup = _words(7, 30), sorted(set(_words(8, 30)))
    bounded, bounds = [], lcs._Texts.bounds

    def counted(self, rows, cols):
        bounded.append(len(rows) * len(self.tlens[cols]))
        return bounds(self, rows, cols)

    monkeypatch.setattr(lcs._Texts, "bounds", counted)
    lcs.best_matches(left, lookup)
    assert sum(bounded) == len(left) * len(lookup)
