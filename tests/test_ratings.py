"""Ratings, team groups and sketches against brute-force computations on the collected
curated matches of the smallest scale."""

from __future__ import annotations

import numpy as np
import pytest

from matchday.operators import graph, match_stats, ratings
from matchday.plans.analyses import curated
from matchday.sources.tables import read_feed


@pytest.fixture(scope="module")
def matches(spark, small):
    cur = curated(spark, small).cache()
    return cur, cur.toPandas()


def test_elo_equals_sequential_replay(matches):
    cur, pdf = matches
    rating, played, last = {}, {}, {}
    for r in pdf.sort_values(["match_date", "Match_ID"]).itertuples():
        rh, ra = rating.get(r.HomeTeam, 1500.0), rating.get(r.AwayTeam, 1500.0)
        eh = 1 / (1 + 10 ** ((ra - rh) / 400))
        sh = {"H": 1.0, "D": 0.5, "A": 0.0}[r.FTR]
        rating[r.HomeTeam], rating[r.AwayTeam] = rh + 20 * (sh - eh), ra - 20 * (sh - eh)
        for t in (r.HomeTeam, r.AwayTeam):
            played[t] = played.get(t, 0) + 1
            last[t] = r.match_date
    got = {r.team: r for r in ratings.elo_ratings(cur).collect()}
    assert set(got) == set(rating)
    for team, value in rating.items():
        assert got[team].rating == pytest.approx(value, abs=1e-9)
        assert got[team].matches == played[team]
        assert got[team].last_match_date == last[team]


def test_strength_ratings_solve_least_squares(matches):
    cur, pdf = matches
    got = ratings.strength_ratings(cur).toPandas()
    for (div, season), g in pdf.groupby(["Div", "Season"]):
        teams = sorted(set(g.HomeTeam) | set(g.AwayTeam))
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(g), len(teams)))
        for k, r in enumerate(g.itertuples()):
            a[k, idx[r.HomeTeam]] = 1
            a[k, idx[r.AwayTeam]] = -1
        b = (g.FTHG - g.FTAG).to_numpy(dtype=float)
        want = np.linalg.pinv(a) @ b
        mine = got[(got.Div == div) & (got.Season == season)].set_index("Team")
        assert sorted(mine.index) == teams
        for t in teams:
            assert mine.loc[t, "rating"] == pytest.approx(want[idx[t]], abs=1e-6, rel=1e-6)
            assert mine.loc[t, "matches"] == int(((g.HomeTeam == t) | (g.AwayTeam == t)).sum())


def test_connected_groups_equal_union_find(matches):
    cur, pdf = matches
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pdf.itertuples():
        a, b = find(r.HomeTeam), find(r.AwayTeam)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for t in list(parent):
        members.setdefault(find(t), []).append(t)
    want = {t: (min(m), len(m)) for m in members.values() for t in m}
    got = {r.team: (r.group, r.group_size) for r in graph.connected_groups(graph.team_edges(cur)).collect()}
    assert got == want


def test_connected_groups_on_a_long_chain(spark):
    # A made-up chain of 40 teams needs pointer jumping to settle in few rounds.
    names = [f"T{i:03d}" for i in range(40)]
    edges = spark.createDataFrame(list(zip(names[::-1][1:], names[::-1][:-1])), "a string, b string")
    got = {r.team: (r.group, r.group_size) for r in graph.connected_groups(edges).collect()}
    assert got == {t: ("T000", 40) for t in names}


def test_approx_distinct_names_within_five_percent(spark, small):
    feed = read_feed(spark, small)
    pdf = feed.toPandas()
    got = {r.Div: r for r in match_stats.approx_distinct_teams(feed).collect()}
    for div, g in pdf[pdf.Div.notna()].groupby("Div"):
        exact = len(set(g.HomeTeam.dropna()) | set(g.AwayTeam.dropna()))
        assert abs(got[div].approx_names - exact) <= 0.05 * exact
        assert got[div].rows == len(g)


def test_approx_quantiles_within_one_percent_of_rank(matches):
    cur, pdf = matches
    got = {(r.Div, r.Season): r for r in match_stats.approx_goal_quantiles(cur).collect()}
    for (div, season), g in pdf.groupby(["Div", "Season"]):
        values = sorted((g.FTHG + g.FTAG).tolist())
        n = len(values)
        row = got[(div, season)]
        assert row.matches == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, row.median_goals), (0.9, row.p90_goals)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, f"{v} is not an observed value"
            assert min(abs(r - q * n) for r in ranks) <= tol + 1
