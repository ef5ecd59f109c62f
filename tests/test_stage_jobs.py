"""Every stage of the season tables against the same sums in plain Python, on the smallest scale
and on the tables with extra nulls and repeats."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from matchday.plans import standings

MEASURES = ["Games", "Win", "Loss", "Tie", "Scored", "Against"]


def total(values):
    """A sum that skips missing values and is missing if all are."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def plain_totals(matches, home, from_goals):
    """(Season, Team) to the measures at one venue, of division D1 in 2000 to 2015."""
    groups = defaultdict(list)
    for m in matches:
        if m.Div != "D1" or m.Season is None or not 2000 <= m.Season <= 2015:
            continue
        result = m.FTR
        if from_goals:
            known = m.FTHG is not None and m.FTAG is not None
            result = "HDA"[1 + (m.FTHG < m.FTAG) - (m.FTHG > m.FTAG)] if known else None
        own, other = ("H", "A") if home else ("A", "H")
        goals = (m.FTHG, m.FTAG) if home else (m.FTAG, m.FTHG)
        lost = result != own if from_goals else result == other
        groups[m.Season, m.HomeTeam if home else m.AwayTeam].append((1, result == own, lost, result == "D", *goals))
    return {key: dict(zip(MEASURES, map(total, zip(*rows)))) for key, rows in groups.items()}


def venue_columns(found, venue, games):
    v = venue.title()
    names = [f"{v}GamesPlayed", f"Total{v}Win", f"Total{v}Loss", f"Total{v}Tie", f"{v}ScoredGoals", f"{v}AgainstGoals"]
    return {name: found.get(m) for name, m in zip(names, MEASURES) if games or m != "Games"}


def plain_stage(matches, from_goals):
    """Each stage's rows, as dictionaries by column."""
    home, away = (plain_totals(matches, side, from_goals) for side in (True, False))
    games = not from_goals
    stages = {venue: [{"Season": s, "Team": t, **venue_columns(x, venue, games)} for (s, t), x in found.items()]
              for venue, found in (("home", home), ("away", away))}
    if from_goals:  # one-venue teams stay, and a missing name pairs with nothing
        keys = [(k, k in home, k in away) for k in home.keys() | away.keys() if k[1] is not None]
        keys += [(k, True, False) for k in home if k[1] is None] + [(k, False, True) for k in away if k[1] is None]
    else:
        keys = [(k, True, True) for k in home.keys() & away.keys() if k[1] is not None]
    merged, totals, rates = [], [], []
    for (season, team), at_home, at_away in keys:
        h, a = home[season, team] if at_home else {}, away[season, team] if at_away else {}
        row = {"Season": season, "Team": team, **venue_columns(h, "home", games), **venue_columns(a, "away", games)}
        merged.append(row)
        both = {m: None if games and None in (h[m], a[m]) else (h.get(m) or 0) + (a.get(m) or 0) for m in MEASURES}
        played = both["Games"] if games else both["Win"] + both["Loss"] + both["Tie"]
        row = row | {"TotalGames": played, "Win": both["Win"], "Loss": both["Loss"], "Tie": both["Tie"],
                     "GoalsScored": both["Scored"], "GoalsAgainst": both["Against"]}
        totals.append(row)

        def rate(value, factor=1):
            if not games:
                return value / played if played else 0.0
            if value is None or not played:
                return None
            return float(Decimal(repr(value / played * factor)).quantize(Decimal("0.01"), ROUND_HALF_UP))

        missing = None in (both["Scored"], both["Against"])
        rates.append(row | {
            "GoalDifferentials": None if missing else both["Scored"] - both["Against"], "WinPercentage": rate(both["Win"], 100),
            "GoalsPerGame": rate(both["Scored"]), "GoalsAgainstPerGame": rate(both["Against"])})
    return stages | {"merged": merged, "totals": totals, "rates": rates}


def as_set(rows):
    return sorted((tuple(sorted(r.items())) for r in rows), key=repr)


STAGES = {
    "home_totals": ("home", False), "away_totals": ("away", False), "home_totals_non_win": ("home", True),
    "away_totals_non_win": ("away", True), "merge_venues_inner": ("merged", False), "merge_venues_outer": ("merged", True),
    "season_totals": ("totals", False), "season_totals_null_safe": ("totals", True),
    "season_rates_percent": ("rates", False), "season_rates_fraction": ("rates", True),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_equal_plain_sums(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    matches = spark.read.parquet(f"{folder}/match_results.parquet").collect()
    expected = {from_goals: plain_stage(matches, from_goals) for from_goals in (False, True)}
    for name, (stage, from_goals) in STAGES.items():
        found = as_set(r.asDict() for r in getattr(standings, name)(spark, folder).collect())
        assert found == as_set(expected[from_goals][stage]), name
        assert found, name

    order = lambda r: (*((v is None, -(v or 0)) for v in (r["WinPercentage"], r["GoalDifferentials"])), r["Team"])
    ranked = [r | {"TeamPosition": 1 + sum(order(o) < order(r) for o in expected[False]["rates"] if o["Season"] == r["Season"])}
              for r in expected[False]["rates"]]
    assert as_set(r.asDict() for r in standings.rank_teams(spark, folder).collect()) == as_set(ranked)
