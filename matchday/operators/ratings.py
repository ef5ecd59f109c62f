"""Team strength ratings: Elo replayed over all matches, and least-squares strengths.

Elo is a sequential recurrence: each match's update depends on both teams' ratings
after their previous matches. Ratings only ever flow between teams that are linked by
matches, so the replay is split by connected group of teams: every group's matches go to
one partition, sorted by match date then Match_ID, and a pandas iterator walks them in
that order keeping only the current rating of each team in memory. Memory per task is
therefore the number of teams, not the number of matches; a single very large group is
one long sequential task, which the recurrence itself requires.

Least-squares strengths are solved from the normal equations. Spark sums each (Div,
Season)'s matches into a small Laplacian matrix (one entry per pair of teams that met)
and right-hand side before the shuffle; only those entries, bounded by the square of
the number of teams, reach the per-season solver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.operators.graph import connected_groups, team_edges
from matchday.storage import stored

# Elo parameters: starting rating, update factor K and the logistic scale.
ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

_ELO_OUT = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("matches", T.LongType()),
    T.StructField("last_match_date", T.DateType()),
])


def _elo_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay the sorted matches of one partition and emit each team's final state."""
    rating: dict[int, float] = {}
    played: dict[int, int] = {}
    last: dict[int, object] = {}
    for batch in batches:
        for home, away, score, day in zip(
            batch["home"], batch["away"], batch["score"], batch["match_date"]
        ):
            rh = rating.get(home, ELO_START)
            ra = rating.get(away, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / ELO_SCALE))
            delta = ELO_K * (score - expected)
            rating[home] = rh + delta
            rating[away] = ra - delta
            for t in (home, away):
                played[t] = played.get(t, 0) + 1
                last[t] = day
    if rating:
        teams = list(rating)
        yield pd.DataFrame({
            "number": teams,
            "rating": [rating[t] for t in teams],
            "matches": [played[t] for t in teams],
            "last_match_date": [last[t] for t in teams],
        })


def elo_ratings(curated: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """team, rating, matches, last_match_date after replaying every curated match in
    order of match_date then Match_ID (all teams start at 1500, K = 20, no home bonus,
    one scale for every division). ``groups`` (team, group) may be passed when already
    computed."""
    # One compact row per match, stored: both the team groups and the replay read it, so
    # the curated matches are computed once.
    compact = stored(curated.select("Match_ID", "match_date", "HomeTeam", "AwayTeam", "FTR"), "matches")
    if groups is None:
        groups = connected_groups(team_edges(compact))
    # Teams are numbers in the replay: a group's matches are sorted in one task, and names
    # would take most of its memory. Storing the numbers fixes them.
    numbers = stored(groups.select("team", "group", F.monotonically_increasing_id().alias("number")), "team-numbers")
    home = numbers.select(F.col("team").alias("HomeTeam"), F.col("number").alias("home"), F.xxhash64("group").alias("_group"))
    away = numbers.select(F.col("team").alias("AwayTeam"), F.col("number").alias("away"))
    score = F.when(F.col("FTR") == "H", 1.0).when(F.col("FTR") == "D", 0.5).otherwise(0.0).alias("score")
    matches = compact.join(home, "HomeTeam").join(away, "AwayTeam").select(
        "_group", "match_date", "Match_ID", "home", "away", score)
    ordered = matches.repartition("_group").sortWithinPartitions("match_date", "Match_ID")
    replayed = ordered.select("home", "away", "score", "match_date").mapInPandas(_elo_partition, _ELO_OUT)
    return replayed.join(numbers, "number").select("team", "rating", "matches", "last_match_date")


_STRENGTH_OUT = T.StructType([
    T.StructField("Div", T.StringType()),
    T.StructField("Season", T.IntegerType()),
    T.StructField("Team", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("matches", T.LongType()),
])


def _solve_season(entries: pd.DataFrame) -> pd.DataFrame:
    """Minimum-norm solution of L r = c for one (Div, Season) from its summed entries."""
    teams = sorted(set(entries["i"]).union(entries["j"].dropna()))
    index = {t: k for k, t in enumerate(teams)}
    n = len(teams)
    lap = np.zeros((n, n))
    rhs = np.zeros(n)
    for i, j, v, c in zip(entries["i"], entries["j"], entries["v"], entries["c"]):
        if j is None or (isinstance(j, float) and np.isnan(j)):
            rhs[index[i]] += c
        else:
            lap[index[i], index[j]] += v
    ratings, *_ = np.linalg.lstsq(lap, rhs, rcond=None)
    return pd.DataFrame({
        "Div": entries["Div"].iloc[0],
        "Season": int(entries["Season"].iloc[0]),
        "Team": teams,
        "rating": ratings,
        # Every match adds one to the diagonal of both its teams.
        "matches": np.rint(lap.diagonal()).astype(np.int64),
    })


def strength_ratings(curated: DataFrame) -> DataFrame:
    """Div, Season, Team, rating, matches: per (Div, Season), the ratings r minimising
    the sum over matches of (r_home - r_away - (FTHG - FTAG))^2 with the smallest sum of
    squares among minimisers (ratings sum to 0 within each connected group)."""
    d = (F.col("FTHG") - F.col("FTAG")).cast("double")
    h, a = F.col("HomeTeam"), F.col("AwayTeam")

    def entry(i, j, v, c):
        return F.struct(i.alias("i"), j.alias("j"), v.alias("v"), c.alias("c"))

    null = F.lit(None).cast("string")
    one, minus, zero = F.lit(1.0), F.lit(-1.0), F.lit(0.0)
    entries = curated.select(
        "Div", "Season",
        F.inline(F.array(
            entry(h, h, one, zero), entry(a, a, one, zero),
            entry(h, a, minus, zero), entry(a, h, minus, zero),
            entry(h, null, zero, d), entry(a, null, zero, -d),
        )),
    )
    summed = entries.groupBy("Div", "Season", "i", "j").agg(
        F.sum("v").alias("v"), F.sum("c").alias("c")
    )
    return summed.groupBy("Div", "Season").applyInPandas(_solve_season, _STRENGTH_OUT)
