"""Home, away and season totals per team, and the rates derived from them.

Two ways to the same table are provided:

* the composed operators (``venue_totals`` for each venue, then ``merge_venues``), which
  follow the stage-by-stage description of the job; and
* ``season_venue_totals``, which turns every match into one home row and one away row
  with ``inline`` and aggregates once by (Season, Team). That reads the matches once and
  shuffles once, where the composed form scans twice and shuffles three times before the
  join. Partial aggregation happens before the shuffle, so a team that appears in a huge
  number of rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.schema import AWAY_COLUMNS, HOME_COLUMNS, require_columns

DEFEAT = "defeat"
NON_WIN = "non_win"

_MEASURES = ["Win", "Loss", "Tie", "ScoredGoals", "AgainstGoals"]


def _venue_names(venue: str) -> dict[str, str]:
    v = "Home" if venue == "home" else "Away"
    return {
        "Games": f"{v}GamesPlayed",
        "Win": f"Total{v}Win",
        "Loss": f"Total{v}Loss",
        "Tie": f"Total{v}Tie",
        "ScoredGoals": f"{v}ScoredGoals",
        "AgainstGoals": f"{v}AgainstGoals",
    }


def _check_losses(losses: str) -> None:
    if losses not in (DEFEAT, NON_WIN):
        raise ValueError(f"losses must be {DEFEAT!r} or {NON_WIN!r}, not {losses!r}")


def venue_totals(
    df: DataFrame,
    venue: str,
    losses: str = DEFEAT,
    home_goals: str = "HomeTeamGoals",
    away_goals: str = "AwayTeamGoals",
    games_played: bool | None = None,
) -> DataFrame:
    """Totals per (Season, Team) at one venue (``home`` or ``away``).

    Wins count the team's own win flag and ties the tie flag. With ``losses="defeat"`` a
    loss is a match the opponent won; with ``losses="non_win"`` every match the team did
    not win counts as a loss, draws and unknown outcomes included. That second reading
    over-counts losses and games (a team with two wins and two draws gets four losses);
    it is kept only to reproduce tables built that way.

    Goal sums skip nulls; a group whose goals are all null sums to null. The games
    column (row count) is included by default for ``defeat`` and left out for
    ``non_win``, as in the two table layouts.
    """
    _check_losses(losses)
    if venue not in ("home", "away"):
        raise ValueError(f"venue must be 'home' or 'away', not {venue!r}")
    team, own_win, other_win = (
        ("HomeTeam", "HomeTeamWin", "AwayTeamWin")
        if venue == "home"
        else ("AwayTeam", "AwayTeamWin", "HomeTeamWin")
    )
    scored, against = (home_goals, away_goals) if venue == "home" else (away_goals, home_goals)
    need = ["Season", team, own_win, "GameTie", scored, against]
    if losses == DEFEAT:
        need.append(other_win)
    require_columns(df, need, f"{venue} match table")
    names = _venue_names(venue)
    loss = (
        F.sum(other_win) if losses == DEFEAT else F.count_if(F.col(own_win) == 0)
    ).alias(names["Loss"])
    aggs = [
        F.sum(own_win).alias(names["Win"]),
        loss,
        F.sum("GameTie").alias(names["Tie"]),
        F.sum(scored).alias(names["ScoredGoals"]),
        F.sum(against).alias(names["AgainstGoals"]),
    ]
    if games_played is None:
        games_played = losses == DEFEAT
    if games_played:
        aggs.insert(0, F.count(F.lit(1)).alias(names["Games"]))
    return (
        df.groupBy(F.col("Season"), F.col(team).alias("Team"))
        .agg(*aggs)
        .withColumn("Season", F.col("Season").cast("int"))
    )


def merge_venues(home: DataFrame, away: DataFrame, how: str = "inner") -> DataFrame:
    """Pair home and away totals on (Season, Team).

    ``inner`` drops teams seen at one venue only and rows with a null key; ``full``
    keeps them with null measures on the missing side, and null keys never pair, so each
    side keeps its own null-Team row.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    require_columns(home, ["Season", "Team"], "home totals")
    require_columns(away, ["Season", "Team"], "away totals")
    return home.join(away, ["Season", "Team"], how)


def _venue_row(venue: str, losses: str, home_goals: str, away_goals: str) -> Column:
    home = venue == "home"
    own, other = ("HomeTeamWin", "AwayTeamWin") if home else ("AwayTeamWin", "HomeTeamWin")
    loss = F.col(other) if losses == DEFEAT else F.when(F.col(own) == 0, 1).otherwise(0)
    return F.struct(
        F.col("Season").alias("Season"),
        F.col("HomeTeam" if home else "AwayTeam").alias("Team"),
        F.lit(home).alias("at_home"),
        F.col(own).alias("Win"),
        loss.alias("Loss"),
        F.col("GameTie").alias("Tie"),
        F.col(home_goals if home else away_goals).alias("ScoredGoals"),
        F.col(away_goals if home else home_goals).alias("AgainstGoals"),
    )


def season_venue_totals(
    df: DataFrame,
    losses: str = DEFEAT,
    how: str = "inner",
    home_goals: str = "HomeTeamGoals",
    away_goals: str = "AwayTeamGoals",
) -> DataFrame:
    """Home and away totals per (Season, Team) in one scan and one aggregation.

    Gives the same rows and values as ``merge_venues(venue_totals(home),
    venue_totals(away), how)`` with the same ``losses``. Columns: Season, Team, then the
    home and away measures (with games-played columns for ``defeat`` only).
    """
    _check_losses(losses)
    require_columns(
        df,
        ["Season", "HomeTeam", "AwayTeam", "HomeTeamWin", "AwayTeamWin", "GameTie",
         home_goals, away_goals],
        "flagged match table",
    )
    rows = df.select(
        F.inline(F.array(
            _venue_row("home", losses, home_goals, away_goals),
            _venue_row("away", losses, home_goals, away_goals),
        ))
    )
    with_games = losses == DEFEAT
    aggs = []
    for venue in ("home", "away"):
        at = F.col("at_home") if venue == "home" else ~F.col("at_home")
        names = _venue_names(venue)
        if with_games:
            aggs.append(F.count_if(at).alias(names["Games"]))
        for m in _MEASURES:
            aggs.append(F.sum(F.when(at, F.col(m))).alias(names[m]))
    keys = [F.col("Season").cast("int").alias("Season"), F.col("Team")]
    if how == "full":
        # A null team never pairs with the other venue: keep one group per venue.
        keys.append(F.when(F.col("Team").isNull(), F.col("at_home")).alias("_null_side"))
    out = rows.groupBy(*keys).agg(*aggs)
    home_cols = [c for c in HOME_COLUMNS if with_games or c != "HomeGamesPlayed"]
    away_cols = [c for c in AWAY_COLUMNS if with_games or c != "AwayGamesPlayed"]
    if how == "inner":
        present = F.col("TotalHomeWin").isNotNull() & F.col("TotalAwayWin").isNotNull()
        out = out.where(F.col("Team").isNotNull() & present)
    elif how != "full":
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    return out.select("Season", "Team", *home_cols, *away_cols)


def season_totals(df: DataFrame) -> DataFrame:
    """TotalGames, Win, Loss, Tie, GoalsScored, GoalsAgainst as home + away (null propagates)."""
    require_columns(df, HOME_COLUMNS + AWAY_COLUMNS, "merged venue totals")
    return df.withColumns({
        "TotalGames": F.col("HomeGamesPlayed") + F.col("AwayGamesPlayed"),
        "Win": F.col("TotalHomeWin") + F.col("TotalAwayWin"),
        "Loss": F.col("TotalHomeLoss") + F.col("TotalAwayLoss"),
        "Tie": F.col("TotalHomeTie") + F.col("TotalAwayTie"),
        "GoalsScored": F.col("HomeScoredGoals") + F.col("AwayScoredGoals"),
        "GoalsAgainst": F.col("HomeAgainstGoals") + F.col("AwayAgainstGoals"),
    })


def season_totals_null_safe(df: DataFrame) -> DataFrame:
    """GoalsScored, GoalsAgainst, Win, Loss, Tie with a missing venue read as 0, then
    TotalGames = Win + Loss + Tie."""
    pairs = {
        "GoalsScored": ("HomeScoredGoals", "AwayScoredGoals"),
        "GoalsAgainst": ("HomeAgainstGoals", "AwayAgainstGoals"),
        "Win": ("TotalHomeWin", "TotalAwayWin"),
        "Loss": ("TotalHomeLoss", "TotalAwayLoss"),
        "Tie": ("TotalHomeTie", "TotalAwayTie"),
    }
    require_columns(df, [c for p in pairs.values() for c in p], "merged venue totals")
    zero = F.lit(0).cast("bigint")
    out = df.withColumns({
        k: F.coalesce(F.col(h), zero) + F.coalesce(F.col(a), zero) for k, (h, a) in pairs.items()
    })
    return out.withColumn("TotalGames", F.col("Win") + F.col("Loss") + F.col("Tie"))


def season_rates_percent(df: DataFrame) -> DataFrame:
    """GoalDifferentials, and WinPercentage (0-100), GoalsPerGame, GoalsAgainstPerGame,
    each rounded half-up to two places after dividing and (for the percentage)
    multiplying. Zero games gives a null rate rather than an error."""
    require_columns(df, ["TotalGames", "Win", "GoalsScored", "GoalsAgainst"], "season totals")
    games = F.col("TotalGames").cast("double")
    return df.withColumns({
        "GoalDifferentials": F.col("GoalsScored") - F.col("GoalsAgainst"),
        "WinPercentage": F.round(F.try_divide(F.col("Win"), games) * 100, 2),
        "GoalsPerGame": F.round(F.try_divide(F.col("GoalsScored"), games), 2),
        "GoalsAgainstPerGame": F.round(F.try_divide(F.col("GoalsAgainst"), games), 2),
    })


def season_rates_fraction(df: DataFrame) -> DataFrame:
    """GoalDifferentials, and unrounded rates with the win rate as a 0-1 fraction; every
    rate is 0.0 when the team has no games."""
    require_columns(df, ["TotalGames", "Win", "GoalsScored", "GoalsAgainst"], "season totals")
    games = F.col("TotalGames")

    def rate(c: str) -> Column:
        return F.when(games > 0, F.col(c) / games.cast("double")).otherwise(F.lit(0.0))

    return df.withColumns({
        "GoalDifferentials": F.col("GoalsScored") - F.col("GoalsAgainst"),
        "WinPercentage": rate("Win"),
        "GoalsPerGame": rate("GoalsScored"),
        "GoalsAgainstPerGame": rate("GoalsAgainst"),
    })
