"""Outcome flags and result-code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-time result codes: home win, away win, draw.
HOME_WIN, AWAY_WIN, DRAW = "H", "A", "D"
RESULT_CODES = [HOME_WIN, AWAY_WIN, DRAW]


def _flag(cond: Column) -> Column:
    """1 where ``cond`` is true, 0 where it is false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flags_from_code(result: Column | str) -> dict[str, Column]:
    """HomeTeamWin, AwayTeamWin, GameTie from an exact result code; anything else is 0/0/0."""
    r = F.col(result) if isinstance(result, str) else result
    return {
        "HomeTeamWin": _flag(r == HOME_WIN),
        "AwayTeamWin": _flag(r == AWAY_WIN),
        "GameTie": _flag(r == DRAW),
    }


def flags_from_score(home_goals: Column | str, away_goals: Column | str) -> dict[str, Column]:
    """The same three flags from the score; a null on either side gives 0/0/0."""
    h = F.col(home_goals) if isinstance(home_goals, str) else home_goals
    a = F.col(away_goals) if isinstance(away_goals, str) else away_goals
    return {
        "HomeTeamWin": _flag(h > a),
        "AwayTeamWin": _flag(h < a),
        "GameTie": _flag(h == a),
    }


def code_from_score(home_goals: Column | str, away_goals: Column | str) -> Column:
    """The result code a score implies; null when either side is null."""
    h = F.col(home_goals) if isinstance(home_goals, str) else home_goals
    a = F.col(away_goals) if isinstance(away_goals, str) else away_goals
    return F.when(h > a, HOME_WIN).when(h < a, AWAY_WIN).when(h == a, DRAW)


def is_valid_code(result: Column | str) -> Column:
    """True when the code is exactly H, A or D (case and blanks matter); false for null."""
    r = F.col(result) if isinstance(result, str) else result
    return F.coalesce(r.isin(*RESULT_CODES), F.lit(False))
