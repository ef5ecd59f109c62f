"""Preparing match rows: renames, outcome flags, the competition filter and the flag check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.results import flags_from_code, flags_from_score
from matchday.schema import FLAG_COLUMNS, RAW_MATCH_COLUMNS, RENAMES, require_columns


def prepare_matches(df: DataFrame) -> DataFrame:
    """Rename FTHG, FTAG, FTR to HomeTeamGoals, AwayTeamGoals, FinalResult and keep exactly
    the nine match columns, in order. Other columns are dropped; rows are untouched."""
    require_columns(df, RAW_MATCH_COLUMNS, "match table")
    return df.select([F.col(c).alias(RENAMES.get(c, c)) for c in RAW_MATCH_COLUMNS])


def prepare_matches_undated(df: DataFrame) -> DataFrame:
    """Notebook form of the preparation: every column except Date, FTHG, FTAG and FTR in
    input order, followed by the three renamed columns. Other columns are kept."""
    require_columns(df, ["Date", *RENAMES], "match table")
    dropped = {"Date", *RENAMES}
    kept = [F.col(c) for c in df.columns if c not in dropped]
    return df.select(*kept, *[F.col(src).alias(dst) for src, dst in RENAMES.items()])


def flags_from_result(df: DataFrame, result_col: str = "FinalResult") -> DataFrame:
    """Add HomeTeamWin, AwayTeamWin, GameTie (0/1) from the exact result code."""
    require_columns(df, [result_col], "match table")
    return df.withColumns(flags_from_code(result_col))


def flags_from_goals(
    df: DataFrame, home_goals: str = "HomeTeamGoals", away_goals: str = "AwayTeamGoals"
) -> DataFrame:
    """Add the three flags from the score (greater, less, equal); null scores give 0/0/0."""
    require_columns(df, [home_goals, away_goals], "match table")
    return df.withColumns(flags_from_score(home_goals, away_goals))


def filter_competition(
    df: DataFrame, division: str = "D1", first_season: int = 2000, last_season: int = 2015
) -> DataFrame:
    """Keep rows of exactly ``division`` with Season in [first_season, last_season].

    Null Div or Season drops the row. Season is compared as an integer; text such as
    ``2005/06`` cannot be in range.
    """
    require_columns(df, ["Div", "Season"], "match table")
    season = F.col("Season").try_cast("int")
    return df.where((F.col("Div") == division) & season.between(first_season, last_season))


def outcome_flag_violations(df: DataFrame) -> DataFrame:
    """Rows whose three flags do not add up to exactly one outcome (a null flag passes)."""
    require_columns(df, FLAG_COLUMNS, "flagged match table")
    total = F.col("HomeTeamWin") + F.col("AwayTeamWin") + F.col("GameTie")
    return df.where(total != 1)


def check_outcome_flags(df: DataFrame) -> DataFrame:
    """Raising form of the flag check: ValueError with the number of offending rows.

    Runs one counting job; returns ``df`` unchanged (still lazy) when every row is fine.
    """
    bad = outcome_flag_violations(df).count()
    if bad:
        raise ValueError(f"{bad} row(s) have outcome flags that do not sum to 1")
    return df


def checked_flags(df: DataFrame) -> DataFrame:
    """Flags from the result code, then the raising check."""
    return check_outcome_flags(flags_from_result(df))
