"""Column names, schemas and the missing-column check shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The nine match columns as they arrive, in order.
RAW_MATCH_COLUMNS = [
    "Match_ID", "Div", "Season", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
]

# Readable names given to the score and result columns.
RENAMES = {"FTHG": "HomeTeamGoals", "FTAG": "AwayTeamGoals", "FTR": "FinalResult"}

PREPARED_MATCH_COLUMNS = [RENAMES.get(c, c) for c in RAW_MATCH_COLUMNS]

# Declared schema of a match CSV file, bound by position.
MATCH_CSV_SCHEMA = T.StructType([
    T.StructField("Match_ID", T.LongType()),
    T.StructField("Div", T.StringType()),
    T.StructField("Season", T.IntegerType()),
    T.StructField("Date", T.StringType()),
    T.StructField("HomeTeam", T.StringType()),
    T.StructField("AwayTeam", T.StringType()),
    T.StructField("FTHG", T.IntegerType()),
    T.StructField("FTAG", T.IntegerType()),
    T.StructField("FTR", T.StringType()),
])

# The match feed: the nine match columns, half-time extras and landing metadata.
FEED_SCHEMA = T.StructType(list(MATCH_CSV_SCHEMA.fields) + [
    T.StructField("HTHG", T.IntegerType()),
    T.StructField("HTAG", T.IntegerType()),
    T.StructField("HTR", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
FEED_COLUMNS = FEED_SCHEMA.fieldNames()

# What a stored load keeps of the feed: all that the curated matches are made of.
LOAD_SCHEMA = T.StructType([*MATCH_CSV_SCHEMA.fields, FEED_SCHEMA["loaded_at"]])

FLAG_COLUMNS = ["HomeTeamWin", "AwayTeamWin", "GameTie"]

HOME_COLUMNS = [
    "HomeGamesPlayed", "TotalHomeWin", "TotalHomeLoss", "TotalHomeTie",
    "HomeScoredGoals", "HomeAgainstGoals",
]
AWAY_COLUMNS = [
    "AwayGamesPlayed", "TotalAwayWin", "TotalAwayLoss", "TotalAwayTie",
    "AwayScoredGoals", "AwayAgainstGoals",
]
TOTAL_COLUMNS = ["TotalGames", "Win", "Loss", "Tie", "GoalsScored", "GoalsAgainst"]
RATE_COLUMNS = ["GoalDifferentials", "WinPercentage", "GoalsPerGame", "GoalsAgainstPerGame"]

# Season table of one division, in stored column order.
STANDINGS_COLUMNS = (
    ["Season", "Team"] + HOME_COLUMNS + AWAY_COLUMNS + TOTAL_COLUMNS + RATE_COLUMNS
    + ["TeamPosition"]
)

_LONG = T.LongType()
STANDINGS_SCHEMA = T.StructType(
    [T.StructField("Season", T.IntegerType()), T.StructField("Team", T.StringType())]
    + [T.StructField(c, _LONG) for c in HOME_COLUMNS + AWAY_COLUMNS + TOTAL_COLUMNS]
    + [T.StructField("GoalDifferentials", _LONG)]
    + [T.StructField(c, T.DoubleType()) for c in RATE_COLUMNS[1:]]
    + [T.StructField("TeamPosition", T.IntegerType())]
)

# Library-variant season table (goal-derived outcomes, no games-played columns).
NON_WIN_COLUMNS = (
    ["Season", "Team"]
    + [c for c in HOME_COLUMNS if c != "HomeGamesPlayed"]
    + [c for c in AWAY_COLUMNS if c != "AwayGamesPlayed"]
    + ["GoalsScored", "GoalsAgainst", "Win", "Loss", "Tie", "TotalGames"]
    + RATE_COLUMNS + ["TeamPosition"]
)

# Curated match table used by the analyses.
CURATED_COLUMNS = [
    "Match_ID", "Div", "Season", "match_date", "HomeTeam", "AwayTeam",
    "FTHG", "FTAG", "FTR", "loaded_at",
]


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise ValueError naming every column of ``columns`` that ``df`` lacks.

    The check reads only the analyzed schema, so it fails before any job starts.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")
