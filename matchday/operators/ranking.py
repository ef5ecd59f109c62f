"""Positions within a season, champions and the reports read from ranked tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.schema import require_columns


def rank_teams(
    df: DataFrame,
    partition_by: Sequence[str] = ("Season",),
    order_by: Sequence[str] = ("WinPercentage", "GoalDifferentials"),
    position_col: str = "TeamPosition",
) -> DataFrame:
    """Add ``position_col`` = 1..n within each ``partition_by`` group.

    Order: every ``order_by`` column descending with nulls last, then Team ascending
    (by code point) with a null Team last, so fully tied teams get a stable order.
    The window sees one row per team, so each season is small however many matches
    fed it.
    """
    require_columns(df, [*partition_by, "Team", *order_by], "team table")
    w = Window.partitionBy(*partition_by).orderBy(
        *[F.col(c).desc_nulls_last() for c in order_by], F.col("Team").asc_nulls_last()
    )
    return df.withColumn(position_col, F.row_number().over(w))


def champions(df: DataFrame, position_col: str = "TeamPosition") -> DataFrame:
    """Rows in position 1, all columns."""
    require_columns(df, [position_col], "ranked table")
    return df.where(F.col(position_col) == 1)


def standings_head(df: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` rows by (Season, TeamPosition): Season, TeamPosition, Team,
    WinPercentage, GoalDifferentials. A top-n report, so the limit is the feature."""
    require_columns(
        df, ["Season", "TeamPosition", "Team", "WinPercentage", "GoalDifferentials"],
        "ranked table",
    )
    return (
        df.select("Season", "TeamPosition", "Team", "WinPercentage", "GoalDifferentials")
        .orderBy("Season", "TeamPosition")
        .limit(n)
    )


def champion_series(df: DataFrame) -> DataFrame:
    """Each season's champion with WinPercentage, GoalsScored and GoalDifferentials, by
    season: the data behind a champion listing or chart, left distributed."""
    require_columns(
        df, ["Season", "Team", "WinPercentage", "GoalsScored", "GoalDifferentials",
             "TeamPosition"],
        "ranked table",
    )
    return (
        champions(df)
        .select("Season", "Team", "WinPercentage", "GoalsScored", "GoalDifferentials")
        .orderBy("Season")
    )


def standings_slice(
    df: DataFrame, seasons: Iterable[int], teams: Iterable[str] | DataFrame
) -> DataFrame:
    """Season, Team, WinPercentage, GoalsScored, GoalDifferentials for the chosen seasons
    and teams. ``teams`` may be a list or a one-column DataFrame of names (matched by a
    semi join, so it is never collected). The season filter prunes stored partitions."""
    cols = ["Season", "Team", "WinPercentage", "GoalsScored", "GoalDifferentials"]
    require_columns(df, cols, "standings")
    out = df.where(F.col("Season").isin(list(seasons)))
    if isinstance(teams, DataFrame):
        chosen = teams.select(F.col(teams.columns[0]).alias("Team")).where(F.col("Team").isNotNull())
        out = out.join(chosen.distinct(), "Team", "left_semi")
    else:
        out = out.where(F.col("Team").isin(list(teams)))
    return out.select(*cols)
