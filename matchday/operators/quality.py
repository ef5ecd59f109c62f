"""Profiles of the loaded matches: counts, goal statistics, result codes and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.schema import FLAG_COLUMNS, require_columns


def match_counts(
    df: DataFrame, division: str = "D1", first_season: int = 2000, last_season: int = 2015
) -> DataFrame:
    """One row: rows_loaded and rows_in_scope (exact division, season in range) in a
    single pass."""
    require_columns(df, ["Div", "Season"], "match table")
    in_scope = (F.col("Div") == division) & F.col("Season").try_cast("int").between(
        first_season, last_season
    )
    return df.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.coalesce(in_scope, F.lit(False))).alias("rows_in_scope"),
    )


def goal_profile(df: DataFrame, columns: Sequence[str] = ("FTHG", "FTAG")) -> DataFrame:
    """count, mean, sample stddev, min and max of each goal column, as typed values.

    One aggregation over the wide rows, then the per-column results are unpivoted: the
    scan happens once whatever the number of columns.
    """
    require_columns(df, columns, "match table")
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).cast("int").alias(f"{c}__min"),
            F.max(c).cast("int").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ])
    return wide.select(F.inline(per_column))


def result_distribution(df: DataFrame, result_col: str = "FTR") -> DataFrame:
    """Rows per exact result code (null is its own group): FinalResult, count."""
    require_columns(df, [result_col], "match table")
    return df.groupBy(F.col(result_col).alias("FinalResult")).agg(F.count(F.lit(1)).alias("count"))


def flag_combinations(df: DataFrame, result_col: str = "FinalResult") -> DataFrame:
    """Distinct (result code, HomeTeamWin, AwayTeamWin, GameTie)."""
    require_columns(df, [result_col, *FLAG_COLUMNS], "flagged match table")
    return df.select(result_col, *FLAG_COLUMNS).distinct()


def season_coverage(df: DataFrame) -> DataFrame:
    """Distinct (Season, Div) of already-filtered matches, by season."""
    require_columns(df, ["Season", "Div"], "match table")
    return df.select("Season", "Div").distinct().orderBy("Season", "Div")
