"""Season tables of one division, stored by season with a champions table.

``standings_table`` is the main dataflow: rename, flag outcomes from the result code,
keep one division and a season range, total each team's home and away matches in one
aggregation, add totals and rates, and rank within each season. ``standings_table_non_win``
is the library variant (outcomes from goals, every non-win a loss, one-venue teams kept,
fraction rates). The ``(spark, tables_dir)`` functions at the bottom are complete jobs
over a folder of landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import prepare, ranking, totals
from matchday.schema import NON_WIN_COLUMNS, STANDINGS_COLUMNS
from matchday.sources import parquet_store
from matchday.sources.tables import read_matches
from matchday.storage import new_work_path

DIVISION = "D1"
FIRST_SEASON = 2000
LAST_SEASON = 2015

# Seasons shown in the dashboard slice.
SLICE_SEASONS = (2004, 2008, 2012)


def in_scope_matches(
    matches: DataFrame,
    division: str = DIVISION,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Raw matches renamed (notebook form), flagged from the result code and filtered."""
    prepared = prepare.prepare_matches_undated(matches)
    flagged = prepare.flags_from_result(prepared)
    return prepare.filter_competition(flagged, division, first_season, last_season)


def season_tables(
    matches: DataFrame,
    division: str = DIVISION,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    source: str = "result",
    losses: str = totals.DEFEAT,
    how: str = "inner",
    scale: str = "percent",
) -> DataFrame:
    """Ranked season tables of one division, with the choices on which the two known
    layouts differ:

    * ``source``: outcomes from the result code (``"result"``) or from the score
      (``"goals"``);
    * ``losses``: a loss is the opponent's win (``"defeat"``, with games-played columns
      and totals that stay null when a venue is missing) or any match not won
      (``"non_win"``, no games-played columns, missing venues read as 0 and games =
      wins + losses + ties);
    * ``how``: keep only teams seen at both venues (``"inner"``) or every team
      (``"full"``, a null team keeping one row per venue);
    * ``scale``: win percentage 0-100 and rates rounded to 2 places (``"percent"``) or
      unrounded fractions, 0 without games (``"fraction"``).
    """
    if source == "result":
        flagged = prepare.flags_from_result(prepare.prepare_matches_undated(matches))
    elif source == "goals":
        flagged = prepare.flags_from_goals(prepare.prepare_matches(matches))
    else:
        raise ValueError(f"source must be 'result' or 'goals', not {source!r}")
    kept = prepare.filter_competition(flagged, division, first_season, last_season)
    venue = totals.season_venue_totals(kept, losses=losses, how=how)
    if losses == totals.DEFEAT:
        summed, columns = totals.season_totals(venue), STANDINGS_COLUMNS
    else:
        summed, columns = totals.season_totals_null_safe(venue), NON_WIN_COLUMNS
    if scale == "percent":
        rated = totals.season_rates_percent(summed)
    elif scale == "fraction":
        rated = totals.season_rates_fraction(summed)
    else:
        raise ValueError(f"scale must be 'percent' or 'fraction', not {scale!r}")
    return ranking.rank_teams(rated).select(*columns)


def standings_table(
    matches: DataFrame,
    division: str = DIVISION,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Ranked season tables (25 columns) of one division from raw match rows.

    Every kept row counts, repeats included, and names match exactly. A team needs at
    least one home and one away match in the season to get a row.
    """
    return season_tables(matches, division, first_season, last_season)


def standings_table_composed(
    matches: DataFrame,
    division: str = DIVISION,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """The same table built stage by stage: two venue aggregates and an inner join."""
    kept = in_scope_matches(matches, division, first_season, last_season)
    home = totals.venue_totals(kept, "home")
    away = totals.venue_totals(kept, "away")
    merged = totals.merge_venues(home, away, "inner")
    rated = totals.season_rates_percent(totals.season_totals(merged))
    return ranking.rank_teams(rated).select(*STANDINGS_COLUMNS)


def standings_table_non_win(
    matches: DataFrame,
    division: str = DIVISION,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Library-variant season tables (23 columns).

    Outcomes come from goals; every match a team did not win counts as a loss, draws and
    null scores included, so games are over-counted for teams with draws. Teams seen at
    one venue are kept with null columns for the other, and a null team keeps one row
    per venue. Rates are unrounded fractions, 0.0 without games.
    """
    return season_tables(
        matches, division, first_season, last_season,
        source="goals", losses=totals.NON_WIN, how="full", scale="fraction",
    )


def store_standings(standings: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the season tables partitioned by Season and the position-1 rows as an
    unpartitioned champions table, both replacing their targets.

    The champions are read from the stored tables (a pushed-down filter on
    TeamPosition), so the standings are computed once. Returns both paths.
    """
    standings_path = f"{out_dir}/standings"
    champions_path = f"{out_dir}/champions"
    spark = standings.sparkSession
    parquet_store.write_partitioned(standings, standings_path, ("Season",))
    stored = spark.read.schema(standings.schema).parquet(standings_path).select(*standings.columns)
    parquet_store.write_table(ranking.champions(stored), champions_path)
    return standings_path, champions_path


def _stored_league_standings(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    matches = read_matches(spark, tables_dir)
    return store_standings(standings_table(matches), new_work_path(spark, "league_standings"))


# ---- jobs over a folder of landed tables -------------------------------------------


def league_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """D1 season tables 2000-2015, stored by season with a champions table; returns the
    stored tables read back."""
    standings_path, _ = _stored_league_standings(spark, tables_dir)
    return parquet_store.read_standings(spark, standings_path)


def league_standings_non_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library-variant D1 season tables 2000-2015, stored like ``league_standings``."""
    matches = read_matches(spark, tables_dir)
    table = standings_table_non_win(matches)
    out = new_work_path(spark, "league_standings_non_win")
    standings_path, _ = store_standings(table, out)
    return spark.read.schema(table.schema).parquet(standings_path).select(*NON_WIN_COLUMNS)


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position-1 team of every D1 season 2000-2015 with all standings columns,
    read from the stored champions table."""
    _, champions_path = _stored_league_standings(spark, tables_dir)
    return parquet_store.read_stored(spark, champions_path)


def champion_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season, champion, WinPercentage, GoalsScored, GoalDifferentials, by season."""
    matches = read_matches(spark, tables_dir)
    return ranking.champion_series(standings_table(matches))


def standings_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 25 rows of the D1 tables in season and position order."""
    return ranking.standings_head(standings_table(read_matches(spark, tables_dir)), 25)


def standings_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the D1 tables, then read only the stored Parquet back as one table."""
    return league_standings(spark, tables_dir)


def standings_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard slice of the stored tables: seasons 2004, 2008, 2012 and every team that
    won a title in any season. Only the chosen seasons' directories are read."""
    standings_path, champions_path = _stored_league_standings(spark, tables_dir)
    stored = parquet_store.read_standings(spark, standings_path)
    title_winners = parquet_store.read_stored(spark, champions_path).select("Team")
    return ranking.standings_slice(stored, SLICE_SEASONS, title_winners)


# ---- the individual stages over the D1 2000-2015 matches -------------------------


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_scope_matches(read_matches(spark, tables_dir))


def _kept_from_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepare.prepare_matches(read_matches(spark, tables_dir))
    return prepare.filter_competition(prepare.flags_from_goals(prepared))


def home_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and host: games, wins, defeats, draws, goals for and against."""
    return totals.venue_totals(_kept(spark, tables_dir), "home")


def away_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and visitor: games, wins, defeats, draws, goals for and against."""
    return totals.venue_totals(_kept(spark, tables_dir), "away")


def home_totals_non_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and host with goal-derived outcomes and every non-win a loss."""
    return totals.venue_totals(_kept_from_goals(spark, tables_dir), "home", totals.NON_WIN)


def away_totals_non_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and visitor with goal-derived outcomes and every non-win a loss."""
    return totals.venue_totals(_kept_from_goals(spark, tables_dir), "away", totals.NON_WIN)


def merge_venues_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away totals paired on (Season, Team); one-venue teams dropped."""
    kept = _kept(spark, tables_dir)
    return totals.merge_venues(
        totals.venue_totals(kept, "home"), totals.venue_totals(kept, "away"), "inner"
    )


def merge_venues_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-win venue totals paired with a full outer join; one-venue teams kept."""
    kept = _kept_from_goals(spark, tables_dir)
    return totals.merge_venues(
        totals.venue_totals(kept, "home", totals.NON_WIN),
        totals.venue_totals(kept, "away", totals.NON_WIN),
        "full",
    )


def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged venue totals plus home + away season totals."""
    return totals.season_totals(merge_venues_inner(spark, tables_dir))


def season_totals_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outer-merged non-win totals plus season totals reading a missing venue as 0."""
    return totals.season_totals_null_safe(merge_venues_outer(spark, tables_dir))


def season_rates_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season totals plus goal difference and rounded percentage rates."""
    return totals.season_rates_percent(season_totals(spark, tables_dir))


def season_rates_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-safe season totals plus goal difference and unrounded fraction rates."""
    return totals.season_rates_fraction(season_totals_null_safe(spark, tables_dir))


def rank_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated season totals with TeamPosition (the season tables before storing)."""
    return ranking.rank_teams(season_rates_percent(spark, tables_dir))
