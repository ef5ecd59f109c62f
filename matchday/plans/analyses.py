"""Analyses over the curated match table of every division.

Each job curates ``match_results`` with ``divisions`` and ``team_aliases`` from
``tables_dir`` and then runs one analysis operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import (
    cleaning,
    graph,
    league_tables,
    match_stats,
    models,
    ratings,
    sequences,
    teams,
)
from matchday.sources import parquet_store
from matchday.sources.tables import read_aliases, read_divisions, read_feed
from matchday.storage import new_work_path


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.curate(
        read_feed(spark, tables_dir), read_divisions(spark, tables_dir),
        read_aliases(spark, tables_dir),
    )


def _standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_tables.division_standings(curated(spark, tables_dir))


def all_division_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season tables of every division, stored partitioned by Div and Season and read
    back."""
    path = new_work_path(spark, "all_division_standings")
    table = _standings(spark, tables_dir)
    parquet_store.write_partitioned(table, path, ("Div", "Season"), spread="keys")
    # The schema fixes the partition columns' types (Div stays a string whatever its values).
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def restated_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams whose season record or position was changed by corrected deliveries."""
    feed, divisions = read_feed(spark, tables_dir), read_divisions(spark, tables_dir)
    path = new_work_path(spark, "restated_standings") + "/teams"
    parquet_store.write_table(teams.team_name_mapping(feed, read_aliases(spark, tables_dir)), path)
    mapping = spark.read.parquet(path)
    first, latest = (
        league_tables.division_standings(cleaning.curate_latest(versions, divisions, mapping))
        for versions in (cleaning.first_versions(feed), cleaning.latest_versions(feed))
    )
    return league_tables.restated_rows(first, latest)


def division_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion of every division and season."""
    return league_tables.division_champions(_standings(spark, tables_dir))


def standings_by_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three points for a win, one for a draw, ranked by points."""
    return league_tables.points_standings(_standings(spark, tables_dir))


def bottom_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three lowest-placed teams of every division season."""
    return league_tables.bottom_three(_standings(spark, tables_dir))


def champion_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader's lead over the runner-up in every division season."""
    return league_tables.champion_margin(_standings(spark, tables_dir))


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's position against the previous season in the same division."""
    return league_tables.position_changes(_standings(spark, tables_dir))


def champion_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive titles by one team in a division."""
    champs = league_tables.division_champions(_standings(spark, tables_dir))
    return league_tables.champion_streaks(champs)


def title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per team and division with first and last title."""
    champs = league_tables.division_champions(_standings(spark, tables_dir))
    return league_tables.title_counts(champs)


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams, matches, goals, draws and champion per division season."""
    return league_tables.season_summary(_standings(spark, tables_dir))


def clean_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sheets and games without scoring per team and division season."""
    return match_stats.clean_sheets(curated(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time record of every pair of teams that met."""
    return match_stats.head_to_head(curated(spark, tables_dir))


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result shares and goals per match per division season."""
    return match_stats.home_advantage(curated(spark, tables_dir))


def scoreline_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each final score occurs per division."""
    return match_stats.scoreline_frequency(curated(spark, tables_dir))


def goals_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per match per division season and the change from the season before."""
    return match_stats.goals_trend(curated(spark, tables_dir))


def venue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home against away win percentage per team and division season."""
    return match_stats.venue_split(curated(spark, tables_dir))


def biggest_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest winning margins of each division."""
    return match_stats.biggest_wins(curated(spark, tables_dir), 10)


def approx_distinct_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct raw team spellings per division code, from the raw feed."""
    return match_stats.approx_distinct_teams(read_feed(spark, tables_dir))


def approx_goal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of goals per match per division season."""
    return match_stats.approx_goal_quantiles(curated(spark, tables_dir))


def team_form_last5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's results in its five previous matches."""
    return sequences.team_form(curated(spark, tables_dir), 5)


def unbeaten_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run without defeat per team and division season."""
    return sequences.unbeaten_runs(curated(spark, tables_dir))


def standings_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative season record after every day a team played."""
    return sequences.standings_by_date(curated(spark, tables_dir))


def division_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams arriving in and leaving each division between consecutive seasons."""
    return sequences.division_moves(curated(spark, tables_dir), read_divisions(spark, tables_dir))


def connected_team_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of teams linked by chains of matches, named by their smallest team."""
    return graph.connected_groups(graph.team_edges(curated(spark, tables_dir)))


def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo rating of every team after replaying all curated matches in date order."""
    return ratings.elo_ratings(curated(spark, tables_dir))


def strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares strengths per division season explaining goal differences."""
    return ratings.strength_ratings(curated(spark, tables_dir))


# Seasons from this one on are held out from model training and used for scoring.
TEST_FROM_SEASON = 2020


def goal_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson attack and defence rates per team with a home factor per division season."""
    return models.goal_rates(curated(spark, tables_dir))


def outcome_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home win / draw / away win classifier on earlier strength and form, trained on the
    seasons before 2020 and scored on 2020 onwards: accuracy and log loss per split,
    with the class-frequency forecast as a baseline."""
    features = models.match_features(curated(spark, tables_dir))
    _, predictions = models.outcome_classifier(features, TEST_FROM_SEASON)
    return models.outcome_scores(predictions)


def final_position_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final position forecast from each team's mid-season table, trained on the seasons
    before 2020 and applied to every season."""
    tables = models.midseason_tables(curated(spark, tables_dir))
    return models.position_forecast(tables, TEST_FROM_SEASON)
