"""Jobs that prepare, profile and check the raw match feed.

Each job reads ``match_results`` (and the lookups it needs) from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import cleaning, prepare, quality, teams
from matchday.sources import parquet_store
from matchday.sources.tables import read_aliases, read_divisions, read_feed
from matchday.storage import new_work_path

DIVISION, FIRST_SEASON, LAST_SEASON = "D1", 2000, 2015


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_matches(read_feed(spark, tables_dir))


def prepare_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with the nine match columns, scores and result renamed."""
    return _prepared(spark, tables_dir)


def prepare_matches_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row without Date, with renamed score and result columns appended."""
    return prepare.prepare_matches_undated(read_feed(spark, tables_dir))


def flags_from_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with outcome flags from the exact result code."""
    return prepare.flags_from_result(_prepared(spark, tables_dir))


def flags_from_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with outcome flags from the full-time score."""
    return prepare.flags_from_goals(_prepared(spark, tables_dir))


def filter_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows of division D1, seasons 2000 to 2015."""
    return prepare.filter_competition(_prepared(spark, tables_dir), DIVISION, FIRST_SEASON, LAST_SEASON)


def check_outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose result-code flags do not describe exactly one outcome."""
    return prepare.outcome_flag_violations(flags_from_result(spark, tables_dir))


def checked_result_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged rows, or ValueError with the count of rows whose flags do not sum to 1."""
    return prepare.checked_flags(_prepared(spark, tables_dir))


def match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows loaded and rows in the D1 2000-2015 scope."""
    return quality.match_counts(read_feed(spark, tables_dir), DIVISION, FIRST_SEASON, LAST_SEASON)


def goal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of FTHG and FTAG over all rows."""
    return quality.goal_profile(read_feed(spark, tables_dir))


def result_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact FTR value, null included."""
    return quality.result_distribution(read_feed(spark, tables_dir))


def flag_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct result codes with their three flags."""
    return quality.flag_combinations(flags_from_result(spark, tables_dir))


def season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (Season, Div) left after the D1 2000-2015 filter, by season."""
    return quality.season_coverage(filter_competition(spark, tables_dir))


def dedupe_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct feed row."""
    return cleaning.dedupe_rows(read_feed(spark, tables_dir))


def latest_match_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of every match."""
    return cleaning.latest_versions(read_feed(spark, tables_dir))


def validate_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records that break match rules, with every rule they break; the
    failing records are also written to a quarantine table, which is returned."""
    bad = cleaning.validate_records(read_feed(spark, tables_dir), read_divisions(spark, tables_dir))
    path = new_work_path(spark, "validate_match_rows") + "/quarantine"
    parquet_store.write_table(bad, path)
    return spark.read.parquet(path)


def normalize_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical club name of every raw team spelling in the feed."""
    return teams.team_name_mapping(read_feed(spark, tables_dir), read_aliases(spark, tables_dir))


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings and occurrences per canonical club."""
    return teams.team_name_variants(read_feed(spark, tables_dir), read_aliases(spark, tables_dir))


def curated_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid version of every match with canonical teams and parsed dates."""
    return cleaning.curate(
        read_feed(spark, tables_dir), read_divisions(spark, tables_dir),
        read_aliases(spark, tables_dir),
    )


def repaired_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected matches whose fault could be repaired safely, in the form of the curated
    ones; those that still fail are written to a quarantine table."""
    feed = read_feed(spark, tables_dir)
    home = new_work_path(spark, "repaired_matches")
    records = cleaning.repair_records(cleaning.latest_versions(feed), read_divisions(spark, tables_dir))
    # Written once: the few rejected records feed both the quarantine and the result.
    parquet_store.write_table(records, f"{home}/rejected")
    records = spark.read.parquet(f"{home}/rejected")
    parquet_store.write_table(records.where(F.size("reasons") > 0), f"{home}/quarantine")
    mapping = teams.team_name_mapping(feed, read_aliases(spark, tables_dir))
    parquet_store.write_table(mapping, f"{home}/teams")
    return cleaning.curated_form(
        records.where(F.size("reasons") == 0), spark.read.parquet(f"{home}/teams"), "repairs")


def match_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches re-sent with a different score or result, first and last versions."""
    return cleaning.match_id_conflicts(read_feed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landing more than 30 days after the match, outside the 2018 backfill."""
    return cleaning.late_arrivals(read_feed(spark, tables_dir))


def load_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct matches and distinct files landed per UTC day."""
    return cleaning.load_volume_by_day(read_feed(spark, tables_dir))


def match_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw Date spelling with its format, parsed date and row count."""
    return cleaning.match_date_formats(read_feed(spark, tables_dir))


def season_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose match date lies outside their labelled season."""
    return cleaning.season_date_mismatch(read_feed(spark, tables_dir)).select(
        "Match_ID", "loaded_at", "Season", "match_date", F.col("expected_season").cast("int")
    )
