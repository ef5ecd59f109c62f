"""Stored tables that are kept current instead of rebuilt: season refresh, restartable
season runs and the curated matches of stored loads.

All three record their progress in small marker tables next to the data, so a job that
stops part way can be started again: finished work is skipped and unfinished work is
redone from its inputs, never appended twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.functions.dates import utc_date
from matchday.operators import cleaning, ranking
from matchday.plans import standings as st
from matchday.schema import LOAD_SCHEMA, MATCH_CSV_SCHEMA, STANDINGS_COLUMNS
from matchday.sources import parquet_store
from matchday.sources.tables import read_aliases, read_divisions, read_feed, table_path
from matchday.storage import new_work_path


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files now so a missing folder is reported here
        return df
    except AnalysisException as e:
        # Any other fault must stop the job, or it would take a table for empty.
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# ---- season refresh ----------------------------------------------------------------


def touched_seasons(
    new_rows: DataFrame, division: str = st.DIVISION,
    first_season: int = st.FIRST_SEASON, last_season: int = st.LAST_SEASON,
) -> list[int]:
    """Seasons holding at least one new in-scope row. The result is bounded by the
    season range, so it is safe to bring to the driver."""
    in_scope = new_rows.where(
        (F.col("Div") == division) & F.col("Season").between(first_season, last_season)
    )
    return sorted(r.Season for r in in_scope.select("Season").distinct().collect())


def refresh_seasons(
    all_matches: DataFrame, new_rows: DataFrame, out_dir: str,
    division: str = st.DIVISION, first_season: int = st.FIRST_SEASON,
    last_season: int = st.LAST_SEASON,
) -> list[int]:
    """Recompute the stored season tables of the seasons ``new_rows`` touch from
    ``all_matches`` (which includes the new rows), replacing only those Season
    partitions, then rewrite the champions table. Returns the refreshed seasons."""
    spark = all_matches.sparkSession
    seasons = touched_seasons(new_rows, division, first_season, last_season)
    if not seasons:
        return seasons
    subset = all_matches.where(F.col("Season").isin(seasons))
    table = st.standings_table(subset, division, first_season, last_season)
    standings_path = f"{out_dir}/standings"
    parquet_store.write_partitioned(table, standings_path, ("Season",), replace="partitions")
    stored = parquet_store.read_standings(spark, standings_path)
    parquet_store.write_table(ranking.champions(stored), f"{out_dir}/champions")
    return seasons


def incremental_standings_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the D1 tables from rows loaded before 2019-01-01 UTC, then refresh only the
    seasons that rows loaded later touch; returns the stored tables."""
    feed = read_feed(spark, tables_dir)
    cutoff = F.to_timestamp(F.lit("2019-01-01 00:00:00+00:00"))
    nine = [F.col(f.name) for f in MATCH_CSV_SCHEMA.fields]
    out = new_work_path(spark, "incremental_standings")
    before = feed.where(F.col("loaded_at") < cutoff).select(*nine)
    st.store_standings(st.standings_table(before), out)
    refresh_seasons(feed.select(*nine), feed.where(F.col("loaded_at") >= cutoff), out)
    return parquet_store.read_standings(spark, f"{out}/standings")


# ---- restartable season run ------------------------------------------------------


_PROGRESS_SCHEMA = T.StructType([T.StructField("Season", T.IntegerType())])


def completed_seasons(spark: SparkSession, out_dir: str) -> set[int]:
    """Seasons a previous run recorded as fully written (bounded by the season range)."""
    done = _read_or_none(spark, f"{out_dir}/_progress", _PROGRESS_SCHEMA)
    return set() if done is None else {r.Season for r in done.distinct().collect()}


def run_standings(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    division: str = st.DIVISION,
    first_season: int = st.FIRST_SEASON,
    last_season: int = st.LAST_SEASON,
    seasons_per_job: int | None = None,
    max_jobs: int | None = None,
) -> bool:
    """Restartable standings job.

    Seasons recorded as complete under ``out_dir/_progress`` are skipped; the others are
    computed ``seasons_per_job`` at a time (all at once by default), each job replacing
    only its own Season partitions and then recording its seasons as complete. Once every
    season is complete the champions table is written. ``max_jobs`` stops early (as an
    interrupted run would). Returns True when the run is complete.
    """
    matches = spark.read.parquet(input_path).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in MATCH_CSV_SCHEMA.fields]
    )
    done = completed_seasons(spark, out_dir)
    todo = [s for s in range(first_season, last_season + 1) if s not in done]
    step = seasons_per_job or max(len(todo), 1)
    standings_path = f"{out_dir}/standings"
    if len(todo) > step:
        # One pass over the input; each job then reads only the files of its own seasons.
        by_season = new_work_path(spark, "season_rows")
        in_scope = matches.where((F.col("Div") == division) & F.col("Season").isin(todo))
        parquet_store.write_partitioned(in_scope, by_season, ("Season",), spread="rebalance")
        matches = spark.read.schema(matches.schema).parquet(by_season).select(*matches.columns)
    jobs = 0
    for i in range(0, len(todo), step):
        if max_jobs is not None and jobs >= max_jobs:
            return False
        chunk = todo[i:i + step]
        table = st.standings_table(
            matches.where(F.col("Season").isin(chunk)), division, first_season, last_season
        )
        parquet_store.write_partitioned(table, standings_path, ("Season",), replace="partitions")
        marks = spark.createDataFrame([(s,) for s in chunk], _PROGRESS_SCHEMA)
        marks.write.mode("append").parquet(f"{out_dir}/_progress")
        jobs += 1
    stored = _read_or_none(spark, standings_path)
    if stored is None:
        empty = spark.createDataFrame([], parquet_store.STANDINGS_SCHEMA)
        parquet_store.write_table(empty, f"{out_dir}/champions")
    else:
        standings = parquet_store.read_standings(spark, standings_path)
        parquet_store.write_table(ranking.champions(standings), f"{out_dir}/champions")
    return True


def standings_run_with_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the D1 2000-2015 job one season per job, stopping after three jobs as an
    interruption would, then run again to completion; returns the stored tables."""
    out = new_work_path(spark, "standings_run")
    source = table_path(tables_dir, "match_results")
    run_standings(spark, source, out, seasons_per_job=1, max_jobs=3)
    run_standings(spark, source, out, seasons_per_job=1)
    return parquet_store.read_standings(spark, f"{out}/standings").select(*STANDINGS_COLUMNS)


# ---- curated matches from stored loads --------------------------------------------


def store_loads(rows: DataFrame, path: str, load: F.Column, spread: str | None = "keys") -> None:
    """Store what the curated matches need of feed rows, one partition for each load; rows of a single load can stay with
    the tasks that read them (``spread`` None). A load that is stored again replaces
    itself, so applying it twice, or after a stop half-way, changes nothing."""
    loads = rows.select(*LOAD_SCHEMA.names, load.alias("load"))
    parquet_store.write_partitioned(loads, path, ("load",), replace="partitions", spread=spread)


def curated_from_loads(spark: SparkSession, path: str, divisions: DataFrame, aliases: DataFrame) -> DataFrame:
    """The curated matches of all stored loads: the newest delivery of each match counts,
    whatever the order in which loads were stored."""
    schema = T.StructType([*LOAD_SCHEMA.fields, T.StructField("load", T.StringType())])
    return cleaning.curate(spark.read.schema(schema).parquet(path).select(*LOAD_SCHEMA.names), divisions, aliases)


def last_day_applied(spark: SparkSession, root: str) -> dt.date | None:
    """The last day of loads that a finished run has stored below ``root``."""
    marks = _read_or_none(spark, f"{root}/applied")
    return None if marks is None else marks.agg(F.max("day")).first()[0]


def apply_daily_loads(feed: DataFrame, root: str, through: dt.date, since: dt.date | None = None) -> None:
    """Store the loads of each UTC day after the last one applied (or from ``since``) up to
    ``through``, one partition a day, and record how far that is. The bounds are times of
    loading, so the scan of the feed skips what is older."""
    spark = feed.sparkSession
    covered = last_day_applied(spark, root)
    start = since or (covered + dt.timedelta(days=1) if covered else None)
    midnight = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    rows = feed.where(F.col("loaded_at") < midnight(through + dt.timedelta(days=1)))
    if start:
        rows = rows.where(F.col("loaded_at") >= midnight(start))
    store_loads(rows, f"{root}/loads", F.date_format(utc_date("loaded_at"), "yyyy-MM-dd"))
    spark.createDataFrame([(max(through, covered or through),)], "day date").write.mode("append").parquet(f"{root}/applied")


def upsert_curated_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the curated matches from daily loads: a first run stops half-way through the
    feed's days, a second goes on from there, and a day applied again changes nothing. Returns
    the stored curated table."""
    feed, root = read_feed(spark, tables_dir), new_work_path(spark, "curated_loads")
    first, last = feed.agg(F.min(utc_date("loaded_at")), F.max(utc_date("loaded_at"))).first()
    if first is None:
        raise ValueError("the feed is empty")
    apply_daily_loads(feed, root, first + (last - first) // 2)
    apply_daily_loads(feed, root, last)
    apply_daily_loads(feed, root, first, since=first)
    matches = curated_from_loads(spark, f"{root}/loads", read_divisions(spark, tables_dir), read_aliases(spark, tables_dir))
    parquet_store.write_table(matches, f"{root}/curated")
    return spark.read.parquet(f"{root}/curated")
