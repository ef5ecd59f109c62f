"""Streaming jobs over a folder of landed tables: each reads ``match_results`` as a
stream, runs until everything landed so far is processed, and returns its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.sources.tables import read_aliases, read_divisions
from matchday.storage import new_work_path
from matchday.streaming import feed_jobs

#: As a pattern, since a stream reads folders: it matches the table as one file or as many.
FEED = "match_results.parque[t]"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_path(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def streaming_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered feed record once, de-duplicated as it streams in."""
    sink, checkpoint = _paths(spark, "streaming_dedupe")
    stream = feed_jobs.feed_stream(spark, f"{tables_dir.rstrip('/')}/{FEED}")
    feed_jobs.run_to_parquet(feed_jobs.dedupe_records(stream), sink, checkpoint)
    return spark.read.parquet(sink)


def streaming_late_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for records landing more than 30 days after their match."""
    sink, checkpoint = _paths(spark, "streaming_late_alerts")
    stream = feed_jobs.feed_stream(spark, f"{tables_dir.rstrip('/')}/{FEED}")
    feed_jobs.run_to_parquet(feed_jobs.late_alerts(stream), sink, checkpoint)
    return spark.read.parquet(sink)


def streaming_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and files landed per UTC day, maintained as the feed streams in."""
    sink, checkpoint = _paths(spark, "streaming_load_counts")
    stream = feed_jobs.feed_stream(spark, f"{tables_dir.rstrip('/')}/{FEED}")
    feed_jobs.run_updates(feed_jobs.daily_file_loads(stream), sink, checkpoint)
    return feed_jobs.daily_load_counts(spark, sink)


def weekly_matches_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per division and match week on match date, with a 60-day watermark."""
    sink, checkpoint = _paths(spark, "weekly_matches")
    stream = feed_jobs.feed_stream(spark, f"{tables_dir.rstrip('/')}/{FEED}")
    feed_jobs.run_updates(feed_jobs.weekly_deliveries(stream), sink, checkpoint)
    return feed_jobs.weekly_matches(spark, sink)


def streaming_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points tables of every division, kept current as feed records stream in."""
    root = new_work_path(spark, "streaming_standings")
    stream = feed_jobs.feed_stream(spark, f"{tables_dir.rstrip('/')}/{FEED}")
    feed_jobs.run_live_standings(
        stream, f"{root}/store", f"{root}/sink", f"{root}/checkpoint",
        read_divisions(spark, tables_dir), read_aliases(spark, tables_dir),
    )
    return spark.read.parquet(f"{root}/sink")
