"""Reading the landed tables: the match feed, archive lines and the two lookups.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. The feed is read with its
declared schema so a drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.schema import FEED_COLUMNS, FEED_SCHEMA, MATCH_CSV_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any landed table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The match result feed (``match_results``) with its 14 declared columns."""
    df = spark.read.parquet(table_path(folder, "match_results"))
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields]
    ).select(*FEED_COLUMNS)


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw archive lines (``match_csv_lines``): file_name, line_no, line."""
    return read_table(spark, folder, "match_csv_lines").select("file_name", "line_no", "line")


def read_divisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "divisions")


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_aliases")


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The nine match columns of the feed, bound to the declared match schema."""
    df = spark.read.parquet(table_path(folder, "match_results"))
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in MATCH_CSV_SCHEMA.fields]
    )
