"""Writing and reading stored tables as Parquet.

Season tables are stored one directory per season (``Season=2010``). Reading them back
recovers Season from the directory names; passing the schema keeps its type and lets a
filter on Season prune whole directories before any file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchday.schema import STANDINGS_COLUMNS, STANDINGS_SCHEMA, require_columns


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("Season",),
    replace: str = "all",
    spread: str | None = None,
) -> None:
    """Write ``df`` as Parquet with one directory per partition value.

    ``replace="all"`` replaces everything under ``path``, including partitions not in
    ``df``; ``replace="partitions"`` replaces only the partitions ``df`` holds and leaves
    the others' files untouched.

    ``spread`` chooses how rows reach the writers: ``"rebalance"`` lets adaptive
    execution split large partition values over several tasks and merge small ones (for
    row-per-match tables, where one season may be large); ``"keys"`` hashes the
    partition values over ``spark.sql.shuffle.partitions`` tasks so many small
    directories are written in parallel (for per-team tables, whose partitions are
    small by construction); None keeps the current partitioning.
    """
    require_columns(df, partition_cols, "table to store")
    if replace not in ("all", "partitions"):
        raise ValueError("replace must be 'all' or 'partitions'")
    if spread == "rebalance":
        df = df.hint("rebalance", *partition_cols)
    elif spread == "keys":
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        df = df.repartition(tasks, *partition_cols)
    elif spread is not None:
        raise ValueError("spread must be 'rebalance', 'keys' or None")
    mode = "dynamic" if replace == "partitions" else "static"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def read_stored(
    spark: SparkSession,
    path: str,
    schema: T.StructType = STANDINGS_SCHEMA,
    columns: Sequence[str] = STANDINGS_COLUMNS,
) -> DataFrame:
    """Read a stored (optionally season-partitioned) table with a known schema, in the
    given column order. Only the stored Parquet files are read."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_standings(spark: SparkSession, path: str) -> DataFrame:
    """Stored season tables back as one table: 25 columns in order, Season as int."""
    return read_stored(spark, path, STANDINGS_SCHEMA, STANDINGS_COLUMNS)
