"""Structured Streaming jobs over the match feed.

The feed is read as a stream of Parquet files from a landing folder. Every job keeps its
progress and state in a checkpoint folder and writes to a sink that is exactly-once
across restarts: the Parquet file sink (which commits files through its own log) or a
``foreachBatch`` writer whose output is keyed by the batch id, so a re-run batch replaces
its own output instead of adding to it.

Each ``run_*`` function starts a query with an ``availableNow`` trigger (process what
has landed, then stop) and waits for it; the same query definitions run continuously
with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchday.functions import dates
from matchday.operators import league_tables
from matchday.plans.incremental import curated_from_loads, store_loads
from matchday.schema import FEED_COLUMNS, FEED_SCHEMA


def feed_stream(
    spark: SparkSession,
    landing_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed files matching ``file_pattern`` in ``landing_dir`` as a stream, with the
    declared feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*FEED_COLUMNS)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


# ---- de-duplication ----------------------------------------------------------------


def dedupe_records(stream: DataFrame) -> DataFrame:
    """Emit a record the first time its (Match_ID, loaded_at) is seen.

    Copies of a record are identical and share loaded_at, so the key set in the state
    store decides alone. Without a watermark the state keeps every key, which makes the
    result exact whatever the order of arrival; a RocksDB state store keeps that state
    off the heap.
    """
    return stream.dropDuplicates(["Match_ID", "loaded_at"])


def run_to_parquet(stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Append ``stream`` to a Parquet file sink until the landed input is processed."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


# ---- late arrivals -----------------------------------------------------------------


def late_alerts(stream: DataFrame, threshold_days: int = 30, backfill_end: str = "2018-06-01") -> DataFrame:
    """Records loaded on or after the backfill end more than ``threshold_days`` after
    their parsed match date, once per (Match_ID, loaded_at)."""
    end = F.to_timestamp(F.lit(f"{backfill_end} 00:00:00+00:00"))
    late = (
        stream.select("Match_ID", "loaded_at", dates.match_date("Date").alias("match_date"))
        .where((F.col("loaded_at") >= end) & F.col("match_date").isNotNull())
        .withColumn("days_late", F.datediff(dates.utc_date("loaded_at"), F.col("match_date")))
        .where(F.col("days_late") > threshold_days)
    )
    return late.dropDuplicates(["Match_ID", "loaded_at"])


# ---- daily landing counts ----------------------------------------------------------


def daily_file_loads(stream: DataFrame, close_after: str = "1 day") -> DataFrame:
    """Records landed per UTC day of loaded_at and source file.

    The watermark closes a day ``close_after`` past its end, after which its state is
    dropped. The state is one number for each day and file.
    """
    return (
        stream.withWatermark("loaded_at", close_after)
        .groupBy(F.window("loaded_at", "1 day"), "source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "source_file", "rows")
    )


def daily_load_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Records and distinct files per UTC day, from the written ``daily_file_loads``."""
    return latest_counts(spark, sink_dir, "rows").groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"), F.count("source_file").alias("files"))


def run_updates(stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Run an aggregating ``stream`` in update mode, writing each micro-batch's changed
    rows to ``sink_dir/batch=<id>`` (replaced if the batch runs again)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def latest_counts(spark: SparkSession, sink_dir: str, count: str) -> DataFrame:
    """The newest value of ``count`` for every key from an update-mode sink. A count only
    grows, so the newest is the largest, whatever batch wrote it."""
    updates = spark.read.parquet(sink_dir).drop("batch")
    return updates.groupBy(*[c for c in updates.columns if c != count]).agg(F.max(count).alias(count))


# ---- event-time weekly counts -------------------------------------------------------


def weekly_deliveries(stream: DataFrame, lateness: str = "60 days") -> DataFrame:
    """Delivered records per division, match week (7-day windows on the parsed match date)
    and match, dropping records whose match date is older than the watermark allows. The
    state is one number for each match of the weeks still open, so a re-sent match is known
    without a list of all."""
    match_ts = F.to_timestamp(dates.match_date("Date"))
    return (
        stream.select("Div", "Match_ID", match_ts.alias("match_ts"))
        .where(F.col("match_ts").isNotNull())
        .withWatermark("match_ts", lateness)
        .groupBy("Div", F.window("match_ts", "7 days"), "Match_ID")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("Div", F.col("window.start").alias("week_start"), F.col("window.end").alias("week_end"), "Match_ID", "records")
    )


def weekly_matches(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Distinct matches and delivered records per division and match week, from the written
    ``weekly_deliveries``."""
    return latest_counts(spark, sink_dir, "records").groupBy("Div", "week_start", "week_end").agg(
        F.count("Match_ID").alias("matches"), F.sum("records").alias("records"))


# ---- live points tables ------------------------------------------------------------


def run_live_standings(
    stream: DataFrame,
    store_root: str,
    sink_dir: str,
    checkpoint: str,
    divisions: DataFrame,
    aliases: DataFrame,
) -> None:
    """Store every micro-batch as a load of its own (the newest delivery of a match wins, and an
    invalid newest delivery removes it) and rewrite the points tables of every division."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        store_loads(batch, store_root, F.lit(f"batch {batch_id}"), spread=None)
        curated = curated_from_loads(spark, store_root, divisions, aliases)
        table = league_tables.points_standings(league_tables.division_standings(curated))
        table.write.mode("overwrite").parquet(sink_dir)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
