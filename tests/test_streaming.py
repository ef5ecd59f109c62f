"""Streaming jobs fed by landing files that arrive in several drops, with restarts on
the same checkpoint, compared with the batch forms of the same results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchday.operators import cleaning, league_tables
from matchday.plans import stream_jobs
from matchday.schema import FEED_COLUMNS
from matchday.sources.tables import read_aliases, read_divisions, read_feed, table_path
from matchday.streaming import feed_jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def drops(small):
    """The smallest feed cut into four landing files by load time (types kept as landed)."""
    table = pq.read_table(table_path(small, "match_results")).select(FEED_COLUMNS)
    table = table.sort_by([("loaded_at", "ascending")])
    n = table.num_rows
    return [table.slice(k * n // 4, (k + 1) * n // 4 - k * n // 4) for k in range(4)]


def _land(drops, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for k in range(upto):
        path = os.path.join(landing, f"feed_{k}.parquet")
        if not os.path.exists(path):
            pq.write_table(drops[k], path)


def test_dedupe_across_restarts(spark, small, scratch, drops):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    for upto in (2, 4, 4):
        _land(drops, landing, upto)
        stream = feed_jobs.feed_stream(spark, landing, max_files_per_trigger=1)
        feed_jobs.run_to_parquet(feed_jobs.dedupe_records(stream), sink, ckpt)
    want = cleaning.dedupe_rows(read_feed(spark, small))
    assert _rows(spark.read.parquet(sink)) == _rows(want)


def test_late_alerts_and_daily_counts(spark, small, scratch, drops):
    landing = f"{scratch}/landing"
    for upto in (1, 4):
        _land(drops, landing, upto)
        stream = feed_jobs.feed_stream(spark, landing, max_files_per_trigger=1)
        feed_jobs.run_to_parquet(feed_jobs.late_alerts(stream), f"{scratch}/late", f"{scratch}/c1")
        stream = feed_jobs.feed_stream(spark, landing, max_files_per_trigger=2)
        feed_jobs.run_updates(feed_jobs.daily_file_loads(stream), f"{scratch}/days", f"{scratch}/c2")
    feed = read_feed(spark, small)
    assert _rows(spark.read.parquet(f"{scratch}/late")) == _rows(cleaning.late_arrivals(feed))
    days = feed_jobs.daily_load_counts(spark, f"{scratch}/days")
    got = _rows(days.select(F.to_date("window_start").alias("d"), "rows", "files"))
    want = _rows(cleaning.load_volume_by_day(feed).select("load_date", "rows", "files"))
    assert got == want


def test_live_standings_equal_batch_tables(spark, small, scratch, drops):
    landing = f"{scratch}/landing"
    divisions, aliases = read_divisions(spark, small), read_aliases(spark, small)
    for upto in (3, 4):
        _land(drops, landing, upto)
        stream = feed_jobs.feed_stream(spark, landing, max_files_per_trigger=1)
        feed_jobs.run_live_standings(
            stream, f"{scratch}/store", f"{scratch}/table", f"{scratch}/ckpt", divisions, aliases
        )
    curated = cleaning.curate(read_feed(spark, small), divisions, aliases)
    want = league_tables.points_standings(league_tables.division_standings(curated))
    assert _rows(spark.read.parquet(f"{scratch}/table")) == _rows(want)


def test_weekly_counts_one_drop_equal_batch_windows(spark, small, scratch, drops):
    landing = f"{scratch}/landing"
    _land(drops, landing, 4)
    stream = feed_jobs.feed_stream(spark, landing)
    feed_jobs.run_updates(feed_jobs.weekly_deliveries(stream), f"{scratch}/weeks", f"{scratch}/c")
    got = feed_jobs.weekly_matches(spark, f"{scratch}/weeks")
    from matchday.functions import dates

    feed = read_feed(spark, small).withColumn("ts", F.to_timestamp(dates.match_date("Date")))
    want = (
        feed.where(F.col("ts").isNotNull())
        .groupBy("Div", F.window("ts", "7 days"))
        .agg(F.count_distinct("Match_ID").alias("matches"), F.count(F.lit(1)).alias("records"))
        .select("Div", F.col("window.start").alias("week_start"), F.col("window.end").alias("week_end"),
                "matches", "records")
    )
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_weekly_counts_drop_records_behind_the_watermark(spark, scratch, drops):
    landing = f"{scratch}/landing"
    for upto in (2, 4):
        _land(drops, landing, upto)
        stream = feed_jobs.feed_stream(spark, landing, max_files_per_trigger=1)
        feed_jobs.run_updates(feed_jobs.weekly_deliveries(stream), f"{scratch}/weeks", f"{scratch}/c")
    got = feed_jobs.weekly_matches(spark, f"{scratch}/weeks")
    landed = spark.read.parquet(landing)
    assert got.agg(F.sum("records")).collect()[0][0] < landed.where(F.col("Date").isNotNull()).count()


def test_jobs_read_a_table_of_many_files(spark, small, scratch):
    """The registered jobs give the rows of the batch form, also if the table is a folder."""
    for name in ("divisions", "team_aliases"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    feed = spark.read.parquet(f"{small}/match_results.parquet")
    feed.repartition(4).write.parquet(f"{scratch}/match_results.parquet")
    expected = feed.dropDuplicates(["Match_ID", "loaded_at"]).count()
    for folder in (small, scratch):
        assert stream_jobs.streaming_dedupe(spark, folder).count() == expected
    one, many = (stream_jobs.streaming_standings(spark, folder) for folder in (small, scratch))
    assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0 < one.count()
