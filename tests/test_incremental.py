"""Stored tables kept current: refreshing touched seasons only, restartable season runs
and the curated match store under batches, re-applied batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from matchday.operators import cleaning
from matchday.plans import incremental as inc
from matchday.plans import standings as st
from matchday.schema import FEED_SCHEMA, MATCH_CSV_SCHEMA
from matchday.sources import parquet_store
from matchday.sources.tables import read_aliases, read_divisions, read_feed, table_path

NINE = [f.name for f in MATCH_CSV_SCHEMA.fields]


def _files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("Season="):
            full = os.path.join(path, d)
            out[d] = {f: os.stat(os.path.join(full, f)).st_mtime_ns for f in os.listdir(full)}
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_rewrites_only_touched_seasons(spark, medium, scratch):
    feed = read_feed(spark, medium)
    cutoff = F.to_timestamp(F.lit("2019-01-01 00:00:00+00:00"))
    st.store_standings(st.standings_table(feed.where(F.col("loaded_at") < cutoff).select(*NINE)), scratch)
    before = _files(f"{scratch}/standings")
    seasons = inc.refresh_seasons(feed.select(*NINE), feed.where(F.col("loaded_at") >= cutoff), scratch)
    after = _files(f"{scratch}/standings")
    assert seasons, "later loads touch some seasons"
    for part, files in before.items():
        season = int(part.split("=")[1])
        if season in seasons:
            assert after[part] != files
        else:
            assert after[part] == files
    stored = parquet_store.read_standings(spark, f"{scratch}/standings")
    assert _rows(stored) == _rows(st.standings_table(feed.select(*NINE)))
    champions = parquet_store.read_stored(spark, f"{scratch}/champions")
    assert _rows(champions) == _rows(stored.where("TeamPosition = 1"))


def test_restart_completes_without_losing_or_doubling(spark, medium, scratch):
    source = table_path(medium, "match_results")
    assert not inc.run_standings(spark, source, scratch, seasons_per_job=1, max_jobs=2)
    assert inc.completed_seasons(spark, scratch) == {2000, 2001}
    # A run that died after writing a season but before recording it leaves a partial
    # partition behind (made up here); the next run must replace it.
    junk = spark.createDataFrame([(2005, "Nobody")], "Season int, Team string")
    junk_full = junk.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("Season", "Team")
                              else F.col(f.name) for f in parquet_store.STANDINGS_SCHEMA.fields])
    parquet_store.write_partitioned(junk_full, f"{scratch}/standings", replace="partitions")
    assert inc.run_standings(spark, source, scratch, seasons_per_job=1)
    assert inc.run_standings(spark, source, scratch)
    matches = spark.read.parquet(source).select(*NINE)
    stored = parquet_store.read_standings(spark, f"{scratch}/standings")
    assert _rows(stored) == _rows(st.standings_table(matches))
    assert _rows(parquet_store.read_stored(spark, f"{scratch}/champions")) == _rows(
        stored.where("TeamPosition = 1")
    )


def test_daily_loads_equal_curated(spark, small, scratch):
    feed = read_feed(spark, small)
    divisions, aliases = read_divisions(spark, small), read_aliases(spark, small)
    days = sorted(r.d for r in feed.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    for day in days[:3]:
        inc.apply_daily_loads(feed, scratch, day)
    assert len([d for d in os.listdir(f"{scratch}/loads") if d.startswith("load=")]) == 3
    inc.apply_daily_loads(feed, scratch, days[1], since=days[1])  # a day applied twice
    assert inc.last_day_applied(spark, scratch) == days[2]
    middle = days[len(days) // 2]
    # A run that stopped after it had stored some days, before it recorded them.
    rows = feed.where((F.to_date("loaded_at") > F.lit(days[2])) & (F.to_date("loaded_at") <= F.lit(middle)))
    inc.store_loads(rows, f"{scratch}/loads", F.date_format("loaded_at", "yyyy-MM-dd"))
    inc.apply_daily_loads(feed, scratch, days[-1])
    found = inc.curated_from_loads(spark, f"{scratch}/loads", divisions, aliases)
    assert _rows(found) == _rows(cleaning.curate(feed, divisions, aliases))


def test_newer_invalid_delivery_removes_match(spark, small, scratch):
    divisions, aliases = read_divisions(spark, small), read_aliases(spark, small)
    t1 = dt.datetime(2020, 1, 1, 12, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2020, 1, 5, 12, tzinfo=dt.timezone.utc)
    # Made-up deliveries of one match: a valid one, then a re-send with no score.
    good = (900001, "D1", 2019, "2019-12-30", "Ash", "Birch", 1, 0, "H", None, None, None, "f1.csv", t1)
    worse = (900001, "D1", 2019, "2019-12-30", "Ash", "Birch", None, 0, "H", None, None, None, "f2_resend.csv", t2)
    feed = spark.createDataFrame([good, worse], FEED_SCHEMA)
    count = lambda: inc.curated_from_loads(spark, f"{scratch}/loads", divisions, aliases).count()
    inc.apply_daily_loads(feed, scratch, dt.date(2020, 1, 1))
    assert count() == 1
    inc.apply_daily_loads(feed, scratch, dt.date(2020, 1, 5))
    assert count() == 0
    inc.apply_daily_loads(feed, scratch, dt.date(2020, 1, 1), since=dt.date(2020, 1, 1))
    assert count() == 0
