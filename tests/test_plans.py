"""Physical plans: one scan and no Python in the season tables, filters and columns
reaching the scan, partition pruning on stored tables, and properties of generated
clean leagues (made-up teams and scores)."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from matchday.operators import ranking
from matchday.plans import standings as st
from matchday.schema import MATCH_CSV_SCHEMA
from matchday.sources import parquet_store
from matchday.sources.tables import read_matches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_tables_scan_once_without_python(spark, small):
    plan = _plan(st.standings_table(read_matches(spark, small)))
    assert plan.count("FileScan parquet") == 1
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(Div,D1)" in plan
    assert "GreaterThanOrEqual(Season,2000)" in plan and "<= 2015)" in plan
    assert "HTHG" not in plan and "loaded_at" not in plan  # unused columns are not read


def test_partial_aggregation_before_the_shuffle(spark, small):
    plan = _plan(st.standings_table(read_matches(spark, small)))
    assert "partial_sum" in plan or "partial_count" in plan


def test_slice_reads_only_chosen_seasons(spark, small, scratch):
    st.store_standings(st.standings_table(read_matches(spark, small)), scratch)
    stored = parquet_store.read_standings(spark, f"{scratch}/standings")
    sliced = ranking.standings_slice(stored, [2004, 2008], ["x"])
    plan = _plan(sliced)
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "Season" in partition_filters and "2004" in partition_filters and "2008" in partition_filters


def _double_round_robin(n_teams: int, seasons: list[int], seed: int):
    rng = random.Random(seed)
    teams = [f"Team{i:02d}" for i in range(n_teams)]
    rows, mid = [], 0
    for season in seasons:
        for h in teams:
            for a in teams:
                if h == a:
                    continue
                mid += 1
                hg, ag = rng.randint(0, 4), rng.randint(0, 4)
                ftr = "H" if hg > ag else "A" if hg < ag else "D"
                rows.append((mid, "D1", season, f"{season}-09-01", h, a, hg, ag, ftr))
    return rows


@settings(max_examples=5, deadline=None)
@given(n_teams=st_.integers(min_value=2, max_value=7), seed=st_.integers(0, 10_000))
def test_clean_league_properties(spark, n_teams, seed):
    rows = _double_round_robin(n_teams, [2001, 2002], seed)
    df = spark.createDataFrame(rows, MATCH_CSV_SCHEMA)
    table = st.standings_table(df)
    per_season = table.groupBy("Season").agg(
        F.sum("Win").alias("w"), F.sum("Loss").alias("l"), F.sum("GoalDifferentials").alias("gd"),
        F.count(F.lit(1)).alias("n"), F.max("TeamPosition").alias("maxpos"),
        F.count_distinct("TeamPosition").alias("positions"),
    ).collect()
    for r in per_season:
        assert r.w == r.l and r.gd == 0
        assert r.n == n_teams == r.maxpos == r.positions
    assert table.where(F.col("Win") + F.col("Loss") + F.col("Tie") != F.col("TotalGames")).count() == 0
    shuffled = st.standings_table(df.repartition(7, "HomeTeam"))
    assert sorted(table.collect()) == sorted(shuffled.collect())
