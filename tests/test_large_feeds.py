"""What keeps the jobs on a large feed small: one shuffle without spills, and no lone tasks."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.operators import cleaning, match_stats, race
from matchday.operators.history import merged_history
from matchday.plans.incremental import store_loads
from matchday.schema import FEED_SCHEMA
from matchday.sources.archive import bind_by_header


@pytest.fixture()
def feed(spark):
    # Made-up matches, each delivered twice.
    day = dt.datetime(2020, 9, 1)
    rows = [(i, "D1", 2020, "2020-09-01", "Alpha", "Beta", 1, 0, "H", 0, 0, "D", "f", day + dt.timedelta(days=k))
            for i in range(40) for k in range(2)]
    names = ["Match_ID", "Div", "Season", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR",
             "source_file", "loaded_at"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in FEED_SCHEMA) for r in rows], FEED_SCHEMA).repartition(4, "loaded_at", "Match_ID")


@pytest.mark.parametrize("operator, rows", [(cleaning.latest_versions, 40), (cleaning.dedupe_rows, 80)])
def test_rows_are_neither_sorted_nor_held_before_the_shuffle(feed, operator, rows):
    found = operator(feed)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    prepared = found._jdf.queryExecution().executedPlan().toString()
    before = prepared[prepared.index("Exchange hashpartitioning(Match_ID"):]
    assert not any(step in before for step in ("Sort ", "HashAggregate", "WindowGroupLimit")), plan
    assert found.count() == rows


@pytest.mark.parametrize("operator, found", [
    (lambda matches, _: match_stats.goals_trend(matches), [("D1", 2018, 2, 2.0, None), ("D1", 2020, 2, 4.0, None), ("D1", 2021, 1, 1.0, -3.0)]),
    (race.fixture_gaps, [("D1", 2018, "Alpha", "Beta", "repeated", 2), ("D1", 2018, "Beta", "Alpha", "missing", 0), ("D1", 2021, "Beta", "Alpha", "missing", 0)]),
])
def test_matches_are_read_once(spark, operator, found):
    # Made-up matches of three seasons; 2019 has none.
    day = dt.date(2020, 9, 1)
    rows = [(2018, "Alpha", "Beta", 1, 1), (2018, "Alpha", "Beta", 2, 0), (2020, "Alpha", "Beta", 3, 0), (2020, "Beta", "Alpha", 2, 3), (2021, "Alpha", "Beta", 1, 0)]
    matches = spark.createDataFrame(
        [(i, "D1", season, day, *teams, h, a, "H") for i, (season, *teams, h, a) in enumerate(rows)],
        "Match_ID long, Div string, Season int, match_date date, HomeTeam string, AwayTeam string, FTHG int, FTAG int, FTR string")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    divisions = spark.createDataFrame([("D1", 2)], "Div string, teams_per_season int")
    result = operator(matches.mapInArrow(counted, matches.schema), divisions).collect()
    assert sorted(tuple(r)[: len(found[0])] for r in result) == found
    assert seen.value == len(rows)


def test_one_load_is_written_by_all_tasks_that_read_it(feed, scratch):
    store_loads(feed, f"{scratch}/loads", F.lit("one"), spread=None)
    assert sum(f.endswith(".parquet") for f in os.listdir(f"{scratch}/loads/load=one")) > 1


def test_a_stored_load_has_only_what_matches_are_made_of(spark, feed, scratch):
    store_loads(feed, f"{scratch}/loads", F.lit("one"))
    assert not {"source_file", "HTHG", "HTAG", "HTR"} & set(spark.read.parquet(f"{scratch}/loads").columns)


def test_fixtures_are_not_sorted_before_the_shuffle(feed):
    matches = feed.withColumn("match_date", F.to_date("Date"))
    plan = merged_history(matches, matches)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(Season") == 1
    assert not any(step in plan[plan.index("Exchange hashpartitioning(Season"):] for step in ("Sort ", "Aggregate"))


def test_only_rejected_archive_lines_keep_their_text(spark):
    # Made-up lines; the second one has no score.
    lines = ["Match_ID,Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR", "1,D1,2005,2005-09-01,Alpha,Beta,1,0,H", "2,D1,2005,2005-09-01,Alpha,Beta,,,H"]
    rows = spark.createDataFrame([("a.csv", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no int, line string")
    found = {r.line_no: (r.line, r.reason) for r in bind_by_header(rows).collect()}
    assert found == {2: (None, None), 3: (lines[2], "goals")}
