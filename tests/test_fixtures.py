"""Operator behaviour on small hand-built tables: the documented cases of the original
job, the cases it missed (draws, full ties, one-venue teams, season bounds), rounding
and the missing-column errors. Team names and scores are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchday.operators import prepare, quality, ranking, totals
from matchday.plans import standings as st
from matchday.schema import MATCH_CSV_SCHEMA, NON_WIN_COLUMNS

# Made-up league covering draws, a full tie, one-venue teams and both season bounds.
EDGE_LEAGUE = [
    (1, "D1", 2000, "2000-08-01", "Ash", "Birch", 1, 0, "H"),
    (2, "D1", 2000, "2000-08-02", "Birch", "Ash", 0, 0, "D"),
    (3, "D1", 2000, "2000-08-03", "Ash", "Cedar", 1, 1, "D"),
    (4, "D1", 2000, "2000-08-04", "Cedar", "Ash", 0, 2, "A"),
    (5, "D1", 2000, "2000-08-05", "Birch", "Cedar", 1, 0, "H"),
    (6, "D1", 2000, "2000-08-06", "Cedar", "Birch", 0, 1, "A"),
    (7, "D1", 2015, "2015-08-01", "Ash", "Birch", 1, 0, "H"),
    (8, "D1", 2015, "2015-08-02", "Birch", "Ash", 1, 0, "H"),
    (9, "D1", 2015, "2015-08-03", "Elm", "Fir", 2, 0, "H"),
    (10, "D1", 1999, "1999-08-01", "Ash", "Birch", 5, 0, "H"),
    (11, "D1", 2016, "2016-08-01", "Ash", "Birch", 5, 0, "H"),
    (12, "D2", 2000, "2000-08-01", "Cedar", "Ash", 9, 0, "H"),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_LEAGUE, MATCH_CSV_SCHEMA)


def _table(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("Season", "TeamPosition").collect()]


def test_standings_on_edge_league(edge):
    cols = ["Season", "Team", "TotalGames", "Win", "Loss", "Tie", "GoalDifferentials",
            "WinPercentage", "TeamPosition"]
    assert _table(st.standings_table(edge), cols) == [
        (2000, "Ash", 4, 2, 0, 2, 3, 50.0, 1),
        (2000, "Birch", 4, 2, 1, 1, 1, 50.0, 2),
        (2000, "Cedar", 4, 0, 3, 1, -4, 0.0, 3),
        (2015, "Ash", 2, 1, 1, 0, 0, 50.0, 1),
        (2015, "Birch", 2, 1, 1, 0, 0, 50.0, 2),
    ]


def test_non_win_standings_on_edge_league(edge):
    table = st.standings_table_non_win(edge)
    assert table.columns == NON_WIN_COLUMNS
    rows = [
        (r.Season, r.Team, r.TotalGames, r.Win, r.Loss, r.Tie, r.GoalDifferentials,
         round(r.WinPercentage, 4), r.TeamPosition)
        for r in table.orderBy("Season", "TeamPosition").collect()
    ]
    assert rows == [
        (2000, "Birch", 5, 2, 2, 1, 1, 0.4, 1),
        (2000, "Ash", 6, 2, 2, 2, 3, 0.3333, 2),
        (2000, "Cedar", 5, 0, 4, 1, -4, 0.0, 3),
        (2015, "Elm", 1, 1, 0, 0, 2, 1.0, 1),
        (2015, "Ash", 2, 1, 1, 0, 0, 0.5, 2),
        (2015, "Birch", 2, 1, 1, 0, 0, 0.5, 3),
        (2015, "Fir", 1, 0, 1, 0, -2, 0.0, 4),
    ]


def test_single_scan_equals_composed(edge):
    a = st.standings_table(edge)
    b = st.standings_table_composed(edge)
    assert sorted(a.collect()) == sorted(b.collect())


def test_single_scan_full_equals_outer_join(spark, edge):
    kept = prepare.filter_competition(prepare.flags_from_goals(prepare.prepare_matches(edge)))
    one = totals.season_venue_totals(kept, totals.NON_WIN, "full")
    two = totals.merge_venues(
        totals.venue_totals(kept, "home", totals.NON_WIN),
        totals.venue_totals(kept, "away", totals.NON_WIN), "full",
    )
    assert sorted(one.collect()) == sorted(two.select(*one.columns).collect())


def test_null_team_keeps_one_row_per_venue(spark):
    rows = [(1, "D1", 2001, "x", None, "Ash", 1, 0, "H"), (2, "D1", 2001, "x", "Ash", None, 0, 2, "A")]
    df = spark.createDataFrame(rows, MATCH_CSV_SCHEMA)
    table = st.standings_table_non_win(df)
    assert table.where(F.col("Team").isNull()).count() == 2
    # Ash played at both venues; the null team never pairs and is left out.
    assert [r.Team for r in st.standings_table(df).collect()] == ["Ash"]


def test_rounding_divides_multiplies_then_rounds(spark):
    df = spark.createDataFrame(
        [(23, 160, 23, 40)], "Win long, TotalGames long, GoalsScored long, GoalsAgainst long"
    )
    r = totals.season_rates_percent(df).collect()[0]
    assert r.WinPercentage == 14.37
    assert r.GoalsPerGame == 0.14
    pinned = spark.createDataFrame([(23, 40, 23, 0)], df.schema)
    assert totals.season_rates_percent(pinned).collect()[0].GoalsPerGame == 0.58


def test_flags_from_result_and_goals(spark):
    rows = [
        (1, "D1", 2010, "d", "A", "B", 2, 1, "H"), (2, "D1", 2010, "d", "A", "B", 1, 3, "A"),
        (3, "D1", 2010, "d", "A", "B", 2, 2, "D"), (4, "D1", 2010, "d", "A", "B", None, 2, "h"),
        (5, "D1", 2010, "d", "A", "B", -1, -1, None), (6, "D1", 2010, "d", "A", "B", 0, 0, "H "),
    ]
    df = prepare.prepare_matches(spark.createDataFrame(rows, MATCH_CSV_SCHEMA))
    by_code = {r.Match_ID: (r.HomeTeamWin, r.AwayTeamWin, r.GameTie)
               for r in prepare.flags_from_result(df).collect()}
    assert by_code == {1: (1, 0, 0), 2: (0, 1, 0), 3: (0, 0, 1), 4: (0, 0, 0), 5: (0, 0, 0), 6: (0, 0, 0)}
    by_goals = {r.Match_ID: (r.HomeTeamWin, r.AwayTeamWin, r.GameTie)
                for r in prepare.flags_from_goals(df).collect()}
    assert by_goals == {1: (1, 0, 0), 2: (0, 1, 0), 3: (0, 0, 1), 4: (0, 0, 0), 5: (0, 0, 1), 6: (0, 0, 1)}


def test_filter_keeps_bounds_and_exact_division(spark):
    rows = [("D1", 2001), ("D1", 2010), ("D2", 2005), ("D1", 2017), ("d1", 2005),
            (" D1", 2005), ("D1", 2000), ("D1", 2015), (None, 2005), ("D1", None)]
    df = spark.createDataFrame(rows, "Div string, Season int")
    kept = sorted((r.Div, r.Season) for r in prepare.filter_competition(df).collect())
    assert kept == [("D1", 2000), ("D1", 2001), ("D1", 2010), ("D1", 2015)]


def test_check_outcome_flags_raises_with_count(spark):
    bad = spark.createDataFrame([(1, 1, 1, 0), (2, 0, 0, 1)], "Match_ID long, HomeTeamWin long, AwayTeamWin long, GameTie long")
    with pytest.raises(ValueError, match="^1 row"):
        prepare.check_outcome_flags(bad)
    good = bad.where("Match_ID = 2")
    assert prepare.check_outcome_flags(good) is good


def test_ranking_second_key_and_full_tie(spark):
    rows = [(2010, "Bayern", 0.75, 5), (2010, "Dortmund", 0.5, 2), (2010, "Leverkusen", 0.5, 3),
            (2011, "Bayern", 0.6, 4), (2011, "Dortmund", 0.8, 6), (2012, "Zed", 0.5, 1),
            (2012, "Abe", 0.5, 1)]
    df = spark.createDataFrame(rows, "Season long, Team string, WinPercentage double, GoalDifferentials long")
    pos = {(r.Season, r.Team): r.TeamPosition for r in ranking.rank_teams(df).collect()}
    assert pos[(2010, "Bayern")] == 1 and pos[(2010, "Leverkusen")] == 2 and pos[(2010, "Dortmund")] == 3
    assert pos[(2011, "Dortmund")] == 1
    assert pos[(2012, "Abe")] == 1 and pos[(2012, "Zed")] == 2


@pytest.mark.parametrize("call, missing", [
    (lambda df: prepare.filter_competition(df.drop("Season")), "Season"),
    (lambda df: totals.venue_totals(df.drop("HomeTeamWin", "GameTie"), "home"), "HomeTeamWin, GameTie"),
    (lambda df: totals.merge_venues(df.drop("Team"), df, "full"), "Team"),
    (lambda df: ranking.rank_teams(df.drop("GoalDifferentials")), "GoalDifferentials"),
    (lambda df: ranking.champions(df), "TeamPosition"),
    (lambda df: prepare.prepare_matches(df.drop("FTR", "Date")), "Match_ID, Date, FTAG, FTR"),
])
def test_missing_columns_raise_before_any_job(spark, call, missing):
    df = spark.createDataFrame(
        [(2010, "A", "B", 1, 0, 0, 1, 0, "A", 0.5, 1, "2010-01-01", "H", 1, "D1")],
        "Season long, HomeTeam string, AwayTeam string, HomeTeamWin long, AwayTeamWin long, "
        "GameTie long, HomeTeamGoals long, AwayTeamGoals long, Team string, WinPercentage double, "
        "GoalDifferentials long, Date string, FTR string, FTHG long, Div string",
    )
    with pytest.raises(ValueError, match=missing):
        call(df)


def test_profiles(spark):
    rows = [(1, "D1", 2000, "d", "A", "B", 1, 2, "A"), (2, "D1", 2000, "d", "A", "B", 3, None, None),
            (2, "D1", 2000, "d", "A", "B", 3, None, None), (3, "E0", 2001, "d", "A", "B", -1, -1, "")]
    df = spark.createDataFrame(rows, MATCH_CSV_SCHEMA)
    counts = quality.match_counts(df).collect()[0]
    assert (counts.rows_loaded, counts.rows_in_scope) == (4, 3)
    prof = {r.column_name: r for r in quality.goal_profile(df).collect()}
    assert prof["FTHG"]["count"] == 4 and prof["FTHG"]["min"] == -1 and prof["FTHG"]["max"] == 3
    assert prof["FTAG"]["count"] == 2 and prof["FTAG"]["stddev"] == pytest.approx(2.1213203435596424)
    dist = {r.FinalResult: r["count"] for r in quality.result_distribution(df).collect()}
    assert dist == {"A": 1, None: 2, "": 1}


def test_single_scan_equals_composed_on_dirty_rows(spark, data_root):
    from matchday.sources.tables import read_matches

    matches = read_matches(spark, f"{data_root}/odd")
    a = st.standings_table(matches)
    b = st.standings_table_composed(matches)
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
