"""Match-level statistics over the curated matches: shares, scorelines, trends, records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.league_tables import WIN, team_matches


def clean_sheets(curated: DataFrame) -> DataFrame:
    """Per (Div, Season, Team): played, clean sheets (opponent scored 0) and games the
    team failed to score in."""
    rows = team_matches(curated)
    return rows.groupBy("Div", "Season", "Team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("against") == 0).alias("clean_sheets"),
        F.count_if(F.col("scored") == 0).alias("failed_to_score"),
    )


def head_to_head(curated: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, whatever the venue: team_a is
    the smaller name by code point."""
    h, a = F.col("HomeTeam"), F.col("AwayTeam")
    home_is_a = h < a
    winner = F.when(F.col("FTR") == "H", h).when(F.col("FTR") == "A", a)
    pairs = curated.select(
        F.least(h, a).alias("team_a"),
        F.greatest(h, a).alias("team_b"),
        winner.alias("_winner"),
        F.when(home_is_a, F.col("FTHG")).otherwise(F.col("FTAG")).alias("_a_goals"),
        F.when(home_is_a, F.col("FTAG")).otherwise(F.col("FTHG")).alias("_b_goals"),
        F.col("FTR"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("_winner") == F.col("team_a")).alias("a_wins"),
        F.count_if(F.col("_winner") == F.col("team_b")).alias("b_wins"),
        F.count_if(F.col("FTR") == "D").alias("draws"),
        F.sum("_a_goals").alias("a_goals"),
        F.sum("_b_goals").alias("b_goals"),
    )


def home_advantage(curated: DataFrame) -> DataFrame:
    """Per (Div, Season): matches, home-win, away-win and draw shares, mean goals."""
    n = F.count(F.lit(1))
    return curated.groupBy("Div", "Season").agg(
        n.alias("matches"),
        (F.count_if(F.col("FTR") == "H") / n).alias("home_win_share"),
        (F.count_if(F.col("FTR") == "A") / n).alias("away_win_share"),
        (F.count_if(F.col("FTR") == "D") / n).alias("draw_share"),
        F.avg("FTHG").alias("home_goals_per_match"),
        F.avg("FTAG").alias("away_goals_per_match"),
    )


def scoreline_frequency(curated: DataFrame) -> DataFrame:
    """Per (Div, FTHG, FTAG): matches and their share of the division's matches."""
    counts = curated.groupBy("Div", "FTHG", "FTAG").agg(F.count(F.lit(1)).alias("matches"))
    per_div = Window.partitionBy("Div")
    return counts.withColumn("share", F.col("matches") / F.sum("matches").over(per_div))


def goals_trend(curated: DataFrame) -> DataFrame:
    """Per (Div, Season): matches, mean goals per match and the change from Season - 1
    of the same division (null when that season has no matches). The seasons of a division
    are compared within one window, so the matches are read once."""
    per = curated.groupBy("Div", "Season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.col("FTHG") + F.col("FTAG")).alias("goals_per_match"),
    )
    before = Window.partitionBy("Div").orderBy("Season")
    follows = F.lag("Season").over(before) == F.col("Season") - 1
    return per.select(
        "Div", "Season", "matches", "goals_per_match",
        F.when(follows, F.col("goals_per_match") - F.lag("goals_per_match").over(before)).alias("change"),
    )


def venue_split(curated: DataFrame) -> DataFrame:
    """Per (Div, Season, Team): games and win percentage at home and away, and the gap."""
    rows = team_matches(curated)
    home = F.col("side") == "home"
    won = F.col("result") == WIN
    t = rows.groupBy("Div", "Season", "Team").agg(
        F.count_if(home).alias("home_played"),
        F.count_if(~home).alias("away_played"),
        F.count_if(home & won).alias("_hw"),
        F.count_if(~home & won).alias("_aw"),
    )
    pct_home = F.when(F.col("home_played") > 0, F.col("_hw") / F.col("home_played") * 100)
    pct_away = F.when(F.col("away_played") > 0, F.col("_aw") / F.col("away_played") * 100)
    return t.select(
        "Div", "Season", "Team", "home_played", "away_played",
        pct_home.alias("home_win_pct"), pct_away.alias("away_win_pct"),
        (pct_home - pct_away).alias("gap"),
    )


def biggest_wins(curated: DataFrame, n: int = 10) -> DataFrame:
    """Per Div, the ``n`` matches with the largest winning margin; ties by total goals
    (more first), then match date and Match_ID. A per-group top-n: Spark keeps only the
    top rows of each map partition before the shuffle, so a large division costs
    little."""
    margin = F.abs(F.col("FTHG") - F.col("FTAG"))
    w = Window.partitionBy("Div").orderBy(
        margin.desc(), (F.col("FTHG") + F.col("FTAG")).desc(),
        F.col("match_date").asc(), F.col("Match_ID").asc(),
    )
    return (
        curated.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "Div", "rank", "Match_ID", "Season", "match_date", "HomeTeam", "AwayTeam",
            "FTHG", "FTAG", margin.cast("int").alias("margin"),
        )
    )


def approx_distinct_teams(feed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per exact non-null Div: an HLL estimate of distinct raw team spellings (home and
    away together) and the exact row count, in one pass without exploding rows.

    With lg_config_k = 16 the relative standard error is about 0.4%.
    """
    per_div = feed.where(F.col("Div").isNotNull()).groupBy("Div").agg(
        F.hll_sketch_agg("HomeTeam", lg_config_k).alias("_h"),
        F.hll_sketch_agg("AwayTeam", lg_config_k).alias("_a"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_div.select(
        "Div",
        F.hll_sketch_estimate(F.hll_union("_h", "_a")).alias("approx_names"),
        "rows",
    )


def approx_goal_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (Div, Season): matches and approximate median and 90th percentile of total
    goals per match (each one of the observed values; relative rank error 1/accuracy)."""
    g = F.col("FTHG") + F.col("FTAG")
    q = curated.groupBy("Div", "Season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx(g, [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "Div", "Season", "matches",
        F.col("_q")[0].cast("int").alias("median_goals"),
        F.col("_q")[1].cast("int").alias("p90_goals"),
    )

