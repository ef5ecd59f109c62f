"""Season tables of every division from the curated matches, and reports read from them.

Each match contributes one row per team (``team_matches``); the tables aggregate those
rows by (Div, Season, Team). Partial aggregation runs before the shuffle, so the
shuffled data is one row per team and season per map task, whatever the number of
matches. Ranking windows then see one row per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.ranking import rank_teams
from matchday.schema import require_columns

WIN, DRAW, LOSS = "W", "D", "L"


def team_matches(curated: DataFrame) -> DataFrame:
    """Two rows per match, one per side: Match_ID, Div, Season, match_date, side, Team,
    Opponent, scored, against and the team's own result W, D or L."""
    require_columns(
        curated, ["Match_ID", "Div", "Season", "match_date", "HomeTeam", "AwayTeam",
                  "FTHG", "FTAG", "FTR"], "curated matches",
    )

    def side(name: str) -> F.Column:
        home = name == "home"
        own, other = ("HomeTeam", "AwayTeam") if home else ("AwayTeam", "HomeTeam")
        scored, against = ("FTHG", "FTAG") if home else ("FTAG", "FTHG")
        win_code, loss_code = ("H", "A") if home else ("A", "H")
        result = (
            F.when(F.col("FTR") == win_code, WIN)
            .when(F.col("FTR") == "D", DRAW)
            .when(F.col("FTR") == loss_code, LOSS)
        )
        return F.struct(
            F.col("Match_ID"), F.col("Div"), F.col("Season"), F.col("match_date"),
            F.lit(name).alias("side"), F.col(own).alias("Team"),
            F.col(other).alias("Opponent"), F.col(scored).alias("scored"),
            F.col(against).alias("against"), result.alias("result"),
        )

    return curated.select(F.inline(F.array(side("home"), side("away"))))


def division_standings(curated: DataFrame) -> DataFrame:
    """Season tables of every division: Played, Win, Loss, Tie, goals, GoalDifferentials,
    WinPercentage (0-100, rounded half-up to 2 places) and TeamPosition by win percentage,
    then goal difference, then team name."""
    rows = team_matches(curated)
    table = rows.groupBy("Div", "Season", "Team").agg(
        F.count(F.lit(1)).alias("Played"),
        F.count_if(F.col("result") == WIN).alias("Win"),
        F.count_if(F.col("result") == LOSS).alias("Loss"),
        F.count_if(F.col("result") == DRAW).alias("Tie"),
        F.sum("scored").alias("GoalsScored"),
        F.sum("against").alias("GoalsAgainst"),
    )
    table = table.withColumns({
        "GoalDifferentials": F.col("GoalsScored") - F.col("GoalsAgainst"),
        "WinPercentage": F.round(
            F.try_divide(F.col("Win"), F.col("Played").cast("double")) * 100, 2
        ),
    })
    return rank_teams(table, partition_by=("Div", "Season")).select(
        "Div", "Season", "Team", "Played", "Win", "Loss", "Tie", "GoalsScored",
        "GoalsAgainst", "GoalDifferentials", "WinPercentage", "TeamPosition",
    )


def points_standings(standings: DataFrame) -> DataFrame:
    """Conventional tables: Points = 3 per win + 1 per draw; Position by points, goal
    difference, goals scored, then team name."""
    pts = standings.withColumn("Points", F.col("Win") * 3 + F.col("Tie"))
    ranked = rank_teams(
        pts, partition_by=("Div", "Season"),
        order_by=("Points", "GoalDifferentials", "GoalsScored"), position_col="Position",
    )
    return ranked.select(
        "Div", "Season", "Team", "Played", "Win", "Tie", "Loss", "GoalsScored",
        "GoalDifferentials", "Points", "Position",
    )


def restated_rows(first: DataFrame, latest: DataFrame) -> DataFrame:
    """The teams whose position, win percentage or goal difference differs between two
    versions of the season tables; a team that one version lacks has nulls there."""
    keys = ["Div", "Season", "Team"]
    measures = {"position": "TeamPosition", "win_percentage": "WinPercentage", "goal_difference": "GoalDifferentials"}

    def version(table: DataFrame, name: str) -> DataFrame:
        return table.select(*keys, *(F.col(c).alias(f"{name}_{m}") for m, c in measures.items()))

    both = version(first, "first").join(version(latest, "latest"), keys, "full")
    same = [F.col(f"first_{m}").eqNullSafe(F.col(f"latest_{m}")) for m in measures]
    return both.where(~(same[0] & same[1] & same[2])).select(
        *keys, *(f"{name}_{m}" for m in measures for name in ("first", "latest")))


def division_champions(standings: DataFrame) -> DataFrame:
    """Position-1 row of every (Div, Season)."""
    return standings.where(F.col("TeamPosition") == 1).select(
        "Div", "Season", "Team", "Played", "Win", "GoalDifferentials", "WinPercentage"
    )


def bottom_three(standings: DataFrame) -> DataFrame:
    """The three highest positions (lowest placed) of every (Div, Season)."""
    w = Window.partitionBy("Div", "Season").orderBy(F.col("TeamPosition").desc())
    return (
        standings.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= 3)
        .select("Div", "Season", "TeamPosition", "Team", "WinPercentage")
    )


def champion_margin(standings: DataFrame) -> DataFrame:
    """Leader and runner-up of every (Div, Season) with two or more teams, and the gaps
    in win percentage and goal difference between them."""
    top2 = standings.where(F.col("TeamPosition") <= 2)
    pos = F.col("TeamPosition")

    def at(p: int, c: str) -> F.Column:
        return F.max(F.when(pos == p, F.col(c)))

    pairs = top2.groupBy("Div", "Season").agg(
        at(1, "Team").alias("champion"),
        at(2, "Team").alias("runner_up"),
        (at(1, "WinPercentage") - at(2, "WinPercentage")).alias("win_pct_gap"),
        (at(1, "GoalDifferentials") - at(2, "GoalDifferentials")).alias("goal_diff_gap"),
        F.count(F.lit(1)).alias("_n"),
    )
    return pairs.where(F.col("_n") == 2).drop("_n")


def position_changes(standings: DataFrame) -> DataFrame:
    """Each team's position against its position in the same division a season earlier."""
    prev = standings.select(
        F.col("Div").alias("_div"), F.col("Team").alias("_team"),
        (F.col("Season") + 1).alias("_season"), F.col("TeamPosition").alias("previous_position"),
    )
    cur = standings.select("Div", "Season", "Team", "TeamPosition")
    joined = cur.join(
        prev,
        (cur["Div"] == prev["_div"]) & (cur["Team"] == prev["_team"])
        & (cur["Season"] == prev["_season"]),
        "left",
    )
    return joined.select(
        "Div", "Season", "Team", "TeamPosition", "previous_position",
        (F.col("previous_position") - F.col("TeamPosition")).alias("change"),
    )


def champion_streaks(champions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive seasons won by the same team in a division."""
    w = Window.partitionBy("Div", "Team").orderBy("Season")
    islands = champions.withColumn("_island", F.col("Season") - F.row_number().over(w))
    return islands.groupBy("Div", "Team", "_island").agg(
        F.min("Season").alias("first_season"),
        F.max("Season").alias("last_season"),
        F.count(F.lit(1)).cast("int").alias("titles"),
    ).drop("_island")


def title_counts(champions: DataFrame) -> DataFrame:
    """Titles per (Div, Team) with the first and last title season."""
    return champions.groupBy("Div", "Team").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("Season").alias("first_title"),
        F.max("Season").alias("last_title"),
    )


def season_summary(standings: DataFrame) -> DataFrame:
    """Per (Div, Season): teams, matches, goals, draws and the champion, all from the season's
    table. Each match counts for two teams there."""
    halved = lambda c: F.expr(f"sum({c}) div 2")
    return standings.groupBy("Div", "Season").agg(
        F.count(F.lit(1)).alias("teams"), halved("Played").alias("matches"), F.sum("GoalsScored").alias("goals"),
        halved("Tie").alias("draws"), F.max(F.when(F.col("TeamPosition") == 1, F.col("Team"))).alias("champion"),
    )
