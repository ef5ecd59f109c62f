"""How a division season went: who led it and when, which fixtures are missing or doubled, and
what teams made of half-time scores. All take curated matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.league_tables import team_matches
from matchday.storage import stored

SEASON = ["Div", "Season"]


def table_leaders(curated: DataFrame) -> DataFrame:
    """Unbroken spells at the top of each division season: spell number, Team, its first and last
    match day and the number of match days in it.

    The table after each day is ordered by points, goal difference, goals scored, then name. Days
    are summed up by team first, so the windows see a row for each team and day of one season.
    """
    result = F.col("result")
    days = team_matches(curated).groupBy(*SEASON, "match_date", "Team").agg(
        F.sum(F.when(result == "W", 3).when(result == "D", 1).otherwise(0)).alias("points"),
        F.sum(F.col("scored") - F.col("against")).alias("difference"), F.sum("scored").alias("scored"))
    so_far = Window.partitionBy(*SEASON, "Team").orderBy("match_date")
    totals = days.select(*SEASON, "match_date", "Team", *(F.sum(c).over(so_far).alias(c) for c in ("points", "difference", "scored")),
                         F.lead("match_date").over(so_far).alias("until"))
    # A team's record holds on every match day up to its next match.
    calendar = days.groupBy(*SEASON).agg(F.sort_array(F.collect_set("match_date")).alias("days"))
    held = totals.join(calendar, SEASON).withColumn("day", F.explode(F.filter(
        "days", lambda d: (d >= F.col("match_date")) & (F.col("until").isNull() | (d < F.col("until"))))))
    # The smallest of these is first in the table.
    place = F.struct(-F.col("points"), -F.col("difference"), -F.col("scored"), F.col("Team").alias("Team"))
    leaders = held.groupBy(*SEASON, "day").agg(F.min(place)["Team"].alias("Team"))
    by_day = Window.partitionBy(*SEASON).orderBy("day")
    changed = F.coalesce(F.col("Team") != F.lag("Team").over(by_day), F.lit(True))
    spells = leaders.withColumn("changed", changed.cast("int")).withColumn("spell", F.sum("changed").over(by_day).cast("int"))
    return spells.groupBy(*SEASON, "spell").agg(
        F.first("Team").alias("Team"), F.min("day").alias("from_date"), F.max("day").alias("to_date"), F.count("*").alias("match_days"))


def fixture_gaps(curated: DataFrame, divisions: DataFrame) -> DataFrame:
    """Ordered pairs of a season's teams that did not meet exactly once at the first one's ground:
    status missing or repeated, the number of matches, and their first and last dates.

    A season's teams are as many as its division has, those with the most matches; others are
    misspelt or belong to another season. Matches are summed up by fixture once, and the fixtures
    stored, for the teams' numbers of matches and for what is returned.
    """
    fixture = [*SEASON, "HomeTeam", "AwayTeam"]
    met = stored(curated.groupBy(*fixture).agg(
        F.count("*").alias("matches"), F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date")), "fixtures")
    sides = met.select(*SEASON, F.explode(F.array("HomeTeam", "AwayTeam")).alias("Team"), "matches")
    played = sides.groupBy(*SEASON, "Team").agg(F.sum("matches").alias("n"))
    rank = F.row_number().over(Window.partitionBy(*SEASON).orderBy(F.col("n").desc(), "Team"))
    teams = played.withColumn("rank", rank).join(divisions.select("Div", "teams_per_season"), "Div")
    teams = teams.where("rank <= teams_per_season").groupBy(*SEASON).agg(F.collect_list("Team").alias("teams"))
    pairs = teams.select(*SEASON, "teams", F.explode("teams").alias("HomeTeam")).select(
        *SEASON, "HomeTeam", F.explode("teams").alias("AwayTeam")).where("HomeTeam != AwayTeam")
    found = pairs.join(met, fixture, "left").withColumn("matches", F.coalesce("matches", F.lit(0).cast("long"))).where("matches != 1")
    status = F.when(F.col("matches") == 0, "missing").otherwise("repeated")
    return found.select(*fixture, status.alias("status"), "matches", "first_date", "last_date")


def half_time_turnarounds(curated: DataFrame) -> DataFrame:
    """Per team and division season: matches with a usable half-time score, how often the team was
    behind or ahead then, the points it rescued from behind and those it gave away after leading.

    ``curated`` also has HTHG and HTAG. A half-time score is usable if it is known, not negative and
    not above the final one.
    """
    usable = curated.where("HTHG between 0 and FTHG and HTAG between 0 and FTAG")
    side = lambda team, own, other, win: F.struct(
        F.col(team).alias("Team"), (F.col(own) < F.col(other)).alias("behind"), (F.col(own) > F.col(other)).alias("ahead"),
        F.when(F.col("FTR") == win, 3).when(F.col("FTR") == "D", 1).otherwise(0).alias("points"))
    rows = usable.select(*SEASON, F.inline(F.array(side("HomeTeam", "HTHG", "HTAG", "H"), side("AwayTeam", "HTAG", "HTHG", "A"))))
    total = lambda condition, value: F.sum(F.when(F.col(condition), value).otherwise(0)).cast("long")
    return rows.groupBy(*SEASON, "Team").agg(
        F.count("*").alias("matches"), F.count_if("behind").alias("trailing"), F.count_if("ahead").alias("leading"),
        total("behind", F.col("points")).alias("points_rescued"), total("ahead", 3 - F.col("points")).alias("points_lost"))
