"""One history of matches from two sources: the curated feed and the archived exports.

A fixture is a division, season, date and pair of teams. The sources give matches different
identifiers, so archive teams get the names that the feed uses, and fixtures are matched by
what they are. The feed's score has precedence; where the archive has another one, the fixture
is marked for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.cleaning import OUTER_BLANKS, curated_form, valid_records
from matchday.operators.teams import mapping_from_occurrences, name_occurrences

FIXTURE = ["Div", "Season", "match_date", "HomeTeam", "AwayTeam"]
#: The same, so that rows grouped by it are also in order of Season, by which they are stored.
BY_SEASON = ["Season", "Div", "match_date", "HomeTeam", "AwayTeam"]


def archive_team_names(archive: DataFrame, feed_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """raw_name, team for every archive spelling: the alias's club, else the feed's name of the
    club, else the archive's most frequent spelling. ``feed_names`` is the feed's mapping."""
    # The feed's names of aliased clubs are those of the aliases, so the two lists agree.
    known = aliases.select("alias", "team").unionByName(
        feed_names.select(F.regexp_replace("raw_name", OUTER_BLANKS, "").alias("alias"), "team"))
    return mapping_from_occurrences(name_occurrences(archive), known)


def curated_archive(archive: DataFrame, names: DataFrame, divisions: DataFrame) -> DataFrame:
    """The archive rows that pass the match rules, in the form of the curated matches."""
    rows = archive.withColumn("Date", F.col("Date").cast("string")).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    return curated_form(valid_records(rows, divisions), names)


def merged_history(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """One row for each fixture in either source, with its ``source`` (feed, archive or both),
    the match of each source that counts, and whether their scores differ.

    Where a source repeats a fixture, its latest delivery counts, then the largest Match_ID.
    Both sources are dealt by fixture and then sorted once. Few fixtures repeat, so combining
    them before the shuffle would sort nearly every row once more.
    """
    newest = F.struct("loaded_at", "Match_ID", "FTHG", "FTAG", "FTR")
    rows = feed.select(*FIXTURE, newest.alias("feed"), F.lit(None).cast(feed.select(newest).schema[0].dataType).alias("archive"))
    rows = rows.unionByName(archive.select(*FIXTURE, F.lit(None).cast(rows.schema["feed"].dataType).alias("feed"), newest.alias("archive")))
    both = rows.repartition(*BY_SEASON).groupBy(*BY_SEASON).agg(F.max("feed").alias("feed"), F.max("archive").alias("archive"))
    in_feed, in_archive = F.col("feed").isNotNull(), F.col("archive").isNotNull()
    differ = (F.col("feed.FTHG") != F.col("archive.FTHG")) | (F.col("feed.FTAG") != F.col("archive.FTAG"))
    return both.select(
        *FIXTURE,
        *(F.when(in_feed, F.col(f"feed.{c}")).otherwise(F.col(f"archive.{c}")).alias(c) for c in ("FTHG", "FTAG", "FTR")),
        F.when(in_feed & in_archive, "both").when(in_feed, "feed").otherwise("archive").alias("source"),
        F.col("feed.Match_ID").alias("feed_match_id"), F.col("archive.Match_ID").alias("archive_match_id"),
        F.coalesce(differ, F.lit(False)).alias("score_conflict"),
    )
