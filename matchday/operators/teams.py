"""Canonical team names.

Every raw spelling of a club in the feed maps to one name. The matching key is the
spelling in Unicode NFC with blanks and tabs trimmed, case-folded. A key that equals a
known alias (case-folded NFC) takes that alias's club; any other key takes its most
frequent trimmed spelling over all home and away occurrences, ties going to the smallest
by code point. Case, surrounding blanks and Unicode form therefore never matter.

Spark first counts occurrences per distinct raw value (a partial aggregation, so hot
names cost nothing extra); only those distinct values go through the Python NFC step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.names import nfc_fold, spelling_and_key
from matchday.schema import require_columns


def name_occurrences(feed: DataFrame) -> DataFrame:
    """raw_name, occurrences: home plus away appearances of every non-null raw spelling."""
    require_columns(feed, ["HomeTeam", "AwayTeam"], "match feed")
    both = feed.select(F.explode(F.array(F.col("HomeTeam"), F.col("AwayTeam"))).alias("raw_name"))
    return (
        both.where(F.col("raw_name").isNotNull())
        .groupBy("raw_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def alias_keys(aliases: DataFrame) -> DataFrame:
    """key, alias_team: the club of each case-folded NFC alias."""
    require_columns(aliases, ["alias", "team"], "team aliases")
    return (
        aliases.select(nfc_fold(F.col("alias")).alias("key"), F.col("team"))
        .groupBy("key")
        .agg(F.min("team").alias("alias_team"))
    )


def team_name_mapping(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """raw_name, team for every distinct non-null HomeTeam or AwayTeam value."""
    return mapping_from_occurrences(name_occurrences(feed), aliases)


def mapping_from_occurrences(occ: DataFrame, aliases: DataFrame) -> DataFrame:
    """raw_name, team from occurrence counts (raw_name, occurrences); counts of several
    loads may be passed as separate rows of the same raw_name.

    After one shuffle by key, both the per-spelling totals and the choice of the most
    frequent spelling are windows within that partitioning, so no further shuffle of
    the name table is needed.
    """
    occ = occ.groupBy("raw_name").agg(F.sum("occurrences").alias("occurrences"))
    keyed = occ.select(
        "raw_name", "occurrences", spelling_and_key(F.col("raw_name")).alias("_s")
    ).select("raw_name", "occurrences", "_s.spelling", "_s.key")
    per_spelling = Window.partitionBy("key", "spelling")
    ranked = Window.partitionBy("key").orderBy(F.col("_n").desc(), F.col("spelling").asc())
    whole_key = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chosen = (
        keyed.repartition("key")
        .withColumn("_n", F.sum("occurrences").over(per_spelling))
        .withColumn("top_spelling", F.first("spelling").over(whole_key))
    )
    return chosen.join(alias_keys(aliases), "key", "left").select(
        "raw_name", F.coalesce("alias_team", "top_spelling").alias("team")
    )


def team_name_variants(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """team, spellings, occurrences, variant_occurrences per canonical club."""
    occ = name_occurrences(feed)
    mapped = occ.join(team_name_mapping(feed, aliases), "raw_name")
    return mapped.groupBy("team").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("occurrences").alias("occurrences"),
        F.sum(F.when(F.col("raw_name") != F.col("team"), F.col("occurrences")).otherwise(0))
        .alias("variant_occurrences"),
    )


def apply_team_names(df: DataFrame, mapping: DataFrame,
                     columns: tuple[str, ...] = ("HomeTeam", "AwayTeam")) -> DataFrame:
    """Replace each raw team column by its canonical name (null stays null)."""
    out = df
    for c in columns:
        m = mapping.select(F.col("raw_name").alias(f"_{c}_raw"), F.col("team").alias(f"_{c}_team"))
        out = (
            out.join(m, out[c] == m[f"_{c}_raw"], "left")
            .withColumn(c, F.col(f"_{c}_team"))
            .drop(f"_{c}_raw", f"_{c}_team")
        )
    return out
