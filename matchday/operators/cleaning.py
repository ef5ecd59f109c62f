"""Feed hygiene: repeated rows, re-sent versions, record rules and the curated match table.

The feed delivers each match one or more times. Exact copies (the same file loaded
twice) share Match_ID and loaded_at; re-sent records come later with a larger loaded_at
and may correct the score. The curated table keeps the latest delivery of each match,
drops it when that delivery breaks a rule, and gives teams their canonical names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import dates
from matchday.functions.results import code_from_score, is_valid_code
from matchday.operators.teams import apply_team_names, team_name_mapping
from matchday.schema import CURATED_COLUMNS, FEED_COLUMNS, require_columns
from matchday.storage import checkpoint_dir

# Rule codes, in the order they are listed in reasons (alphabetical).
RULES = ["conflict", "date", "div", "result", "same_team", "score", "season", "team"]

BLANK = r"^[ \t]*$"
OUTER_BLANKS = r"^[ \t]+|[ \t]+$"


def dedupe_rows(feed: DataFrame) -> DataFrame:
    """One copy of every distinct feed row; all columns compared, nulls equal to nulls.

    Rows are dealt by Match_ID first. Few of them repeat, so comparing them before the
    shuffle would only hold, and spill, nearly every row once more.
    """
    return feed.repartition("Match_ID").dropDuplicates()


def record_versions(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per delivered record (Match_ID, loaded_at) with ``columns`` (default all).

    Rows sharing Match_ID and loaded_at are copies of one record, so removing repeated
    rows of the projection leaves one row per record. That is a plain distinct: a hash
    aggregation on the row itself, combined map-side before the shuffle, with no
    per-column aggregate to carry.
    """
    require_columns(feed, ["Match_ID", "loaded_at"], "match feed")
    if columns is not None:
        keep = ["Match_ID", "loaded_at"] + [c for c in columns if c not in ("Match_ID", "loaded_at")]
        feed = feed.select(*keep)
    return feed.distinct()


def latest_versions(feed: DataFrame) -> DataFrame:
    """The latest delivery (largest loaded_at) of every Match_ID, all columns unchanged.

    Rows are dealt by Match_ID, then sorted once. Few matches are delivered more than once,
    so a sort before the shuffle as well would spill nearly every row to drop few.
    """
    return _one_version(feed, F.col("loaded_at").desc())


def first_versions(feed: DataFrame) -> DataFrame:
    """The first delivery (smallest loaded_at) of every Match_ID, all columns unchanged."""
    return _one_version(feed, F.col("loaded_at").asc())


def _one_version(feed: DataFrame, order: Column) -> DataFrame:
    require_columns(feed, ["Match_ID", "loaded_at"], "match feed")
    w = Window.partitionBy("Match_ID").orderBy(order)
    return (
        feed.repartition("Match_ID").withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def _with_checks(records: DataFrame, divisions: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The records with helper columns, and for each match rule whether a record breaks it.

    div: Div is not exactly a known division code. season: Season is null, or (for a
    known Div) before its first season or after its last. date: Date is not a real date
    written yyyy-MM-dd or dd/MM/yy. team: a team is null or blank. same_team: both teams
    are equal after trimming blanks. score: a goal count is null or negative. result:
    FTR is not exactly H, A or D. conflict: a valid FTR that disagrees with a valid score.
    """
    require_columns(
        records, ["Div", "Season", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"],
        "match records",
    )
    require_columns(divisions, ["Div", "first_season", "last_season"], "divisions")
    divs = divisions.select(
        F.col("Div").alias("_div"),
        F.col("first_season").alias("_first"),
        F.col("last_season").alias("_last"),
        F.lit(True).alias("_known"),
    )
    joined = records.join(divs, records["Div"] == divs["_div"], "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    score_bad = F.coalesce((F.col("FTHG") < 0) | (F.col("FTAG") < 0), F.lit(True)) | F.col("FTHG").isNull() | F.col("FTAG").isNull()
    result_ok = is_valid_code("FTR")
    season = F.col("Season")
    season_bad = season.isNull() | (
        known & ((season < F.col("_first")) | (F.col("_last").isNotNull() & (season > F.col("_last"))))
    )

    def blank(c: str) -> Column:
        return F.col(c).isNull() | F.col(c).rlike(BLANK)

    def trimmed(c: str) -> Column:
        return F.trim(F.col(c), F.lit(" \t"))

    checks = {
        "conflict": result_ok & ~score_bad & (F.col("FTR") != code_from_score("FTHG", "FTAG")),
        "date": dates.match_date("Date").isNull(),
        "div": ~known,
        "result": ~result_ok,
        "same_team": trimmed("HomeTeam") == trimmed("AwayTeam"),
        "score": score_bad,
        "season": season_bad,
        "team": blank("HomeTeam") | blank("AwayTeam"),
    }
    return joined, {r: F.coalesce(checks[r], F.lit(False)) for r in RULES}


def rule_reasons(records: DataFrame, divisions: DataFrame) -> DataFrame:
    """Add ``reasons``: sorted codes of every match rule the record breaks (empty if none)."""
    checked, broken = _with_checks(records, divisions)
    reasons = F.array_compact(F.array(*[F.when(broken[r], F.lit(r)) for r in RULES]))
    return checked.select(*records.columns, reasons.alias("reasons"))


def valid_records(records: DataFrame, divisions: DataFrame) -> DataFrame:
    """The records that break no match rule. Each is tested up to the first rule it breaks,
    without a list of reasons."""
    checked, broken = _with_checks(records, divisions)
    for rule in RULES:
        checked = checked.where(~broken[rule])
    return checked.select(*records.columns)


def validate_records(feed: DataFrame, divisions: DataFrame) -> DataFrame:
    """Match_ID, loaded_at, reasons for every distinct delivered record breaking a rule."""
    needed = ["Div", "Season", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
    checked = rule_reasons(record_versions(feed, needed), divisions)
    return checked.where(F.size("reasons") > 0).select("Match_ID", "loaded_at", "reasons")


def curate(feed: DataFrame, divisions: DataFrame, aliases: DataFrame) -> DataFrame:
    """The curated match table: one row per Match_ID from its latest delivery.

    A latest delivery that breaks a rule removes the match (an older delivery does not
    take its place). Dates are parsed, team names made canonical, and matches whose two
    canonical teams are equal are dropped. Columns: Match_ID, Div, Season, match_date,
    HomeTeam, AwayTeam, FTHG, FTAG, FTR, loaded_at.
    """
    # The mapping is joined twice (host and visitor). Checkpointing it to the shared
    # checkpoint folder computes it once; it holds one row per distinct spelling.
    checkpoint_dir(feed.sparkSession)
    mapping = team_name_mapping(feed, aliases).checkpoint()
    return curate_latest(latest_versions(feed), divisions, mapping)


def curate_latest(latest: DataFrame, divisions: DataFrame, mapping: DataFrame) -> DataFrame:
    """The curated table from already-selected latest deliveries (one per Match_ID) and
    a raw-to-canonical team mapping."""
    return curated_form(valid_records(latest, divisions), mapping)


def curated_form(valid: DataFrame, mapping: DataFrame, *more: str) -> DataFrame:
    """Valid records with canonical teams and parsed dates, without those whose two teams
    are the same club; ``more`` names columns to keep beside the curated ones."""
    named = apply_team_names(valid, mapping)
    return (
        named.where(F.col("HomeTeam") != F.col("AwayTeam"))
        .withColumn("match_date", dates.match_date("Date"))
        .select(*CURATED_COLUMNS, *more)
    )


def repair_records(latest: DataFrame, divisions: DataFrame) -> DataFrame:
    """The records that break a rule, repaired where the right value is certain, with the
    ``reasons`` that remain and the sorted names of the repaired columns (``repairs``).

    Div and FTR lose outer blanks and become upper case. A missing or impossible Season
    becomes the one that contains the match date. A missing FTR follows from a valid score.
    A code that contradicts the score is left alone, since either may be wrong.
    """
    repaired = ["Div", "FTR", "Season"]
    rejected = rule_reasons(latest, divisions).where(F.size("reasons") > 0).drop("reasons")
    rows = rejected.withColumns({f"_old_{c}": F.col(c) for c in repaired}).withColumns(
        {c: F.upper(F.regexp_replace(c, OUTER_BLANKS, "")) for c in ("Div", "FTR")})
    # The seasons of a division are known only once its code is repaired.
    rows = rule_reasons(rows, divisions)
    season = dates.season_of(dates.match_date("Date")).cast("int")
    wrong_season, wrong_score = (F.array_contains("reasons", r) for r in ("season", "score"))
    no_code = F.coalesce(F.col("FTR"), F.lit("")) == ""
    rows = rows.withColumns({
        "Season": F.when(wrong_season, F.coalesce(season, "Season")).otherwise(F.col("Season")),
        "FTR": F.when(no_code & ~wrong_score, code_from_score("FTHG", "FTAG")).otherwise(F.col("FTR")),
    }).drop("reasons")
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in repaired]
    rows = rows.withColumn("repairs", F.array_compact(F.array(*names))).drop(*(f"_old_{c}" for c in repaired))
    return rule_reasons(rows, divisions)


def match_id_conflicts(feed: DataFrame) -> DataFrame:
    """Matches delivered with more than one distinct (FTHG, FTAG, FTR), nulls equal: the
    number of versions and the first and last delivered values."""
    require_columns(feed, ["Match_ID", "loaded_at", "FTHG", "FTAG", "FTR"], "match feed")
    versions = feed.groupBy("Match_ID", "FTHG", "FTAG", "FTR").agg(
        F.min("loaded_at").alias("_first_at"), F.max("loaded_at").alias("_last_at")
    )
    value = F.struct("FTHG", "FTAG", "FTR")
    per_match = versions.groupBy("Match_ID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(value, "_first_at").alias("_first"),
        F.max_by(value, "_last_at").alias("_last"),
    )
    return per_match.where(F.col("versions") > 1).select(
        "Match_ID",
        "versions",
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in ("FTHG", "FTAG", "FTR")],
        *[F.col(f"_last.{c}").alias(f"last_{c}") for c in ("FTHG", "FTAG", "FTR")],
    )


def late_arrivals(
    feed: DataFrame, threshold_days: int = 30, backfill_end: str = "2018-06-01"
) -> DataFrame:
    """Delivered records loaded at or after the backfill end whose UTC load date is more
    than ``threshold_days`` after the parsed match date."""
    require_columns(feed, ["Match_ID", "loaded_at", "Date"], "match feed")
    end = F.to_timestamp(F.lit(f"{backfill_end} 00:00:00+00:00"))
    late = (
        feed.select("Match_ID", "loaded_at", dates.match_date("Date").alias("match_date"))
        .where((F.col("loaded_at") >= end) & F.col("match_date").isNotNull())
        .withColumn("days_late", F.datediff(dates.utc_date("loaded_at"), F.col("match_date")))
        .where(F.col("days_late") > threshold_days)
    )
    return late.dropDuplicates(["Match_ID", "loaded_at"])


def load_volume_by_day(feed: DataFrame) -> DataFrame:
    """load_date (UTC), rows, distinct matches and distinct files per landing day."""
    require_columns(feed, ["Match_ID", "loaded_at", "source_file"], "match feed")
    return feed.groupBy(dates.utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Match_ID").alias("matches"),
        F.count_distinct("source_file").alias("files"),
    )


def match_date_formats(feed: DataFrame) -> DataFrame:
    """Each distinct non-null raw Date: its format (iso, dmy or none), parsed date, rows."""
    require_columns(feed, ["Date"], "match feed")
    counts = feed.where(F.col("Date").isNotNull()).groupBy(F.col("Date").alias("raw_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        "raw_date",
        dates.date_format_name("raw_date").alias("format"),
        dates.match_date("raw_date").alias("match_date"),
        "rows",
    )


def season_date_mismatch(feed: DataFrame) -> DataFrame:
    """Delivered records whose parsed match date lies outside their labelled Season
    (1 August S to 31 July S+1), with the season that does contain the date."""
    require_columns(feed, ["Match_ID", "loaded_at", "Season", "Date"], "match feed")
    d = dates.match_date("Date")
    rows = feed.select("Match_ID", "loaded_at", "Season", d.alias("match_date")).where(
        F.col("Season").isNotNull() & F.col("match_date").isNotNull()
    )
    expected = dates.season_of(F.col("match_date"))
    return (
        rows.withColumn("expected_season", expected)
        .where(F.col("expected_season") != F.col("Season"))
        .dropDuplicates(["Match_ID", "loaded_at"])
    )


def feed_columns(feed: DataFrame) -> DataFrame:
    """The 14 feed columns in their declared order."""
    return feed.select(*FEED_COLUMNS)
