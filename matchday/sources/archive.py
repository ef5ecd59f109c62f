"""Archived match CSV exports held as one row per physical line.

The archive table has ``file_name``, ``line_no`` (1-based) and ``line`` (text without
the line break). Line 1 of a file is its header. Files differ in layout, so this module
binds fields either by position (the declared nine-column schema) or by the names in
each file's own header, and sorts lines into valid matches and a quarantine.

Everything runs as DataFrame expressions: line cleaning, quote-aware field splitting and
type checks are regular expressions inside generated code. Files are joined to their
header by ``file_name``; only one header row per file takes part in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import csvtext, dates
from matchday.schema import MATCH_CSV_SCHEMA, RAW_MATCH_COLUMNS, require_columns

# Order in which the ingest rules are checked; a quarantined line reports the first
# rule it breaks.
INGEST_RULES = ["field_count", "match_id", "season", "date", "goals", "result", "team"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): repeated deliveries of a line collapse."""
    require_columns(lines, ["file_name", "line_no", "line"], "archive lines")
    return lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])


def file_headers(lines: DataFrame) -> DataFrame:
    """file_name, header (line 1 cleaned) and header_fields (its unquoted names)."""
    first = distinct_lines(lines).where(F.col("line_no") == 1)
    header = csvtext.clean_line("line")
    return first.select(
        "file_name",
        header.alias("header"),
        csvtext.fields(header).alias("header_fields"),
        F.col("line").startswith(csvtext.BOM).alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that are neither empty nor a repeat of the file's header,
    with ``text`` (cleaned line), ``fields`` and the file's ``header_fields``."""
    body = distinct_lines(lines).where(F.col("line_no") > 1).withColumn(
        "text", csvtext.clean_line("line")
    )
    headers = file_headers(lines).select("file_name", "header", "header_fields")
    joined = body.join(headers, "file_name", "left")
    keep = (F.col("text") != "") & (F.col("header").isNull() | (F.col("text") != F.col("header")))
    return joined.where(keep).withColumn("fields", csvtext.fields(F.col("text")))


def _int_or_null(text: Column, type_name: str) -> Column:
    """Plain (optionally signed) integer text to ``type_name``; anything else is null."""
    return F.when(csvtext.is_plain_int(text), text.try_cast(type_name))


def _text_or_null(text: Column) -> Column:
    return F.when(text != "", text)


def scan_typed(lines: DataFrame) -> DataFrame:
    """Bind fields by position to the declared nine-column schema, whatever the header.

    Missing fields are null and extra fields ignored; an empty field is null; an int
    column holding anything but a plain integer (``2005/06``, ``?``, ``1.0``) is null.
    Files whose columns are moved therefore load shifted values, as a positional
    reader does.
    """
    rows = data_lines(lines)
    cols = []
    for i, field in enumerate(MATCH_CSV_SCHEMA.fields):
        raw = F.get(F.col("fields"), i)
        if field.dataType.typeName() in ("long", "integer"):
            value = _int_or_null(raw, "bigint" if field.dataType.typeName() == "long" else "int")
        else:
            value = _text_or_null(raw)
        cols.append(value.alias(field.name))
    return rows.select("file_name", "line_no", *cols)


def _by_header(name: str) -> Column:
    """The field under header ``name`` in this line (null if the header lacks it or the
    line is too short)."""
    pos = F.array_position(F.col("header_fields"), name)
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def bind_by_header(lines: DataFrame) -> DataFrame:
    """Data lines with each of the nine match columns taken from the field its own file's
    header names, checked by the ingest rules. ``reason`` is the first rule that a line breaks;
    only such a line keeps its text."""
    rows = data_lines(lines)
    raw = {c: _by_header(c) for c in RAW_MATCH_COLUMNS}
    bound = rows.select(
        "file_name", "line_no", "line", "fields", "header_fields",
        *[raw[c].alias(f"_{c}") for c in RAW_MATCH_COLUMNS],
    )
    season_text = F.col("_Season")
    season_ok = season_text.rlike(r"^[0-9]{4}$") | season_text.rlike(r"^[0-9]{4}/[0-9]{2}$")
    date_value = F.coalesce(dates.iso_date(F.col("_Date")), dates.dmy4_date(F.col("_Date")))

    def non_neg(c: str, type_name: str) -> Column:
        return F.when(csvtext.is_non_negative_int(F.col(c)), F.col(c).try_cast(type_name))

    checked = bound.select(
        "*",
        non_neg("_Match_ID", "bigint").alias("Match_ID"),
        F.when(season_ok, F.substring(season_text, 1, 4).cast("int")).alias("Season"),
        date_value.alias("Date"),
        non_neg("_FTHG", "int").alias("FTHG"),
        non_neg("_FTAG", "int").alias("FTAG"),
    )
    failures = {
        "field_count": F.size("fields") != F.size("header_fields"),
        "match_id": F.col("Match_ID").isNull(),
        "season": F.col("Season").isNull(),
        "date": F.col("Date").isNull(),
        "goals": F.col("FTHG").isNull() | F.col("FTAG").isNull(),
        "result": ~F.coalesce(F.col("_FTR").isin("H", "A", "D"), F.lit(False)),
        "team": (F.coalesce(F.col("_HomeTeam"), F.lit("")) == "")
        | (F.coalesce(F.col("_AwayTeam"), F.lit("")) == ""),
    }
    reason = None
    for rule in reversed(INGEST_RULES):
        cond = F.coalesce(failures[rule], F.lit(True))
        reason = F.when(cond, F.lit(rule)) if reason is None else F.when(cond, F.lit(rule)).otherwise(reason)
    return checked.withColumn("reason", reason).select(
        "file_name", "line_no", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason",
        "Match_ID", "_Div", "Season", "Date", "_HomeTeam", "_AwayTeam", "FTHG", "FTAG", "_FTR",
    )


def missing_header_columns(lines: DataFrame) -> DataFrame:
    """file_name and the required columns its header lacks, for files lacking any."""
    headers = file_headers(lines)
    missing = F.filter(
        F.array(*[F.lit(c) for c in RAW_MATCH_COLUMNS]),
        lambda c: ~F.array_contains(F.col("header_fields"), c),
    )
    return headers.select("file_name", missing.alias("missing")).where(F.size("missing") > 0)


def check_headers(lines: DataFrame) -> None:
    """Raise ValueError when any file's header lacks a required column (one small job)."""
    bad = missing_header_columns(lines)
    shown = bad.limit(5).collect()
    if shown:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in shown)
        raise ValueError(f"{bad.count()} archive file header(s) lack required columns, for example {detail}")


def valid_matches(bound: DataFrame) -> DataFrame:
    """One row per valid Match_ID; copies keep the smallest (file_name, line_no)."""
    valid = bound.where(F.col("reason").isNull())
    w = Window.partitionBy("Match_ID").orderBy("file_name", "line_no")
    return (
        valid.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(
            "Match_ID", F.col("_Div").alias("Div"), "Season", "Date",
            F.col("_HomeTeam").alias("HomeTeam"), F.col("_AwayTeam").alias("AwayTeam"),
            "FTHG", "FTAG", F.col("_FTR").alias("FTR"), "file_name", "line_no",
        )
    )


def quarantine(bound: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no, the original line and the first broken rule."""
    return bound.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: header, number of header names, BOM and CRLF flags, data and empty
    line counts."""
    distinct = distinct_lines(lines)
    headers = file_headers(lines)
    no_cr = F.regexp_replace("line", "\r$", "")
    text = csvtext.clean_line("line")
    counts = (
        distinct.join(headers.select("file_name", "header"), "file_name", "left")
        .groupBy("file_name")
        .agg(
            F.count_if(
                (F.col("line_no") > 1) & (text != "")
                & (F.col("header").isNull() | (text != F.col("header")))
            ).alias("data_lines"),
            F.count_if(no_cr == "").alias("empty_lines"),
        )
    )
    return headers.join(counts, "file_name", "left").select(
        "file_name", "header",
        F.size(csvtext.split_fields(F.col("header"))).cast("int").alias("columns"),
        "has_bom", "crlf", "data_lines", "empty_lines",
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once: file_name and original, the smallest name among
    files with the same number of lines and the same text at every line number.

    Each file gets an order-sensitive 128-bit fingerprint (two independent sums of
    64-bit hashes of (line_no, line), plus the line count) in one aggregation; each file
    is then paired with the smallest name sharing its fingerprint (one partner, not all
    pairs) and the pair is confirmed line by line, so a fingerprint collision can never
    report a false copy.
    """
    distinct = distinct_lines(lines)
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second"))
    prints = distinct.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"),
    )
    by_print = Window.partitionBy("n", "s1", "s2")
    candidates = prints.withColumn("original", F.min("file_name").over(by_print)).where(
        F.col("original") != F.col("file_name")
    ).select("file_name", "original", "n")
    mine = distinct.select("file_name", "line_no", F.col("line").alias("_mine"))
    theirs = distinct.select(
        F.col("file_name").alias("original"), "line_no", F.col("line").alias("_theirs")
    )
    compared = (
        candidates.join(mine, "file_name")
        .join(theirs, ["original", "line_no"], "left")
        .groupBy("file_name", "original", "n")
        .agg(F.count_if(F.col("_mine") == F.col("_theirs")).alias("_same"))
    )
    return compared.where(F.col("_same") == F.col("n")).select("file_name", "original")
