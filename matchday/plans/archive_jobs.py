"""Jobs over the archived match CSV exports (``match_csv_lines``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from matchday.operators.prepare import prepare_matches
from matchday.sources import archive, csv_files, parquet_store
from matchday.sources.tables import read_archive_lines
from matchday.storage import new_work_path


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines bound by position to the declared nine-column schema."""
    return archive.scan_typed(read_archive_lines(spark, tables_dir))


def ingest_archive(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Bind each file by its header, store valid matches (once per Match_ID) partitioned
    by Season and rejected lines with their reason. Fails before writing when a header
    lacks a required column. Returns (matches path, quarantine path)."""
    archive.check_headers(lines)
    # Both outputs come from the same parsed lines; keep them for the second write.
    bound = archive.bind_by_header(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        matches_path, quarantine_path = f"{out_dir}/matches", f"{out_dir}/quarantine"
        parquet_store.write_partitioned(
            archive.valid_matches(bound), matches_path, ("Season",), spread="rebalance"
        )
        parquet_store.write_table(archive.quarantine(bound), quarantine_path)
    finally:
        bound.unpersist()
    return matches_path, quarantine_path


def csv_ingest_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archive and return the stored typed match table."""
    lines = read_archive_lines(spark, tables_dir)
    matches_path, _ = ingest_archive(lines, new_work_path(spark, "csv_ingest"))
    schema = archive.valid_matches(archive.bind_by_header(lines)).schema
    return spark.read.schema(schema).parquet(matches_path).select(
        "Match_ID", "Div", "Season", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
        "file_name", "line_no",
    )


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected archive lines with the first rule each breaks."""
    return archive.quarantine(archive.bind_by_header(read_archive_lines(spark, tables_dir)))


def csv_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: declared header and line counts."""
    return archive.file_layouts(read_archive_lines(spark, tables_dir))


def duplicate_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files that are line-for-line copies of a file with a smaller name."""
    return archive.duplicate_files(read_archive_lines(spark, tables_dir))


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive read as CSV with column types inferred from the text of each layout."""
    return csv_files.read_lines_inferred(read_archive_lines(spark, tables_dir))


def load_and_prepare_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inferred archive rows, renamed and cut to the nine match columns."""
    return prepare_matches(csv_scan_inferred(spark, tables_dir))
