"""Detect missing or corrupt files in a gold table and recover the table without them."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from editpulse.jobs.compaction import compact_gold
from editpulse.schemas import GOLD_SCHEMAS
from editpulse.sources.folders import Folder
from editpulse.sources.gold import (
    LOST_FILES,
    SKIP_UNREADABLE_OPTIONS,
    WINDOW_DATE,
    GoldTable,
)


def find_unreadable_files(table: GoldTable) -> list[str]:
    """Return the committed files that are missing or cannot be read in full."""
    lenient_table = GoldTable(
        table.spark, table.gold_dir, table.name, skip_unreadable=True
    )
    files = lenient_table.files(lenient_table.snapshot())
    existing_files = [
        file for file in files if Folder(table.spark, unquote(file)).exists()
    ]
    readable_paths = (
        _find_readable_files(table, existing_files) if existing_files else set()
    )
    return sorted(file for file in files if _uri_to_path(file) not in readable_paths)


def recover_gold_table(table: GoldTable) -> list[str]:
    """Rewrite affected date partitions from their readable rows and return the unreadable files.

    Those files are left in place but never opened again. Safe to call while a stream is running.
    """
    unreadable_files = find_unreadable_files(table)
    if unreadable_files:
        dates = {
            file.partition(f"/{WINDOW_DATE}=")[2].partition("/")[0]
            for file in unreadable_files
        } - {""}
        file_names = [file.rpartition("/")[2] for file in unreadable_files]
        recorded_names = table.archive.current().notes.get(LOST_FILES, [])
        lenient_table = GoldTable(
            table.spark, table.gold_dir, table.name, skip_unreadable=True
        )
        compact_gold(lenient_table, dates, {LOST_FILES: recorded_names + file_names})
    return unreadable_files


def _find_readable_files(table: GoldTable, files: list[str]) -> set[str]:
    """Return the paths of non-empty files whose decoded row count matches the Parquet footer."""
    reader = table.spark.read.schema(GOLD_SCHEMAS[table.name]).options(
        **SKIP_UNREADABLE_OPTIONS
    )
    df = reader.parquet(*map(unquote, files))
    by_file = df.groupBy(col("_metadata.file_path"))
    decoded_counts = by_file.agg(count("*"), F.max(xxhash64(*df.columns))).collect()
    footer_counts = dict(by_file.count().collect())
    return {
        _uri_to_path(file)
        for file, n_rows, _ in decoded_counts
        if footer_counts.get(file) == n_rows
    }


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
