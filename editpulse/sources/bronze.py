"""Bronze layer: directories of JSON Lines files with one complete change event per line."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from editpulse.functions.strict_json import is_blank, with_json_object
from editpulse.schemas import EVENT_SCHEMA
from editpulse.sources.folders import LINE_END, Folder
from editpulse.sources.progress import COMMIT_LOG
from editpulse.sources.published import VERSION_LOG, VersionedTable


def parse_lines(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse each ``line`` with the event schema, optionally pruned to the top-level ``fields``.

    Blank lines are dropped, malformed lines become all-null rows, and fields of the wrong type
    become null. The ``received_at`` column is preserved if present.
    """
    schema = (
        EVENT_SCHEMA
        if fields is None
        else StructType([EVENT_SCHEMA[name] for name in fields])
    )
    non_blank_df = lines.filter(~is_blank(col("line")))
    passthrough_cols = {"received_at"}.intersection(lines.columns)
    return with_json_object(non_blank_df, "line", schema, "event").select(
        *passthrough_cols, "event.*"
    )


def compacted_bronze(spark: SparkSession, path: str) -> VersionedTable:
    """Return the compacted bronze table: lines in ``value``, partitioned by ``event_hour``."""
    return VersionedTable(spark, path, "event_hour", file_format="text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` in a bronze directory with its ``file_path`` and file modification time.

    The directory may contain files, collector subdirectories and compacted tables at any depth.
    Only committed files are read from compacted tables and streaming sinks.
    """
    columns = [
        col("_metadata.file_path"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("line"),
    ]
    return reduce(
        DataFrame.union,
        (scan.select(columns) for scan in _iter_scans(Folder(spark, path))),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write each ``line`` unchanged to a new bronze directory."""
    lines.select("line").write.text(path, lineSep=LINE_END)


def read_bronze(
    spark: SparkSession, path: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Read and parse the events in a bronze directory."""
    return parse_lines(read_lines(spark, path), fields)


def stream_bronze(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream parsed events from a bronze directory, processing each new file once.

    Includes collector subdirectories but not compacted tables, whose lines are not new data.
    ``received_at`` is the modification time of the event's source file.
    """
    reader = spark.readStream
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lines = reader.text(path, lineSep=LINE_END, recursiveFileLookup=True).select(
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line"),
    )
    return parse_lines(lines, fields)


def _iter_scans(folder: Folder) -> Iterator[DataFrame]:
    """Yield a scan for each directory with a version or commit log, and for the remaining files."""
    reader = folder.spark.read.option("lineSep", LINE_END)
    compacted_table = compacted_bronze(folder.spark, folder.path)
    if compacted_table.partitions():
        yield compacted_table.read()
    is_sink = folder.exists(COMMIT_LOG)
    if not folder.has_below("*" if is_sink else f"{{{VERSION_LOG},{COMMIT_LOG}}}"):
        yield reader.text(folder.path, recursiveFileLookup=not is_sink)
        return
    names = {name for name in folder.names() if name[0] not in "._"}
    subdirs = set(filter(folder.is_folder, names))
    if files := [f"{folder.path}/{name}" for name in sorted(names - subdirs)]:
        yield reader.text(folder.path if is_sink else files)
    for name in sorted(subdirs):
        yield from _iter_scans(folder / name)
