"""Compact the small files written by streaming jobs into fewer large files.

The output is read back and validated against the input before it is published, so a failed or
interrupted run does not affect readers. The small files are not deleted;
``GoldTable.unused_folders`` lists the date partitions that are no longer read.
"""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    lpad,
    octet_length,
    pmod,
    unix_seconds,
    xxhash64,
)

from editpulse.functions.clock import HOURS_PER_DAY, epoch_hour, hour_start, utc_date
from editpulse.lineage import materialize
from editpulse.operators.bronze_audit import with_line_time
from editpulse.sources.bronze import compacted_bronze
from editpulse.sources.gold import HANDOVER, WINDOW_DATE, GoldTable, with_window_date
from editpulse.sources.published import rebalance_for_write, collect_partition_values

QUARANTINE = "quarantine"

_CHECKSUM_MODULUS = 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the input. The output is not published."""


def compact_gold(
    table: GoldTable,
    also_dates: Iterable[str] = (),
    notes: dict[str, Any] | None = None,
) -> None:
    """Compact the windows finalized by the stream since the last run into the table's archive.

    The archive then serves all windows up to the stream's watermark, including empty ones. Only
    those windows' date partitions and ``also_dates`` are rewritten. The stream can keep running.
    """
    snapshot = table.snapshot()
    streamed_df = with_window_date(table.streamed(snapshot))
    columns = [name for name in streamed_df.columns if name != WINDOW_DATE]
    last_end = F.max(unix_seconds("window.end")).alias("last_end")
    date_stats = (
        streamed_df.groupBy(WINDOW_DATE)
        .agg(last_end, *_checksum_aggregates(columns))
        .collect()
    )
    cutoffs = (
        [snapshot.watermark]
        if snapshot.stream.checkpoint
        else [row.last_end for row in date_stats]
    )
    archive_cutoff = max([snapshot.handover, *cutoffs])
    if archive_cutoff == snapshot.handover and not notes:
        return
    dates = {*also_dates, *(str(row[WINDOW_DATE]) for row in date_stats)}
    is_recent = col(WINDOW_DATE) >= snapshot.first_streamed_date()
    superseded_df = table.archive.read(version=snapshot.version).filter(
        is_recent & snapshot.is_streamed()
    )
    dates.update(map(str, collect_partition_values(superseded_df, WINDOW_DATE)))
    archived_df = table.archived(dates, snapshot)
    combined_df = streamed_df.unionByName(archived_df, allowMissingColumns=True)
    table.rewrite(
        rebalance_for_write(combined_df, WINDOW_DATE),
        dates,
        notes={HANDOVER: archive_cutoff, **(notes or {})},
        check=_make_checksum_validator(
            columns,
            [*date_stats, archived_df.agg(*_checksum_aggregates(columns)).first()],
        ),
    )


def summarize_by_date(table: GoldTable, count_column: str = "edits") -> DataFrame:
    """Return row and window counts, and the sum and max of ``count_column``, per archived date."""
    return (
        table.archived()
        .groupBy(WINDOW_DATE)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("window.start").alias("n_windows"),
            F.sum(count_column).alias("edits"),
            F.max(count_column).alias("max_edits"),
        )
    )


def compact_bronze(lines: DataFrame, path: str) -> DataFrame:
    """Write each ``line`` unchanged to its event-hour partition, or to quarantine if it has none.

    Returns line, byte and source file counts per partition; ``hour_start`` is null for quarantine.
    """
    lines_with_hour = with_line_time(lines).select(
        "file_path", col("line").alias("value"), epoch_hour("ts").alias("hour")
    )
    report = materialize(
        lines_with_hour.groupBy(hour_start("hour").alias("hour_start")).agg(
            *_checksum_aggregates(["value"]),
            F.sum(octet_length("value")).alias("n_bytes"),
            count_distinct("file_path").alias("source_files"),
        )
    )
    expected = report.agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "checksum"))
    ).first()

    hour_of_day = lpad(pmod("hour", HOURS_PER_DAY).cast("string"), 2, "0")
    partition_value = concat(
        utc_date(hour_start("hour")).cast("string"), lit("T"), hour_of_day
    )
    output_df = lines_with_hour.select(
        "value", coalesce(partition_value, lit(QUARANTINE)).alias("event_hour")
    )
    compacted_bronze(lines.sparkSession, path).replace(
        rebalance_for_write(output_df, "event_hour"),
        check=_make_checksum_validator(["value"], [expected]),
    )
    return report.withColumnRenamed("n_rows", "n_lines").drop("checksum")


def _checksum_aggregates(columns: list[str]) -> list[Column]:
    """Return row count and checksum aggregates: additive, order-independent and overflow-safe."""
    row_hash = pmod(xxhash64(*columns), _CHECKSUM_MODULUS)
    return [count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")]


def _make_checksum_validator(
    columns: list[str], input_stats: list[Row]
) -> Callable[[DataFrame], None]:
    def sum_stats(stats: list[Row]) -> list[int]:
        return [sum(row[name] or 0 for row in stats) for name in ("n_rows", "checksum")]

    def validate(written_df: DataFrame) -> None:
        actual = sum_stats([written_df.agg(*_checksum_aggregates(columns)).first()])
        expected = sum_stats(input_stats)
        if actual != expected:
            raise CompactionError(
                f"row count and checksum are {actual}, not {expected}"
            )

    return validate
