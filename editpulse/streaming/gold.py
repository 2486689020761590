"""The main streaming job, which builds the gold tables from bronze files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.clock import SECONDS_PER_MINUTE, seconds_between
from editpulse.operators.enrich import filter_not_null, to_timestamped_edits
from editpulse.schemas import CAPTURE_SCHEMAS, GOLD_INPUT_FIELDS
from editpulse.session import CONCURRENT_WRITERS_CONFIG, preferring
from editpulse.settings import (
    BACKLOG_SETTINGS,
    DASHBOARD_TABLES,
    DEFAULT_RULES,
    GoldRules,
    StreamSettings,
    require_at_least,
)
from editpulse.sources.bronze import stream_bronze
from editpulse.sources.folders import Folder
from editpulse.sources.gold import (
    WINDOW_DATE,
    GoldTable,
    StreamMetadata,
    with_window_date,
)
from editpulse.sources.silver import EVENT_DATE, build_silver_rows
from editpulse.streaming import analytics
from editpulse.streaming.page_runs import PageRuns
from editpulse.streaming.runner import (
    tune_for_small_state,
    start_query_chains,
    run_streams,
    running,
    start_parquet_sink,
)
from editpulse.streaming.shared_titles import SharedTitleFilter
from editpulse.streaming.watermark import EndOfInput, with_watermark

# Parquet table in the gold folder that quarantines events rejected for future timestamps.
FUTURE_EVENTS = "future_events"

_ANALYTICS = {
    "by_project": lambda edits, rules: analytics.compute_project_activity(edits),
    "spikes": analytics.spike_alerts,
}


@dataclass(frozen=True)
class GoldStreams:
    """Appends closed windows to the gold tables, using a separate checkpoint for each table.

    Changing the rules changes the meaning of a table's rows, so it requires new folders.

    A single event dated far in the future would close every open window. If ``max_lead_minutes`` is
    set, events whose ``ts`` exceeds ``received_at`` by more than that are filtered out before
    watermarking and appended in full to the ``future_events`` table instead.
    """

    gold_dir: str
    checkpoint_dir: str
    rules: GoldRules = DEFAULT_RULES
    settings: StreamSettings = BACKLOG_SETTINGS
    end: EndOfInput | None = None
    max_lead_minutes: int | None = None

    def __post_init__(self) -> None:
        require_at_least(0, max_lead_minutes=self.max_lead_minutes)

    def run_from_bronze(
        self,
        spark: SparkSession,
        bronze_dir: str,
        tables: Sequence[str] = DASHBOARD_TABLES,
        max_files_per_batch: int | None = None,
        silver_dir: str | None = None,
    ) -> None:
        """Incrementally update the tables as files arrive in ``bronze_dir``.

        By default, each table's query parses the JSON independently. If ``silver_dir`` is set, an
        extra query writes enriched events there, and the others read only the columns they need.
        Checkpoints are not compatible between the two modes.
        """
        Folder(spark, bronze_dir).create()
        needs_all_fields = silver_dir is not None or self.max_lead_minutes is not None
        fields = None if needs_all_fields else GOLD_INPUT_FIELDS
        events = stream_bronze(spark, bronze_dir, fields, max_files_per_batch)
        if silver_dir is None:
            self.run(to_timestamped_edits(events), tables)
        else:
            with preferring(spark, CONCURRENT_WRITERS_CONFIG):
                run_streams(
                    self._start_through_silver(
                        build_silver_rows(events), silver_dir, tables
                    )
                )

    def run(self, edits: DataFrame, tables: Sequence[str] = DASHBOARD_TABLES) -> None:
        """Run the table queries concurrently until all terminate or any fails."""
        with self.started(edits, tables) as queries:
            run_streams(queries)

    @contextmanager
    def started(
        self, edits: DataFrame, tables: Sequence[str] = DASHBOARD_TABLES
    ) -> Iterator[list[StreamingQuery]]:
        """Run the ``start_all`` queries within a ``with`` block, writing windows as they are emitted.

        A file sink reads its write config from the caller's session, not from the query's copy.
        """
        with (
            preferring(edits.sparkSession, CONCURRENT_WRITERS_CONFIG),
            running(self.start_all(edits, tables)) as queries,
        ):
            yield queries

    def start_all(
        self, edits: DataFrame, tables: Sequence[str] = DASHBOARD_TABLES
    ) -> Iterator[StreamingQuery]:
        """Start and yield each table's queries, plus the ``future_events`` query if enabled."""
        multi_stage = {
            "top_pages": self._start_top_pages,
            "crosslang": self._start_cross_language,
        }
        for name in tables:
            if name not in multi_stage:
                yield self._append(
                    name, _ANALYTICS[name](self._watermarked(edits), self.rules)
                )
        if self.max_lead_minutes is not None:
            raw_columns = [
                name
                for name in CAPTURE_SCHEMAS["edit_events"].names
                if name in edits.columns
            ]
            folders = (
                f"{root}/{FUTURE_EVENTS}"
                for root in (self.gold_dir, self.checkpoint_dir)
            )
            future_events = edits.filter(self._is_too_far_ahead()).select(raw_columns)
            yield start_parquet_sink(future_events, *folders, self.settings)
        chains = (
            start(self._ending(edits))
            for name, start in multi_stage.items()
            if name in tables
        )
        yield from start_query_chains(chains, self.settings)

    def start_language_activity(
        self, edits: DataFrame, site_directory: DataFrame
    ) -> StreamingQuery:
        """Start the ``by_language`` query, which enriches edits from the site directory."""
        activity = analytics.compute_language_activity(
            self._watermarked(edits), site_directory
        )
        return self._append("by_language", activity)

    def _start_through_silver(
        self, enriched: DataFrame, silver_dir: str, tables: Sequence[str]
    ) -> Iterator[StreamingQuery]:
        checkpoint = f"{self.checkpoint_dir}/silver"
        silver_query = start_parquet_sink(
            enriched, silver_dir, checkpoint, self.settings, EVENT_DATE
        )
        yield silver_query
        if self.settings.trigger_seconds is None:
            silver_query.awaitTermination()
        reader = enriched.sparkSession.readStream.schema(
            enriched.drop(EVENT_DATE).schema
        )
        silver_events = reader.parquet(silver_dir, recursiveFileLookup=True)
        yield from self.start_all(filter_not_null(silver_events, "ts"), tables)

    def _start_top_pages(self, edits: DataFrame) -> Iterator[StreamingQuery]:
        path = f"{self.checkpoint_dir}/page_runs"
        runs = PageRuns(
            edits.sparkSession, path, self.rules.window_minutes, self.settings
        )
        yield runs.start(edits)
        yield self._append("top_pages", runs.closed_windows())

    def _start_cross_language(self, edits: DataFrame) -> Iterator[StreamingQuery]:
        path = f"{self.checkpoint_dir}/shared_titles"
        title_filter = SharedTitleFilter(
            edits.sparkSession, path, self.rules, self.settings
        )
        yield title_filter.start(edits)
        yield self._append("crosslang", title_filter.closed_windows())

    def _is_too_far_ahead(self) -> Column:
        return (
            seconds_between("received_at", "ts")
            > self.max_lead_minutes * SECONDS_PER_MINUTE
        )

    def _accepted(self, edits: DataFrame) -> DataFrame:
        return (
            edits
            if self.max_lead_minutes is None
            else edits.filter(~self._is_too_far_ahead())
        )

    def _ending(self, edits: DataFrame) -> DataFrame:
        if self.end is None:
            return self._accepted(edits)
        return self._accepted(edits).unionByName(
            self.end.marker(), allowMissingColumns=True
        )

    def _watermarked(self, edits: DataFrame) -> DataFrame:
        return with_watermark(self._accepted(edits), self.settings, self.end)

    def _append(self, name: str, rows: DataFrame) -> StreamingQuery:
        spark = rows.sparkSession
        table = GoldTable(spark, self.gold_dir, name)
        checkpoint = f"{self.checkpoint_dir}/{name}"
        timing = self.rules.window_minutes, self.settings.delay_minutes
        table.attach_stream(
            StreamMetadata(Folder(spark, checkpoint).qualified_path(), *timing)
        )
        is_page_level = "page_title" in rows.columns
        settings = (
            self.settings
            if is_page_level
            else tune_for_small_state(spark, self.settings)
        )
        output = with_window_date(rows).select(table.schema.names)
        return start_parquet_sink(output, table.path, checkpoint, settings, WINDOW_DATE)
