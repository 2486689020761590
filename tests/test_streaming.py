"""Tests for streaming queries with late data, restarts, replayed batches and failures."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from editpulse.jobs.backfill import backfill_gold, backfill_table
from editpulse.jobs.compaction import compact_gold
from editpulse.jobs.dashboard import Dashboard
from editpulse.jobs.mending import recover_gold_table
from editpulse.jobs.repair import merge_late_edits
from editpulse.operators.enrich import to_timestamped_edits
from editpulse.session import configured
from editpulse.settings import GoldRules, StreamSettings
from editpulse.sources.bronze import read_bronze
from editpulse.sources.captures import read_edits, stream_edits
from editpulse.sources.gold import GoldTable
from editpulse.sources.published import VersionedTable
from editpulse.streaming import late_rows, live_counts, new_pages, redeliveries
from editpulse.streaming.gold import GoldStreams
from editpulse.streaming.ingest import start_ingest
from editpulse.streaming.notifications import start_spike_notifications
from editpulse.streaming.runner import run_streams, running, start_parquet_sink
from editpulse.streaming.sessions import start_editor_sessions
from editpulse.streaming.watermark import EndOfInput
from tests.captures import (
    Inbox,
    as_json,
    at,
    make_edits_df,
    event,
    make_long_title_events,
)
from tests.comparison import collect_sorted, collect_tuples
from tests.task_memory import measure_peak_write_memory

SINGLE_PARTITION_SETTINGS = StreamSettings(state_partitions=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def edits(inbox):
    return to_timestamped_edits(inbox.stream)


@pytest.fixture
def streams(tmp_path):
    return GoldStreams(
        f"{tmp_path}/gold",
        f"{tmp_path}/checkpoints",
        settings=SINGLE_PARTITION_SETTINGS,
    )


@pytest.fixture
def checkpoint(tmp_path):
    return tmp_path / "checkpoint"


def delete_last_commit(checkpoint):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(entry.name) for entry in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def collect_counts_by_window_end(spark, streams, table_name):
    rows = collect_tuples(
        GoldTable(spark, streams.gold_dir, table_name)
        .read()
        .select("window.end", "edits")
    )
    return sorted((f"{end:%H:%M}", count) for end, count in rows)


def test_ingest_limits_lines_per_file_and_writes_exactly_once(
    spark, tmp_path, checkpoint
):
    feed = Inbox(spark, tmp_path / "feed", "feed_messages")
    bronze_dir = tmp_path / "bronze"
    titles = [f"東{n}" for n in range(123)]
    messages = [
        {"event": "message", "data": as_json(event("12:00", title=t))} for t in titles
    ]

    def run_ingest():
        run_streams([start_ingest(feed.stream, str(bronze_dir), str(checkpoint))])

    feed.deliver([*messages[:120], {"event": "ping"}])
    run_ingest()
    first_files = {path: path.read_text("utf-8") for path in bronze_dir.glob("part-*")}
    assert sorted(text.count("\n") for text in first_files.values()) == [20, 50, 50]
    lines = "".join(first_files.values()).splitlines()
    assert all("東" in line and json.loads(line) for line in lines)

    feed.deliver(messages[120:])
    run_ingest()
    delete_last_commit(checkpoint)
    run_ingest()
    assert all(path.read_text("utf-8") == text for path, text in first_files.items())
    assert collect_sorted(
        read_bronze(spark, str(bronze_dir), ["title"])
    ) == collect_sorted([(title,) for title in titles])


def test_late_row_counts_only_in_open_windows(spark, inbox, edits, streams):
    batches = [["10:00:10", "10:30:30"], ["10:05:00", "10:10:10", "12:00:00"], []]
    for batch in batches:
        if batch:
            inbox.deliver([event(ts) for ts in batch])
        streams.run(edits, ["by_project", "top_pages"])
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("10:01", 1),
        ("10:11", 1),
        ("10:31", 1),
    ]
    assert collect_counts_by_window_end(spark, streams, "top_pages") == [
        (f"10:{minute:02}", 2 if 11 <= minute <= 15 else 1)
        for minute in [*range(1, 21), *range(31, 41)]
    ]


def count_updated_state_rows(streams, edits, table_name):
    with running(streams.start_all(edits, [table_name])) as queries:
        run_streams(queries)
    progress_reports = [report for query in queries for report in query.recentProgress]
    return sum(
        state.numRowsUpdated
        for report in progress_reports
        for state in report.stateOperators
    )


def test_page_windows_opened_and_closed_in_one_batch_use_no_state(
    spark, inbox, edits, streams
):
    inbox.deliver([event(f"{hour:02}:00", title=str(hour)) for hour in range(13)])
    assert count_updated_state_rows(streams, edits, "top_pages") == 10
    assert [
        count for _, count in collect_counts_by_window_end(spark, streams, "top_pages")
    ] == [1] * 120


def test_stream_does_not_buffer_output_windows_in_memory(spark, inbox, edits, streams):
    inbox.deliver(
        [*make_long_title_events(500, 1000), event("12:00", day="2024-01-03")]
    )
    long_window_streams = replace(streams, rules=GoldRules(window_minutes=600))
    n_rows = 500 * 600
    peak_memory = measure_peak_write_memory(
        spark, lambda: long_window_streams.run(edits, ["top_pages"]), n_rows
    )
    assert peak_memory < n_rows * 1000


def test_restart_keeps_state_only_for_windows_at_batch_boundaries(
    spark, inbox, edits, streams
):
    inbox.deliver([event("08:00"), event("10:00")])
    assert count_updated_state_rows(streams, edits, "top_pages") == 10
    inbox.deliver([event(ts) for ts in ("08:00", "09:35", "10:05", "11:00", "13:00")])
    assert count_updated_state_rows(streams, edits, "top_pages") == 5 + 5 + 10
    for checkpoint_subdir in ("page_runs/checkpoint", "top_pages"):
        delete_last_commit(Path(streams.checkpoint_dir, checkpoint_subdir))
    streams.run(edits, ["top_pages"])
    window_ends = {
        "08": range(1, 11),
        "09": range(41, 46),
        "10": range(1, 16),
        "11": range(1, 11),
    }
    assert collect_counts_by_window_end(spark, streams, "top_pages") == [
        (f"{hour}:{minute:02}", 2 if hour == "10" and 6 <= minute <= 10 else 1)
        for hour, minutes in window_ends.items()
        for minute in minutes
    ]


def collect_cross_language_by_window_end(spark, streams):
    df = GoldTable(spark, streams.gold_dir, "crosslang").read()
    rows = collect_tuples(df.select("window.end", "total_edits"))
    return sorted((f"{end:%H:%M}", count) for end, count in rows)


def test_title_enters_state_only_after_second_project_edits_it(
    spark, inbox, edits, streams
):
    def process_and_get_state_titles(*events):
        inbox.deliver(list(events))
        streams.run(edits, ["crosslang"])
        state_df = spark.read.format("statestore").load(
            f"{streams.checkpoint_dir}/crosslang"
        )
        return {
            title for (title,) in collect_tuples(state_df.select("key.page_title"))
        } - {None}

    shared_titles_dir = Path(streams.checkpoint_dir, "shared_titles")
    single_project_events = (
        event("10:03", "en", "A"),
        event("10:04", None, "A"),
        event("10:30", "en", "B"),
    )
    assert process_and_get_state_titles(*single_project_events) == set()
    # This edit is too late for windows ending by 10:10, but buffered edits count in later windows.
    assert process_and_get_state_titles(event("10:05", "de", "A")) == {"A"}
    delete_last_commit(shared_titles_dir / "checkpoint")
    assert (
        process_and_get_state_titles(
            event("10:12", "en", "A"), event("12:00", "en", "B")
        )
        == set()
    )
    assert process_and_get_state_titles(event("12:01", "en", "B")) == set()
    expected = {"10:11": 3, "10:12": 3, "10:13": 4, "10:14": 3, "10:15": 2}
    assert collect_cross_language_by_window_end(spark, streams) == sorted(
        expected.items()
    )
    assert VersionedTable(spark, f"{shared_titles_dir}/recent").read().count() == 2


def test_shared_titles_use_state_only_at_batch_boundaries(spark, inbox, edits, streams):
    def process_batch(*event_times):
        inbox.deliver(
            [event(ts, project) for ts in event_times for project in ("en", "de")]
        )
        n_updated_state_rows = count_updated_state_rows(streams, edits, "crosslang")
        recent_table = VersionedTable(
            spark, f"{streams.checkpoint_dir}/shared_titles/recent"
        )
        return n_updated_state_rows, recent_table.read().count()

    # The row that advances the watermark adds ten windows of its own.
    assert process_batch("06:00", "08:00", "10:00") == (10 + 10, 2)
    assert process_batch("08:00", "09:35", "10:05", "11:00", "13:00") == (
        5 + 5 + 10 + 10,
        2,
    )
    for checkpoint_subdir in ("shared_titles/checkpoint", "crosslang"):
        delete_last_commit(Path(streams.checkpoint_dir, checkpoint_subdir))
    streams.run(edits, ["crosslang"])
    first_ten_minutes = range(1, 11)
    window_ends = {
        "06": first_ten_minutes,
        "08": first_ten_minutes,
        "09": range(41, 46),
        "10": range(1, 16),
        "11": first_ten_minutes,
    }
    assert collect_cross_language_by_window_end(spark, streams) == [
        (f"{hour}:{minute:02}", 4 if hour == "10" and 6 <= minute <= 10 else 2)
        for hour, minutes in window_ends.items()
        for minute in minutes
    ]


def test_failure_after_emitting_shared_titles_does_not_duplicate_them(
    spark, monkeypatch, inbox, edits, streams
):
    inbox.deliver([event("23:55", "en", day="2023-12-31"), event("00:04", "de")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedTable, "replace")
        streams.run(edits, ["crosslang"])
    inbox.deliver([event("12:00")])
    streams.run(edits, ["crosslang"])
    assert collect_cross_language_by_window_end(spark, streams) == [("00:05", 2)]


def test_table_is_empty_until_first_window_closes(spark, inbox, edits, streams):
    inbox.deliver([event("10:00")])
    streams.run(edits, ["by_project"])
    assert collect_counts_by_window_end(spark, streams, "by_project") == []


def test_table_is_readable_without_stream_checkpoint(
    spark, tmp_path, inbox, edits, streams
):
    inbox.deliver([event("10:00"), event("11:00")])
    streams.run(edits, ["by_project"])
    Path(streams.checkpoint_dir).rename(tmp_path / "elsewhere")
    assert collect_counts_by_window_end(spark, streams, "by_project") == [("10:01", 1)]


def test_window_closes_exactly_at_configured_watermark_delay(
    spark, tmp_path, inbox, edits
):
    settings = StreamSettings(delay_minutes=3, state_partitions=1)
    streams = GoldStreams(
        f"{tmp_path}/gold", f"{tmp_path}/checkpoints", settings=settings
    )
    conf_before = spark.conf.getAll
    inbox.deliver([event("10:00:59"), event("10:01:00"), event("10:04:00")])
    streams.run(edits, ["by_project"])
    assert collect_counts_by_window_end(spark, streams, "by_project") == [("10:01", 1)]
    state_df = spark.read.format("statestore").load(
        f"{streams.checkpoint_dir}/by_project"
    )
    assert sorted(collect_tuples(state_df.select("key.window.start"))) == [
        (at("10:01"),),
        (at("10:04"),),
    ]
    assert spark.conf.getAll == conf_before


def test_completed_stream_matches_backfill_with_custom_rules(spark, tmp_path, awkward):
    rules = GoldRules(
        window_minutes=4, spike_min_edits=3, spike_min_ratio=1.5, min_projects=3
    )
    end_of_input = EndOfInput(spark, f"{tmp_path}/end")
    end_of_input.send()
    streams = GoldStreams(
        f"{tmp_path}/streamed",
        f"{tmp_path}/checkpoints",
        rules,
        SINGLE_PARTITION_SETTINGS,
        end_of_input,
    )
    streams.run(stream_edits(spark, awkward))
    for backfilled_table in backfill_gold(
        read_edits(spark, awkward), f"{tmp_path}/rebuilt", rules=rules
    ):
        streamed_df = (
            GoldTable(spark, streams.gold_dir, backfilled_table.name)
            .read()
            .drop("unique_pages")
        )
        assert (
            collect_sorted(streamed_df)
            == collect_sorted(backfilled_table.read().drop("unique_pages"))
            != []
        )


def test_maintenance_on_streamed_table_does_not_duplicate_windows(
    spark, inbox, edits, streams
):
    table = GoldTable(spark, streams.gold_dir, "by_project")
    inbox.deliver([event("10:00"), event("11:00")])
    streams.run(edits, ["by_project"])
    compact_gold(table)
    inbox.deliver([event("12:00")])
    streams.run(edits, ["by_project"])
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("10:01", 1),
        ("11:01", 1),
    ]
    compact_gold(table)
    assert (table.archived().count(), table.streamed().count()) == (2, 0)

    history = [event(ts) for ts in ("10:00", "10:00", "11:00", "12:00")]
    backfill_table(make_edits_df(spark, history), streams.gold_dir, "by_project")
    inbox.deliver([event("12:00"), event("13:00")])
    streams.run(edits, ["by_project"])
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("10:01", 2),
        ("11:01", 1),
        ("12:01", 2),
    ]


def test_backfill_keeps_streamed_rows_for_partially_covered_windows(
    spark, inbox, edits, streams
):
    inbox.deliver(
        [event(ts) for ts in ("10:00", "11:00:10", "11:00:50", "11:30", "13:00")]
    )
    streams.run(edits, ["by_project"])
    stale_history = [event(ts) for ts in ("10:00", "10:00", "11:00:10")]
    backfill_table(make_edits_df(spark, stale_history), streams.gold_dir, "by_project")
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("10:01", 2),
        ("11:01", 2),
        ("11:31", 1),
    ]


def test_backfill_of_streamed_table_does_not_buffer_windows_in_memory(
    spark, inbox, edits, streams
):
    events = [*make_long_title_events(500, 1000), event("12:00", day="2024-01-03")]
    rules = GoldRules(window_minutes=600)
    n_rows = 500 * 600
    inbox.deliver(events[-2:])
    replace(streams, rules=rules).run(edits, ["top_pages"])
    history_df = make_edits_df(spark, events)
    conf_before = spark.conf.getAll

    def run_backfill():
        backfill_table(history_df, streams.gold_dir, "top_pages", rules, plain=False)

    assert measure_peak_write_memory(spark, run_backfill, n_rows) < n_rows * 1000
    assert GoldTable(spark, streams.gold_dir, "top_pages").read().count() == n_rows
    assert spark.conf.getAll == conf_before


def test_running_stages_consume_new_upstream_files(spark, tmp_path, checkpoint):
    live_settings = StreamSettings(trigger_seconds=0, state_partitions=1)
    feed = Inbox(spark, tmp_path / "feed", "feed_messages")
    bronze_dir = f"{tmp_path}/bronze"
    streams = GoldStreams(
        f"{tmp_path}/gold", f"{tmp_path}/checkpoints", settings=live_settings
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.run_from_bronze,
            spark,
            bronze_dir,
            ["by_project"],
            silver_dir=f"{tmp_path}/silver",
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 2)
            start_ingest(
                feed.stream, bronze_dir, str(checkpoint), settings=live_settings
            )
            for n_closed_windows, event_times in enumerate(
                [("10:00", "11:00"), ("12:00",)], start=1
            ):
                feed.deliver(
                    [
                        {"event": "message", "data": as_json(event(ts))}
                        for ts in event_times
                    ]
                )
                wait_until(
                    lambda n=n_closed_windows: len(
                        collect_counts_by_window_end(spark, streams, "by_project")
                    )
                    == n
                )
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


def test_failing_stream_stops_other_streams(spark, tmp_path, inbox, edits):
    live_settings = StreamSettings(trigger_seconds=0)
    outputs = {
        tmp_path / "healthy": "title",
        tmp_path / "failing": col("title").cast("int"),
    }
    inbox.deliver([event("12:00")])
    with pytest.raises(StreamingQueryException):
        run_streams(
            start_parquet_sink(
                edits.select(column),
                f"{root}/rows",
                f"{root}/checkpoint",
                live_settings,
            )
            for root, column in outputs.items()
        )
    assert spark.streams.active == []


def test_stream_supersedes_open_windows_from_backfill(spark, inbox, edits, streams):
    history = [event("08:00"), event("12:00")]
    table = backfill_table(
        make_edits_df(spark, history), streams.gold_dir, "by_project"
    )
    inbox.deliver([event("12:00")])
    streams.run(edits, ["by_project"])
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("08:01", 1),
        ("12:01", 1),
    ]
    inbox.deliver([event("12:00"), event("13:00")])
    streams.run(edits, ["by_project"])
    for _ in range(2):
        assert collect_counts_by_window_end(spark, streams, "by_project") == [
            ("08:01", 1),
            ("12:01", 2),
        ]
        compact_gold(table)
    assert collect_sorted(table.plain.read(table.schema)) == collect_sorted(
        table.read()
    )


def test_late_edit_merged_into_empty_window_survives_compaction(
    spark, inbox, edits, streams
):
    on_time_events = [event("10:00"), event("11:00")]
    late_events = [event("10:20")]
    table = GoldTable(spark, streams.gold_dir, "by_project")
    inbox.deliver(on_time_events)
    streams.run(edits, ["by_project"])
    merge_late_edits(
        table,
        make_edits_df(spark, late_events),
        make_edits_df(spark, on_time_events + late_events),
    )
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("10:01", 1),
        ("10:21", 1),
    ]
    inbox.deliver([event("12:00")])
    streams.run(edits, ["by_project"])
    compact_gold(table)
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("10:01", 1),
        ("10:21", 1),
        ("11:01", 1),
    ]


def test_backfill_handles_sparse_and_empty_streamed_tables(
    spark, inbox, edits, streams
):
    inbox.deliver([event("20:00")])
    streams.run(edits, ["spikes", "crosslang"])
    history = [event(ts) for ts in ("08:00", "10:00", "14:00")] * 5 + [event("20:00")]
    tables = backfill_gold(
        make_edits_df(spark, history), streams.gold_dir, ["spikes", "crosslang"]
    )
    assert [table.read().count() for table in tables] == [3, 0]


def test_corrupt_streamed_file_is_skipped_and_reported_until_recovery(
    spark, tmp_path, inbox, edits
):
    streams = GoldStreams(
        f"{tmp_path}/gold tables",
        f"{tmp_path}/checkpoints",
        settings=SINGLE_PARTITION_SETTINGS,
    )
    table = GoldTable(spark, streams.gold_dir, "by_project")

    def process_batch(*event_times):
        inbox.deliver([event(ts) for ts in event_times])
        streams.run(edits, ["by_project"])

    def refresh_dashboard(**options):
        dashboard = Dashboard(spark, streams.gold_dir, f"{tmp_path}/panels", **options)
        return collect_sorted(dashboard.refresh_panel("by_project")), dashboard.skipped

    process_batch("10:00", "11:00")
    (corrupt_file,) = Path(table.path).glob("window_date=*/*.parquet")
    process_batch("12:00")
    # Truncate the file to simulate corruption.
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:100])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh_dashboard()
    panel_rows, skipped_files = refresh_dashboard(skip_unreadable=True)
    assert panel_rows == [(at("11:00"), "en", 1, 1)]
    assert [Path(file).name for file in skipped_files["by_project"]] == [
        corrupt_file.name
    ]
    assert recover_gold_table(table) == skipped_files["by_project"]
    assert refresh_dashboard() == (panel_rows, {})
    process_batch("13:00")
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("11:01", 1),
        ("12:01", 1),
    ]
    assert recover_gold_table(table) == []


def test_future_dated_events_are_quarantined_with_all_columns(
    spark, inbox, edits, streams
):
    guarded_streams = replace(streams, max_lead_minutes=5)
    now = event("10:00")["received_at"]
    boundary_events = [
        event(ts, received_at=now, comment=ts) for ts in ("10:05", "10:05:00.001")
    ]
    inbox.deliver(
        [
            *boundary_events,
            event("10:00", day="2999-01-01", received_at=now, comment="far"),
        ]
    )
    guarded_streams.run(edits, ["by_project"])
    inbox.deliver([event("10:01"), event("11:00")])
    guarded_streams.run(edits, ["by_project"])
    assert collect_counts_by_window_end(spark, streams, "by_project") == [
        ("10:02", 1),
        ("10:06", 1),
    ]
    quarantine_df = spark.read.parquet(f"{streams.gold_dir}/future_events")
    assert quarantine_df.columns == inbox.stream.columns
    assert collect_sorted(quarantine_df.select("comment")) == [
        ("10:05:00.001",),
        ("far",),
    ]


def test_late_rows_are_reported_once_per_batch(
    spark, tmp_path, inbox, edits, checkpoint
):
    def run_quarantine():
        table = late_rows.open_quarantine_table(spark, f"{tmp_path}/late", edits.schema)
        run_streams(
            [late_rows.start_late_row_quarantine(edits, table, str(checkpoint))]
        )
        return table

    inbox.deliver([event("09:00"), event("10:30")])
    run_quarantine()
    inbox.deliver(
        [event("10:09:59", comment="whole"), *map(event, ("10:10", "08:00", "23:00"))]
    )
    run_quarantine()
    delete_last_commit(checkpoint)
    table = run_quarantine()
    assert collect_sorted(table.read().select("comment", "windows_missed")) == [
        ("whole", 1),
        (None, 10),
    ]
    assert collect_sorted(late_rows.read_late_row_reports(table)) == [
        (0, None, 2, 0),
        (1, at("10:10"), 4, 2),
    ]


def test_live_counts_include_late_rows_and_skip_replayed_batches(
    spark, tmp_path, inbox, edits, checkpoint
):
    def run_live_counts():
        table = live_counts.open_live_table(spark, f"{tmp_path}/live")
        run_streams([live_counts.start_live_counts(edits, table, str(checkpoint))])
        return collect_sorted(
            table.read().select("project", "edits", "bots_share", "n_deliveries")
        )

    inbox.deliver([event("10:00", None), event("10:00", day="2024-06-01")])
    assert run_live_counts() == [("en", 1, 0.0, 1), (None, 1, 0.0, 1)]
    inbox.deliver([event("10:00", None, bot=True)])
    run_live_counts()
    delete_last_commit(checkpoint)
    assert run_live_counts() == [("en", 1, 0.0, 1), (None, 2, 0.5, 2)]


def test_live_counts_rewrite_only_affected_hour_partition(
    spark, tmp_path, inbox, edits, checkpoint
):
    table = live_counts.open_live_table(spark, f"{tmp_path}/live")
    files = []
    for event_times in (["10:00", "11:00", "12:00"], ["11:30"]):
        inbox.deliver([event(ts) for ts in event_times])
        run_streams([live_counts.start_live_counts(edits, table, str(checkpoint))])
        files.append(set(table.read().inputFiles()))
    assert (len(files[0] & files[1]), table.read().count()) == (2, 4)


def test_live_counts_merge_one_hour_across_multiple_tasks(
    spark, tmp_path, inbox, edits, checkpoint
):
    table = live_counts.open_live_table(spark, f"{tmp_path}/live")
    inbox.deliver([event("10:00", f"site{number}") for number in range(40)])
    settings = StreamSettings(state_partitions=16)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        query = live_counts.start_live_counts(edits, table, str(checkpoint), settings)
    run_streams([query])
    assert table.read().count() == 40
    assert len(table.read().inputFiles()) > 1


def test_deduplicates_across_restarts_and_keeps_unique_late_events(
    spark, tmp_path, inbox, edits, checkpoint
):
    def run_deduplication():
        table = redeliveries.open_deduplicated_table(
            spark, f"{tmp_path}/cleaned", edits.schema
        )
        run_streams([redeliveries.start_deduplication(edits, table, str(checkpoint))])
        return collect_sorted(table.read().select("title"))

    original = event("10:00", length=None)
    later_event = event("10:00", title="Later", day="2024-06-01")
    inbox.deliver([original, original, later_event])
    assert run_deduplication() == [("Alpha",), ("Later",)]
    duplicate = {**original, "length": {}, "received_at": later_event["received_at"]}
    inbox.deliver([duplicate, later_event, event("10:00", title="Late")])
    assert run_deduplication() == [("Alpha",), ("Late",), ("Later",)]


def test_open_session_survives_restart(spark, tmp_path, inbox, edits, checkpoint):
    end_of_input = EndOfInput(spark, f"{tmp_path}/end")
    path = f"{tmp_path}/sessions"

    def run_sessionization():
        run_streams(
            [
                start_editor_sessions(
                    edits,
                    path,
                    str(checkpoint),
                    settings=SINGLE_PARTITION_SETTINGS,
                    end=end_of_input,
                )
            ]
        )
        return sorted(collect_tuples(spark.read.parquet(path)))

    inbox.deliver([event("08:00"), event("10:00")])
    assert run_sessionization() == [("ada", at("08:00"), at("08:00"), 1, 0, 1)]
    inbox.deliver([event("10:30", "de", bot=True), event("11:00:00.000001", None)])
    end_of_input.send()
    assert run_sessionization()[1:] == [
        ("ada", at("10:00"), at("10:30"), 2, 1, 2),
        ("ada", at("11:00:00.000001"), at("11:00:00.000001"), 1, 0, 0),
    ]


def test_followup_arriving_before_page_creation_is_counted(
    spark, tmp_path, inbox, edits, checkpoint
):
    def run_followups():
        table = new_pages.open_followup_table(spark, f"{tmp_path}/followups")
        query = new_pages.start_new_page_followups(
            edits, table, str(checkpoint), settings=SINGLE_PARTITION_SETTINGS
        )
        run_streams([query])
        return collect_tuples(table.read())

    inbox.deliver([event("10:15", user="bo"), event("10:15:01", user="cy")])
    assert run_followups() == []
    inbox.deliver(
        [event("10:05", type="new"), event("10:06"), event("12:00", title="Other")]
    )
    run_followups()
    delete_last_commit(checkpoint)
    assert run_followups() == [
        ("en", "Alpha", at("10:05"), "ada", 2, 1, at("10:05").date())
    ]
    state_df = spark.read.format("statestore").load(str(checkpoint))
    assert collect_tuples(state_df.select("key.page_title")) == [("Other",)]


def test_page_creation_is_emitted_after_next_time_bucket_closes(
    spark, tmp_path, inbox, edits, checkpoint
):
    table = new_pages.open_followup_table(spark, f"{tmp_path}/followups")
    results = []
    creations = [event("10:05", type="new"), event("10:06", title="Quiet", type="new")]
    for batch in (
        [*creations, event("10:31")],
        [event("10:12", user="bo")],
        [event("10:40")],
    ):
        inbox.deliver(batch)
        query = new_pages.start_new_page_followups(
            edits, table, str(checkpoint), settings=SINGLE_PARTITION_SETTINGS
        )
        run_streams([query])
        results.append(collect_sorted(table.read().select("page_title", "followups")))
    assert results == [[], [], [("Alpha", 1), ("Quiet", 0)]]


def test_project_notification_cooldown_survives_restart(
    spark, tmp_path, inbox, edits, streams, checkpoint
):
    def run_notifications():
        streams.run(edits, ["spikes"])
        spikes_df = GoldTable(spark, streams.gold_dir, "spikes").read_stream()
        outbox_dir = f"{tmp_path}/outbox"
        run_streams(
            [
                start_spike_notifications(
                    spikes_df,
                    outbox_dir,
                    str(checkpoint),
                    settings=SINGLE_PARTITION_SETTINGS,
                )
            ]
        )
        return sorted(collect_tuples(spark.read.parquet(outbox_dir)))

    inbox.deliver([event("10:00"), event("10:01")] * 5 + [event("10:22", "other")])
    assert run_notifications() == [("en", at("10:00"), 5, 0)]
    inbox.deliver([event("10:09"), event("10:10")] * 6 + [event("11:00", "other")])
    assert run_notifications() == [("en", at("10:00"), 5, 0), ("en", at("10:10"), 6, 2)]
