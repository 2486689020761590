"""Tests for versioned tables, gold tables and maintenance jobs. Corrupt files are synthetic."""

from collections import defaultdict
from datetime import UTC
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from editpulse.jobs.admission_audit import audit_admission
from editpulse.jobs.backfill import (
    EmptyHistoryError,
    backfill_from_bronze,
    backfill_gold,
    backfill_silver,
    backfill_table,
)
from editpulse.jobs.compaction import (
    CompactionError,
    compact_bronze,
    compact_gold,
    summarize_by_date,
)
from editpulse.jobs.dashboard import Dashboard, build_table_panel, timeline
from editpulse.jobs.page_state import PageTable
from editpulse.jobs.repair import merge_late_edits
from editpulse.jobs.retention import prune_old_windows
from editpulse.lineage import get_shared_root
from editpulse.operators.activity import compute_project_activity
from editpulse.operators.pages import compute_page_activity
from editpulse.operators.ranking import top_per_group
from editpulse.schemas import CAPTURE_SCHEMAS, GOLD_SCHEMAS
from editpulse.settings import GoldRules
from editpulse.sources import published
from editpulse.sources.bronze import compacted_bronze
from editpulse.sources.gold import GoldTable, flatten_gold_rows, salvage
from editpulse.sources.published import BatchId, VersionedTable
from editpulse.sources.workspace import scratch_path
from tests.captures import (
    as_json,
    at,
    make_counts_df,
    make_edits_df,
    event,
    make_events_df,
    make_long_title_events,
)
from tests.comparison import collect_sorted, get_physical_plan, collect_tuples
from tests.task_memory import measure_max_task_shuffle_rows, measure_peak_write_memory

NEXT_DAY = "2024-01-02"


def numbers(spark, *values):
    df = spark.range(1).select(explode(lit(list(values))).alias("n"))
    return df.withColumn("odd", col("n") % 2)


def read_sorted_values(table):
    return sorted(n for (n,) in collect_tuples(table.read().select("n")))


def test_writes_affect_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "odd")
    reader = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        reader.read()
    table.replace(numbers(spark, 1, 2, 3))
    table.replace(numbers(spark, 5), partitions=[1])
    table.append(numbers(spark, 4), BatchId("feed", 7))
    assert read_sorted_values(reader) == [2, 4, 5]
    assert [reader.holds(BatchId("feed", n)) for n in (6, 7, 8)] == [True, True, False]
    assert not reader.holds(BatchId("other"))


@pytest.mark.parametrize("partition_by", [None, "odd"])
def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch, partition_by):
    monkeypatch.setattr(published, "MAX_PIECES", 2)
    table = VersionedTable(spark, str(tmp_path), partition_by)
    for n in (1, 3, 5, 2):
        table.append(numbers(spark, n))
    assert (read_sorted_values(table), len(table.current().folders)) == (
        [1, 2, 3, 5],
        2,
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(numbers(spark, 1, 2))
    with pytest.raises(PySparkException):
        table.replace(numbers(spark, 3, 4).withColumn("n", col("n") / col("odd")))
    assert read_sorted_values(VersionedTable(spark, str(tmp_path))) == [1, 2]


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "READER_GRACE_SECONDS", 0)
    with monkeypatch.context() as another_run:
        another_run.setattr(published, "_own_parts", defaultdict(dict))
        VersionedTable(spark, str(tmp_path)).replace(numbers(spark, 1))
    table = VersionedTable(spark, str(tmp_path))
    for n in (2, 3, 4):
        table.replace(numbers(spark, n))
    unused = [Path(folder).name.split("-")[0] for folder in table.unused_folders()]
    assert (read_sorted_values(table), unused) == ([4], ["_write=v1", "_write=v3"])


def test_cleanup_deletes_replaced_partition_and_preserves_others(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "READER_GRACE_SECONDS", 0)
    table = VersionedTable(spark, str(tmp_path), "odd")
    table.replace(numbers(spark, 1, 2))
    table.replace(numbers(spark, 3), partitions=[1])
    (superseded,) = map(Path, table.unused_folders())
    assert superseded.name == "odd=1"
    table.replace(numbers(spark, 5), partitions=[1])
    assert not superseded.exists()
    assert len(list((tmp_path / "_versions").glob("*.json"))) == 2
    assert read_sorted_values(VersionedTable(spark, str(tmp_path))) == [2, 5]


def test_scratch_paths_are_unique_and_under_shared_root(spark):
    first = scratch_path(spark, "test")
    second = scratch_path(spark, "test")
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_root(spark))
    )


def test_backfills_overwrite_existing_rows(spark, tmp_path):
    events = [event("12:00"), event("12:00", meta=None), event("12:00", day=NEXT_DAY)]
    for rows in (events, events[:2]):
        silver_df = backfill_silver(
            make_events_df(spark, rows), f"{tmp_path}/silver"
        ).read()
        gold_df = backfill_table(
            make_edits_df(spark, rows), f"{tmp_path}/gold", "by_project"
        ).read()
    assert (silver_df.count(), gold_df.count()) == (2, 1)
    derived_columns = ["ts", "delta_bytes", "project", "page_title", "event_date"]
    assert silver_df.columns == CAPTURE_SCHEMAS["edit_events"].names + derived_columns
    assert gold_df.drop("window_date").schema == GOLD_SCHEMAS["by_project"]


def test_salvage_unions_readable_files_recursively(spark, tmp_path):
    activity_df = compute_project_activity(
        make_counts_df(spark, [event("12:00", bot=True)])
    )
    folder = tmp_path / "gold"
    schema = GOLD_SCHEMAS["by_project"]
    assert salvage(spark, str(folder), schema).count() == 0
    (folder / "_spark_metadata").mkdir(parents=True)
    assert salvage(spark, str(folder), schema).count() == 0
    (folder / "junk.parquet").write_text("not a table")
    (folder / "empty.parquet").touch()
    (folder / "notes.txt").write_text("not a table")
    assert salvage(spark, str(folder), schema).count() == 0

    activity_df.write.parquet(f"{folder}/whole")
    activity_df.select("edits", "project", "window").write.parquet(f"{folder}/deep/er")
    parquet_bytes = next((folder / "whole").glob("*.parquet")).read_bytes()
    (folder / "copy.parquet").write_bytes(parquet_bytes)
    (folder / "cut.parquet").write_bytes(parquet_bytes[: len(parquet_bytes) // 2])
    recovered_df = salvage(spark, str(folder), schema).select(
        "project", "edits", "bots_share"
    )
    assert collect_sorted(recovered_df) == [
        ("en", 1, 1.0),
        ("en", 1, 1.0),
        ("en", 1, None),
    ]


def test_dashboard_reads_missing_and_empty_folders_as_empty_tables(spark, tmp_path):
    (tmp_path / "gold" / "spikes").mkdir(parents=True)
    status_df = Dashboard(spark, f"{tmp_path}/gold", f"{tmp_path}/panels").refresh()
    table_names = ["by_project", "crosslang", "spikes", "top_pages"]
    assert collect_sorted(status_df) == [(name, 0, None, None) for name in table_names]
    with pytest.raises(ValueError, match="10 to 200"):
        Dashboard(spark, f"{tmp_path}/gold", f"{tmp_path}/panels", rows=201)


def test_panels_tolerate_missing_columns(spark, tmp_path):
    counts_df = make_counts_df(spark, [event("12:00")])
    compute_page_activity(counts_df).drop("edits").write.parquet(
        f"{tmp_path}/top_pages"
    )
    compute_project_activity(counts_df).drop("edits").write.parquet(
        f"{tmp_path}/by_project"
    )
    numbers(spark, 1).write.parquet(f"{tmp_path}/spikes")
    pages_df = build_table_panel(GoldTable(spark, str(tmp_path), "top_pages"), rows=1)
    assert collect_tuples(pages_df) == [(1, at("12:00"), "en", "Alpha")]
    assert timeline(GoldTable(spark, str(tmp_path), "by_project")).isEmpty()
    assert build_table_panel(GoldTable(spark, str(tmp_path), "spikes")).isEmpty()


def test_panel_scans_only_required_date_partitions(spark, tmp_path):
    events = [event("12:00", day=f"2024-01-0{day}") for day in range(1, 6)]
    table = backfill_table(make_edits_df(spark, events), str(tmp_path), "top_pages")
    panel_df = build_table_panel(table, rows=11)
    assert collect_tuples(panel_df.select("window_start"))[-1] == (
        at("12:00", "2024-01-04"),
    )
    assert ">= 2024-01-04" in get_physical_plan(panel_df)


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a table of many small files with windows for three pages on both sides of midnight."""
    table = GoldTable(spark, str(tmp_path), "top_pages")
    events = [
        event("00:04", title=title, day=NEXT_DAY) for title in ("b", "b", None, "a")
    ]
    compute_page_activity(make_counts_df(spark, events)).repartition(6).write.parquet(
        table.path
    )
    return table


def test_compaction_writes_one_file_per_date_and_is_idempotent(fragmented):
    rows_before = collect_sorted(flatten_gold_rows(fragmented.read()))
    compact_gold(fragmented)
    compact_gold(fragmented)
    assert collect_sorted(flatten_gold_rows(fragmented.read())) == rows_before
    assert (
        len(fragmented.archived().inputFiles()),
        fragmented.archive.current().number,
    ) == (2, 1)
    assert (
        collect_tuples(summarize_by_date(fragmented).drop("window_date"))
        == [(15, 5, 20, 2)] * 2
    )


def test_backfill_and_plain_copy_do_not_buffer_windows_in_memory(spark, tmp_path):
    edits_df = make_edits_df(spark, make_long_title_events(500, 1000))
    n_rows = 500 * 600

    def run_backfill():
        table = backfill_table(
            edits_df, str(tmp_path), "top_pages", GoldRules(window_minutes=600)
        )
        assert table.plain.read(table.schema).count() == n_rows

    assert measure_peak_write_memory(spark, run_backfill, n_rows) < n_rows * 1000


def test_backfill_for_pages_panel_has_bounded_write_memory(spark, tmp_path):
    edits_df = make_edits_df(
        spark, [*make_long_title_events(500, 1000), *[event("12:00")] * 2]
    )
    n_rows = 501 * 600

    def backfill_and_check_panel():
        rules = GoldRules(window_minutes=600)
        panel_df = build_table_panel(
            backfill_table(edits_df, str(tmp_path), "top_pages", rules, plain=False)
        )
        assert collect_tuples(panel_df)[0] == (1, at("12:00"), "en", "Alpha", 2)

    assert (
        measure_peak_write_memory(spark, backfill_and_check_panel, n_rows)
        < n_rows * 1000
    )


@pytest.mark.parametrize("n_pages", [500, 2500])
def test_shuffle_rows_per_task_stay_bounded_as_page_count_grows(
    spark, tmp_path, monkeypatch, n_pages
):
    monkeypatch.setattr("editpulse.operators.windows.MAX_TASK_COUNTS", 250)
    edits_df = make_edits_df(
        spark, [event("12:00", title=str(page)) for page in range(n_pages)]
    )

    def backfill_and_check_panel():
        table = backfill_table(edits_df, str(tmp_path), "top_pages", plain=False)
        assert table.read().count() == 10 * n_pages
        assert collect_tuples(build_table_panel(table))[0] == (
            1,
            at("12:00"),
            "en",
            "0",
            1,
        )

    assert measure_max_task_shuffle_rows(spark, backfill_and_check_panel) < 400


def test_concurrent_backfills_bound_write_memory_and_restore_spark_conf(
    spark, tmp_path
):
    edits_df = make_edits_df(spark, make_long_title_events(500, 1000))
    n_rows = 500 * 600
    conf_before = spark.conf.getAll

    def run_backfill():
        backfill_gold(
            edits_df, str(tmp_path), rules=GoldRules(window_minutes=600), plain=False
        )

    assert measure_peak_write_memory(spark, run_backfill, n_rows) < n_rows * 1000
    assert spark.conf.getAll == conf_before


def test_concurrent_backfills_bound_shuffle_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("editpulse.operators.windows.MAX_TASK_COUNTS", 250)
    events = [
        event("12:30", project, str(n)) for n in range(1250) for project in ("en", "de")
    ]
    edits_df = make_edits_df(spark, events)

    def run_backfill():
        tables = backfill_gold(edits_df, str(tmp_path), plain=False)
        row_counts = {table.name: table.read().count() for table in tables}
        assert row_counts == {
            "by_project": 2,
            "top_pages": 25_000,
            "spikes": 2,
            "crosslang": 12_500,
        }

    assert measure_max_task_shuffle_rows(spark, run_backfill) < 400


def test_backfill_permanently_supersedes_small_files(spark, tmp_path, fragmented):
    compact_gold(fragmented)
    newer_edits_df = make_edits_df(spark, [event("12:00", title="Only", day=NEXT_DAY)])
    backfill_table(newer_edits_df, str(tmp_path), "top_pages")
    compact_gold(fragmented)
    assert collect_tuples(fragmented.read().select("page_title")) == [("Only",)] * 10


def test_compaction_that_changes_rows_is_not_committed(fragmented, monkeypatch):
    rows_before = collect_sorted(fragmented.read())
    original_write = VersionedTable._write

    def faulty_write(table, df, target):
        return original_write(
            table, df.withColumn("edits", lit(1).cast("long")), target
        )

    monkeypatch.setattr(VersionedTable, "_write", faulty_write)
    with pytest.raises(CompactionError):
        compact_gold(fragmented)
    assert collect_sorted(fragmented.read()) == rows_before


def test_pruning_sorts_only_top_rows_and_ties(spark, tmp_path, monkeypatch):
    titles = ["z"] * 3 + ["b", "a", None] * 2 + [f"quiet {n}" for n in range(50)]
    edits_df = make_edits_df(spark, [event("12:00", title=title) for title in titles])
    table = backfill_table(edits_df, str(tmp_path), "top_pages", plain=False)
    ranked_row_counts = []

    def spy_top_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr("editpulse.jobs.retention.top_per_group", spy_top_per_group)
    prune_old_windows(table, at("23:00").replace(tzinfo=UTC), keep=2)
    assert ranked_row_counts == [4 * 10]
    assert collect_sorted(table.read().select("page_title", "edits")) == collect_sorted(
        [("z", 3), ("a", 2)] * 10
    )


def test_pruning_is_idempotent(fragmented):
    cutoff = at("23:57").replace(tzinfo=UTC)
    first_report_df = prune_old_windows(fragmented, cutoff, keep=2)
    version = fragmented.archive.current()
    second_report_df = prune_old_windows(fragmented, cutoff, keep=2)
    assert [row[1:] for row in sorted(collect_tuples(first_report_df))] == [
        (2, 3, 1)
    ] * 2 + [(3, 4, 0)] * 8
    assert collect_tuples(
        second_report_df.agg(F.sum("rows_kept"), F.sum("rows_removed"))
    ) == [(28, 0)]
    assert fragmented.archive.current() == version


def test_repeated_late_edit_merge_matches_recompute_and_preserves_other_dates(
    spark, tmp_path
):
    on_time_events = [
        event("12:00", None),
        event("12:00", "en"),
        event("12:00", day=NEXT_DAY),
    ]
    late_events = [
        event("12:00", None),
        event("12:00", None, "Beta", bot=True),
        event("12:00", "de"),
    ]
    table = backfill_table(
        make_edits_df(spark, on_time_events), str(tmp_path), "by_project"
    )
    next_day_files = table.archived([NEXT_DAY]).inputFiles()
    history_df = make_edits_df(spark, on_time_events + late_events)
    expected_df = compute_project_activity(
        make_counts_df(spark, on_time_events + late_events)
    )
    for _ in range(2):
        merged_df = merge_late_edits(
            table, make_edits_df(spark, late_events), history_df
        )
        assert collect_sorted(flatten_gold_rows(table.read())) == collect_sorted(
            flatten_gold_rows(expected_df)
        )
    expected_actions = {None: "updated", "en": "kept", "de": "inserted"}
    assert (
        dict(collect_tuples(merged_df.select("project", "merge_action")))
        == expected_actions
    )
    assert table.archived([NEXT_DAY]).inputFiles() == next_day_files


def test_page_upsert_skips_replayed_batches_and_keeps_latest_edit(spark, tmp_path):
    batches = {
        "new": event("12:00", user=None),
        "old": event("09:00", length={"new": 5}),
    }
    for name in ("new", "old", "new", "old"):
        table = PageTable(spark, str(tmp_path))
        table.upsert(make_edits_df(spark, [batches[name]]), name)
    state_df = table.read().select(
        "edits", "first_ts", "last_ts", "last_editor", "last_length"
    )
    assert collect_tuples(state_df) == [(2, at("09:00"), at("12:00"), None, None)]


def test_bronze_compaction_preserves_raw_lines(spark, tmp_path):
    timestamped_line = (
        f" {as_json(event('23:59:59', title='東京'), ensure_ascii=False)}\r"
    )
    expected = [(timestamped_line, "2024-01-01T23")] * 2
    expected += [
        (line, "quarantine") for line in ("", " ", "{}", timestamped_line[:-5])
    ]
    lines_df = spark.createDataFrame(
        [("f", line) for line, _ in expected], ["file_path", "line"]
    )
    for _ in range(2):
        compact_bronze(lines_df, str(tmp_path))
    assert collect_sorted(
        compacted_bronze(spark, str(tmp_path)).read()
    ) == collect_sorted(expected)


def test_rejected_messages_are_quarantined_unchanged(spark, tmp_path):
    messages = [
        (1, "message", '{"type":"edit"}'),
        (2, "message", '{"type":'),
        (3, None, " "),
    ]
    audit_admission(
        spark.createDataFrame(messages, ["msg_id", "event", "data"]), str(tmp_path)
    )
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert collect_sorted(quarantine_df) == [
        (*messages[1], "malformed"),
        (*messages[2], "not_message"),
    ]


def get_parquet_file_sizes(folder):
    return {path: path.stat().st_size for path in Path(folder).rglob("*.parquet")}


def test_appends_do_not_rewrite_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MAX_PIECES", 2)
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(50_000).select(F.hash("id").alias("n")))
    large_files = set(table.read().inputFiles())
    for n in (1, 2):
        table.append(numbers(spark, n).select("n"))
    assert large_files < set(table.read().inputFiles())
    assert (table.read().count(), len(table.current().folders)) == (50_002, 2)


def test_page_upsert_rewrites_base_files_only_after_changes_accumulate(spark, tmp_path):
    table = PageTable(spark, str(tmp_path))
    table.upsert(
        make_edits_df(spark, [event("12:00", title=title) for title in "abc"]), "first"
    )
    base_files = set(table.read().inputFiles())
    table.upsert(make_edits_df(spark, [event("13:00", title="a")]), "small")
    assert base_files < set(table.read().inputFiles())
    table.upsert(
        make_edits_df(spark, [event("14:00", title=title) for title in "ade"]), "large"
    )
    assert not base_files & set(table.read().inputFiles())
    assert collect_sorted(table.read().select("page_title", "edits")) == [
        ("a", 3),
        *zip("bcde", [1] * 4),
    ]


def test_plain_copy_exposes_current_rows_to_any_parquet_reader(spark, tmp_path):
    def assert_plain_copy_matches(n_rows):
        plain_df = spark.read.parquet(table.plain.path, recursiveFileLookup=True)
        assert collect_sorted(flatten_gold_rows(plain_df)) == collect_sorted(
            flatten_gold_rows(table.read())
        )
        assert len(pq.read_table(table.plain.path)) == n_rows
        assert (
            sum(
                pq.read_metadata(f).num_rows
                for f in get_parquet_file_sizes(table.plain.path)
            )
            == n_rows
        )

    events = [
        event("12:00", title=t, day=day)
        for day in ("2024-01-01", NEXT_DAY)
        for t in "ab"
    ]
    for history in ([*events, event("12:00", day="2024-01-09")], events):
        table = backfill_table(
            make_edits_df(spark, history), str(tmp_path), "top_pages"
        )
        assert_plain_copy_matches(10 * len(history))
    next_day_file_sizes = get_parquet_file_sizes(
        f"{table.plain.path}/window_date={NEXT_DAY}"
    )
    prune_old_windows(table, at("23:00").replace(tzinfo=UTC), keep=1)
    assert_plain_copy_matches(30)
    assert next_day_file_sizes.keys() < get_parquet_file_sizes(table.plain.path).keys()


def test_pruning_reopened_table_deletes_files_superseded_in_same_run(spark, tmp_path):
    events = [event("12:00", title=f"Page {n}") for n in range(500)]
    backfill_table(
        make_edits_df(spark, events), str(tmp_path), "top_pages", plain=False
    )
    sizes_before = get_parquet_file_sizes(tmp_path)
    reopened = GoldTable(spark, str(tmp_path), "top_pages")
    prune_old_windows(
        reopened, at("23:00").replace(tzinfo=UTC), keep=1, grace_seconds=0
    )
    sizes_after = get_parquet_file_sizes(tmp_path)
    assert (
        len(sizes_after) == 1
        and sum(sizes_after.values()) < sum(sizes_before.values()) / 2
    )
    assert reopened.read().count() == 10


def test_all_bronze_layouts_produce_same_gold_rows(spark, tmp_path):
    lines = [as_json(event(f"1{n}:00")) for n in range(4)]

    def write_jsonl(folder, json_lines):
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / "events.jsonl").write_text("\n".join(json_lines))

    def write_compacted(folder, json_lines):
        lines_df = spark.createDataFrame(
            [("f", line) for line in json_lines], ["file_path", "line"]
        )
        compact_bronze(lines_df, str(tmp_path / folder))

    def run_backfill(layout):
        bronze_dir = str(tmp_path / layout)
        gold_dir = str(tmp_path / "gold")
        return backfill_from_bronze(spark, bronze_dir, gold_dir, ["by_project"])[0]

    write_jsonl("flat", lines)
    write_jsonl("nested", lines[:1])
    write_jsonl("nested/east/one", lines[1:])
    write_compacted("compacted", lines[:1])
    write_compacted("compacted", lines)
    write_compacted("mixed/archive/old", lines[:2])
    write_jsonl("mixed/collector=1", lines[2:3])
    write_jsonl("mixed", lines[3:])
    write_jsonl("empty", [])
    expected = [(at(f"1{n}:00"), 1) for n in range(4)]
    for layout in ("flat", "nested", "compacted", "mixed"):
        table = run_backfill(layout)
        assert (
            collect_sorted(table.read().select("window.start", "edits")) == expected
        ), layout
    with pytest.raises(EmptyHistoryError):
        run_backfill("empty")
    assert table.read().count() == table.plain.read(table.schema).count() == 4


def test_incremental_refresh_skips_old_partitions_but_detects_backfill(spark, tmp_path):
    def run_backfill(events):
        return backfill_table(
            make_edits_df(spark, events), f"{tmp_path}/gold", "by_project"
        )

    def refresh_dashboard():
        panel_rows = collect_sorted(
            dashboard.refresh_panel("by_project").select("project", "edits")
        )
        return panel_rows, dashboard.table_rows("by_project")

    recent_events = [event("12:00", day=NEXT_DAY), *[event("12:01", day=NEXT_DAY)] * 2]
    table = run_backfill([event("12:00", "old"), *recent_events])
    dashboard = Dashboard(
        spark, f"{tmp_path}/gold", f"{tmp_path}/panels", lookback_minutes=1
    )
    assert refresh_dashboard() == ([("en", 2), ("old", 0)], 3)
    # Corrupt the old date partition so that reading it again would fail.
    next(Path(table.path).glob("_data/*/window_date=2024-01-01/*.parquet")).write_bytes(
        b"PAR1"
    )
    assert refresh_dashboard() == ([("en", 2), ("old", 0)], 3)
    run_backfill([event("12:00", "new"), event("12:01", "new"), *recent_events])
    assert refresh_dashboard() == ([("en", 2), ("new", 0)], 4)


def test_pages_are_ranked_over_configured_lookback(spark, tmp_path):
    times_by_title = {
        "early": ["11:39"] * 9,
        "steady": ["11:40", "11:50", "11:55"],
        "last": ["12:00"] * 2,
    }
    events = [
        event(ts, title=title)
        for title in times_by_title
        for ts in times_by_title[title]
    ]
    backfill_table(
        make_edits_df(spark, events), f"{tmp_path}/gold", "top_pages", plain=False
    )
    dashboard = Dashboard(
        spark, f"{tmp_path}/gold", f"{tmp_path}/out", pages_lookback_minutes=30
    )
    dashboard.refresh_panel("top_pages")
    assert collect_sorted(dashboard.panel("lookback_pages")) == [
        (1, "en", "steady", 3),
        (2, "en", "last", 2),
    ]
