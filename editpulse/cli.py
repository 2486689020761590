"""Command line: run the streams, the batch jobs and the reports."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from editpulse.jobs.backfill import backfill_from_bronze
from editpulse.jobs.chain import catch_up
from editpulse.jobs.compaction import compact_bronze, compact_gold
from editpulse.jobs.dashboard import Dashboard
from editpulse.jobs.mending import recover_gold_table
from editpulse.jobs.repair import merge_new_late_edits
from editpulse.jobs.retention import prune_old_windows
from editpulse.operators.enrich import to_timestamped_edits
from editpulse.plans.catalog import discover_plans
from editpulse.schemas import CAPTURE_SCHEMAS, GOLD_SCHEMAS
from editpulse.session import build_session, is_local
from editpulse.settings import (
    DASHBOARD_TABLES,
    DEFAULT_RULES,
    DELAY_MINUTES,
    EVENTS_PER_FILE,
    MAX_LEAD_MINUTES,
    MAX_PANEL_ROWS,
    MAX_REFRESH_SECONDS,
    MIN_PANEL_ROWS,
    MIN_REFRESH_SECONDS,
    PANEL_ROWS,
    REFRESH_SECONDS,
    TIMELINE_MINUTES,
    GoldRules,
    StreamSettings,
)
from editpulse.sources.bronze import read_bronze, read_lines, stream_bronze
from editpulse.sources.folders import Folder
from editpulse.sources.gold import GoldTable, salvage
from editpulse.sources.published import VersionedTable
from editpulse.sources.silver import read_silver
from editpulse.streaming.gold import GoldStreams
from editpulse.streaming.ingest import start_ingest
from editpulse.streaming.late_rows import (
    open_quarantine_table,
    start_late_row_quarantine,
)
from editpulse.streaming.live_counts import open_live_table, start_live_counts
from editpulse.streaming.new_pages import open_followup_table, start_new_page_followups
from editpulse.streaming.notifications import start_spike_notifications
from editpulse.streaming.redeliveries import (
    open_deduplicated_table,
    start_deduplication,
)
from editpulse.streaming.runner import run_streams
from editpulse.streaming.sessions import start_editor_sessions

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

# Shared option definitions. Each command lists the options it accepts.
_OPTIONS = {
    "--feed": dict(
        required=True, help="folder into which (event, data) messages are delivered"
    ),
    "--feed-format": dict(default="parquet", choices=["parquet", "json"]),
    "--bronze-dir": dict(default=os.environ.get("OUT_DIR", "data/bronze")),
    "--silver-dir": dict(
        help="the enriched events; a stream keeps them in <gold-dir>/silver"
    ),
    "--gold-dir": dict(default="data/gold"),
    "--panel-dir": dict(default="data/panels"),
    "--checkpoint-dir": dict(default="data/checkpoints"),
    "--root": dict(
        default="data", help="parent of the bronze, gold, panel and checkpoint folders"
    ),
    "--out": dict(required=True, help="folder to write"),
    "--site-directory": dict(required=True, help="Parquet table of the known sites"),
    "--late-rows": dict(required=True, help="table written by the late-rows command"),
    "--damaged": dict(help="folder to rescue rows from, if not the table's own"),
    "--table": dict(required=True, choices=list(GOLD_SCHEMAS)),
    "--tables": dict(nargs="+", default=DASHBOARD_TABLES, choices=DASHBOARD_TABLES),
    "--events-per-file": dict(
        type=int, default=os.environ.get("BATCH_SIZE", EVENTS_PER_FILE)
    ),
    "--max-files-per-batch": dict(
        type=int, help="only for files that come in time order"
    ),
    "--rows": dict(
        type=int, default=PANEL_ROWS, help=f"{MIN_PANEL_ROWS} to {MAX_PANEL_ROWS}"
    ),
    "--refresh-seconds": dict(
        type=int,
        default=REFRESH_SECONDS,
        choices=range(MIN_REFRESH_SECONDS, MAX_REFRESH_SECONDS + 1),
        metavar=f"{MIN_REFRESH_SECONDS}..{MAX_REFRESH_SECONDS}",
    ),
    "--lookback-minutes": dict(
        type=int, default=TIMELINE_MINUTES, help="length of the timeline"
    ),
    "--pages-lookback-minutes": dict(
        type=int, help="also rank the pages over this period"
    ),
    "--skip-unreadable": dict(
        action="store_true", help="leave out and report damaged files"
    ),
    "--max-lead-minutes": dict(
        type=int,
        default=MAX_LEAD_MINUTES,
        help="set aside events dated further past their arrival",
    ),
    "--older-than-hours": dict(type=int, default=24),
    "--keep": dict(type=int, default=PANEL_ROWS, help="pages to keep per old window"),
    "--once": dict(action="store_true", help="work off the backlog and stop"),
    "--trigger-seconds": dict(type=int, default=0, help="time between micro-batches"),
    "--delay-minutes": dict(
        type=int, default=DELAY_MINUTES, help="allowance for late rows"
    ),
    "--state-partitions": dict(
        type=int, help="fixed for good by a stream's first start"
    ),
    "--window-minutes": dict(type=int, default=DEFAULT_RULES.window_minutes),
    "--spike-min-edits": dict(type=int, default=DEFAULT_RULES.spike_min_edits),
    "--spike-min-ratio": dict(type=float, default=DEFAULT_RULES.spike_min_ratio),
    "--min-projects": dict(type=int, default=DEFAULT_RULES.min_projects),
    "plan": dict(
        choices=sorted(discover_plans()), metavar="plan", help="see the plans command"
    ),
    "path": dict(help="folder of a gold table or another published table"),
    "data_dir": dict(help="capture folder"),
    "--save": dict(
        help="write the whole result as Parquet instead of showing its first rows"
    ),
}
_TRIGGER_OPTIONS = ("--once", "--trigger-seconds")
_STATE_OPTIONS = (*_TRIGGER_OPTIONS, "--delay-minutes", "--state-partitions")
_RULE_OPTIONS = (
    "--window-minutes",
    "--spike-min-edits",
    "--spike-min-ratio",
    "--min-projects",
)
_SIDE_STREAM_OPTIONS = ("--bronze-dir", "--out", "--checkpoint-dir")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="editpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option in options:
            action = subparser.add_argument(option, **_OPTIONS[option])
            if action.default:
                action.help = f"{action.help or ''} (default: %(default)s)"
    subparsers.add_parser(
        "plans", help="List the plans that the report command can run."
    )
    args = parser.parse_args(argv)
    if "handler" not in args:
        for name, plan in sorted(discover_plans().items()):
            print(f"{name:32}{inspect.getdoc(plan)}")
        return
    logging.basicConfig()
    logging.getLogger("editpulse").setLevel(logging.INFO)
    spark = build_session()
    if not is_local(spark) and (local_opts := _get_local_path_options(args)):
        parser.error(
            f"on a cluster, set {', '.join(local_opts)} to folders that all machines share"
        )
    args.handler(spark, args)


def _get_local_path_options(args: Arguments) -> list[str]:
    """Return the path options that still point to ``data`` in the local working directory."""
    paths = {
        name: value
        for name, value in vars(args).items()
        if name.endswith(("_dir", "root"))
    }
    local_names = (
        name for name, path in paths.items() if path and path.split("/")[0] == "data"
    )
    return [f"--{name.replace('_', '-')}" for name in local_names]


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _rules(args: Arguments) -> GoldRules:
    return GoldRules(
        args.window_minutes,
        args.spike_min_edits,
        args.spike_min_ratio,
        args.min_projects,
    )


def _settings(args: Arguments) -> StreamSettings:
    trigger_seconds = None if args.once else args.trigger_seconds
    if "delay_minutes" not in args:
        return StreamSettings(trigger_seconds=trigger_seconds)
    return StreamSettings(args.delay_minutes, trigger_seconds, args.state_partitions)


def _read_feed_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.readStream.load(
        args.feed, args.feed_format, "event string, data string"
    )


def _read_edits_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return to_timestamped_edits(stream_bronze(spark, args.bronze_dir))


@_register_command(
    "ingest",
    "--feed",
    "--feed-format",
    "--bronze-dir",
    "--events-per-file",
    "--checkpoint-dir",
    *_TRIGGER_OPTIONS,
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land the feed's article edits as bronze JSON Lines files."""
    feed = _read_feed_stream(spark, args)
    checkpoint = f"{args.checkpoint_dir}/ingest"
    query = start_ingest(
        feed, args.bronze_dir, checkpoint, args.events_per_file, _settings(args)
    )
    run_streams([query])


@_register_command(
    "stream",
    "--bronze-dir",
    "--silver-dir",
    "--gold-dir",
    "--checkpoint-dir",
    "--tables",
    "--max-files-per-batch",
    "--max-lead-minutes",
    *_STATE_OPTIONS,
    *_RULE_OPTIONS,
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep the gold tables up to date from bronze."""
    dirs = (args.gold_dir, args.checkpoint_dir)
    max_lead_minutes = args.max_lead_minutes
    streams = GoldStreams(
        *dirs, _rules(args), _settings(args), max_lead_minutes=max_lead_minutes
    )
    silver_dir = args.silver_dir or f"{args.gold_dir}/silver"
    streams.run_from_bronze(
        spark, args.bronze_dir, args.tables, args.max_files_per_batch, silver_dir
    )


@_register_command(
    "dashboard",
    "--gold-dir",
    "--panel-dir",
    "--rows",
    "--lookback-minutes",
    "--pages-lookback-minutes",
    "--skip-unreadable",
    "--refresh-seconds",
    "--once",
)
def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's panels, and show each gold table's size and freshness."""
    panel_args = args.rows, args.lookback_minutes, args.pages_lookback_minutes
    dashboard = Dashboard(
        spark, args.gold_dir, args.panel_dir, *panel_args, args.skip_unreadable
    )
    while True:
        dashboard.refresh().show(truncate=False)
        if args.once:
            return
        time.sleep(args.refresh_seconds)


@_register_command(
    "catch-up",
    "--feed",
    "--feed-format",
    "--root",
    "--tables",
    "--rows",
    *_RULE_OPTIONS,
)
def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Take what is new in the feed through bronze and gold to the panels, and stop."""
    panels = catch_up(
        _read_feed_stream(spark, args), args.root, args.tables, _rules(args), args.rows
    )
    for panel in panels.values():
        panel.orderBy("pos").show(args.rows, truncate=False)


@_register_command(
    "languages",
    "--bronze-dir",
    "--site-directory",
    "--gold-dir",
    "--checkpoint-dir",
    *_STATE_OPTIONS,
)
def _languages(spark: SparkSession, args: Arguments) -> None:
    """Stream edits per minute by language and site family into the gold table by_language."""
    sites_df = spark.read.schema(CAPTURE_SCHEMAS["site_directory"]).parquet(
        args.site_directory
    )
    streams = GoldStreams(args.gold_dir, args.checkpoint_dir, settings=_settings(args))
    run_streams(
        [streams.start_language_activity(_read_edits_stream(spark, args), sites_df)]
    )


@_register_command("late-rows", *_SIDE_STREAM_OPTIONS, *_STATE_OPTIONS, *_RULE_OPTIONS)
def _late_rows(spark: SparkSession, args: Arguments) -> None:
    """Stream the events that come too late for their minute into a quarantine table."""
    edits = _read_edits_stream(spark, args)
    checkpoint = f"{args.checkpoint_dir}/late_rows"
    table = open_quarantine_table(spark, args.out, edits.schema)
    query = start_late_row_quarantine(
        edits, table, checkpoint, _rules(args), _settings(args)
    )
    run_streams([query])


@_register_command("live-counts", *_SIDE_STREAM_OPTIONS, *_TRIGGER_OPTIONS)
def _live_counts(spark: SparkSession, args: Arguments) -> None:
    """Keep provisional per-minute counts current, without waiting for late rows."""
    edits = _read_edits_stream(spark, args)
    checkpoint = f"{args.checkpoint_dir}/live_counts"
    table = open_live_table(spark, args.out)
    run_streams([start_live_counts(edits, table, checkpoint, _settings(args))])


@_register_command("drop-redeliveries", *_SIDE_STREAM_OPTIONS, *_TRIGGER_OPTIONS)
def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Stream events into a cleaned table that has each of them once."""
    edits = _read_edits_stream(spark, args)
    checkpoint = f"{args.checkpoint_dir}/redeliveries"
    table = open_deduplicated_table(spark, args.out, edits.schema)
    run_streams([start_deduplication(edits, table, checkpoint, _settings(args))])


@_register_command("sessions", *_SIDE_STREAM_OPTIONS, *_STATE_OPTIONS)
def _sessions(spark: SparkSession, args: Arguments) -> None:
    """Stream each editor's finished sessions into a table."""
    edits = _read_edits_stream(spark, args)
    checkpoint = f"{args.checkpoint_dir}/sessions"
    run_streams(
        [start_editor_sessions(edits, args.out, checkpoint, settings=_settings(args))]
    )


@_register_command("new-pages", *_SIDE_STREAM_OPTIONS, *_STATE_OPTIONS)
def _new_pages(spark: SparkSession, args: Arguments) -> None:
    """Stream each page creation with its first follow-up edits into a table."""
    edits = _read_edits_stream(spark, args)
    checkpoint = f"{args.checkpoint_dir}/new_pages"
    table = open_followup_table(spark, args.out)
    run_streams(
        [start_new_page_followups(edits, table, checkpoint, settings=_settings(args))]
    )


@_register_command(
    "notify", "--gold-dir", "--out", "--checkpoint-dir", *_TRIGGER_OPTIONS
)
def _notify(spark: SparkSession, args: Arguments) -> None:
    """Stream the gold table of spikes into an outbox of throttled notifications."""
    spikes = GoldTable(spark, args.gold_dir, "spikes").read_stream()
    checkpoint = f"{args.checkpoint_dir}/notifications"
    run_streams(
        [
            start_spike_notifications(
                spikes, args.out, checkpoint, settings=_settings(args)
            )
        ]
    )


@_register_command(
    "backfill", "--bronze-dir", "--silver-dir", "--gold-dir", "--tables", *_RULE_OPTIONS
)
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild gold tables from all of bronze, late rows included."""
    dirs = args.bronze_dir, args.gold_dir
    backfill_from_bronze(spark, *dirs, args.tables, _rules(args), args.silver_dir)


@_register_command("publish", "--gold-dir", "--tables")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Bring the plain Parquet copies under <gold-dir>/plain up to date."""
    for name in args.tables:
        GoldTable(spark, args.gold_dir, name).publish_plain()


@_register_command(
    "repair", "--bronze-dir", "--silver-dir", "--late-rows", "--gold-dir"
)
def _repair(spark: SparkSession, args: Arguments) -> None:
    """Recount the minutes of by_project that newly quarantined late rows belong to."""
    if args.silver_dir is None:
        history = to_timestamped_edits(read_bronze(spark, args.bronze_dir))
    else:
        history = read_silver(spark, args.silver_dir)
    table = GoldTable(spark, args.gold_dir, "by_project")
    merged_count = merge_new_late_edits(
        table, VersionedTable(spark, args.late_rows), history
    )
    print(f"merged {merged_count} late edits")


@_register_command("compact-gold", "--gold-dir", "--tables")
def _compact_gold(spark: SparkSession, args: Arguments) -> None:
    """Rewrite what the gold streams have written into large files by date."""
    for name in args.tables:
        compact_gold(GoldTable(spark, args.gold_dir, name))


@_register_command("compact-bronze", "--bronze-dir", "--out")
def _compact_bronze(spark: SparkSession, args: Arguments) -> None:
    """Copy bronze into large files per event hour, with broken lines in quarantine."""
    source, target = (
        Folder(spark, path).qualified_path() for path in (args.bronze_dir, args.out)
    )
    if f"{target}/".startswith(f"{source}/"):
        raise ValueError(
            "--out must lie outside --bronze-dir, or every line would be there twice"
        )
    report = compact_bronze(read_lines(spark, args.bronze_dir), args.out)
    report.orderBy("hour_start", ascending=False).show(truncate=False)


@_register_command("thin", "--gold-dir", "--older-than-hours", "--keep")
def _prune(spark: SparkSession, args: Arguments) -> None:
    """Cut old windows of top_pages down to their busiest pages."""
    cutoff = datetime.now(UTC) - timedelta(hours=args.older_than_hours)
    report = prune_old_windows(
        GoldTable(spark, args.gold_dir, "top_pages"), cutoff, args.keep
    )
    report.groupBy().sum("rows_kept", "rows_removed").show()


@_register_command("salvage", "--damaged", "--table", "--gold-dir")
def _salvage(spark: SparkSession, args: Arguments) -> None:
    """Mend a gold table in place, or replace it with the distinct rows of a damaged folder."""
    table = GoldTable(spark, args.gold_dir, args.table)
    damaged_folder = Folder(spark, args.damaged or table.path)
    if damaged_folder.qualified_path() == Folder(spark, table.path).qualified_path():
        for file in recover_gold_table(table):
            print(f"lost {file}")
    else:
        table.replace(
            salvage(spark, damaged_folder.path, GOLD_SCHEMAS[args.table]).distinct()
        )


@_register_command("unused", "path")
def _list_unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List a table's superseded folders, which may be removed while no job is writing it."""
    parent, _, name = Folder(spark, args.path).qualified_path().rpartition("/")
    table = (
        GoldTable(spark, parent, name)
        if name in GOLD_SCHEMAS
        else VersionedTable(spark, args.path)
    )
    for folder in table.unused_folders():
        print(folder)


@_register_command("report", "plan", "data_dir", "--save")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made plans over a capture folder."""
    result = discover_plans()[args.plan](spark, args.data_dir)
    if args.save is None:
        result.show(PANEL_ROWS, truncate=False)
    else:
        result.write.parquet(args.save)
