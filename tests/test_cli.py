"""Test the CLI commands in the order an operator would run them."""

import re

import pytest

from editpulse.cli import main
from editpulse.plans.catalog import discover_plans
from editpulse.sources.gold import GoldTable
from editpulse.sources.published import VersionedTable
from tests.captures import Inbox, as_json, event
from tests.comparison import collect_sorted, collect_tuples

EVENTS = [*[event("10:00")] * 5, event("10:01", "de", type="new"), event("11:00")]


def messages(events):
    return [{"event": "message", "data": as_json(row)} for row in events]


def run(command, root, dir_names, *extra_args):
    """Run a command with each of the named ``--*-dir`` options set to a folder under ``root``."""
    options = [f"--{name}-dir={root}/{name}" for name in dir_names.split()]
    main([command, *options, *map(str, extra_args)])


@pytest.fixture
def feed(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "feed", "feed_messages")
    inbox.deliver(messages(EVENTS))
    return inbox


def test_ingest_stream_dashboard_and_maintenance(spark, tmp_path, feed, capsys):
    def ingest_feed():
        source_args = ["--feed", feed.folder]
        run(
            "ingest",
            tmp_path,
            "bronze checkpoint",
            *source_args,
            "--events-per-file=4",
            "--once",
        )
        run(
            "late-rows",
            tmp_path,
            "bronze checkpoint",
            "--out",
            tmp_path / "late",
            "--once",
        )

    def read_gold(name):
        return GoldTable(spark, f"{tmp_path}/gold", name).read()

    ingest_feed()
    assert len(list((tmp_path / "bronze").glob("part-*"))) == 2
    run("stream", tmp_path, "bronze gold checkpoint", "--once", "--state-partitions=1")
    run("dashboard", tmp_path, "gold panel", "--rows=15", "--once")
    expected_counts = {
        "timeline": 4,
        "timeline_matrix": 2,
        "top_pages": 15,
        "spikes": 1,
        "crosslang": 9,
    }
    for name, expected_count in expected_counts.items():
        assert (
            VersionedTable(spark, f"{tmp_path}/panel/{name}").read().count()
            == expected_count
        )
    run("notify", tmp_path, "gold checkpoint", "--out", tmp_path / "outbox", "--once")
    assert spark.read.parquet(f"{tmp_path}/outbox").count() == 1

    feed.deliver(messages([event("10:01", "de")]))
    ingest_feed()
    repair_args = [
        "--late-rows",
        tmp_path / "late",
        "--silver-dir",
        tmp_path / "gold/silver",
    ]
    run("repair", tmp_path, "gold", *repair_args)
    run("stream", tmp_path, "bronze gold checkpoint", "--once", "--tables=by_project")
    run("repair", tmp_path, "gold", *repair_args)
    run("repair", tmp_path, "bronze gold", "--late-rows", tmp_path / "late")
    assert re.findall(r"merged (\d)", capsys.readouterr().out) == ["0", "1", "0"]
    assert collect_sorted(read_gold("by_project").select("project", "edits")) == [
        ("de", 2),
        ("en", 5),
    ]
    run("thin", tmp_path, "gold", "--keep=1")
    assert read_gold("top_pages").count() == 11
    run("compact-gold", tmp_path, "gold", "--tables", "crosslang")
    assert read_gold("crosslang").count() == 9
    spikes_dir = tmp_path / "gold/spikes"
    run(
        "salvage",
        tmp_path / "rescued",
        "gold",
        "--table=spikes",
        "--damaged",
        spikes_dir,
    )
    assert GoldTable(spark, f"{tmp_path}/rescued/gold", "spikes").read().count() == 1
    # Deliberately corrupt one Parquet file.
    next(spikes_dir.glob("window_date=*/*.parquet")).write_bytes(b"PAR1")
    run("salvage", tmp_path, "gold", "--table=spikes", "--damaged", spikes_dir)
    assert read_gold("spikes").collect() == []


def test_cluster_requires_explicit_directories(spark, monkeypatch, capsys):
    monkeypatch.setattr("editpulse.cli.is_local", lambda _: False)
    with pytest.raises(SystemExit):
        main(["stream", "--bronze-dir=/shared/bronze"])
    assert "set --gold-dir, --checkpoint-dir to" in capsys.readouterr().err


def test_catch_up_is_idempotent_and_bronze_is_reusable(spark, tmp_path, feed):
    for _ in range(2):
        main(
            [
                "catch-up",
                f"--feed={feed.folder}",
                f"--root={tmp_path}",
                "--tables=spikes",
            ]
        )
    panel = VersionedTable(spark, f"{tmp_path}/panels/spikes").read()
    assert collect_tuples(panel.select("project", "edits_1m")) == [("en", 5)]

    run(
        "backfill",
        tmp_path,
        "bronze silver gold",
        "--tables",
        "top_pages",
        "--window-minutes=2",
    )
    assert GoldTable(spark, f"{tmp_path}/gold", "top_pages").read().count() == 6
    run("compact-bronze", tmp_path, "bronze", "--out", tmp_path / "compacted")
    assert len(list((tmp_path / "compacted").rglob("part-*"))) == 2


def test_auxiliary_streams(spark, tmp_path, awkward):
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze/events.jsonl").write_text("\n".join(map(as_json, EVENTS)))
    for command, expected_count in {
        "live-counts": 3,
        "drop-redeliveries": 3,
        "new-pages": 1,
    }.items():
        run(
            command,
            tmp_path,
            "bronze checkpoint",
            "--out",
            tmp_path / command,
            "--once",
        )
        assert (
            VersionedTable(spark, f"{tmp_path}/{command}").read().count()
            == expected_count
        )
    run(
        "sessions",
        tmp_path,
        "bronze checkpoint",
        "--out",
        tmp_path / "sessions",
        "--once",
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/sessions").select("edits")
    ) == [(6,)]
    site_directory_path = f"{awkward}/site_directory.parquet"
    run(
        "languages",
        tmp_path,
        "bronze gold checkpoint",
        "--site-directory",
        site_directory_path,
        "--once",
    )
    assert GoldTable(spark, f"{tmp_path}/gold", "by_language").read().count() == 2


def test_lists_all_plans_with_descriptions(capsys):
    main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_plans().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_report_can_be_saved(spark, tmp_path, awkward):
    main(["report", "watermark_delay_sweep", awkward, "--save", f"{tmp_path}/sweep"])
    assert spark.read.parquet(f"{tmp_path}/sweep").count() == 6
