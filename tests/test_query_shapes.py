"""Test physical plan properties that do not affect results but matter for performance at scale."""

import re

import pytest

from editpulse.operators import activity, editors, pages, spikes
from editpulse.operators.admission import select_admitted_lines
from editpulse.sources.captures import read_edits, read_table
from tests.comparison import get_physical_plan


@pytest.fixture
def edits(spark, recorded):
    return read_edits(spark, recorded)


def test_scan_prunes_columns_and_timestamps_are_parsed_once(edits):
    plan = get_physical_plan(activity.compute_project_baseline(edits))
    assert (
        "ReadSchema: struct<meta:struct<dt:string>,server_name:string,wiki:string>"
        in plan
    )
    assert plan.count("try_cast(") == 1


def test_non_timestamp_filters_are_pushed_down(edits):
    pushed_filters = re.search(
        r"PushedFilters: .*",
        get_physical_plan(editors.find_cross_project_editors(edits)),
    )
    assert "IsNotNull(user)" in pushed_filters[0]
    assert "IsNotNull(title)" in pushed_filters[0]


def test_admission_parses_each_payload_once(spark, recorded):
    plan = get_physical_plan(
        select_admitted_lines(read_table(spark, recorded, "feed_messages"))
    )
    assert plan.count("from_json(StructField(_items") == 1


def test_sliding_windows_are_generated_after_the_last_shuffle(edits):
    plan = get_physical_plan(
        pages.compute_page_activity(pages.count_page_minutes(edits))
    )
    plan_nodes = re.findall(r"^\(\d+\) (Exchange|Generate)", plan, re.MULTILINE)
    assert plan_nodes.count("Exchange") == 2
    assert plan_nodes[-1] == "Generate"


@pytest.mark.parametrize(
    "report",
    [
        editors.editor_leaderboard,
        pages.top_pages_by_lookback,
        pages.top_pages_per_window,
        pages.trending_pages,
        spikes.spike_top_pages,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(edits, report):
    assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(report(edits)))
