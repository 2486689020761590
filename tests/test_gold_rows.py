"""Test the gold tables and panels against hand-computed results for 25 events."""

import pytest

from editpulse.operators import panels
from editpulse.operators.activity import compute_project_activity
from editpulse.operators.crosslang import find_cross_language_pages
from editpulse.operators.pages import compute_page_activity
from editpulse.operators.spikes import score_project_minutes, build_spike_alerts
from editpulse.settings import GoldRules
from editpulse.sources.gold import flatten_gold_rows
from editpulse.sources.published import publish
from tests.captures import at, make_counts_df, make_edits_df, event
from tests.comparison import collect_sorted, collect_tuples

EVENTS = [
    *(event(f"12:0{minute}:30", "en.example") for minute in range(9)),
    *[event("12:09:10", "en.example")] * 3,
    *[event("12:09:20", "en.example", "Beta", bot=True)] * 2,
    event("12:09:59", "en.example", "Beta", bot=None),
    event("12:05:00", "de.example"),
    *[event("12:09:30", None, "alpha", wiki="frwiki")] * 4,
    *[event("12:09:40", None)] * 5,
]


@pytest.fixture(scope="module")
def counts(spark):
    return make_counts_df(spark, EVENTS)


def test_project_activity_counts_duplicates_null_bot_flags_and_null_projects(counts):
    assert collect_sorted(
        flatten_gold_rows(compute_project_activity(counts)).drop("window_end")
    ) == collect_sorted(
        [
            *((at(f"12:0{minute}"), "en.example", 1, 1, 0.0) for minute in range(9)),
            (at("12:09"), "en.example", 6, 2, 1 / 3),
            (at("12:05"), "de.example", 1, 1, 0.0),
            (at("12:09"), "frwiki", 4, 1, 0.0),
            (at("12:09"), None, 5, 1, 0.0),
        ]
    )


def test_each_edit_is_counted_in_ten_sliding_windows(counts):
    edit_counts = [
        count
        for (count,) in collect_tuples(compute_page_activity(counts).select("edits"))
    ]
    assert (len(edit_counts), sum(edit_counts)) == (59, 10 * len(EVENTS))


def test_spike_thresholds_are_inclusive_and_baseline_includes_spike(spark):
    scores = score_project_minutes(make_edits_df(spark, EVENTS))
    assert sorted(collect_tuples(flatten_gold_rows(build_spike_alerts(scores)))) == [
        (at("12:04"), at("12:05"), "en.example", 1, 5, 2.0, 0.5),
        (at("12:09"), at("12:10"), "en.example", 6, 15, 4.0, pytest.approx(3.674235)),
    ]


def test_cross_language_total_includes_edits_with_null_project(counts):
    rows = sorted(collect_tuples(flatten_gold_rows(find_cross_language_pages(counts))))
    assert (rows[0][0], rows[-1][0]) == (at("11:56"), at("12:05"))
    assert {row[2:4] for row in rows} == {("Alpha", "de.example,en.example")}
    assert [row[4] for row in rows] == [7, 8, 9, 10, 18, 17, 16, 15, 14, 13]


def test_panel_is_sorted_and_fills_limit_from_older_windows(counts):
    panel = panels.get_latest_rows(
        compute_page_activity(counts), panels.TABLE_PANELS["top_pages"], 6
    )
    assert collect_tuples(panel) == [
        (1, at("12:09"), None, "Alpha", 5),
        (2, at("12:09"), "frwiki", "alpha", 4),
        (3, at("12:09"), "en.example", "Alpha", 3),
        (4, at("12:09"), "en.example", "Beta", 3),
        (5, at("12:08"), None, "Alpha", 5),
        (6, at("12:08"), "en.example", "Alpha", 4),
    ]


def test_timeline_includes_projects_with_no_edits_in_range(counts):
    matrix = panels.timeline_matrix(
        panels.build_timeline_cells(compute_project_activity(counts), minutes=2)
    )
    assert matrix.columns == ["window_start", "de.example", "en.example", "frwiki"]
    assert collect_tuples(matrix) == [(at("12:08"), 0, 1, 0), (at("12:09"), 0, 6, 4)]


def test_timeline_matrix_is_writable_with_special_or_colliding_project_names(
    spark, tmp_path
):
    names = ["", "A.b", "a.b", "tick`mark", "window_start", "東京"]
    events = [
        event("12:00", name)
        for count, name in enumerate(names, 1)
        for _ in range(count)
    ]
    cells = panels.build_timeline_cells(
        compute_project_activity(make_counts_df(spark, events))
    )
    published_df = publish(panels.timeline_matrix(cells), str(tmp_path))
    assert published_df.columns[1:] == [
        "",
        "A.b",
        "a.b (2)",
        "tick`mark",
        "window_start (2)",
        "東京",
    ]
    assert collect_tuples(published_df) == [(at("12:00"), 1, 2, 3, 4, 5, 6)]


@pytest.mark.parametrize(
    "wrong", [{"window_minutes": 0}, {"min_projects": 1}, {"spike_min_ratio": 0}]
)
def test_gold_rules_reject_invalid_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        GoldRules(**wrong)
