"""Approximate results must stay within their stated error bounds of the exact results."""

import math

from editpulse.operators.sketches import (
    find_heavy_hitter_titles,
    build_page_sketches,
    roll_up_unique_pages,
)
from editpulse.plans import estimates
from editpulse.plans.definitions import EDIT_CTES, closed
from editpulse.plans.gold_streams import stream_project_activity
from tests.captures import make_edits_df, event
from tests.comparison import run_sql, collect_tuples


def assert_last_column_is_close(estimated_df, data_dir, exact_sql):
    """Assert that 99% of last-column estimates are within 2 or 15%, and other columns are exact."""
    rows = collect_tuples(estimated_df)
    exact = {
        row[:-1]: row[-1]
        for row in collect_tuples(run_sql(data_dir, f"WITH {EDIT_CTES} {exact_sql}"))
    }
    assert len(rows) == len(exact) > 0
    assert {row[:-1] for row in rows} == exact.keys()
    n_outliers = sum(
        abs(row[-1] - exact[row[:-1]]) > max(2, 0.15 * exact[row[:-1]]) for row in rows
    )
    assert n_outliers <= 0.01 * len(rows)
    assert all(row[-1] == 0 for row in rows if exact[row[:-1]] == 0)


def test_streamed_project_activity(spark, awkward):
    columns = [
        "window_start",
        "window_end",
        "project",
        "edits",
        "bots_share",
        "unique_pages",
    ]
    exact_sql = (
        f"SELECT {', '.join(columns)} FROM by_project WHERE {closed('window_end')}"
    )
    estimated_df = stream_project_activity(spark, awkward).select(columns)
    assert_last_column_is_close(estimated_df, awkward, exact_sql)


def test_unique_pages_per_hour_day_and_all_time(spark, recorded):
    exact_sql = """
        SELECT grain, period_start, project, count(*) AS n, count(DISTINCT page_title) AS pages
        FROM (
            SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                unnest([hour_start, ts::DATE::TIMESTAMP, NULL]) AS period_start
            FROM edits
        ) GROUP BY ALL"""
    estimated_df = estimates.approx_unique_pages_rollup(spark, recorded)
    assert_last_column_is_close(estimated_df, recorded, exact_sql)


def test_unique_pages_counts_empty_titles_and_ignores_nulls(spark):
    edits = make_edits_df(
        spark, [event("12:00", "empty", ""), event("12:00", "null", None)]
    )
    totals = roll_up_unique_pages(build_page_sketches(edits)).filter("grain = 'all'")
    assert dict(collect_tuples(totals.select("project", "unique_pages"))) == {
        "empty": 1,
        "null": 0,
    }


def test_heavy_hitter_threshold_is_inclusive_with_many_rare_titles(spark):
    title_case_sql = "CASE WHEN id < 200 THEN 'at' WHEN id < 399 THEN 'below' WHEN id < 70000 THEN ''"
    events = spark.range(200_500).selectExpr(
        f"{title_case_sql} WHEN id < 2e5 THEN string(id) END AS title"
    )
    assert sorted(collect_tuples(find_heavy_hitter_titles(events))) == [
        ("", 69_601, 200_000),
        ("at", 200, 200_000),
    ]
    assert find_heavy_hitter_titles(events.filter("title IS NULL")).count() == 0


def test_active_editors_per_trailing_hour(spark, recorded):
    exact_sql = """
        SELECT window_start, count(*) AS n, count(DISTINCT editor) AS editors
        FROM (SELECT *, minute_start - to_minutes(unnest(range(60))) AS window_start FROM edits)
        WHERE bot IS NOT TRUE AND editor IS NOT NULL GROUP BY ALL"""
    estimated_df = estimates.approx_active_editors_sliding(spark, recorded)
    assert_last_column_is_close(estimated_df, recorded, exact_sql)


def test_lag_quantiles_are_within_rank_error_bound(spark, recorded):
    sql = f"""WITH {EDIT_CTES}
        SELECT project, list_sort(list((epoch_us(received_at) - epoch_us(ts)) / 1e6)) AS lags
        FROM edits GROUP BY ALL"""
    lags_by_project = dict(collect_tuples(run_sql(recorded, sql)))
    rows = collect_tuples(estimates.approx_arrival_lag_quantiles(spark, recorded))
    assert len(rows) == len(lags_by_project)
    for project, n_rows, *quantiles, max_lag in rows:
        lags = lags_by_project[project]
        rank_tolerance = 1 + 0.001 * n_rows
        assert (n_rows, max_lag) == (len(lags), lags[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.ceil(probability * n_rows - rank_tolerance), 1)
            max_rank = min(math.floor(probability * n_rows + rank_tolerance), n_rows)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]
