"""Every plan with an exact result must return the same rows as its equivalent SQL query."""

import pytest

from editpulse.plans import (
    backfills,
    bronze,
    editors,
    estimates,
    feed,
    gold_streams,
    languages,
    maintenance,
    pages,
    projects,
    quality,
    side_streams,
    spikes,
    views,
)
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

SQL_EQUIVALENTS = {
    feed.ingest_feed_to_bronze: feed.ADMITTED_EVENTS_SQL,
    feed.feed_admission_audit: feed.ADMISSION_OUTCOMES_SQL,
    feed.feed_to_dashboard: feed.FEED_TOP_PAGES_PANEL_SQL,
    feed.feed_outage_gaps: feed.OUTAGE_GAPS_SQL,
    feed.page_rename_chains: feed.RENAME_CHAINS_SQL,
    bronze.bronze_typed_scan: bronze.TYPED_EVENTS_SQL,
    bronze.bronze_file_audit: bronze.FILE_MANIFEST_SQL,
    bronze.bronze_schema_drift: bronze.FIELD_TYPES_SQL,
    bronze.bronze_compaction: bronze.LINES_PER_HOUR_SQL,
    gold_streams.stream_top_pages: gold_streams.CLOSED_PAGE_ACTIVITY_SQL,
    gold_streams.stream_spike_alerts: gold_streams.CLOSED_SPIKES_SQL,
    gold_streams.stream_cross_language_pages: gold_streams.CLOSED_CROSS_LANGUAGE_SQL,
    gold_streams.stream_language_activity: gold_streams.CLOSED_LANGUAGE_ACTIVITY_SQL,
    gold_streams.stream_bronze_to_gold: gold_streams.BRONZE_GOLD_ROWS_SQL,
    gold_streams.stream_gold_restart: gold_streams.DAILY_GOLD_ROWS_SQL,
    gold_streams.gold_backfill_beside_stream: gold_streams.RECOUNTED_GOLD_ROWS_SQL,
    gold_streams.stream_future_time_guard: gold_streams.GUARDED_GOLD_ROWS_SQL,
    gold_streams.gold_stream_reconciliation: gold_streams.MISSING_FROM_GOLD_SQL,
    side_streams.stream_late_row_quarantine: side_streams.LATE_ROWS_SQL,
    side_streams.stream_late_row_report: side_streams.LATE_ROWS_PER_DELIVERY_SQL,
    side_streams.stream_live_project_upsert: side_streams.LIVE_COUNTS_SQL,
    side_streams.stream_drop_redeliveries: side_streams.DISTINCT_EVENTS_SQL,
    side_streams.stream_editor_sessions: side_streams.EDITOR_SESSIONS_SQL,
    side_streams.stream_new_page_followup: side_streams.NEW_PAGE_FOLLOWUPS_SQL,
    side_streams.stream_spike_notifications: side_streams.SPIKE_NOTIFICATIONS_SQL,
    backfills.silver_enriched_edits: backfills.ENRICHED_EDITS_SQL,
    backfills.backfill_project_activity: backfills.PROJECT_ACTIVITY_SQL,
    backfills.backfill_top_pages: backfills.PAGE_ACTIVITY_SQL,
    backfills.backfill_spike_scores: backfills.SPIKE_SCORES_SQL,
    backfills.backfill_cross_language_pages: backfills.CROSS_LANGUAGE_PAGES_SQL,
    views.view_project_timeline: views.TIMELINE_SQL,
    views.view_latest_top_pages: views.LATEST_TOP_PAGES_SQL,
    views.view_latest_spikes: views.LATEST_SPIKES_SQL,
    views.view_latest_cross_language: views.LATEST_CROSS_LANGUAGE_SQL,
    views.dashboard_refresh: views.DASHBOARD_STATUS_SQL,
    views.dashboard_auto_refresh: views.REFRESHED_TIMELINES_SQL,
    maintenance.gold_late_repair_merge: maintenance.REPAIRED_ACTIVITY_SQL,
    maintenance.gold_top_pages_retention: maintenance.DOWNSAMPLED_WINDOWS_SQL,
    maintenance.page_state_upsert: maintenance.PAGE_STATES_SQL,
    quality.event_quality_report: quality.EVENT_FAULTS_SQL,
    quality.watermark_delay_sweep: quality.WATERMARK_DROPS_SQL,
    quality.page_length_chain_breaks: quality.LENGTH_CHAIN_BREAKS_SQL,
    projects.project_baseline_sliding: projects.BASELINES_SQL,
    projects.gold_activity_rollup: projects.ACTIVITY_ROLLUP_SQL,
    projects.byte_churn_by_project: projects.BYTE_CHURN_SQL,
    projects.project_day_over_day: projects.DAY_OVER_DAY_SQL,
    projects.project_silence_alerts: projects.INACTIVE_PERIODS_SQL,
    projects.project_pair_coactivity: projects.PAIR_COACTIVITY_SQL,
    projects.project_activity_correlation: projects.ACTIVITY_CORRELATION_SQL,
    projects.project_lead_rank: projects.LEAD_RANK_SQL,
    pages.top_pages_per_window: pages.WINDOW_TOP_PAGES_SQL,
    pages.view_top_pages_lookback: pages.LOOKBACK_TOP_PAGES_SQL,
    pages.trending_pages_hourly: pages.TRENDING_PAGES_SQL,
    spikes.spike_episodes: spikes.SPIKE_EPISODES_SQL,
    spikes.spike_top_pages: spikes.SPIKE_TOP_PAGES_SQL,
    spikes.cross_project_breaking_stories: spikes.BREAKING_STORIES_SQL,
    spikes.page_spike_alerts: spikes.PAGE_SPIKES_SQL,
    spikes.spike_bot_attribution: spikes.BOT_ATTRIBUTION_SQL,
    spikes.spike_threshold_sweep: spikes.THRESHOLD_SWEEP_SQL,
    spikes.spike_prior_hour_zscore: spikes.PRIOR_HOUR_SCORES_SQL,
    languages.cross_language_by_directory: languages.MULTILINGUAL_PAGES_SQL,
    languages.cross_language_loose_titles: languages.NORMALIZED_TITLE_MATCHES_SQL,
    languages.cross_language_episodes: languages.CROSS_LANGUAGE_EPISODES_SQL,
    languages.title_spread_lag: languages.TITLE_SPREAD_SQL,
    editors.editor_leaderboard: editors.LEADERBOARD_SQL,
    editors.cross_project_editors: editors.CROSS_PROJECT_EDITORS_SQL,
    editors.unflagged_bot_suspects: editors.BOT_SUSPECTS_SQL,
    editors.size_revert_edits: editors.REVERTING_EDITS_SQL,
    editors.edit_war_pages: editors.EDIT_WARS_SQL,
    estimates.approx_heavy_titles: estimates.HEAVY_HITTER_TITLES_SQL,
}


@pytest.mark.parametrize("plan", SQL_EQUIVALENTS, ids=lambda plan: plan.__name__)
def test_plan_matches_equivalent_sql(spark, awkward, plan):
    expected = run_sql(awkward, SQL_EQUIVALENTS[plan])
    assert expected.num_rows > 0
    result_df = plan(spark, awkward)
    assert_same_rows(result_df, expected)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in get_physical_plan(result_df)
