"""Batch jobs that write tables: backfills, the dashboard, audits and table maintenance."""
