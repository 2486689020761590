"""Structured Streaming jobs.

Each ``start_*`` function starts one checkpointed query and returns it. ``runner.run_streams``
awaits these queries and stops them together.
"""
