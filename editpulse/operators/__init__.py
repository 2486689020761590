"""DataFrame-to-DataFrame analytics.

Unless documented otherwise, functions take ``edits``: enriched events with an event time, as
returned by ``enrich.to_timestamped_edits``.
"""
