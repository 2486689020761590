"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns,
treats null text as empty, and processes each document without truncation. Spark handles
partitioning and shuffling. Python tasks process rows in bounded batches, so peak memory grows only
with the longest document. Nothing else in the library imports this package.
"""
