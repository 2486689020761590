"""Predefined pipelines over a capture directory, each a function of ``(spark, data_dir)``.

A plan connects a capture's tables to the operators, streams and jobs with their default settings,
and returns the result as a flat DataFrame. Any output is written to a new directory in the shared
workspace. Where a result can be specified exactly, a ``*_SQL`` constant next to the plan holds a
DuckDB reference query that the tests compare the plan against.
"""
