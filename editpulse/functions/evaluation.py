"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if several downstream filters use it.

    Predicate pushdown inlines a regular column's expression into each filter on it, which would
    repeat JSON or timestamp parsing. The optimizer does not inline generator output, and filters
    on other columns are still pushed down to the scan.
    """
    return df.withColumn(col_name, expr).withColumn(col_name, explode(array(col_name)))
