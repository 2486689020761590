"""Compare Spark results with DuckDB queries over the same capture."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from editpulse.schemas import CAPTURE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the capture's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in CAPTURE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def plain(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow, casting top-level timestamps to naive UTC."""
    table = df.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = plain(rows) if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(rows: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=repr)


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = plain(actual_df)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(
                collect_tuples(actual),
                collect_tuples(expected),
                actual_col,
                expected_col,
            )
            mismatch = next((a, b) for a, b, x, y in pairs if x.as_py() != y.as_py())
            raise AssertionError(
                f"{field.name}: found {mismatch[0]}, expected {mismatch[1]}"
            )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
