"""Helpers for comparing results with each other or with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pulsemart.plans.statements import build_statement
from pulsemart.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_matches_statement(
    df: DataFrame, statement_name: str, data_dir: str | Path
) -> None:
    """Assert that ``df`` has the same schema and rows as the result of the named DuckDB statement."""
    expected = run_sql(build_statement(statement_name), data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats may differ due to summation order."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(to_tuples(expected), key=_sort_key)
    mismatch = next(
        ((a, b) for a, b in zip(actual_rows, expected_rows) if not is_close(a, b)), None
    )
    assert mismatch is None, f"found {mismatch[0]!r:.600}\nwanted {mismatch[1]!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to plain tuples, with structs as dictionaries."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def is_close(left: object, right: object) -> bool:
    """Compare values recursively, with a float tolerance for differences in summation order."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            is_close(left[key], right[key]) for key in left
        )
    return left == right
