"""Helpers for building small input tables. All test data is synthetic."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, StructType, TimestampNTZType

from pulsemart.sources.tables import SCHEMAS
from tests.support.compare import to_tuples

TODAY = date(2025, 6, 20)
NOW = datetime(2025, 6, 20, 22)

_ID_COLUMNS = {
    "activities": "activity_id",
    "api_calls": "call_id",
    "activity_pages": "page_id",
    "health_dumps": "dump_id",
}
_REQUIRED_DEFAULTS = {
    "user_id": 1,
    "synced_at": NOW,
    "called_at": NOW,
    "fetched_at": NOW,
    "dumped_at": NOW,
}
_file_numbers = count()


def make_arrow_table(table_name: str, *rows: dict) -> pa.Table:
    """Build an input table from partial rows.

    Omitted columns get a sequential ID, a value from ``_REQUIRED_DEFAULTS``, or null.
    Dates and timestamps may be given as ISO strings.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    assert all(column in schema.names for row in rows for column in row)
    filled_rows = [
        {**_REQUIRED_DEFAULTS, _ID_COLUMNS.get(table_name): row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    typed_rows = [
        {
            field.name: _coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in filled_rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_table_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame from partial rows using ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, *rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def staged(user_id: int, run_number: int, file_name: str, file_text: str) -> dict:
    """Build an ``export_files`` row. A higher run number gives a later ``exported_at``."""
    return {
        "user_id": user_id,
        "exported_at": get_run_timestamp(run_number),
        "file_name": file_name,
        "file_text": file_text,
    }


def get_run_timestamp(run_number: int) -> datetime:
    return datetime(2025, 6, 1) + timedelta(hours=run_number)


def append_stream_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{next(_file_numbers):05d}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = to_tuples(df.select(*columns) if columns else df)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _coerce_value(value: object, data_type: DataType) -> object:
    parse = {
        DateType(): date.fromisoformat,
        TimestampNTZType(): datetime.fromisoformat,
    }.get(data_type)
    return parse(value) if parse and isinstance(value, str) else value
