"""Target tables for staged CSV files: one per file name, holding each account's latest file.

Tables with a declared schema are written with typed columns. All other files have arbitrary names and
headers that may differ by account. They are parsed, profiled and written together in one job, and each
table's sanitized, typed columns are derived from the profiles (schema-on-read). New tables and added,
reordered or widened columns therefore need no extra job and never rewrite another account's rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.csv_text import common_type
from pulsemart.functions.dates import timestamp_literal
from pulsemart.operators import csv_files
from pulsemart.operators.csv_files import (
    CSV_EXTENSION,
    DECLARED_TABLES,
    FILE_KEY,
    CsvColumn,
)
from pulsemart.operators.rows import get_latest_per_key
from pulsemart.operators.skew import get_shuffle_partitions
from pulsemart.session import run_concurrently
from pulsemart.sources.folders import written
from pulsemart.sources.staging import read_file_chunks
from pulsemart.sources.store import WRITE_ID, Commit, Snapshot

# Per account and table: which file is loaded and, for inferred schemas, its records and column profiles.
LOADS, PROFILED_FILES = "loads", "profiled_files"

_FILE_NAME_KEY = ["user_id", "file_name"]
# The same file can be loaded with both a declared and an inferred schema.
_LOAD_KEY = [*_FILE_NAME_KEY, "is_detected"]
_RESERVED_NAMES = {"user_id", "record_no", "exported_at", "unreadable_cells", WRITE_ID}
# Profiled files are hashed into a fixed number of partitions regardless of table count, and sorted by name within each.
_NUM_TABLE_BUCKETS = 32

DeclaredSchemas = Mapping[str, Sequence[CsvColumn]]


def storage_table_name(table: str) -> str:
    """Return a declared table's name in the store, prefixed to avoid collisions with metadata tables."""
    return f"export_{table}"


def load_files(
    commit: Commit,
    files: DataFrame,
    candidates: DataFrame,
    declared: DeclaredSchemas = DECLARED_TABLES,
) -> DataFrame:
    """Load the latest candidate file per account and table, unless an equally recent or newer one is already loaded.

    ``candidates`` is the inventory of valid files eligible for loading, and ``files`` must contain those selected.
    A load replaces all of the account's rows in the target table. Returns the new rows of ``LOADS``.
    """
    loads = commit.upsert(
        LOADS, _filter_newer_files(commit, candidates, declared), _LOAD_KEY
    )
    is_declared = csv_files.table_name().isin(list(declared))
    target = F.when(is_declared, csv_files.table_name()).alias("target")
    min_export_times = dict(loads.groupBy(target).agg(F.min("exported_at")).collect())
    recent_files = files.filter(
        F.col("exported_at") >= timestamp_literal(min(min_export_times.values()))
        if min_export_times
        else F.lit(False)
    )
    chunks = (
        read_file_chunks(
            csv_files.select_files_by_key(recent_files, loads), is_declared
        )
        .drop("location")
        .select("*", target)
    )
    if "records_before" in chunks.columns:
        chunks = chunks.repartition(
            get_shuffle_partitions(chunks), *FILE_KEY, "records_before"
        )
    if len(min_export_times) > 1:
        chunks = written(chunks, "winning-files", partition_by=["target"])

    def load_table(table: str | None) -> None:
        has_new_files = F.lit(table in min_export_times)
        split_files = csv_files.split_header_and_records(
            chunks.filter(has_new_files & F.col("target").eqNullSafe(table)).drop(
                "target"
            )
        )
        if table is None:
            commit.upsert(
                PROFILED_FILES,
                _profile_files(split_files),
                _FILE_NAME_KEY,
                partition_by=["table_folder"],
            )
        else:
            rows = csv_files.parse_typed_records(split_files, declared[table])
            commit.upsert(
                storage_table_name(table),
                rows,
                ["user_id"],
                replaced=loads.filter(F.col("table_name") == table),
            )

    # The first load creates every table that readers depend on, even those with no input files.
    storage_names = {
        None: PROFILED_FILES,
        **{table: storage_table_name(table) for table in declared},
    }
    run_concurrently(
        commit.spark,
        [
            partial(load_table, t)
            for t, name in storage_names.items()
            if t in min_export_times or name not in commit
        ],
    )
    return loads


def get_latest_loads(snapshot: Snapshot) -> DataFrame:
    """Return the latest load per account and file name, across declared and inferred schemas."""
    return get_latest_per_key(
        snapshot.read(LOADS), _FILE_NAME_KEY, ["exported_at", "is_detected"]
    )


def find_loaded_tables(snapshot: Snapshot, names: Iterable[str]) -> list[str]:
    """Return the loaded table names that match any of ``names``, ignoring case."""
    matching_loads = snapshot.read(LOADS).filter(
        F.lower("table_name").isin([name.lower() for name in names])
    )
    return sorted(
        table for (table,) in matching_loads.select("table_name").distinct().collect()
    )


def read_loaded_table(snapshot: Snapshot, table: str) -> DataFrame:
    """Read a table with its declared schema if it was loaded with one, otherwise via ``read_inferred_table``."""
    return (
        snapshot.read(storage_table_name(table))
        if storage_table_name(table) in snapshot
        else read_inferred_table(snapshot, table)
    )


def read_inferred_table(
    snapshot: Snapshot, table: str, user_id: int | None = None
) -> DataFrame:
    """Read a table with the merged schema of all its files, using sanitized names and the narrowest common types.

    Pass ``user_id`` to read only that account's rows and columns, which is useful when headers vary widely by account.
    """
    file_name = F.lit(table + CSV_EXTENSION)
    files = snapshot.read(PROFILED_FILES).filter(
        F.col("table_folder") == _table_bucket(file_name)
    )
    files = files.filter(
        (F.col("file_name") == file_name)
        & (user_id is None or F.col("user_id") == user_id)
    )
    merged_columns = sorted(
        _merge_columns(files).collect(),
        key=lambda column: (column.column_no, column.header),
    )
    columns = [
        CsvColumn(column.header, column.name, common_type(column.types))
        for column in merged_columns
    ]
    normalized_files = files.withColumn(
        "header", F.transform("column_names", lambda name: F.lower(name))
    )
    return csv_files.parse_typed_records(
        normalized_files, _prefix_reserved_names(columns)
    )


def get_inferred_columns(snapshot: Snapshot) -> DataFrame:
    """Return all inferred schemas, with one row per ``file_name`` and column: ``name``, ``column_no`` and ``types``."""
    return _merge_columns(snapshot.read(PROFILED_FILES)).drop("header")


def _filter_newer_files(
    commit: Commit, candidates: DataFrame, declared: DeclaredSchemas
) -> DataFrame:
    is_inferred = (~F.col("table_name").isin(list(declared))).alias("is_detected")
    file_stats = candidates.select(
        *FILE_KEY, is_inferred, "table_name", "column_count", "record_count"
    )
    latest = get_latest_per_key(file_stats, _LOAD_KEY, ["exported_at"])
    if LOADS not in commit:
        return latest
    existing_loads = commit.read(LOADS).select(
        *_LOAD_KEY, F.col("exported_at").alias("loaded_at")
    )
    is_newer = F.col("loaded_at").isNull() | (F.col("exported_at") > F.col("loaded_at"))
    return (
        latest.join(existing_loads, _LOAD_KEY, "left")
        .filter(is_newer)
        .drop("loaded_at")
    )


def _profile_files(split_files: DataFrame) -> DataFrame:
    profiled = csv_files.with_column_profiles(
        csv_files.with_column_names(split_files.drop("records_before")), "column_names"
    )
    bucketed = profiled.withColumn("table_folder", _table_bucket(F.col("file_name")))
    return bucketed.sortWithinPartitions("table_folder", "file_name", "user_id")


def _table_bucket(file_name: Column) -> Column:
    return F.pmod(F.hash(file_name), F.lit(_NUM_TABLE_BUCKETS))


def _merge_columns(profiled: DataFrame) -> DataFrame:
    """Merge the column profiles of each file name across accounts, matching column names case-insensitively."""
    return (
        profiled.select("file_name", F.inline("profiles"))
        .groupBy("file_name", F.lower("name").alias("header"))
        .agg(
            F.min("name").alias("name"),
            F.min("column_no").alias("column_no"),
            F.collect_set(
                F.when(F.col("filled_cells") > 0, F.col("detected_type"))
            ).alias("types"),
        )
    )


def _prefix_reserved_names(columns: list[CsvColumn]) -> list[CsvColumn]:
    """Add a 'source_' prefix to column names that collide with the metadata columns added by the load."""
    used_names = _RESERVED_NAMES | {column.header for column in columns}

    def make_unique_name(name: str) -> str:
        return (
            make_unique_name(f"source_{name}") if name.lower() in used_names else name
        )

    return [
        (
            column._replace(name=make_unique_name(column.name))
            if column.header in _RESERVED_NAMES
            else column
        )
        for column in columns
    ]
