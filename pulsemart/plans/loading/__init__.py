"""Plans for staged CSV exports: the scheduled refresh, its individual steps and file validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs import load, refresh
from pulsemart.jobs.export_tables import storage_table_name
from pulsemart.operators import csv_files, export_runs, schema_drift
from pulsemart.plans.defaults import NOW, get_output_store
from pulsemart.sources.tables import read_table


def scheduled_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Load the exports, publish the documents, commit, and return every entry of the three views.

    Schedule this job after each export. An account whose latest run is invalid keeps its previous data, so one
    malformed file neither empties a dashboard nor blocks other accounts. Returns one row per account, document
    and entry.
    """
    store = get_output_store(spark, out_dir)
    refresh.refresh(_files(spark, data_dir), store, now.date(), now)
    return refresh.get_published_entries(store.snapshot())


def load_export_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each CSV file into a typed table of the same name and summarize the result per account and table.

    Exports contain an account's full history, so a load overwrites its rows instead of appending. Names are
    sanitized and types are inferred, so new kinds of file load without a code change.
    """
    store = get_output_store(spark, out_dir)
    load.load_exports(_files(spark, data_dir), store, declared={})
    return load.summarize_loaded_tables(store.snapshot())


def refresh_run_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load unprocessed runs and return each run's outcome and the run visible to readers afterwards.

    The ledger explains why an account's dashboard is stale and lets a restart skip processed runs. Returns one
    row per run; a failed or empty run leaves the last committed run visible.
    """
    store = get_output_store(spark, out_dir)
    load.load_exports(_files(spark, data_dir), store)
    return export_runs.with_visible_run(store.read(load.LEDGER))


def load_daily_stats_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load only the daily export using its declared schema, counting the cells that fail to parse.

    A lightweight load for when only the KPIs are needed. Returns one row per record in each account's latest
    valid file; a cell that cannot be cast to its type becomes null rather than failing the file.
    """
    return _load_single_table(spark, data_dir, out_dir, "daily_stats")


def load_activities_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load only the activity export using its declared schema, preserving free text verbatim.

    A lightweight load for when only the goals are needed. Goals match on names, so whitespace, case and quoted
    line breaks must be preserved. Returns one row per record in each account's latest valid file.
    """
    return _load_single_table(spark, data_dir, out_dir, "activities").drop(
        "unreadable_cells"
    )


def export_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its sanitized, unique column name.

    Use this to locate a field in its loaded table. Invalid characters become underscores, and case-insensitive
    duplicates get a numeric suffix.
    """
    return csv_files.extract_header_fields(_files(spark, data_dir))


def export_schema_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in each account's latest files by scanning all records.

    Sampling could miss a single mismatched value late in a file. Empty cells are ignored, and an entirely empty
    column defaults to string.
    """
    return csv_files.infer_schemas(_files(spark, data_dir))


def export_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV files and report the first invalid record in each, with its error.

    The files are stored unchanged so that the raw output is available for debugging the exporter.
    """
    store = get_output_store(spark, out_dir)
    load.quarantine_malformed_files(_files(spark, data_dir), store)
    return store.read(load.QUARANTINE).drop("file_text")


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that the latest daily export added, removed or updated.

    Every load is a full overwrite, so this diff is the only record of changes to historical data. Returns one
    row per account and day that differs between the account's two latest valid files.
    """
    return csv_files.diff_daily_exports(_files(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that are added, removed or change inferred type between consecutive exports.

    Every load silently overwrites the table schema, so this check surfaces exporter changes. Returns one row per
    valid file and changed column; all columns in an account's first file count as added.
    """
    return schema_drift.detect_schema_changes(_files(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _load_single_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    store = get_output_store(spark, out_dir)
    load.load_latest_valid_files(_files(spark, data_dir), store, [table])
    return store.read(storage_table_name(table))
