"""Ingest staged CSV files as they arrive. Unlike the batch load, validation is per file rather than per run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.jobs.export_tables import get_latest_loads, load_files
from pulsemart.jobs.load import QUARANTINE
from pulsemart.operators import csv_files
from pulsemart.operators.csv_files import FILE_KEY
from pulsemart.session import run_concurrently
from pulsemart.sources.staging import with_file_text
from pulsemart.sources.store import Commit, Snapshot, Store
from pulsemart.sources.tables import repartition_for_parsing
from pulsemart.streaming.runner import run_stream

SEEN_FILES = "seen_files"


def land_files(files: DataFrame, store: Store) -> None:
    """Load each account's latest valid file into the table named after it, and quarantine invalid files.

    ``files`` is either a stream or a batch of all currently staged files, of which only the unseen ones are read.
    """
    csv_df = files.filter(csv_files.is_csv())
    if files.isStreaming:
        run_stream(csv_df, store, "landed_files", _land_batch)
    else:
        with store.commit() as commit:
            _land_batch(commit.not_in(SEEN_FILES, csv_df, FILE_KEY), commit)


def get_landing_status(snapshot: Snapshot) -> DataFrame:
    """Return the currently loaded file, if any, and the counts of seen and invalid files per account and table."""
    key_columns = ["user_id", "table_name"]
    return (
        snapshot.read(SEEN_FILES)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("files_seen"), F.count("reason").alias("files_broken"))
        .join(get_latest_loads(snapshot), key_columns, "left")
        .select(
            *key_columns,
            "exported_at",
            F.col("record_count").alias("rows_loaded"),
            "files_seen",
            "files_broken"
        )
    )


def _land_batch(batch: DataFrame, commit: Commit) -> None:
    new_files_df = commit.append_new(
        SEEN_FILES,
        csv_files.build_file_inventory(repartition_for_parsing(with_file_text(batch))),
        FILE_KEY,
    )
    is_invalid = F.col("reason").isNotNull()
    invalid_df = csv_files.get_invalid_files(
        with_file_text(
            csv_files.select_files_by_key(batch, new_files_df.filter(is_invalid))
        )
    )
    run_concurrently(
        commit.spark,
        [
            partial(commit.append, QUARANTINE, invalid_df),
            partial(load_files, commit, batch, new_files_df.filter(~is_invalid)),
        ],
    )
