"""Load staged export runs into a store and record the outcome of each run in a ledger.

The ``files`` argument takes rows of the ``export_files`` table or the output of ``find_staged_files``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.jobs.export_tables import (
    PROFILED_FILES,
    DeclaredSchemas,
    get_latest_loads,
    load_files,
)
from pulsemart.jobs.increments import read_incremental
from pulsemart.operators import csv_files
from pulsemart.operators.csv_files import (
    CSV_EXTENSION,
    DECLARED_TABLES,
    FILE_KEY,
    RUN_KEY,
)
from pulsemart.operators.export_runs import (
    COMMITTED,
    EMPTY,
    FAILED,
    get_loadable_files,
    run_outcomes,
)
from pulsemart.session import run_concurrently
from pulsemart.sources.staging import read_file_chunks, with_file_text
from pulsemart.sources.store import Commit, Snapshot, Store

LEDGER = "run_ledger"
INVENTORY = "staged_files"
QUARANTINE = "quarantined_files"

# Limits on the failed or empty runs and the tables listed in the report. The ledger and ``LOADS`` have the full lists.
_MAX_LOGGED_RUNS = 20
_MAX_LOGGED_TABLES = 100

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of one load: the number of new runs per status, and the row counts loaded into the largest tables."""

    runs: dict[str, int]
    rows_loaded: dict[str, int]

    @property
    def failed_runs(self) -> int:
        return self.runs.get(FAILED, 0)


def load_runs(
    commit: Commit,
    files: DataFrame,
    declared: DeclaredSchemas = DECLARED_TABLES,
    tables: Sequence[str] | None = None,
) -> LoadReport:
    """Load the runs that are not yet in the ledger, then record them in it.

    A run with a malformed CSV file is skipped entirely. Each file is loaded from the latest valid run containing it.
    ``tables`` limits which tables are loaded now; a later load backfills the others from the
    recorded runs that are still among its ``files``.
    """
    is_initial_load = LEDGER not in commit
    new_files_df = commit.not_in(
        LEDGER, read_incremental(files, commit, LEDGER, RUN_KEY, "exported_at"), RUN_KEY
    )
    inventory_df = commit.append(
        INVENTORY, csv_files.build_file_inventory(read_file_chunks(new_files_df))
    )
    candidates_df = get_loadable_files(commit.read(INVENTORY))
    if not is_initial_load:
        candidates_df = candidates_df.join(
            files.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
        )
    if tables is not None:
        candidates_df = candidates_df.filter(F.col("table_name").isin(list(tables)))
    loads = load_files(commit, files, candidates_df, declared)
    entries = run_outcomes(inventory_df)
    return run_concurrently(
        commit.spark,
        [
            partial(_build_load_report, entries, loads),
            partial(commit.append, LEDGER, entries),
        ],
    )[0]


def load_exports(
    files: DataFrame,
    store: Store,
    declared: DeclaredSchemas = DECLARED_TABLES,
    tables: Sequence[str] | None = None,
) -> LoadReport:
    """Run ``load_runs`` in its own commit."""
    with store.commit() as commit:
        return load_runs(commit, files, declared, tables)


def load_latest_valid_files(
    files: DataFrame, store: Store, tables: Sequence[str] = tuple(DECLARED_TABLES)
) -> None:
    """Load the selected ``DECLARED_TABLES`` from each account's latest valid file, without using the ledger.

    Files are validated individually. An account keeps its rows unless ``files`` has a valid file newer than the loaded one.
    """
    selected_df = files.filter(
        F.col("file_name").isin([table + CSV_EXTENSION for table in tables])
    )
    valid_df = csv_files.validate_files(with_file_text(selected_df)).filter(
        F.col("reason").isNull()
    )
    with store.commit() as commit:
        load_files(
            commit,
            selected_df,
            valid_df,
            {table: DECLARED_TABLES[table] for table in tables},
        )


def quarantine_malformed_files(files: DataFrame, store: Store) -> None:
    """Quarantine each malformed CSV file once, with its original content and its first error."""
    with store.commit() as commit:
        commit.append_new(
            QUARANTINE, csv_files.get_invalid_files(with_file_text(files)), FILE_KEY
        )


def summarize_loaded_tables(snapshot: Snapshot) -> DataFrame:
    """Return, per account and table, the loaded run, its size, and the number of loadable runs containing the file.

    Empty cells are counted during schema inference, so tables with a declared schema have no count.
    """
    key_columns = ["user_id", "file_name"]
    empty_cells = F.aggregate(
        "profiles.empty_cells", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    load_counts_df = (
        get_loadable_files(snapshot.read(INVENTORY))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("load_count"))
    )
    return (
        get_latest_loads(snapshot)
        .join(
            snapshot.read(PROFILED_FILES).select(
                *FILE_KEY, empty_cells.alias("empty_cells")
            ),
            FILE_KEY,
            "left",
        )
        .join(load_counts_df, key_columns)
        .withColumnRenamed("record_count", "rows_loaded")
        .select(
            "user_id",
            "table_name",
            "exported_at",
            "column_count",
            "rows_loaded",
            "empty_cells",
            "load_count",
        )
    )


def _build_load_report(entries: DataFrame, loads: DataFrame) -> LoadReport:
    skipped_runs_df = entries.filter(F.col("status") != COMMITTED).orderBy(*RUN_KEY)
    row_counts_df = (
        loads.groupBy("table_name")
        .agg(F.sum("record_count").alias("rows"))
        .orderBy(F.desc("rows"), "table_name")
    )
    status_counts, logged_runs, logged_tables = run_concurrently(
        entries.sparkSession,
        [
            entries.groupBy("status").count().collect,
            partial(skipped_runs_df.take, _MAX_LOGGED_RUNS),
            partial(row_counts_df.take, _MAX_LOGGED_TABLES),
        ],
    )
    report = LoadReport(dict(status_counts), dict(logged_tables))
    for table, row_count in logged_tables:
        logger.info("Loaded %d rows into %s", row_count, table)
    for status, message in {
        FAILED: "could not be loaded",
        EMPTY: "hold no CSV files",
    }.items():
        if status in report.runs:
            logger.warning(
                "%d runs %s; the table %s lists them",
                report.runs[status],
                message,
                LEDGER,
            )
    for run in logged_runs:
        cause = (
            f"{run.first_broken_file} is broken"
            if run.status == FAILED
            else "no CSV files"
        )
        logger.warning("Account %d, run of %s: %s", run.user_id, run.exported_at, cause)
    if not report.runs:
        logger.warning("There are no new runs to load")
    return report
