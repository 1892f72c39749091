"""Track export runs. A run is the set of files one account exported at one time, and it loads atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.numbers import total
from pulsemart.operators.csv_files import RUN_KEY
from pulsemart.operators.skew import HotKeys, Running, with_running_aggregates

COMMITTED = "committed"
EMPTY = "empty"
FAILED = "failed"


def run_outcomes(inventory: DataFrame) -> DataFrame:
    """Build a ledger entry per run: 'failed' if any CSV file is invalid, 'empty' if it has no CSV files, else 'committed'."""
    csv_count = F.count("table_name")
    invalid_count = F.count("reason")
    return inventory.groupBy(*RUN_KEY).agg(
        F.when(invalid_count > 0, FAILED)
        .when(csv_count == 0, EMPTY)
        .otherwise(COMMITTED)
        .alias("status"),
        csv_count.cast("int").alias("csv_files"),
        invalid_count.cast("int").alias("broken_files"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("file_name"))).alias(
            "first_broken_file"
        ),
        F.when(invalid_count == 0, total("record_count"))
        .otherwise(0)
        .alias("rows_loaded"),
    )


def get_loadable_files(inventory: DataFrame) -> DataFrame:
    """Return the CSV files of runs that contain no invalid files."""
    failed_runs = inventory.filter(F.col("reason").isNotNull()).select(*RUN_KEY)
    return inventory.filter(F.col("table_name").isNotNull()).join(
        failed_runs, RUN_KEY, "left_anti"
    )


def with_visible_run(ledger: DataFrame) -> DataFrame:
    """Add ``visible_run``: the account's latest committed run as of each run, which is the state readers saw."""
    committed_at = F.when(F.col("status") == COMMITTED, F.col("exported_at"))
    aggregates = {"visible_run": Running.max(committed_at)}
    hot_keys = HotKeys.find(ledger, "user_id", "exported_at")
    return with_running_aggregates(
        ledger, ["user_id"], [F.asc("exported_at")], aggregates, hot_keys
    )


def get_successful_runs(ledger: DataFrame) -> DataFrame:
    """Return the keys of runs that did not fail. A run without CSV files counts as successful."""
    return ledger.filter(F.col("status") != FAILED).select(*RUN_KEY)
