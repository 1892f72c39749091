"""Ingest raw feeds into tables. Invalid records are quarantined with a reason, never dropped silently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.jobs.increments import read_incremental
from pulsemart.operators import calls as call_operators
from pulsemart.operators import daily_rows, dumps, heart_rates, pages
from pulsemart.operators.skew import HotKeys, get_shuffle_partitions
from pulsemart.sources.folders import written
from pulsemart.sources.store import Store

FETCHED_ACTIVITIES = "fetched_activities"
REJECTED_PAGE_ITEMS = "rejected_page_items"
DUMP_ENTRIES = "dump_entries"
REJECTED_DUMP_KEYS = "rejected_dump_keys"
ASSEMBLED_DAYS = "assembled_days"
HEART_RATE_DAYS = "heart_rate_days"
HEART_RATE_READINGS = "heart_rate_readings"
LANDED_CALLS = "landed_calls"
CALL_LOG = "call_log"

LANDING_PARTITION_COLUMNS = ["calendar_date", "endpoint_folder"]

_FLAT_ACTIVITY_COLUMNS = [
    "start_time",
    "activity_name",
    "activity_type",
    "parent_type_id",
    "duration_min",
    "distance_m",
    "calories",
    "average_hr",
    "vigorous_intensity_minutes",
    "moderate_intensity_minutes",
    "exercise_count",
]


def ingest_pages(activity_pages: DataFrame, store: Store) -> None:
    """Write the latest version of each fetched activity, along with the rejected pages and items."""
    metadata_columns = ["page_id", "user_id", "fetched_at", "place", "problem"]
    items_df = written(
        pages.explode_page_items(activity_pages).select(
            *metadata_columns, "activity_id", *_FLAT_ACTIVITY_COLUMNS
        ),
        "page-items",
    )
    with store.commit() as commit:
        commit.replace_all(
            {
                FETCHED_ACTIVITIES: pages.get_latest_versions(
                    items_df, *_FLAT_ACTIVITY_COLUMNS
                ),
                REJECTED_PAGE_ITEMS: items_df.filter(
                    F.col("problem").isNotNull()
                ).distinct(),
            }
        )


def ingest_dumps(health_dumps: DataFrame, store: Store) -> None:
    """Write the latest entry for each family and day, along with the rejected dumps and keys."""
    exploded_df = written(
        dumps.explode_dumps(health_dumps).dropDuplicates(["dump_id", "key"]),
        "dump-keys",
    )
    rejected_df = (
        exploded_df.filter(F.col("problem").isNotNull())
        .drop("family", "entry_date")
        .hint("rebalance")
    )
    with store.commit() as commit:
        commit.replace_all(
            {
                DUMP_ENTRIES: dumps.get_latest_entries(exploded_df),
                REJECTED_DUMP_KEYS: rejected_df,
            }
        )


def assemble_daily_table(
    calls: DataFrame, health_dumps: DataFrame, store: Store
) -> None:
    """Write the wide daily table from the raw API responses and dumps."""
    with store.commit() as commit:
        commit.replace(ASSEMBLED_DAYS, daily_rows.build_daily_rows(calls, health_dumps))


def ingest_heart_rates(calls: DataFrame, store: Store) -> None:
    """Write each day's resting heart rate, and its time series as one row per reading."""
    daily_series_df = written(heart_rates.get_daily_series(calls), "heart-rate-series")
    with store.commit() as commit:
        commit.replace_all(
            {
                HEART_RATE_DAYS: daily_series_df.drop("series"),
                HEART_RATE_READINGS: heart_rates.explode_readings(daily_series_df),
            }
        )


def write_with_quarantine(
    validated_df: DataFrame, store: Store, table: str
) -> DataFrame:
    """Write valid rows to ``table`` and invalid rows to ``quarantined_<table>``, and return the union of both as stored."""
    materialized_df = written(validated_df, table)
    rejected_df = materialized_df.filter(~F.col("is_valid")).hint("rebalance")
    with store.commit() as commit:
        valid_df, invalid_df = commit.replace_all(
            {
                table: materialized_df.filter(F.col("is_valid")),
                f"quarantined_{table}": rejected_df,
            }
        )
    return valid_df.union(invalid_df)


def append_call_log(calls: DataFrame, store: Store) -> None:
    """Append the calls that are not yet in the call log."""
    with store.commit() as commit:
        incremental_df = read_incremental(
            calls, commit, CALL_LOG, ["call_id"], "called_at"
        )
        commit.append_new(
            CALL_LOG, call_operators.build_log_entries(incremental_df), ["call_id"]
        )


def land_calls(calls: DataFrame, store: Store, replace_days: bool = False) -> None:
    """Write deduplicated raw calls and their outcomes to the landing table, partitioned by day and endpoint.

    New calls are appended by default. With ``replace_days``, the partitions present in ``calls``
    are overwritten instead. Other partitions are not rewritten in either mode.
    """
    if HotKeys.find(calls, "endpoint", "call_id").has_hot_copies:
        calls = calls.distinct()
    with store.commit() as commit:
        if replace_days:
            commit.replace_partitions(
                LANDED_CALLS, _repartition_for_landing(calls), LANDING_PARTITION_COLUMNS
            )
        else:
            incremental_df = read_incremental(
                calls, commit, LANDED_CALLS, ["call_id"], "called_at"
            )
            commit.append(
                LANDED_CALLS,
                _repartition_for_landing(
                    commit.not_in(LANDED_CALLS, incremental_df, ["call_id"])
                ),
                LANDING_PARTITION_COLUMNS,
            )


def read_landed_calls(store: Store, endpoint: str) -> DataFrame:
    """Read the landed calls for one endpoint. Filtering on ``calendar_date`` prunes the scan to that day's partition."""
    return store.read(LANDED_CALLS).filter(
        F.col("endpoint_folder") == _endpoint_folder(F.lit(endpoint))
    )


def _repartition_for_landing(calls: DataFrame) -> DataFrame:
    """Deduplicate and range-partition calls evenly, so a small day yields one file and a large day spans many tasks.

    Days are range-partitioned by hash because the many small historical days would otherwise share one task.
    """
    with_folder_df = calls.withColumn(
        "endpoint_folder", _endpoint_folder(F.col("endpoint"))
    )
    hashed_df = with_folder_df.withColumn(
        "day_hash", F.xxhash64(*LANDING_PARTITION_COLUMNS)
    )
    repartitioned_df = hashed_df.repartitionByRange(
        get_shuffle_partitions(calls), "day_hash", "call_id"
    )
    return call_operators.with_outcome(repartitioned_df.distinct().drop("day_hash"))


def _endpoint_folder(endpoint: Column) -> Column:
    """Return a folder name that is valid and unique on any file system: the endpoint if it is safe, else its hash."""
    return F.when(endpoint.rlike(r"\A[a-z][a-z0-9_]{0,62}\z"), endpoint).otherwise(
        F.sha2(endpoint, 256)
    )
