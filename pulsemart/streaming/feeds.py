"""Update tables from streams of activity pages, daily stats and API calls, which may arrive out of order.

These jobs must not drop late data, so none uses a watermark. Their state grows with the number of
IDs seen, so it is kept in tables or, with the recommended settings, in RocksDB.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.operators.calls import count_hourly_failures
from pulsemart.operators.metrics import KPI_METRICS, Metrics
from pulsemart.operators.pages import (
    merge_fetch_histories,
    explode_page_items,
    build_fetch_records,
)
from pulsemart.operators.series import get_latest_two_values, get_latest_values
from pulsemart.sources.folders import written
from pulsemart.sources.store import Commit, Store
from pulsemart.streaming.copies import deduplicate_stream
from pulsemart.streaming.runner import upsert_streaming_aggregate, run_stream

ACTIVITY_STORE = "streamed_activities"
LATEST_METRICS = "latest_metrics"
CALL_MONITOR = "call_monitor"
SEEN_PAGES = "seen_pages"

_METRIC_KEY = ["user_id", "metric"]


def upsert_activities(pages_df: DataFrame, store: Store) -> None:
    """Upsert the latest version of each activity. A late-arriving older version never overwrites a newer one."""
    run_stream(pages_df, store, ACTIVITY_STORE, _upsert_activity_pages)


def monitor_calls(calls_df: DataFrame, store: Store) -> None:
    """Maintain call and failure counts per endpoint and hour, deduplicated by call ID."""
    deduplicated_df = deduplicate_stream(
        calls_df.select(
            "call_id", "endpoint", "called_at", "status_code", "error_text"
        ),
        "call_id",
    )
    upsert_streaming_aggregate(
        count_hourly_failures(deduplicated_df),
        store,
        CALL_MONITOR,
        ["endpoint", "hour_start"],
    )


def track_latest_metrics(
    daily_stats_df: DataFrame, store: Store, metrics: Metrics = KPI_METRICS
) -> None:
    """Maintain the latest and previous value of each metric per account. The output table doubles as the state."""
    metrics_df = daily_stats_df.select("user_id", "stat_date", *metrics)
    run_stream(
        metrics_df,
        store,
        LATEST_METRICS,
        partial(_upsert_latest_metrics, metrics=metrics),
    )


def _upsert_activity_pages(batch: DataFrame, commit: Commit) -> None:
    """Upsert the activities from new pages. Parsing comes first, so only a few fields are shuffled, not page bodies."""
    fetches_df = build_fetch_records(
        explode_page_items(batch), "activity_name", "activity_type", "duration_min"
    ).distinct()
    updates_df = written(
        commit.not_in(SEEN_PAGES, fetches_df, ["page_id"]), "sightings"
    )
    commit.append(SEEN_PAGES, updates_df.select("page_id").distinct())
    if ACTIVITY_STORE in commit:
        updates_df = updates_df.unionByName(
            commit.read(ACTIVITY_STORE).join(updates_df, "activity_id", "left_semi")
        )
    commit.upsert(ACTIVITY_STORE, merge_fetch_histories(updates_df), ["activity_id"])


def _upsert_latest_metrics(batch: DataFrame, commit: Commit, metrics: Metrics) -> None:
    values_df = get_latest_values(batch, 2, metrics)
    if LATEST_METRICS in commit:
        existing_df = commit.read(LATEST_METRICS).join(
            values_df, _METRIC_KEY, "left_semi"
        )
        stored_values = [
            F.struct(
                F.col(f"{prefix}_date").alias("stat_date"),
                F.col(f"{prefix}_value").alias("metric_value"),
            )
            for prefix in ("latest", "previous")
        ]
        values_df = values_df.unionByName(
            existing_df.select(*_METRIC_KEY, F.inline(F.array(*stored_values))).dropna()
        )
    commit.upsert(LATEST_METRICS, get_latest_two_values(values_df), _METRIC_KEY)
