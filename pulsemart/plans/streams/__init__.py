"""Streaming jobs. Each processes the files added since its last checkpoint in ``out_dir``, then stops.

By default, all new files form one micro-batch. Set ``files_per_batch`` to commit a large backlog incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators.pages import VERSION_ORDER
from pulsemart.plans.defaults import get_output_store
from pulsemart.sources.tables import stream_table
from pulsemart.streaming import closed_weeks, feeds, goals, landing


def stream_export_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new CSV files into their tables, quarantine malformed files and return the status of every table.

    Files may arrive out of order; an older file never overwrites a newer one. Returns one row per account and table.
    """
    store = get_output_store(spark, out_dir)
    landing.land_files(
        stream_table(spark, data_dir, "export_files", files_per_batch), store
    )
    return landing.get_landing_status(store.snapshot())


def stream_week_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update goal progress for the weeks affected by new activities, no matter how late they arrive.

    Returns four rows per account and week with an activity, always matching a full recompute over the data so far.
    """
    store = get_output_store(spark, out_dir)
    goals.track_progress(
        stream_table(spark, data_dir, "activities", files_per_batch), store
    )
    return store.read(goals.PROGRESS)


def stream_goal_reached(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an event whenever an activity completes a weekly goal, once per goal and week.

    Intended for congratulating users immediately. Activities are counted in sync order, regardless of source file.
    """
    store = get_output_store(spark, out_dir)
    goals.emit_goal_reached_events(
        stream_table(spark, data_dir, "activities", files_per_batch), store
    )
    return store.read(goals.GOAL_EVENTS)


def stream_closed_weeks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each week's final totals on the following Thursday and store late-arriving activities separately.

    For consumers that cannot handle restatements. Weeks close by sync time, so device clock skew cannot close one.
    """
    store = get_output_store(spark, out_dir)
    closed_weeks.close_weeks(
        stream_table(spark, data_dir, "activities", files_per_batch), store
    )
    return store.read(closed_weeks.CLOSED_WEEKS)


def stream_activity_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each activity from pages that may be duplicated or arrive out of order.

    Also tracks each activity's first and last fetch times and the number of pages it appeared on.
    """
    store = get_output_store(spark, out_dir)
    feeds.upsert_activities(
        stream_table(spark, data_dir, "activity_pages", files_per_batch), store
    )
    return store.read(feeds.ACTIVITY_STORE).drop(*VERSION_ORDER)


def stream_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the two latest values of every KPI metric as daily rows arrive.

    Values are ordered by event date, so a late-arriving row never overwrites a newer value.
    """
    store = get_output_store(spark, out_dir)
    feeds.track_latest_metrics(
        stream_table(spark, data_dir, "daily_stats", files_per_batch), store
    )
    return store.read(feeds.LATEST_METRICS)


def stream_call_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of total, failed and rate-limited API calls per endpoint to monitor extraction.

    A rise in HTTP 429 indicates too many requests, and a rise in 401 or 403 indicates expired credentials.
    Redelivered calls are deduplicated.
    """
    store = get_output_store(spark, out_dir)
    feeds.monitor_calls(
        stream_table(spark, data_dir, "api_calls", files_per_batch), store
    )
    return store.read(feeds.CALL_MONITOR)
