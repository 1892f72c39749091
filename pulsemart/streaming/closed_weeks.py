"""Compute finalized weekly totals from a stream of activities.

Activities are grouped into weeks by start time, but weeks are closed by arrival time. A Spark watermark
can only close windows on its own column, and a watermark on start time would let a device with a wrong
clock close every open week. The counted activities and the latest arrival time are therefore persisted
in the store.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    timestamp_from_day_offset,
    timestamp_literal,
    week_start,
)
from pulsemart.functions.numbers import total
from pulsemart.operators.activities import find_hot_keys
from pulsemart.operators.skew import salted_join
from pulsemart.session import run_concurrently
from pulsemart.sources.store import Commit, Store
from pulsemart.streaming.copies import filter_unseen_activities
from pulsemart.streaming.runner import run_in_arrival_order

CLOSED_WEEKS = "closed_weeks"
LATE_ACTIVITIES = "late_activities"
COUNTED_ACTIVITIES = "activities_in_time"

GRACE_PERIOD = timedelta(days=3)

_LATEST_ARRIVAL_KEY = "latest arrival"
_WEEK_KEY = ["user_id", "week_start"]
_ACTIVITY_COLUMNS = [
    "activity_id",
    "user_id",
    "start_time",
    "duration_min",
    "vigorous_intensity_minutes",
    "synced_at",
]


def close_weeks(
    activities_df: DataFrame, store: Store, grace_period: timedelta = GRACE_PERIOD
) -> None:
    """Append an account's weekly totals once the latest arrival is ``grace_period`` past the end of the week.

    Written rows are never updated, and no week closes until all data that arrived since the last run is ingested.
    An activity goes to the late activities table, with a reason, if it was synced after its week closed or is
    first delivered after its week's row was written.
    """
    projected_df = activities_df.select(*_ACTIVITY_COLUMNS)
    run_in_arrival_order(
        projected_df,
        store,
        CLOSED_WEEKS,
        partial(_process_arrivals, open_for=timedelta(weeks=1) + grace_period),
    )


def _process_arrivals(arrived: DataFrame, commit: Commit, open_for: timedelta) -> None:
    previous_watermark = datetime.fromisoformat(
        commit.notes.get(_LATEST_ARRIVAL_KEY, datetime.min.isoformat())
    )
    watermark = max(
        previous_watermark,
        arrived.agg(F.max("synced_at")).first()[0] or previous_watermark,
    )
    commit.notes[_LATEST_ARRIVAL_KEY] = watermark.isoformat()

    closes_at = F.col("closes_at")
    new_df = filter_unseen_activities(arrived, commit, COUNTED_ACTIVITIES).filter(
        F.col("start_time").isNotNull()
    )
    new_df = new_df.withColumn("week_start", week_start("start_time"))
    late_reason = F.when(F.col("synced_at") >= closes_at, "synced_after_closing")
    if CLOSED_WEEKS in commit:
        closed_weeks_df = commit.read(CLOSED_WEEKS).select(
            *_WEEK_KEY, F.lit(True).alias("is_written")
        )
        new_df = salted_join(
            new_df, closed_weeks_df, _WEEK_KEY, "left", find_hot_keys(arrived)
        )
        late_reason = late_reason.when(F.col("is_written"), "delivered_after_closing")
    classified_df = new_df.withColumn(
        "closes_at", timestamp_from_day_offset(F.col("week_start"), open_for)
    )
    classified_df = classified_df.select(
        *_ACTIVITY_COLUMNS, "week_start", closes_at, late_reason.alias("reason")
    ).distinct()

    existing_df = (
        commit.read(COUNTED_ACTIVITIES) if COUNTED_ACTIVITIES in commit else None
    )
    pending_df, _ = run_concurrently(
        commit.spark,
        [
            partial(
                commit.append,
                COUNTED_ACTIVITIES,
                classified_df.filter("reason IS NULL").drop("reason"),
            ),
            partial(
                commit.append_new,
                LATE_ACTIVITIES,
                classified_df.filter("reason IS NOT NULL"),
                ["activity_id"],
            ),
        ],
    )
    if existing_df is not None:
        pending_df = pending_df.union(
            existing_df.filter(closes_at > timestamp_literal(previous_watermark))
        )
    grouped_by_week = pending_df.filter(
        closes_at <= timestamp_literal(watermark)
    ).groupBy(*_WEEK_KEY)
    commit.append(
        CLOSED_WEEKS,
        grouped_by_week.agg(
            F.count("*").alias("activity_count"),
            total("duration_min").alias("training_minutes"),
            total("vigorous_intensity_minutes").alias("vigorous_minutes"),
        ),
    )
