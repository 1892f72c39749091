"""Track weekly goal progress from a stream of activities and emit an event when a goal is reached."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.numbers import zero_if_null, meets_target
from pulsemart.operators.activities import find_hot_keys
from pulsemart.operators.goals import (
    WEEKLY_GOALS,
    Goal,
    compute_goal_amounts,
    unpivot_goal_totals,
    compute_weekly_totals,
)
from pulsemart.operators.skew import Running, salted_join, with_running_aggregates
from pulsemart.sources.store import Commit, Store
from pulsemart.streaming.copies import filter_unseen_activities
from pulsemart.streaming.runner import upsert_streaming_aggregate, run_in_arrival_order

PROGRESS = "weekly_progress"
GOAL_EVENTS = "goal_events"
GOAL_TALLIES = "goal_tallies"
TALLIED_ACTIVITIES = "tallied_activities"

_GOAL_WEEK_KEY = ["user_id", "week_start", "goal_name"]
_ARRIVAL_ORDER_COLUMNS = ["synced_at", "activity_id"]


def track_progress(
    activities_df: DataFrame, store: Store, goals: Sequence[Goal] = WEEKLY_GOALS
) -> None:
    """Maintain progress per account, week and goal.

    No watermark is used: rows that arrive weeks late must still count, and a future start time
    must not close the current week. The state is one small row per account and week.
    """
    progress_df = unpivot_goal_totals(
        compute_weekly_totals(activities_df, goals), ["user_id", "week_start"], goals
    )
    upsert_streaming_aggregate(
        progress_df.select(*_GOAL_WEEK_KEY, "progress", "percentage", "last_recorded"),
        store,
        PROGRESS,
        _GOAL_WEEK_KEY,
    )


def emit_goal_reached_events(
    activities_df: DataFrame, store: Store, goals: Sequence[Goal] = WEEKLY_GOALS
) -> None:
    """Append one event per account, week and goal, identifying the activity that first reached the target.

    Activities that arrived since the last run are accumulated in ``synced_at`` order. An activity that is not
    delivered until a later run still counts, but is ordered after those already processed.
    """
    run_in_arrival_order(
        compute_goal_amounts(activities_df, _ARRIVAL_ORDER_COLUMNS, goals),
        store,
        GOAL_EVENTS,
        _update_running_totals,
    )


def _update_running_totals(arrived: DataFrame, commit: Commit) -> None:
    new_df = filter_unseen_activities(arrived, commit, TALLIED_ACTIVITIES)
    hot_keys = find_hot_keys(arrived)
    arrival_order = F.struct(*_ARRIVAL_ORDER_COLUMNS)
    amounts_df, running_total = new_df, F.col("added")
    if GOAL_TALLIES in commit:
        joined_df = salted_join(
            new_df, commit.read(GOAL_TALLIES), _GOAL_WEEK_KEY, "left", hot_keys
        )
        amounts_df = joined_df.filter(F.col("reached").isNull())
        running_total = zero_if_null("progress") + running_total

    event = F.struct(
        F.col("synced_at").alias("reached_at"),
        "activity_id",
        running_total.alias("progress_then"),
    )
    totals_df = (
        with_running_aggregates(
            amounts_df,
            _GOAL_WEEK_KEY,
            [*map(F.asc, _ARRIVAL_ORDER_COLUMNS)],
            {"added": Running.sum(F.col("amount"))},
            hot_keys,
        )
        .groupBy(*_GOAL_WEEK_KEY)
        .agg(
            F.max_by(running_total, arrival_order).alias("progress"),
            F.min(F.when(meets_target(running_total, F.col("target")), event)).alias(
                "reached"
            ),
        )
    )
    reached_df = commit.upsert(GOAL_TALLIES, totals_df, _GOAL_WEEK_KEY).filter(
        F.col("reached").isNotNull()
    )
    events_df = reached_df.select(
        *_GOAL_WEEK_KEY,
        "reached.activity_id",
        "reached.reached_at",
        "reached.progress_then"
    )
    commit.append(GOAL_EVENTS, events_df)
    commit.append(TALLIED_ACTIVITIES, new_df.select(*_ARRIVAL_ORDER_COLUMNS).distinct())
