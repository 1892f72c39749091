"""Restate the stored goal figures of completed weeks to include activities that arrived after the week's last refresh."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    timestamp_from_day_offset,
    start_of_week,
    timestamp_literal,
)
from pulsemart.functions.numbers import zero_if_null, meets_target, total
from pulsemart.operators.goals import WEEKLY_GOALS, Goal, compute_goal_amounts
from pulsemart.sources.folders import written
from pulsemart.sources.store import Store

WEEKLY_FIGURES = "weekly_goal_figures"
LATE_AMOUNTS = "late_goal_amounts"

# The last refresh of a week runs on Sunday at 22:00.
LAST_REFRESH_OFFSET = timedelta(days=6, hours=22)

_FIGURE_KEY = ["user_id", "week_start", "goal_name"]


def store_on_time_figures(
    activities: DataFrame,
    store: Store,
    as_of: date,
    goals: Sequence[Goal] = WEEKLY_GOALS,
) -> None:
    """Store each completed week's figures as of that week's last refresh. Existing figures are never overwritten."""
    figures_df = (
        _completed_goal_amounts(activities, as_of, goals)
        .filter(~_is_late())
        .groupBy(*_FIGURE_KEY, "target")
        .agg(
            F.lit(0).cast("bigint").alias("late_rows"),
            F.sum("amount").alias("progress_before"),
            F.sum("amount").alias("progress_after"),
        )
    )
    with store.commit() as commit:
        new_figures_df = commit.not_in(WEEKLY_FIGURES, figures_df, _FIGURE_KEY)
        if (
            WEEKLY_FIGURES not in commit
            or not (new_figures_df := written(new_figures_df, WEEKLY_FIGURES)).isEmpty()
        ):
            commit.append(WEEKLY_FIGURES, new_figures_df)


def apply_late_rows(
    activities: DataFrame,
    store: Store,
    as_of: date,
    goals: Sequence[Goal] = WEEKLY_GOALS,
) -> None:
    """Recompute only the figures affected by new late-arriving rows, using all late rows applied to them so far.

    ``activities`` may be the full table or an incremental batch. Duplicates within it are counted, but only
    occurrences beyond those already applied are treated as new, so rerunning on the same input is idempotent.
    """
    key_columns = [*_FIGURE_KEY, "target", "activity_id", "amount"]
    late_df = (
        _completed_goal_amounts(activities, as_of, goals)
        .filter(_is_late())
        .select(*key_columns, F.lit(1).alias("copies"))
    )
    with store.commit() as commit:
        if LATE_AMOUNTS in commit:
            late_df = late_df.union(
                commit.read(LATE_AMOUNTS).withColumn("copies", -F.col("copies"))
            )
        new_late_df = written(
            late_df.groupBy(*key_columns)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0"),
            "late-rows",
        )
        if new_late_df.isEmpty():
            return
        affected_keys_df = (
            commit.append(LATE_AMOUNTS, new_late_df).select(*_FIGURE_KEY).distinct()
        )
        restated_df = (
            commit.read(LATE_AMOUNTS)
            .groupBy(*_FIGURE_KEY, "target")
            .agg(
                total(F.when(F.col("amount") > 0, F.col("copies"))).alias("late_rows"),
                F.sum(F.col("amount") * F.col("copies")).alias("late_amount"),
            )
            .join(affected_keys_df, _FIGURE_KEY, "left_semi")
            .join(
                commit.read(WEEKLY_FIGURES).select(*_FIGURE_KEY, "progress_before"),
                _FIGURE_KEY,
                "left",
            )
            .withColumn("progress_before", zero_if_null("progress_before"))
            .withColumn(
                "progress_after", F.col("progress_before") + F.col("late_amount")
            )
        )
        commit.upsert(WEEKLY_FIGURES, restated_df.drop("late_amount"), _FIGURE_KEY)


def find_restated_figures(figures_df: DataFrame) -> DataFrame:
    """Return the figures increased by late rows, flagging those that met their target only after the restatement."""
    before = F.col("progress_before")
    after = F.col("progress_after")
    target = F.col("target")
    newly_met = meets_target(after, target) & ~meets_target(before, target)
    return figures_df.filter(F.col("late_rows") > 0).select(
        *_FIGURE_KEY, "late_rows", before, after, newly_met.alias("newly_met")
    )


def _completed_goal_amounts(
    activities: DataFrame, as_of: date, goals: Sequence[Goal]
) -> DataFrame:
    completed_weeks_df = activities.filter(
        F.col("start_time") < timestamp_literal(start_of_week(as_of))
    )
    return compute_goal_amounts(completed_weeks_df, ["activity_id", "synced_at"], goals)


def _is_late() -> Column:
    return F.col("synced_at") > timestamp_from_day_offset(
        F.col("week_start"), LAST_REFRESH_OFFSET
    )
