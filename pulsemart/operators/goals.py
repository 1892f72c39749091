"""Weekly goals: definitions, current-week progress and weekly history.

All goals are computed in one scan with conditional aggregates. Every row of the activity table
counts, including redelivered duplicates, and one activity may contribute to several goals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    SECONDS_PER_WEEK,
    start_of_week,
    seconds_between,
    timestamp_literal,
    week_start,
)
from pulsemart.functions.numbers import zero_if_null, meets_target, round_half_away
from pulsemart.functions.text import default_if_null
from pulsemart.functions.zones import iana_zone, to_local_time

# SQL expression for one activity's contribution to a goal, by measure.
MEASURES = {
    "sessions": "1",
    "minutes": "duration_min",
    "vigorous_minutes": "vigorous_intensity_minutes",
    "kilometers": "distance_m / 1000",
}
# Activity columns that a goal can filter on.
MATCH_FIELDS = {"name": "activity_name", "type": "activity_type"}

# Upper bound on any time zone's offset from UTC.
_MAX_ZONE_OFFSET = timedelta(hours=18)


def get_measure_amount(measure: str) -> Column:
    """Return an activity's contribution for one of the ``MEASURES``."""
    return F.expr(MEASURES[measure]).cast("double")


@dataclass(frozen=True)
class Goal:
    """A weekly target for activities selected by a case-insensitive, optionally negated match on name or type.

    An activity whose match field is null never matches. With ``needs_amount``, only activities
    that contribute more than 0 count towards the last recorded time.
    """

    name: str
    target: int
    measure: str
    match_field: str
    match_text: str
    is_negated: bool = False
    needs_amount: bool = False

    @property
    def key(self) -> str:
        """The normalized goal name, used as the prefix of its column names."""
        return "".join(char if char.isalnum() else "_" for char in self.name.lower())

    def matches(self) -> Column:
        """Return whether an activity counts towards this goal."""
        is_equal = F.lower(MATCH_FIELDS[self.match_field]) == self.match_text.lower()
        return ~is_equal if self.is_negated else is_equal

    def amount(self) -> Column:
        """Return an activity's contribution, or null if it does not match."""
        return F.when(self.matches(), get_measure_amount(self.measure))

    def recorded_time(self) -> Column:
        """Return an activity's start time if it counts towards the last recorded time, else null."""
        return F.when(
            self.amount() > 0 if self.needs_amount else self.matches(),
            F.col("start_time"),
        )


# Default goals for every account. Devices have no sauna profile, so visits are named "Martial Arts".
CARDIO = Goal(
    "Cardio",
    90,
    "vigorous_minutes",
    "name",
    "martial arts",
    is_negated=True,
    needs_amount=True,
)
SAUNA = Goal("Sauna", 60, "minutes", "name", "martial arts")
FLEXIBILITY = Goal("Flexibility", 3, "sessions", "type", "pilates")
STRENGTH = Goal("Strength", 3, "sessions", "type", "strength_training")
WEEKLY_GOALS = (CARDIO, SAUNA, FLEXIBILITY, STRENGTH)


def build_goal_aggregates(goals: Sequence[Goal]) -> list[Column]:
    """Build the ``<goal>_progress`` and ``<goal>_last`` aggregate expressions over activities for every goal."""
    return [
        *[F.sum(goal.amount()).alias(f"{goal.key}_progress") for goal in goals],
        *[F.max(goal.recorded_time()).alias(f"{goal.key}_last") for goal in goals],
    ]


def compute_weekly_totals(
    activities: DataFrame, goals: Sequence[Goal] = WEEKLY_GOALS
) -> DataFrame:
    """Apply ``build_goal_aggregates`` to each account and week with an activity. Supports batch and streaming input."""
    return (
        activities.filter(F.col("start_time").isNotNull())
        .groupBy("user_id", week_start("start_time").alias("week_start"))
        .agg(*build_goal_aggregates(goals))
    )


def unpivot_goal_totals(
    totals: DataFrame, keep_columns: Sequence[str], goals: Sequence[Goal] = WEEKLY_GOALS
) -> DataFrame:
    """Unpivot the ``build_goal_aggregates`` columns to a row per goal; ``percentage`` is an uncapped fraction of the target."""
    goal_structs = [
        F.struct(
            F.lit(goal.name).alias("goal_name"),
            zero_if_null(f"{goal.key}_progress").alias("progress"),
            F.lit(goal.target).cast("bigint").alias("target"),
            F.col(f"{goal.key}_last").alias("last_recorded"),
        )
        for goal in goals
    ]
    unpivoted = totals.select(*keep_columns, F.inline(F.array(*goal_structs)))
    return unpivoted.withColumn(
        "percentage", round_half_away(F.try_divide("progress", "target"), 4)
    )


def compute_goal_amounts(
    activities: DataFrame,
    keep_columns: Sequence[str],
    goals: Sequence[Goal] = WEEKLY_GOALS,
) -> DataFrame:
    """Return one row per activity and goal it contributes to: user_id, week_start, goal_name, target, amount."""
    goal_structs = [
        F.struct(
            F.lit(goal.name).alias("goal_name"),
            F.lit(goal.target).alias("target"),
            goal.amount().alias("amount"),
        )
        for goal in goals
    ]
    return (
        activities.filter(F.col("start_time").isNotNull())
        .select(
            "user_id",
            week_start("start_time").alias("week_start"),
            F.inline(F.array(*goal_structs)),
            *keep_columns,
        )
        .filter(F.col("amount") != 0)
    )


def week_progress(
    accounts: DataFrame,
    activities: DataFrame,
    as_of: date,
    goals: Sequence[Goal] = WEEKLY_GOALS,
) -> DataFrame:
    """Compute goal progress since the Monday of the ``as_of`` week, including accounts without activities."""
    week_activities = activities.filter(
        F.col("start_time") >= timestamp_literal(start_of_week(as_of))
    )
    totals = week_activities.groupBy("user_id").agg(*build_goal_aggregates(goals))
    return unpivot_goal_totals(
        accounts.select("user_id").join(totals, "user_id", "left"), ["user_id"], goals
    )


def compute_week_history(
    activities: DataFrame, goals: Sequence[Goal] = WEEKLY_GOALS
) -> DataFrame:
    """Compute the fraction of each goal reached per account and week.

    Total completion is the mean of the fractions, each capped at 1, so that exceeding one goal
    does not make up for missing another.
    """
    fractions = {
        goal.key: F.try_divide(zero_if_null(f"{goal.key}_progress"), F.lit(goal.target))
        for goal in goals
    }
    completion = sum(
        F.least(fraction, F.lit(1.0)) for fraction in fractions.values()
    ) / len(goals)
    return compute_weekly_totals(activities, goals).select(
        "user_id",
        "week_start",
        *[
            round_half_away(fraction, 4).alias(f"{key}_pct")
            for key, fraction in fractions.items()
        ],
        round_half_away(completion, 4).alias("total_completion_pct"),
    )


def compute_week_pace(
    accounts: DataFrame,
    activities: DataFrame,
    now: datetime,
    goals: Sequence[Goal] = WEEKLY_GOALS,
) -> DataFrame:
    """Compare progress up to each account's local time at the UTC instant ``now`` with the elapsed share of its week.

    Activities are pre-aggregated before the join to accounts: those that have started in every time zone
    share one bucket, and the rest are bucketed by minute. This limits the join to a few thousand rows per account.
    """
    utc_now = timestamp_literal(now)
    candidates = activities.filter(
        F.col("start_time").between(
            timestamp_literal(start_of_week((now - _MAX_ZONE_OFFSET).date())),
            timestamp_literal(now + _MAX_ZONE_OFFSET),
        )
    )
    minutes_ahead = F.ceil(seconds_between(utc_now, F.col("start_time")) / 60)
    minute_totals = candidates.groupBy(
        "user_id",
        week_start("start_time").alias("week_start"),
        F.greatest(
            minutes_ahead, F.lit(-_MAX_ZONE_OFFSET // timedelta(minutes=1))
        ).alias("minutes_ahead"),
    ).agg(*build_goal_aggregates(goals))

    zone = default_if_null(iana_zone("time_zone"), "UTC")
    monday = week_start("local_now")
    local_times = accounts.select(
        "user_id", to_local_time(utc_now, zone).alias("local_now")
    ).select(
        "user_id",
        monday.alias("week_start"),
        (seconds_between(utc_now, F.col("local_now")) / 60).alias("offset_minutes"),
        seconds_between(monday.cast("timestamp_ntz"), F.col("local_now"))
        .cast("double")
        .alias("elapsed"),
    )
    has_started = F.col("minutes_ahead") <= F.col("offset_minutes")
    totals = (
        local_times.join(minute_totals, ["user_id", "week_start"], "left")
        .groupBy(
            "user_id",
            "week_start",
            (F.col("elapsed") / SECONDS_PER_WEEK).alias("elapsed_share"),
        )
        .agg(
            *[
                agg_func(F.when(has_started, F.col(f"{goal.key}_{suffix}"))).alias(
                    f"{goal.key}_{suffix}"
                )
                for goal in goals
                for suffix, agg_func in (("progress", F.sum), ("last", F.max))
            ]
        )
    )
    expected = F.col("target") * F.col("elapsed_share")
    return unpivot_goal_totals(totals, ["user_id", "elapsed_share"], goals).select(
        "user_id",
        "goal_name",
        "progress",
        "elapsed_share",
        expected.alias("expected"),
        F.try_divide("progress", "elapsed_share").alias("projected"),
        meets_target(F.col("progress"), expected).alias("on_pace"),
    )
