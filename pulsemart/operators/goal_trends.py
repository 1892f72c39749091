"""Weekly goal trends: streaks per account and attainment across all accounts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    in_date_range,
    start_of_week,
    timestamp_literal,
    week_start,
)
from pulsemart.functions.numbers import zero_if_null, meets_target, total
from pulsemart.operators.goals import (
    WEEKLY_GOALS,
    Goal,
    unpivot_goal_totals,
    compute_weekly_totals,
)


def compute_streaks(
    accounts: DataFrame,
    activities: DataFrame,
    as_of: date,
    goals: Sequence[Goal] = WEEKLY_GOALS,
) -> DataFrame:
    """Compute each account's longest and current streak of consecutive completed weeks in which a goal was met."""
    this_monday = start_of_week(as_of)
    past_activities = activities.filter(
        F.col("start_time") < timestamp_literal(this_monday)
    )
    weekly_progress = unpivot_goal_totals(
        compute_weekly_totals(past_activities, goals), ["user_id", "week_start"], goals
    )
    keys = ["user_id", "goal_name"]
    # Gaps and islands: week_start minus row_number weeks is constant within a streak.
    streak_id = F.date_sub(
        "week_start",
        F.row_number().over(Window.partitionBy(*keys).orderBy("week_start")) * 7,
    )
    streak_stats = (
        weekly_progress.filter(meets_target(F.col("progress"), F.col("target")))
        .withColumn("run_id", streak_id)
        .groupBy(*keys, "run_id")
        .agg(
            F.count("*").cast("int").alias("length"),
            F.min("week_start").alias("first_week"),
            (F.max("week_start") == this_monday - timedelta(weeks=1)).alias(
                "is_current"
            ),
        )
        .groupBy(*keys)
        .agg(
            F.sum("length").cast("int").alias("weeks_met"),
            F.max(F.struct("length", "first_week")).alias("longest"),
            F.max(F.when(F.col("is_current"), F.col("length"))).alias("current_streak"),
        )
    )
    account_goals = accounts.select(
        "user_id", F.explode(F.lit([goal.name for goal in goals])).alias("goal_name")
    )
    return account_goals.join(streak_stats, keys, "left").select(
        *keys,
        zero_if_null("weeks_met").alias("weeks_met"),
        zero_if_null("longest.length").alias("longest_streak"),
        F.col("longest.first_week").alias("longest_start"),
        zero_if_null("current_streak").alias("current_streak"),
    )


def compute_weekly_attainment(
    accounts: DataFrame,
    activities: DataFrame,
    since: date,
    as_of: date,
    goals: Sequence[Goal] = WEEKLY_GOALS,
) -> DataFrame:
    """Count the accounts that started and met each goal per week, among those that had joined by its Sunday."""
    first_week = start_of_week(since)
    last_week = start_of_week(as_of)
    members = accounts.select(
        "user_id",
        F.greatest(week_start("joined_on"), F.lit(first_week)).alias("joined_week"),
    )

    # A zero-count placeholder row preserves the weeks before any account had joined.
    placeholder = accounts.sparkSession.range(1, numPartitions=1).select(
        F.lit(first_week), F.lit(0)
    )
    eligible_counts = (
        members.filter(F.col("joined_week") <= last_week)
        .groupBy("joined_week")
        .agg(F.count("*").alias("joined"))
        .union(placeholder)
        .withColumn(
            "week_start",
            F.explode(
                F.sequence("joined_week", F.lit(last_week), F.expr("INTERVAL 7 DAYS"))
            ),
        )
        .select(
            "week_start",
            F.explode(F.lit([goal.name for goal in goals])).alias("goal_name"),
            "joined",
        )
    )

    activities_in_range = activities.filter(
        in_date_range(F.col("start_time"), first_week, last_week + timedelta(days=6))
    )
    totals = (
        compute_weekly_totals(activities_in_range, goals)
        .join(members, "user_id")
        .filter(F.col("joined_week") <= F.col("week_start"))
    )
    progress = F.col("progress")
    target = F.col("target")
    completion = F.when(
        progress.isNotNull(), F.least(F.try_divide(progress, target), F.lit(1.0))
    )
    return (
        unpivot_goal_totals(totals, ["week_start"], goals)
        .unionByName(eligible_counts, allowMissingColumns=True)
        .groupBy("week_start", "goal_name")
        .agg(
            total("joined").alias("eligible_accounts"),
            F.count_if(progress > 0).alias("started_accounts"),
            F.count_if(meets_target(progress, target)).alias("met_accounts"),
            total(completion).alias("completion"),
        )
        .withColumn("met_share", F.try_divide("met_accounts", "eligible_accounts"))
        .withColumn("avg_completion", F.try_divide("completion", "eligible_accounts"))
        .drop("completion")
    )
