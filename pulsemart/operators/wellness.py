"""Daily and weekly summaries of steps, stress, recovery and data freshness."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    date_of,
    trailing_window_start,
    start_of_week,
    week_start,
)
from pulsemart.functions.numbers import zero_if_null, round_half_away, total
from pulsemart.functions.text import format_thousands
from pulsemart.operators.metrics import PERIOD_DAYS, deduplicate_days
from pulsemart.operators.skew import HotKeys, distinct_by_key

DEFAULT_STEP_GOAL = 10_000
# Daily step thresholds: 'low' is below LOW_STEPS and 'high' is above HIGH_STEPS.
LOW_STEPS, HIGH_STEPS = 5_000, 15_000


def classify_activity_band(steps: Column) -> Column:
    """Classify a daily step count as 'low', 'mid' or 'high'."""
    return (
        F.when(steps < LOW_STEPS, "low")
        .when(steps > HIGH_STEPS, "high")
        .otherwise("mid")
    )


def step_goal_percent(steps: Column, goal: Column) -> Column:
    """Return steps as an uncapped integer percentage of the goal, or 0 if the goal is 0."""
    return zero_if_null(round_half_away(F.try_divide(steps, goal) * 100)).cast("bigint")


def compute_daily_trend(
    daily_stats: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Return step goal progress for each day with data in the last ``days`` days, numbered newest first."""
    recent_df = daily_stats.filter(
        F.col("stat_date").between(trailing_window_start(as_of, days), as_of)
    )
    steps = zero_if_null("total_steps")
    goal = F.coalesce("step_goal", F.lit(DEFAULT_STEP_GOAL))
    return deduplicate_days(
        recent_df, "total_steps", "step_goal", "total_kilocalories", "total_distance_m"
    ).select(
        "user_id",
        "stat_date",
        F.row_number()
        .over(Window.partitionBy("user_id").orderBy(F.desc("stat_date")))
        .alias("day_no"),
        steps.alias("steps"),
        format_thousands(steps).alias("steps_text"),
        zero_if_null("total_kilocalories").alias("calories"),
        round_half_away(zero_if_null("total_distance_m") / 1000, 2).alias(
            "distance_km"
        ),
        goal.alias("step_goal"),
        step_goal_percent(steps, goal).alias("step_goal_pct"),
        classify_activity_band(steps).alias("band"),
    )


def compute_weekly_rollup(
    daily_stats: DataFrame, as_of: date, weeks: int = 52
) -> DataFrame:
    """Aggregate steps, distance, stress and endurance per account and week for the ``weeks`` weeks up to ``as_of``."""
    recent_df = daily_stats.filter(
        F.col("stat_date").between(
            start_of_week(as_of) - timedelta(weeks=weeks - 1), as_of
        )
    )
    return (
        deduplicate_days(
            recent_df,
            "total_steps",
            "total_distance_m",
            "average_stress",
            "endurance_score",
        )
        .groupBy("user_id", week_start("stat_date").alias("week_start"))
        .agg(
            F.count("*").alias("day_count"),
            F.count("total_steps").alias("step_days"),
            F.sum("total_steps").alias("total_steps"),
            F.avg("total_steps").alias("avg_steps"),
            F.sum("total_distance_m").alias("total_distance_m"),
            F.avg(valid_stress_level()).alias("avg_stress"),
            F.avg("endurance_score").alias("avg_endurance"),
            F.max("endurance_score").alias("max_endurance"),
        )
    )


def valid_stress_level() -> Column:
    """Return the daily stress level, or null if it is negative (the device's sentinel for insufficient data)."""
    return F.when(F.col("average_stress") >= 0, F.col("average_stress"))


def threshold_history(daily_stats: DataFrame, as_of: date, weeks: int = 4) -> DataFrame:
    """Return each account's latest lactate threshold heart rate, however old, and its ``weeks``-week history."""
    stat_date = F.col("stat_date")
    heart_rate = F.col("threshold_heart_rate")
    history_entry = F.when(
        stat_date >= as_of - timedelta(weeks=weeks), F.struct(stat_date, heart_rate)
    )
    history_values = F.col("history.threshold_heart_rate")
    return (
        daily_stats.filter(heart_rate.isNotNull() & (stat_date <= as_of))
        .groupBy("user_id")
        .agg(
            F.max(stat_date).alias("latest_on"),
            F.max_by(heart_rate, stat_date).alias("latest_value"),
            F.sort_array(F.collect_set(history_entry)).alias("history"),
        )
        .select(
            "user_id",
            "latest_on",
            "latest_value",
            F.col("history.stat_date").alias("history_dates"),
            history_values.alias("history_values"),
            (
                F.try_element_at(history_values, F.lit(-1)) - F.get(history_values, 0)
            ).alias("change_in_range"),
        )
    )


def summarize_training_and_recovery(
    activities: DataFrame, daily_stats: DataFrame
) -> DataFrame:
    """Summarize weekly training load alongside mean sleep score, resting heart rate and stress.

    The two tables are unioned and aggregated together to avoid a join.
    """
    training_df = activities.filter(F.col("start_time").isNotNull()).select(
        "user_id",
        date_of("start_time").alias("stat_date"),
        "activity_id",
        "duration_min",
        "vigorous_intensity_minutes",
    )
    recovery_df = daily_stats.select(
        "user_id", "stat_date", "sleep_score", "resting_heart_rate", "average_stress"
    )
    combined_df = training_df.unionByName(recovery_df, allowMissingColumns=True)
    weekly_df = (
        distinct_by_key(
            combined_df,
            HotKeys.find(
                combined_df, "user_id", F.xxhash64("stat_date", "activity_id")
            ),
        )
        .groupBy("user_id", week_start("stat_date").alias("week_start"))
        .agg(
            F.count("activity_id").alias("activity_count"),
            total("duration_min").alias("training_minutes"),
            total("vigorous_intensity_minutes").alias("vigorous_minutes"),
            F.avg("sleep_score").alias("avg_sleep_score"),
            F.avg("resting_heart_rate").alias("avg_resting_heart_rate"),
            F.avg(valid_stress_level()).alias("avg_stress"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    heart_rate_change = F.col("avg_resting_heart_rate") - F.lag(
        "avg_resting_heart_rate"
    ).over(window)
    summary_df = weekly_df.withColumn(
        "resting_heart_rate_change", F.when(is_consecutive_week, heart_rate_change)
    )
    return summary_df.withColumns(
        {
            c: round_half_away(F.col(c), 2)
            for c, dtype in summary_df.dtypes
            if dtype == "double"
        }
    )


def compute_freshness(
    accounts: DataFrame,
    daily_stats: DataFrame,
    activities: DataFrame,
    as_of: date,
    days: int = 2 * PERIOD_DAYS,
) -> DataFrame:
    """Return each account's last sync time and its data completeness over the last ``days`` days."""
    stat_date = F.col("stat_date")
    day_index = F.datediff(stat_date, F.lit(trailing_window_start(as_of, days))) + 1
    # The collected sets are bounded by the number of distinct dates, regardless of the row count.
    daily_agg_df = daily_stats.groupBy("user_id").agg(
        F.max("synced_at").alias("days_synced_at"),
        F.max(F.when(stat_date <= as_of, stat_date)).alias("last_stat_date"),
        F.sort_array(
            F.collect_set(F.when(day_index.between(1, days), day_index))
        ).alias("present"),
        F.size(F.collect_set(F.when(stat_date > as_of, stat_date))).alias(
            "future_days"
        ),
    )
    is_future = date_of("start_time") > as_of
    activity_agg_df = activities.groupBy("user_id").agg(
        F.max("synced_at").alias("activities_synced_at"),
        F.max(F.when(~is_future, F.col("start_time"))).alias("last_activity_time"),
        F.count_distinct(F.when(is_future, F.col("activity_id"))).alias(
            "future_activities"
        ),
    )
    present_days = F.coalesce("present", F.array())
    gaps = F.zip_with(
        F.array_prepend(present_days, 0),
        F.array_append(present_days, days + 1),
        lambda a, b: b - a - 1,
    )
    return (
        accounts.join(daily_agg_df, "user_id", "left")
        .join(activity_agg_df, "user_id", "left")
        .select(
            "user_id",
            F.greatest("days_synced_at", "activities_synced_at").alias(
                "last_synced_at"
            ),
            "last_stat_date",
            "last_activity_time",
            F.datediff(F.lit(as_of), "last_stat_date").alias("days_behind"),
            F.size(present_days).alias("days_present"),
            F.array_max(gaps).alias("longest_gap_days"),
            (zero_if_null("future_days") + zero_if_null("future_activities")).alias(
                "future_rows"
            ),
        )
    )
