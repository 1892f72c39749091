"""Plans for activity lists, training statistics, gear and planned workouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators import (
    activities,
    activity_types,
    equipment,
    exercise_sets,
    overlaps,
    sketches,
    training,
    workouts,
)
from pulsemart.plans.defaults import AS_OF, get_past_week_range
from pulsemart.sources.tables import read_table, read_tables


def recent_activity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's five latest activities, using the health report's units and defaults.

    Activities without a start time sort last, and null numeric values default to 0.
    """
    return activities.build_recent_cards(read_table(spark, data_dir, "activities"))


def activity_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's full activity list into pages of 100 for offset-based pagination.

    One row per page, newest first, with the ordered activity ids and a flag for whether there is a next page.
    """
    return activities.paginate_activities(read_table(spark, data_dir, "activities"))


def account_activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity count, its latest activity, and the active gear to attach to that activity.

    One row per account. Retired gear is always excluded, even if the account has no other gear.
    """
    return activities.build_account_overview(
        *read_tables(spark, data_dir, "accounts", "activities", "gear")
    )


def activity_start_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert start times from device local time to UTC and compute each activity's sync delay.

    The values are null if the time zone is unknown, since a wrong guess would look like a sync delay.
    """
    return activities.convert_starts_to_utc(
        *read_tables(spark, data_dir, "activities", "accounts")
    )


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, distance and calorie records for each activity type, with the previous records.

    One row per account, type and record kind. On a tie, the record stays with the earliest activity.
    """
    return training.personal_records(read_table(spark, data_dir, "activities"))


def heart_rate_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of monthly training time spent in each of the five heart rate zones.

    Five rows per account and month with an activity. Shares are null for months with no zone time.
    """
    return training.compute_zone_shares(read_table(spark, data_dir, "activities"))


def weekly_intensity_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moderate and vigorous minutes as a gap-filled weekly series.

    Inactive weeks between an account's first and last activity are zero-filled so that charts do not skip them.
    """
    return training.compute_weekly_intensity(read_table(spark, data_dir, "activities"))


def progress_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the past week's distances and durations, per activity type and in total.

    The date range is inclusive and spans eight days. ``is_total`` distinguishes an account's total row from the
    row for activities with a null type.
    """
    return training.progress_summary(
        read_table(spark, data_dir, "activities"), *get_past_week_range(as_of)
    )


def daily_totals_by_parent_type(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate the past week's duration and distance by day and parent activity type.

    Types roll up one level only, and types missing from the hierarchy are grouped under 'unknown'.
    """
    tables = read_tables(spark, data_dir, "activities", "activity_types")
    return activity_types.aggregate_daily_by_parent(
        *tables, *get_past_week_range(as_of)
    )


def activity_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity counts, minutes and distinct accounts over each type and all its descendants.

    One row per type, with its root and depth. An account active in several subtypes is counted once.
    """
    return activity_types.roll_up_subtrees(
        *read_tables(spark, data_dir, "activity_types", "activities")
    )


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts per sport over one and six weeks using HyperLogLog sketches.

    Weekly sketches are mergeable, so the six-week estimate needs no second pass. The error is typically within
    1%.
    """
    return sketches.estimate_active_accounts(read_table(spark, data_dir, "activities"))


def frequent_activity_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of frequent activity names, to surface spellings that name-based goals miss.

    Includes every name found in at least 0.2% of the named rows. The count error is at most 0.05% of those rows.
    """
    return sketches.estimate_frequent_names(read_table(spark, data_dir, "activities"))


def latest_strength_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exercise sets of the latest strength session among each account's 20 most recent activities.

    Serves as a baseline for the next session. One row per set, or a single row numbered 0 if none were recorded.
    """
    return exercise_sets.latest_strength_sets(read_table(spark, data_dir, "activities"))


def exercise_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all-time lifting totals per account and exercise category.

    Devices report grams; volume and maximum weight are converted to kilograms.
    """
    return exercise_sets.summarize_by_category(
        read_table(spark, data_dir, "activities")
    )


def exercise_set_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities whose set and repetition totals do not reconcile with their exercise sets.

    A data quality check on devices and extraction. Missing totals and missing sets are both treated as 0.
    """
    return exercise_sets.find_total_mismatches(
        read_table(spark, data_dir, "activities")
    )


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long and how often each piece of gear has been used.

    Indicates when shoes or a chain need replacing. Usage by any account counts, and unused gear is included.
    """
    return equipment.gear_usage(*read_tables(spark, data_dir, "gear", "activities"))


def gear_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the activities that make up each piece of gear's usage, one row each, to track wear over time.

    Activities without a start time sort first, and gear that has since been deleted is still included.
    """
    return equipment.build_gear_log(read_table(spark, data_dir, "activities"))


def gear_stats_first_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity counts and kilometres for each account's three oldest pieces of gear.

    The account overview only has room for three. Retired gear is included.
    """
    return equipment.compute_oldest_gear_stats(
        *read_tables(spark, data_dir, "gear", "activities")
    )


def workout_step_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned workout's total steps, time and distance, with repeat groups expanded.

    Repeat groups can be nested to any depth. One row per workout whose body is a JSON object.
    """
    return workouts.compute_expanded_totals(read_table(spark, data_dir, "workouts"))


def overlapping_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of an account's activities that overlap in time, such as one session recorded on two devices.

    Summing activities double-counts the overlap. One row per group, with the overcounted time and the longest
    activity, which is the one to keep.
    """
    return overlaps.find_overlapping_groups(read_table(spark, data_dir, "activities"))
