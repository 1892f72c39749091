"""Usage statistics for gear and devices. Activities are aggregated before every join."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import format_timestamp
from pulsemart.functions.numbers import zero_if_null, round_half_up
from pulsemart.functions.text import duration_text, default_if_null, null_if_empty
from pulsemart.operators.activities import (
    deduplicate_activities,
    find_hot_keys,
    last_activity_agg,
)
from pulsemart.operators.calls import get_latest_responses
from pulsemart.operators.rows import get_top_n_per_key, get_latest_per_key
from pulsemart.operators.skew import Running, with_running_aggregates


def to_whole_seconds(minutes: Column) -> Column:
    """Convert minutes to whole seconds, rounding to milliseconds first so that 59.9999999 is not floored to 59."""
    return F.floor(round_half_up(zero_if_null(minutes) * 60, 3))


def gear_usage(gear: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute the total usage time of each gear item across all users."""
    usage = (
        _get_activities_with_gear(activities, "start_time", "duration_min")
        .groupBy("gear_uuid")
        .agg(
            F.count("*").alias("activity_count"),
            F.sum("duration_min").alias("minutes"),
            F.min("start_time").alias("first_used"),
            F.max("start_time").alias("last_used"),
        )
    )
    return (
        gear.join(usage, "gear_uuid", "left")
        .withColumn("total_seconds", to_whole_seconds(F.col("minutes")))
        .select(
            "gear_uuid",
            "user_id",
            _gear_name(),
            zero_if_null("activity_count").alias("activity_count"),
            "total_seconds",
            duration_text(F.col("total_seconds")).alias("total_text"),
            "first_used",
            "last_used",
        )
    )


def build_gear_log(activities: DataFrame) -> DataFrame:
    """Return one row per gear use, numbered oldest first, with its duration and the cumulative usage time."""
    gear_activities = activities.filter(F.col("gear_uuid").isNotNull())
    running_usage = with_running_aggregates(
        gear_activities.select(
            "activity_id", "gear_uuid", "start_time", "activity_name", "duration_min"
        ),
        ["gear_uuid"],
        [F.asc_nulls_first("start_time"), F.asc("activity_id")],
        {
            "use_no": Running.count(),
            "minutes_so_far": Running.sum(F.col("duration_min")),
        },
        find_hot_keys(gear_activities, "gear_uuid"),
    )
    start_text = default_if_null(format_timestamp(F.col("start_time")), "Unknown")
    return running_usage.select(
        "gear_uuid",
        "use_no",
        "activity_id",
        F.concat_ws(" | ", start_text, null_if_empty(F.col("activity_name"))).alias(
            "activity_text"
        ),
        duration_text(to_whole_seconds(F.col("duration_min"))).alias("duration_text"),
        duration_text(to_whole_seconds(F.col("minutes_so_far"))).alias("total_text"),
    )


def compute_oldest_gear_stats(
    gear: DataFrame, activities: DataFrame, limit: int = 3
) -> DataFrame:
    """Compute activity count, distance and latest activity for each account's ``limit`` oldest gear items."""
    usage = (
        _get_activities_with_gear(activities, "start_time", "distance_m")
        .groupBy("gear_uuid")
        .agg(
            F.count("*").alias("activity_count"),
            F.sum("distance_m").alias("meters"),
            last_activity_agg().alias("last"),
        )
    )
    oldest_gear = get_top_n_per_key(
        gear, ["user_id"], [F.asc("created_at"), F.asc("gear_uuid")], limit, "gear_no"
    )
    return oldest_gear.join(usage, "gear_uuid", "left").select(
        "user_id",
        "gear_no",
        "gear_uuid",
        _gear_name(),
        zero_if_null("activity_count").alias("activity_count"),
        (zero_if_null("meters") / 1000).alias("total_distance_km"),
        F.col("last.activity_id").alias("last_activity_id"),
    )


def device_details(
    devices: DataFrame, calls: DataFrame, activities: DataFrame, as_of: date
) -> DataFrame:
    """Enrich each device with its latest settings, its solar minutes on ``as_of`` and a last-used flag."""
    is_relevant = (F.col("endpoint") == "device_settings") | (
        F.col("calendar_date") == as_of
    )
    has_device = F.col("device_id").isNotNull()
    responses = get_latest_responses(
        calls.filter(has_device & is_relevant),
        ["device_id"],
        "device_settings",
        "device_solar",
    )

    usage = (
        activities.filter(has_device)
        .groupBy("device_id")
        .agg(F.max("start_time").alias("last_used"))
    )
    device_usage = devices.join(usage, "device_id", "left")
    last_used_devices = get_latest_per_key(
        device_usage.select("user_id", "device_id", "last_used"),
        ["user_id"],
        ["last_used", "device_id"],
    )
    return (
        device_usage.join(responses, "device_id", "left")
        .join(
            last_used_devices.select(
                "device_id", F.col("last_used").isNotNull().alias("is_last_used")
            ),
            "device_id",
            "left",
        )
        .select(
            "device_id",
            "user_id",
            F.coalesce("display_name", F.format_string("Device %d", "device_id")).alias(
                "device_name"
            ),
            F.col("device_settings.timeFormat").alias("time_format"),
            F.col("device_settings.alarmCount").alias("alarm_count"),
            F.col("device_solar.solarMinutes").alias("solar_minutes"),
            "last_used",
            F.coalesce("is_last_used", F.lit(False)).alias("is_last_used"),
        )
    )


def _get_activities_with_gear(activities: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_activities(
        activities.filter(F.col("gear_uuid").isNotNull()), "gear_uuid", *columns
    )


def _gear_name() -> Column:
    return default_if_null("display_name", "Unknown").alias("gear_name")
