"""Build health reports as one nested row per account. A missing or failed source leaves only its section empty."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import trailing_window_start
from pulsemart.functions.numbers import round_half_up
from pulsemart.functions.text import default_if_null, null_if_empty
from pulsemart.operators.activities import build_recent_cards
from pulsemart.operators.calls import EMPTY_OBJECT, get_latest_responses
from pulsemart.operators.wellness import DEFAULT_STEP_GOAL

TREND_DAYS = 7
_ENDPOINTS = ("user_summary", "sleep", "heart_rates", "stress", "body_battery")


def build_health_reports(
    accounts: DataFrame,
    calls: DataFrame,
    activities: DataFrame,
    devices: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build each account's report from its ``as_of`` metrics, recent trend, latest activities and devices.

    Every source is first aggregated to one row per account, so the joins are one-to-one.
    """
    account_details = accounts.select(
        "user_id",
        *[
            default_if_null(null_if_empty(F.col(name)), "N/A").alias(name)
            for name in ("full_name", "unit_system")
        ],
    )
    return (
        account_details.join(_aggregate_day_and_trend(calls, as_of), "user_id", "left")
        .join(_collect_recent_activities(activities), "user_id", "left")
        .join(_collect_devices(devices), "user_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("trend", "recent_activities", "devices")
            }
        )
        .withColumn("report_date", F.lit(as_of))
    )


def build_report_outline(reports: DataFrame) -> DataFrame:
    """Return the reports with their arrays reduced to daily steps and calories, activity ids and device names."""
    return reports.withColumns(
        {
            "trend": F.transform("trend", lambda day: day.dropFields("distance_km")),
            "recent_activity_ids": F.col("recent_activities.activity_id"),
            "device_names": F.col("devices.name"),
        }
    ).drop("step_goal", "recent_activities", "devices", "report_date")


def _aggregate_day_and_trend(calls: DataFrame, as_of: date) -> DataFrame:
    day = F.col("calendar_date")
    in_trend = (F.col("endpoint") == "user_summary") & day.between(
        trailing_window_start(as_of, TREND_DAYS), as_of
    )
    responses = get_latest_responses(
        calls.filter((day == as_of) | in_trend),
        ["user_id", "calendar_date"],
        *_ENDPOINTS,
    )

    def get_response_field(endpoint: str, field: str, default: int = 0) -> Column:
        return F.when(
            F.isnotnull(f"{endpoint}_shape"),
            F.coalesce(f"{endpoint}.{field}", F.lit(default)),
        )

    last_battery_entry = F.try_element_at("body_battery", F.lit(-1))
    metrics = {
        "steps": get_response_field("user_summary", "totalSteps"),
        "step_goal": get_response_field(
            "user_summary", "dailyStepGoal", DEFAULT_STEP_GOAL
        ),
        "calories": get_response_field("user_summary", "totalKilocalories"),
        "active_calories": get_response_field("user_summary", "activeKilocalories"),
        "distance_km": round_half_up(
            get_response_field("user_summary", "totalDistanceMeters") / 1000, 2
        ),
        "sleep_hours": round_half_up(
            get_response_field("sleep", "dailySleepDTO.sleepTimeSeconds") / 3600, 1
        ),
        "deep_sleep_hours": round_half_up(
            get_response_field("sleep", "dailySleepDTO.deepSleepSeconds") / 3600, 1
        ),
        "resting_hr": F.col("heart_rates.restingHeartRate"),
        "max_hr": F.col("heart_rates.maxHeartRate"),
        "avg_stress": F.col("stress.avgStressLevel"),
        "max_stress": F.col("stress.maxStressLevel"),
        "charged": last_battery_entry["charged"],
        "drained": last_battery_entry["drained"],
    }
    has_summary = F.col("user_summary_shape") != EMPTY_OBJECT
    trend_day = F.struct(day.alias("trend_date"), "steps", "calories", "distance_km")
    return (
        responses.withColumns(metrics)
        .groupBy("user_id")
        .agg(
            *[F.max(F.when(day == as_of, F.col(name))).alias(name) for name in metrics],
            F.sort_array(
                F.collect_list(F.when(has_summary, trend_day)), asc=False
            ).alias("trend"),
        )
    )


def _collect_recent_activities(activities: DataFrame) -> DataFrame:
    cards = build_recent_cards(activities.filter(F.col("start_time").isNotNull()))
    card = F.struct(*[name for name in cards.columns if name != "user_id"])
    return cards.groupBy("user_id").agg(
        F.sort_array(F.collect_list(card)).alias("recent_activities")
    )


def _collect_devices(devices: DataFrame) -> DataFrame:
    device = F.struct(
        "device_id",
        default_if_null("display_name", "Unknown Device").alias("name"),
        default_if_null("product_display_name", "Unknown Model").alias("model"),
        default_if_null("software_version", "Unknown").alias("software"),
    )
    return devices.groupBy("user_id").agg(
        F.sort_array(F.collect_list(device)).alias("devices")
    )
