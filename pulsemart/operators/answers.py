"""Views over individual API responses: the daily banner, body battery, HRV and training plans."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import trailing_window_start, parse_date
from pulsemart.functions.numbers import zero_if_null, round_half_up
from pulsemart.functions.text import format_thousands
from pulsemart.operators.calls import (
    CALL_ORDER,
    FILLED_OBJECT,
    get_distinct_responses,
    get_latest_responses,
    filter_usable_calls,
)
from pulsemart.operators.rows import get_latest_per_key
from pulsemart.operators.wellness import classify_activity_band

MILLILITERS_PER_CUP = 240
ADAPTIVE_CATEGORY = "FBT_ADAPTIVE"


def build_daily_banners(calls: DataFrame) -> DataFrame:
    """Build a one-line status for each day that has a summary.

    Water intake is shown as a percentage of the goal, or in cups if there is no goal.
    """
    dated_calls_df = calls.filter(F.col("calendar_date").isNotNull())
    intake_ml = F.col("hydration.valueInML")
    goal_ml = F.col("hydration.goalInML")
    hydration_ml = F.col("hydration_ml")
    has_goal = zero_if_null(goal_ml) > 0
    metrics_df = (
        get_latest_responses(
            dated_calls_df, ["user_id", "calendar_date"], "user_summary", "hydration"
        )
        .filter(F.col("user_summary_shape") == FILLED_OBJECT)
        .withColumn("steps", zero_if_null("user_summary.totalSteps"))
        .withColumn(
            "hydration_ml", F.when(intake_ml != 0, intake_ml.try_cast("bigint"))
        )
        .select(
            "user_id",
            "calendar_date",
            "steps",
            zero_if_null("user_summary.totalKilocalories").alias("calories"),
            classify_activity_band(F.col("steps")).alias("band"),
            hydration_ml,
            F.when(has_goal, round_half_up(F.try_divide(hydration_ml, goal_ml) * 100))
            .cast("bigint")
            .alias("hydration_pct"),
            F.when(
                ~has_goal, round_half_up(hydration_ml / MILLILITERS_PER_CUP, 1)
            ).alias("cups"),
        )
    )
    hydration_text = F.when(
        F.col("hydration_pct").isNotNull(),
        F.format_string("%dml water (%d%% of goal)", hydration_ml, "hydration_pct"),
    ).when(
        F.col("cups").isNotNull(),
        F.format_string("%dml water (%.1f cups)", hydration_ml, "cups"),
    )
    summary_text = F.format_string(
        "%s steps | %d kcal", format_thousands(F.col("steps")), "calories"
    )
    return metrics_df.withColumn(
        "banner", F.concat_ws(" | ", summary_text, hydration_text)
    )


def compute_daily_body_battery(calls: DataFrame, days: int = 7) -> DataFrame:
    """Compute energy charged and drained per account and day, with a rolling balance over ``days`` calendar days.

    Responses cover overlapping date ranges. All values for a day come from its last array element in the
    latest call that includes that day.
    """
    exploded_df = filter_usable_calls(calls, "body_battery").select(
        "user_id", *CALL_ORDER, F.posexplode("body_battery")
    )
    versions_df = exploded_df.withColumn(
        "battery_date", parse_date(F.col("col.date"))
    ).dropna(subset="battery_date")
    key_columns = ["user_id", "battery_date"]
    balance = F.col("col.charged") - F.col("col.drained")
    latest_per_call_df = get_latest_per_key(
        versions_df, [*key_columns, "call_id"], ["pos"]
    )
    trailing_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("battery_date"))
        .rangeBetween(1 - days, 0)
    )
    return get_latest_per_key(
        latest_per_call_df, key_columns, CALL_ORDER, F.count("*").alias("answer_count")
    ).select(
        *key_columns,
        "col.charged",
        "col.drained",
        balance.alias("balance"),
        "answer_count",
        F.sum(balance).over(trailing_window).alias(f"balance_{days}d"),
        F.count(balance).over(trailing_window).cast("int").alias(f"days_{days}d"),
    )


def get_latest_hrv(
    accounts: DataFrame, calls: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Return every account with its latest heart rate variability response from the last ``days`` days, if any."""
    recent_calls_df = calls.filter(
        F.col("calendar_date").between(trailing_window_start(as_of, days), as_of)
    )
    order_columns = ["calendar_date", *CALL_ORDER]
    responses_df = filter_usable_calls(recent_calls_df, "hrv").select(
        "user_id", *order_columns, "hrv"
    )
    return accounts.join(
        get_latest_per_key(responses_df, ["user_id"], order_columns), "user_id", "left"
    ).select(
        "user_id",
        F.col("calendar_date").alias("found_on"),
        F.datediff(F.lit(as_of), "calendar_date").alias("days_back"),
        F.col("hrv.lastNightAvg").alias("last_night_avg"),
        F.col("hrv.status").alias("hrv_status"),
    )


def route_training_plans(calls: DataFrame) -> DataFrame:
    """Resolve each request to a training plan and determine whether it must be fetched as an adaptive plan.

    A request without an ID resolves to the last plan in the list. An unlisted ID is passed through unchanged.
    """
    requested_id = F.col("plan_id")
    chosen_plan = F.col("chosen")
    plans = F.filter(
        "training_plans.trainingPlanList",
        lambda plan: plan["trainingPlanId"].isNotNull(),
    )
    matching_plan = F.get(
        F.filter(plans, lambda plan: plan["trainingPlanId"] == requested_id), 0
    )
    chosen_id = chosen_plan["trainingPlanId"]
    category = chosen_plan["trainingPlanCategory"]
    plan_name = F.coalesce(
        chosen_plan["name"],
        chosen_id.cast("string"),
        F.format_string("Plan %d", requested_id),
    )
    resolution = (
        F.when(requested_id.isNull(), "most_recent")
        .when(chosen_plan.isNull(), "not_listed")
        .otherwise("found")
    )
    return (
        get_distinct_responses(calls, "training_plans", "plan_id")
        .withColumn(
            "chosen",
            F.when(requested_id.isNull(), F.try_element_at(plans, F.lit(-1))).otherwise(
                matching_plan
            ),
        )
        .filter(requested_id.isNotNull() | chosen_plan.isNotNull())
        .select(
            "call_id",
            "user_id",
            resolution.alias("resolution"),
            F.coalesce(chosen_id, requested_id).alias("chosen_plan_id"),
            plan_name.alias("plan_name"),
            category.alias("category"),
            F.when(category == ADAPTIVE_CATEGORY, "adaptive")
            .otherwise("standard")
            .alias("route"),
        )
    )
