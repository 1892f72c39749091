"""Training statistics: personal records, heart rate zones, intensity minutes and progress over a date range."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import date_of, in_date_range, start_of_month, week_start
from pulsemart.functions.numbers import zero_if_null, total
from pulsemart.operators.activities import (
    deduplicate_activities,
    find_hot_keys,
    get_timed_activities,
)
from pulsemart.operators.skew import Running, with_running_aggregates

# Maps each kind of personal record to its source column.
RECORD_KINDS = {
    "distance": "distance_m",
    "duration": "duration_min",
    "calories": "calories",
}
HEART_RATE_ZONES = {zone: f"hr_zone_{zone}_s" for zone in range(1, 6)}


def personal_records(activities: DataFrame) -> DataFrame:
    """Return the best value, the first activity to reach it and the previous record per account, type and kind."""
    key = ["user_id", "activity_type"]
    candidates_df = activities.filter(
        F.col("start_time").isNotNull() & F.col("activity_type").isNotNull()
    ).select(
        "activity_id",
        "user_id",
        "start_time",
        F.lower("activity_type").alias("activity_type"),
        *[
            F.when(F.col(column) > 0, F.col(column)).alias(kind)
            for kind, column in RECORD_KINDS.items()
        ],
    )
    running_maxima = {
        f"{kind}_to_beat": Running.max(F.col(kind), includes_row=False)
        for kind in RECORD_KINDS
    }

    def build_record_agg(kind: str) -> Column:
        value = F.col(kind)
        previous_record = F.col(f"{kind}_to_beat")
        record_struct = F.struct(
            F.lit(kind).alias("record_kind"),
            value.alias("record_value"),
            "activity_id",
            F.col("start_time").alias("set_at"),
            previous_record.alias("previous_record"),
        )
        return F.max(F.when(value > zero_if_null(previous_record), record_struct))

    return (
        with_running_aggregates(
            candidates_df,
            key,
            [F.asc("start_time"), F.asc("activity_id")],
            running_maxima,
            find_hot_keys(activities),
        )
        .groupBy(*key)
        .agg(
            F.array_compact(F.array(*map(build_record_agg, RECORD_KINDS))).alias(
                "records"
            )
        )
        .select(*key, F.inline("records"))
    )


def compute_zone_shares(activities: DataFrame) -> DataFrame:
    """Compute the seconds in each heart rate zone per account and month, and each zone's share of the total."""
    zone_structs = [
        F.struct(
            F.lit(zone).alias("zone_no"),
            total(column).alias("zone_seconds"),
            F.count_if(F.col(column) > 0).alias("activity_count"),
        )
        for zone, column in HEART_RATE_ZONES.items()
    ]
    return (
        get_timed_activities(activities, *HEART_RATE_ZONES.values())
        .groupBy("user_id", start_of_month("start_time").alias("month_start"))
        .agg(
            F.array(*zone_structs).alias("zones"),
            sum(map(total, HEART_RATE_ZONES.values())).alias("all_seconds"),
        )
        .select("user_id", "month_start", F.inline("zones"), "all_seconds")
        .withColumn("zone_share", F.try_divide("zone_seconds", "all_seconds"))
        .drop("all_seconds")
    )


def compute_weekly_intensity(activities: DataFrame) -> DataFrame:
    """Compute weekly intensity minutes from each account's first activity to its last, zero-filling inactive weeks."""
    weekday_bit = F.call_function(
        "shiftleft", F.lit(1), F.weekday(date_of("start_time"))
    )
    vigorous_days_mask = F.bit_or(
        F.when(F.col("vigorous_intensity_minutes") > 0, weekday_bit).otherwise(0)
    )
    aggs = {
        "moderate_minutes": total("moderate_intensity_minutes"),
        "vigorous_minutes": total("vigorous_intensity_minutes"),
        "activity_count": F.count("*"),
        "vigorous_days": F.bit_count(vigorous_days_mask),
    }
    next_active_week = F.lead("active_week").over(
        Window.partitionBy("user_id").orderBy("active_week")
    )
    is_active = F.col("week_start") == F.col("active_week")
    return (
        get_timed_activities(
            activities, "moderate_intensity_minutes", "vigorous_intensity_minutes"
        )
        .groupBy("user_id", week_start("start_time").alias("active_week"))
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .withColumn(
            "idle_until", F.coalesce(F.date_sub(next_active_week, 7), "active_week")
        )
        .withColumn(
            "week_start",
            F.explode(
                F.sequence("active_week", "idle_until", F.expr("INTERVAL 7 DAYS"))
            ),
        )
        .select(
            "user_id",
            "week_start",
            *[F.when(is_active, F.col(name)).otherwise(0).alias(name) for name in aggs],
        )
    )


def progress_summary(
    activities: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute count, sum, mean, min and max of distance and duration per account and type, with account totals."""
    measures = ("distance_m", "duration_min")
    in_range_df = activities.filter(
        in_date_range(F.col("start_time"), start_date, end_date)
    )
    aggs = {
        f"{name}_{measure}": F.call_function(name, measure)
        for measure in measures
        for name in ("sum", "avg", "min", "max")
    }
    return (
        deduplicate_activities(
            in_range_df,
            "user_id",
            F.lower("activity_type").alias("activity_type"),
            *measures,
        )
        .groupingSets(
            [["user_id", "activity_type"], ["user_id"]], "user_id", "activity_type"
        )
        .agg(
            (F.grouping("activity_type") == 1).alias("is_total"),
            F.count("*").alias("activity_count"),
            *[agg.alias(name) for name, agg in aggs.items()],
        )
        .select("user_id", "is_total", "activity_type", "activity_count", *aggs)
    )
