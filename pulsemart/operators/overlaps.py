"""Detect overlapping activities per account with a sweep-line algorithm instead of a pairwise self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import epoch_seconds, from_epoch_millis
from pulsemart.functions.numbers import round_half_up
from pulsemart.operators.activities import find_hot_keys
from pulsemart.operators.skew import Running, with_running_aggregates


def find_overlapping_groups(activities: DataFrame) -> DataFrame:
    """Return one row per group of two or more transitively overlapping activities, with its double-counted seconds.

    Start times and durations are floored to whole seconds, and adjacent intervals do not overlap. In start time
    order, an activity starts a new group unless an earlier one is still running. Sums that overflow 64 bits are null.
    """
    intervals = activities.select(
        "user_id",
        "activity_id",
        "device_id",
        F.floor(epoch_seconds(F.col("start_time"))).cast("bigint").alias("start"),
        F.floor(round_half_up(F.col("duration_min") * 60, 3)).alias("seconds"),
    ).filter("start IS NOT NULL AND seconds > 0")
    hot_keys = find_hot_keys(activities)
    order_by = [F.asc("start"), F.asc("activity_id")]
    start = F.col("start")
    end = F.col("start").cast("double") + F.col("seconds")

    with_max_end = with_running_aggregates(
        intervals,
        ["user_id"],
        order_by,
        {"busy_until": Running.max(end, includes_row=False)},
        hot_keys,
    )
    new_group_start = F.when(
        F.col("busy_until").isNull() | (start >= F.col("busy_until")), start
    )
    with_group_start = with_running_aggregates(
        with_max_end,
        ["user_id"],
        order_by,
        {"opened": Running.max(new_group_start)},
        hot_keys,
    )
    return (
        with_group_start.groupBy(
            "user_id", from_epoch_millis(F.col("opened") * 1000).alias("group_start")
        )
        .agg(
            F.count("*").alias("activity_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.try_sum("seconds").alias("recorded_seconds"),
            (F.max(end) - F.min(start)).try_cast("bigint").alias("covered_seconds"),
            F.min_by("activity_id", F.struct(-F.col("seconds"), "activity_id")).alias(
                "main"
            ),
        )
        .filter("activity_count > 1")
        .withColumn(
            "surplus_seconds", F.col("recorded_seconds") - F.col("covered_seconds")
        )
        .withColumn("main_activity_id", F.col("main"))
        .drop("main")
    )
