"""Approximate statistics across all accounts, computed from fixed-size mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import start_of_month, week_start
from pulsemart.operators.metrics import KPI_METRICS, Metrics, unpivot_non_null_metrics

# A frequent-items sketch that tracks n items overcounts by at most 3.5 / n of its row count, and
# omits only items whose count is at most twice that bound.
_FREQUENT_ITEMS_ERROR = 7
# Number of tasks that merge the per-partition sketches. Their estimates are then summed.
_MERGE_TASKS = 256


def compute_monthly_percentiles(
    daily: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.001,
    metrics: Metrics = KPI_METRICS,
) -> DataFrame:
    """Compute the exact count, min and max, and the approximate percentiles of each metric per month."""
    value = F.col("metric_value")
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return (
        unpivot_non_null_metrics(
            daily.withColumn("month_start", start_of_month("stat_date")),
            ["month_start"],
            metrics,
        )
        .groupBy("metric", "month_start")
        .agg(
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *[
                estimates[index].alias(f"p{percentile:02d}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def estimate_active_accounts(
    activities: DataFrame, weeks: int = 6, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct accounts per activity type, for each week and for the trailing ``weeks`` weeks.

    One HyperLogLog sketch is built per type and week; the trailing window is a union of those sketches.
    """
    weekly_sketches = (
        activities.filter(
            F.col("start_time").isNotNull() & F.col("activity_type").isNotNull()
        )
        .groupBy(
            F.lower("activity_type").alias("activity_type"),
            week_start("start_time").alias("own_week"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", precision_bits).alias("sketch"),
        )
    )
    is_source_week = F.col("weeks_later") == 0
    return (
        weekly_sketches.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
        )
        .groupBy(
            "activity_type",
            F.date_add("own_week", F.col("weeks_later") * 7).alias("week_start"),
        )
        .agg(
            F.max(F.when(is_source_week, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_source_week, F.hll_sketch_estimate("sketch"))).alias(
                "accounts_week"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"accounts_{weeks}w"
            ),
        )
        .filter(F.col("row_count").isNotNull())
    )


def estimate_frequent_names(
    activities: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Estimate the lowercased activity names that account for at least ``min_share`` of rows with a non-null name.

    Counts are accurate to within ``max_error`` as a fraction of those rows, so names up to twice that below
    ``min_share`` may also appear. Only sketches are shuffled, regardless of the number of distinct names.
    """
    named_activities = activities.filter(F.col("activity_name").isNotNull())
    max_items_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    return (
        named_activities.select(
            F.lower("activity_name").alias("name"),
            (F.spark_partition_id() % _MERGE_TASKS).alias("task"),
        )
        .groupBy("task")
        .agg(
            F.call_function(
                "approx_top_k", F.col("name"), max_items_tracked, max_items_tracked
            ).alias("estimates")
        )
        .select(F.inline("estimates"))
        .groupBy(F.col("item").alias("name_key"))
        .agg(F.sum("count").alias("estimated_count"))
        .withColumn("total_rows", named_activities.agg(F.count("*")).scalar())
        .filter(
            F.col("estimated_count") >= (min_share - max_error) * F.col("total_rows")
        )
    )
