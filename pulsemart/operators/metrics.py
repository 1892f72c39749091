"""KPI metric definitions, comparison periods and helpers to unpivot the wide daily table to one row per metric."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import trailing_window_start
from pulsemart.operators.skew import HotKeys, distinct_by_key

Metrics = Mapping[str, str]

# Tracked columns of the daily table, mapped to their dashboard display names.
KPI_METRICS: Metrics = {
    "vo2_max": "VO2 Max",
    "body_fat": "Body Fat %",
    "resting_heart_rate": "Resting Heart Rate",
    "youth_bonus": "Youth Bonus",
    "average_stress": "Stress",
    "sleep_score": "Sleep Score",
}

PERIOD_DAYS = 42


@dataclass(frozen=True)
class Periods:
    """The current period of ``days`` days up to ``as_of`` and the previous period of the same length.

    The current period has no upper bound, so rows from a device whose clock runs ahead still count.
    """

    as_of: date
    days: int = PERIOD_DAYS

    @property
    def current_start(self) -> date:
        return trailing_window_start(self.as_of, self.days)

    @property
    def previous_start(self) -> date:
        return trailing_window_start(self.as_of, 2 * self.days)

    def name_of(self, day: Column) -> Column:
        """Return the period name for a date: 'Current', 'Previous', or null if it precedes both."""
        return F.when(day >= self.current_start, "Current").when(
            day >= self.previous_start, "Previous"
        )


def deduplicate_days(daily: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the daily table and drop redelivered duplicates, partitioning for per-account windows and grouping."""
    return distinct_by_key(
        daily.select("user_id", "stat_date", *columns),
        HotKeys.find(daily, "user_id", "stat_date"),
    )


def unpivot_metrics(
    wide_df: DataFrame, keep_columns: Sequence[str], metrics: Metrics = KPI_METRICS
) -> DataFrame:
    """Unpivot the metric columns into ``metric`` and ``metric_value``, keeping rows with null values."""
    value_columns = [
        F.col(column).cast("double").alias(name) for column, name in metrics.items()
    ]
    return wide_df.unpivot(list(keep_columns), value_columns, "metric", "metric_value")


def unpivot_non_null_metrics(
    wide_df: DataFrame, keep_columns: Sequence[str], metrics: Metrics = KPI_METRICS
) -> DataFrame:
    """Apply ``unpivot_metrics`` and drop rows with null values."""
    return unpivot_metrics(wide_df, keep_columns, metrics).filter(
        F.col("metric_value").isNotNull()
    )


def build_metric_structs(
    metrics: Metrics, build_fields: Callable[[str], Sequence[Column]]
) -> Column:
    """Build an array with one struct per metric, holding its name in ``metric`` and the fields from ``build_fields(column)``."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("metric"), *build_fields(column))
            for column, name in metrics.items()
        ]
    )


def build_long_table(
    daily: DataFrame, periods: Periods, metrics: Metrics = KPI_METRICS
) -> DataFrame:
    """Unpivot the daily table to one row per account, date and metric, tagged with its comparison period."""
    day_key = ["user_id", "stat_date"]
    long_df = unpivot_metrics(
        daily.select(*day_key, *metrics).distinct(), day_key, metrics
    )
    return long_df.withColumn("period_name", periods.name_of(F.col("stat_date")))
