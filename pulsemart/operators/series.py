"""Time series of daily metrics for charts.

Rows are deduplicated before any window function runs, so a window contains at most one row per calendar day.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import trailing_window_start
from pulsemart.functions.numbers import zero_if_null, round_half_away
from pulsemart.operators.kpis import RECENT_DAYS
from pulsemart.operators.metrics import (
    KPI_METRICS,
    PERIOD_DAYS,
    Metrics,
    deduplicate_days,
    build_metric_structs,
)
from pulsemart.operators.rows import get_top_n_per_key

_TRAILING_WINDOW_DAYS = {"7d": RECENT_DAYS, "6w": PERIOD_DAYS}


def compute_trailing_averages(
    daily: DataFrame, metrics: Metrics = KPI_METRICS
) -> DataFrame:
    """Return each non-null metric value with the mean and count over the trailing 7 and 42 calendar days."""
    day_window = Window.partitionBy("user_id").orderBy("day_no")
    is_integer_column = {
        name: dtype in ("int", "bigint") for name, dtype in daily.dtypes
    }

    # Spark recomputes a sliding frame for every row. The difference of two running totals costs
    # the same for any window size, but is exact only for integers.
    def aggregate_trailing(aggregate: Column, days: int, is_integer: bool) -> Column:
        if not is_integer:
            return aggregate.over(day_window.rangeBetween(1 - days, 0))
        running_total, total_before_window = (
            aggregate.over(day_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -days)
        )
        return running_total - zero_if_null(total_before_window)

    totals = {}
    for column, (period, days) in product(metrics, _TRAILING_WINDOW_DAYS.items()):
        totals[f"{column}_sum_{period}"] = aggregate_trailing(
            F.sum(column), days, is_integer_column[column]
        ).cast("double")
        totals[f"{column}_count_{period}"] = aggregate_trailing(
            F.count(column), days, is_integer=True
        )

    def build_metric_fields(column: str) -> list[Column]:
        names = [
            f"{stat}_{period}"
            for stat, period in product(("sum", "count"), _TRAILING_WINDOW_DAYS)
        ]
        return [
            F.col(column).cast("double").alias("metric_value"),
            *[F.col(f"{column}_{n}").alias(n) for n in names],
        ]

    output_columns = []
    for period in _TRAILING_WINDOW_DAYS:
        mean = F.try_divide(f"sum_{period}", f"count_{period}")
        output_columns += [
            round_half_away(mean, 2).alias(f"avg_{period}"),
            f"count_{period}",
        ]
    return (
        deduplicate_days(daily, *metrics)
        .withColumn("day_no", F.unix_date("stat_date"))
        .withColumns(totals)
        .select(
            "user_id",
            "stat_date",
            F.inline(build_metric_structs(metrics, build_metric_fields)),
        )
        .filter(F.col("metric_value").isNotNull())
        .select("user_id", "metric", "stat_date", "metric_value", *output_columns)
    )


def forward_fill(
    daily: DataFrame, columns: Sequence[str] = ("body_fat", "vo2_max")
) -> DataFrame:
    """Forward-fill each column and its observation date over every date from an account's first row to its last.

    The window runs over existing rows only; each row is then exploded to cover the missing dates after it.
    """
    date_window = Window.partitionBy("user_id").orderBy("stat_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_columns = {}
    for column in columns:
        filled_columns[column] = F.last(column, ignorenulls=True).over(running_window)
        filled_columns[f"{column}_measured_on"] = F.max(
            F.when(F.col(column).isNotNull(), F.col("stat_date"))
        ).over(running_window)
    date_ranges = deduplicate_days(daily, *columns).select(
        "user_id",
        F.col("stat_date").alias("row_date"),
        F.coalesce(
            F.date_sub(F.lead("stat_date").over(date_window), 1), "stat_date"
        ).alias("stands_until"),
        *[value.alias(name) for name, value in filled_columns.items()],
    )
    return date_ranges.withColumn(
        "stat_date", F.explode(F.sequence("row_date", "stands_until"))
    ).select(
        "user_id",
        "stat_date",
        (F.col("stat_date") == F.col("row_date")).alias("has_row"),
        *filled_columns,
    )


def fit_trend_lines(
    daily: DataFrame,
    as_of: date,
    days: int = 2 * PERIOD_DAYS,
    metrics: Metrics = KPI_METRICS,
) -> DataFrame:
    """Fit a least squares line per account and metric over the last ``days`` days."""
    recent = daily.filter(
        F.col("stat_date").between(trailing_window_start(as_of, days), as_of)
    )
    value = F.col("metric_value")
    day_offset = F.datediff("stat_date", F.lit(as_of))
    moments = (
        _explode_non_null_values(deduplicate_days(recent, *metrics), metrics)
        .groupBy("user_id", "metric")
        .agg(
            F.count(value).alias("point_count"),
            F.avg(day_offset).alias("mean_day"),
            F.avg(value).alias("mean_value"),
            F.var_pop(day_offset).alias("day_variance"),
            F.when(F.min(value) < F.max(value), F.var_pop(value)).alias(
                "value_variance"
            ),
            F.covar_pop(value, day_offset).alias("covariance"),
        )
        .filter(F.col("point_count") >= 2)
    )
    slope = F.col("covariance") / F.col("day_variance")
    return moments.select(
        "user_id",
        "metric",
        "point_count",
        round_half_away(slope * 7, 4).alias("slope_per_week"),
        round_half_away(F.col("mean_value") - slope * F.col("mean_day"), 4).alias(
            "fitted_today"
        ),
        round_half_away(
            F.try_divide(slope * F.col("covariance"), "value_variance"), 4
        ).alias("r_squared"),
    )


def get_latest_values(
    daily: DataFrame, n: int, metrics: Metrics = KPI_METRICS
) -> DataFrame:
    """Return the latest ``n`` non-null values per account and metric, selected before unpivoting to long format."""
    latest_first_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("stat_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_values = {
        column: F.when(F.count(column).over(latest_first_window) <= n, F.col(column))
        for column in metrics
    }
    return _explode_non_null_values(
        deduplicate_days(daily, *metrics).withColumns(latest_values), metrics
    )


def get_latest_two_values(values: DataFrame) -> DataFrame:
    """Return the latest and previous date and value per account and metric, ignoring duplicate rows."""
    key_columns = ["user_id", "metric"]
    ranked = get_top_n_per_key(
        values.distinct(), key_columns, [F.desc("stat_date")], 2, "place"
    )
    return ranked.groupBy(*key_columns).agg(
        *[
            F.max(F.when(F.col("place") == rank, F.col(column))).alias(
                f"{prefix}_{suffix}"
            )
            for rank, prefix in enumerate(("latest", "previous"), start=1)
            for suffix, column in (("date", "stat_date"), ("value", "metric_value"))
        ]
    )


def _explode_non_null_values(daily: DataFrame, metrics: Metrics) -> DataFrame:
    """Return one row per non-null metric value. Unlike ``unpivot``, this preserves partitioning by account."""
    metric_structs = build_metric_structs(
        metrics, lambda column: [F.col(column).cast("double").alias("metric_value")]
    )
    return daily.select("user_id", "stat_date", F.inline(metric_structs)).filter(
        F.col("metric_value").isNotNull()
    )
