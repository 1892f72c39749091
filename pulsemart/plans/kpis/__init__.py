"""Plans for KPI metrics: period comparisons, time series and percentile bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators import kpis, metrics, series, sketches
from pulsemart.operators.metrics import Periods
from pulsemart.plans.defaults import AS_OF, FIRST_DAY
from pulsemart.sources.tables import read_table, read_tables


def kpi_period_compare(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each account's metrics over the last six weeks with the previous six weeks.

    Returns one row per metric for every account with a row in the current period. Coverage is the share of the
    period with measurements, which indicates how reliable the mean is.
    """
    return kpis.period_compare(
        read_table(spark, data_dir, "daily_stats"), Periods(as_of)
    )


def kpi_dashboard(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the KPI card values: six-week mean, seven-day mean and latest value, each with its change.

    The six-week mean is compared with the previous period, and the other two with the six-week mean.
    """
    return kpis.dashboard_figures(
        read_table(spark, data_dir, "daily_stats"), Periods(as_of)
    )


def kpi_weekly_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, since: date = FIRST_DAY
) -> DataFrame:
    """Backfill the six-week means as of each past Sunday, for trend charts.

    Returns one row per account, metric and Sunday with a value in its six-week window. Unlike the live view, this
    excludes dates after that Sunday.
    """
    return kpis.backfill_weekly_kpis(
        read_table(spark, data_dir, "daily_stats"), since, as_of
    )


def kpi_cohort_compare(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute six-week means per ten-year age cohort and overall, as a benchmark for individual accounts.

    Means are taken over values, not accounts. Accounts without a valid birth date fall into the 'unknown' cohort.
    """
    return kpis.compare_cohorts(
        *read_tables(spark, data_dir, "daily_stats", "accounts"), Periods(as_of)
    )


def kpi_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measured value with its seven-day and six-week moving averages, for charting.

    Windows span calendar days rather than rows, so a gap reduces the sample size instead of extending the
    window. The counts give each window's sample size.
    """
    return series.compute_trailing_averages(read_table(spark, data_dir, "daily_stats"))


def kpi_trend_lines(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a linear trend to each metric's last twelve weeks and return its slope, current level and goodness of fit.

    Returns one row per account and metric with at least two values. A constant series has slope 0 and undefined fit.
    """
    return series.fit_trend_lines(read_table(spark, data_dir, "daily_stats"), as_of)


def metric_long_table(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Unpivot the daily table to one metric per row and label each date with its comparison period.

    Charting tools expect this long format. Rows with null values are kept so that gaps stay visible.
    """
    return metrics.build_long_table(
        read_table(spark, data_dir, "daily_stats"), Periods(as_of)
    )


def metric_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill body fat and VO2 max for every calendar day.

    Both are measured infrequently. Dates before the first measurement or after an account's last row are not
    filled.
    """
    return series.forward_fill(read_table(spark, data_dir, "daily_stats"))


def metric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentile bands for each metric across all accounts using quantile sketches.

    Plotted behind an account's series, the bands show the typical range. Counts, minimums and maximums are
    exact; the estimates have a rank error of at most 0.1%.
    """
    return sketches.compute_monthly_percentiles(
        read_table(spark, data_dir, "daily_stats")
    )
