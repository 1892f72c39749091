"""Plans for steps, stress, recovery and per-account data freshness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators import wellness
from pulsemart.plans.defaults import AS_OF
from pulsemart.sources.tables import read_table, read_tables


def seven_day_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return steps versus the step goal, calories and distance for each of the last seven days.

    Missing days are omitted rather than zero-filled. The step goal defaults to 10,000 for days that do not
    have one.
    """
    return wellness.compute_daily_trend(
        read_table(spark, data_dir, "daily_stats"), as_of
    )


def weekly_wellness_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate one year of steps, distance, stress and endurance by week.

    Negative stress levels indicate insufficient device data and are excluded. Aggregates with no input values
    are null, not 0.
    """
    return wellness.compute_weekly_rollup(
        read_table(spark, data_dir, "daily_stats"), as_of
    )


def threshold_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the current lactate threshold heart rate and its change over the last four weeks.

    The threshold is estimated infrequently, so the latest value is used regardless of age. Returns one row per
    account with a threshold.
    """
    return wellness.threshold_history(read_table(spark, data_dir, "daily_stats"), as_of)


def weekly_training_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly training load alongside sleep, stress and resting heart rate to detect overtraining.

    Returns one row per account and week with an activity or a daily row. The heart rate change is relative to
    the immediately preceding calendar week, never an earlier one.
    """
    return wellness.summarize_training_and_recovery(
        *read_tables(spark, data_dir, "activities", "daily_stats")
    )


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the last sync, missing days and future-dated rows to find accounts whose sync has stalled.

    Returns one row per account. Gaps are measured over the twelve weeks used by the KPI comparison.
    """
    return wellness.compute_freshness(
        *read_tables(spark, data_dir, "accounts", "daily_stats", "activities"), as_of
    )
