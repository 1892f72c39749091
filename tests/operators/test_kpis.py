"""Test the period-over-period KPI comparison against hand-calculated values."""

from datetime import date

from pyspark.sql import functions as F

from pulsemart.operators import kpis, series
from pulsemart.operators.metrics import Periods
from tests.support.rows import collect_sorted_rows, make_table_df

PERIODS = Periods(date(2026, 3, 9))


def days(spark, column: str, values_by_date: dict):
    return make_table_df(
        spark,
        "daily_stats",
        *[{"stat_date": day, column: value} for day, value in values_by_date.items()]
    )


def collect_by_metric(df) -> dict:
    return {row.metric: row for row in df.collect()}


def test_handles_period_boundaries_and_null_latest_value(spark):
    values = {"2025-12-15": 99.0, "2025-12-16": 40.0, "2026-01-26": 42.0}
    values |= {"2026-01-27": 44.0, "2026-03-08": 46.5, "2026-03-09": None}
    rows = collect_by_metric(
        kpis.period_compare(days(spark, "vo2_max", values), PERIODS)
    )
    assert rows["VO2 Max"][2:11] == (
        45.25,
        41.0,
        10.37,
        44.0,
        40.0,
        10.0,
        46.5,
        42.0,
        10.71,
    )
    assert rows["VO2 Max"][11:] == (date(2026, 3, 8), 46.5, 2, 4.76, 2, 4.76)
    assert rows["Body Fat %"][2:] == (None,) * 11 + (0, 0.0, 0, 0.0)


def test_previous_count_is_null_without_previous_period_rows(spark):
    row = collect_by_metric(
        kpis.period_compare(days(spark, "body_fat", {"2026-04-01": 0.0}), PERIODS)
    )["Body Fat %"]
    assert (row.current_avg, row.current_record_count, row.previous_record_count) == (
        0.0,
        1,
        None,
    )


def test_excludes_accounts_without_current_period_rows(spark):
    assert kpis.period_compare(
        days(spark, "body_fat", {"2026-01-26": 20.0}), PERIODS
    ).isEmpty()


def test_latest_value_breaks_date_ties_by_max_value(spark):
    daily_df = make_table_df(
        spark,
        "daily_stats",
        *[{"stat_date": "2026-03-01", "vo2_max": v} for v in (41.0, 43.0, None, 42.0)]
    )
    assert (
        collect_by_metric(
            kpis.period_compare(daily_df, PERIODS, dates_may_conflict=True)
        )["VO2 Max"].current_latest
        == 43.0
    )


def test_supports_custom_metrics_period_length_and_grouping_keys(spark):
    daily_df = days(
        spark, "total_steps", {"2026-03-02": 1000, "2026-03-03": 1500}
    ).withColumn("team", F.lit("red"))
    periods = Periods(date(2026, 3, 9), days=7)
    metrics = {"total_steps": "Steps"}
    columns = ["metric", "pct_diff_avg", "current_record_pct"]
    assert collect_sorted_rows(
        kpis.period_compare(daily_df, periods, metrics, ["team"]), "team", *columns
    ) == [("red", "Steps", 50.0, 14.29)]
    assert collect_sorted_rows(
        kpis.period_compare(daily_df, periods, metrics, keys=[]), *columns
    ) == [("Steps", 50.0, 14.29)]


def test_outlier_outside_window_does_not_affect_trailing_averages(spark):
    daily_df = days(
        spark,
        "vo2_max",
        {
            "2026-01-01": 1e30,
            "2026-03-01": 40.25,
            "2026-03-07": 41.25,
            "2026-03-08": 50.0,
        },
    )
    assert collect_sorted_rows(
        series.compute_trailing_averages(daily_df),
        "stat_date",
        "avg_7d",
        "count_7d",
        "avg_6w",
    )[1:] == [
        (date(2026, 3, 1), 40.25, 1, 40.25),
        (date(2026, 3, 7), 40.75, 2, 40.75),
        (date(2026, 3, 8), 45.63, 2, 43.83),
    ]
