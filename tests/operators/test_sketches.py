"""Test sketch-based approximate statistics against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pulsemart.functions.dates import start_of_week
from pulsemart.operators import sketches
from pulsemart.plans import activities, kpis
from pulsemart.plans.statements import build_statement
from tests.support.compare import run_sql, to_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    exact_values = defaultdict(list)
    for _, day, metric, value in to_tuples(
        run_sql(build_statement("metric_values"), data_dir)
    ):
        if value is not None:
            exact_values[metric, day.replace(day=1)].append(value)

    rows = kpis.metric_percentiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_values)
    for row in rows:
        values = sorted(exact_values[row[:2]])
        assert row[2:5] == (len(values), values[0], values[-1])
        assert list(row[5:]) == sorted(row[5:])
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), row[5:], strict=True
        ):
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    exact_users = defaultdict(list)
    for activity_type, start_time, user_id in to_tuples(
        run_sql("SELECT activity_type, start_time, user_id FROM activities", data_dir)
    ):
        if activity_type is not None and start_time is not None:
            exact_users[activity_type.lower(), start_of_week(start_time.date())].append(
                user_id
            )

    rows = activities.active_accounts_approx(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in rows} == {
        key: len(users) for key, users in exact_users.items()
    }
    for activity_type, week, _, weekly_estimate, six_week_estimate in rows:
        six_week_users = {
            user_id
            for lag in range(6)
            for user_id in exact_users[activity_type, week - timedelta(weeks=lag)]
        }
        assert weekly_estimate == pytest.approx(
            len(set(exact_users[activity_type, week])), rel=0.05
        )
        assert six_week_estimate == pytest.approx(len(six_week_users), rel=0.05)


def test_active_account_estimates_are_accurate_at_high_cardinality(spark):
    activities_df = spark.range(600_000).selectExpr(
        "id % 400000 AS user_id",
        "'run' AS activity_type",
        "date_add(DATE '2025-06-02', int(id / 300000) * 7) AS day",
    )
    second_week = (
        sketches.estimate_active_accounts(
            activities_df.withColumnRenamed("day", "start_time")
        )
        .orderBy("week_start")
        .collect()[1]
    )
    assert second_week[3:] == pytest.approx((300_000, 400_000), rel=0.05)


def assert_frequent_names(rows: list, names: list[str]) -> None:
    exact_counts = Counter(names)
    estimates = {row.name_key: row.estimated_count for row in rows}
    assert len(estimates) == len(rows) and {row.total_rows for row in rows} == {
        len(names)
    }
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * len(names)
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.001 * len(names)
        assert abs(estimate - exact_counts[name]) <= 0.0005 * len(names)


def test_frequent_names_are_within_error_bounds(spark, data_dir):
    names = run_sql(
        "SELECT activity_name FROM activities WHERE activity_name IS NOT NULL", data_dir
    )
    rows = activities.frequent_activity_names_approx(spark, data_dir).collect()
    assert_frequent_names(rows, [name.lower() for (name,) in to_tuples(names)])


@pytest.mark.parametrize("partitions", [1, 3])
def test_frequent_names_when_cardinality_exceeds_sketch_capacity(
    spark, setting, partitions
):
    setting("spark.sql.adaptive.enabled", "false")
    names_df = spark.range(0, 400_000, 1, partitions).selectExpr(
        """CASE WHEN id % 499 = 0 THEN 'common' WHEN id % 1013 = 0 THEN 'rare' WHEN id < 900 THEN 'early'
                ELSE hex(id) END AS activity_name"""
    )
    rows = sketches.estimate_frequent_names(names_df).collect()
    assert_frequent_names(rows, [name.lower() for (name,) in to_tuples(names_df)])
