"""Test weekly goals against hand-calculated values."""

from datetime import date, datetime

import pytest

from pulsemart.operators import goal_trends, goals
from pulsemart.operators.goals import Goal
from tests.support.rows import collect_sorted_rows, make_table_df

SATURDAY = date(2026, 1, 3)


def make_activity(
    start_time, name=None, kind=None, minutes=None, vigorous=None, **extra_fields
) -> dict:
    metrics = {"duration_min": minutes, "vigorous_intensity_minutes": vigorous}
    return {
        "start_time": start_time,
        "activity_name": name,
        "activity_type": kind,
        **metrics,
        **extra_fields,
    }


@pytest.fixture
def progress(spark):
    def compute_progress_by_goal(*activities: dict) -> dict:
        progress_df = goals.week_progress(
            make_table_df(spark, "accounts", {}),
            make_table_df(spark, "activities", *activities),
            SATURDAY,
        )
        return {row.goal_name: row[2:] for row in progress_df.collect()}

    return compute_progress_by_goal


def test_activity_can_count_toward_multiple_goals(progress):
    assert progress(
        make_activity("2026-01-01 14:00", "Indoor Cycling", "indoor_cycling", 30.0, 20),
        make_activity("2026-01-02 14:00", "Strength", "strength_training", 30.0, 20),
    ) == {
        "Cardio": (40.0, 90, datetime(2026, 1, 2, 14), 0.4444),
        "Flexibility": (0.0, 3, None, 0.0),
        "Sauna": (0.0, 60, None, 0.0),
        "Strength": (1.0, 3, datetime(2026, 1, 2, 14), 0.3333),
    }


def test_account_without_activities_has_zero_progress_on_all_goals(progress):
    assert [metrics[0] for metrics in progress().values()] == [0.0] * 4


def test_cardio_excludes_unnamed_and_sauna_activities_and_tracks_last_vigorous_activity(
    progress,
):
    progress_by_goal = progress(
        make_activity("2025-12-28 23:59:59", "Run", vigorous=1),
        make_activity("2025-12-29 00:00:00", "Run", vigorous=2),
        make_activity("2025-12-30 08:00", None, vigorous=4),
        make_activity("2025-12-31 08:00", "MARTIAL arts", vigorous=8),
        make_activity("2026-01-01 08:00", "Walk", vigorous=0),
    )
    assert progress_by_goal["Cardio"] == (2.0, 90, datetime(2025, 12, 29), 0.0222)
    assert progress_by_goal["Sauna"] == (0.0, 60, datetime(2025, 12, 31, 8), 0.0)


def test_total_completion_caps_each_goal_at_its_target(spark):
    history_df = goals.compute_week_history(
        make_table_df(
            spark, "activities", make_activity("2026-01-01 08:00", "Run", vigorous=900)
        )
    )
    assert collect_sorted_rows(history_df, "cardio_pct", "total_completion_pct") == [
        (10.0, 0.25)
    ]


def test_supports_custom_goals(spark):
    custom_goals = [Goal("Long Runs", 20, "kilometers", "type", "Running")]
    activities_df = make_table_df(
        spark,
        "activities",
        make_activity("2026-01-01 08:00", kind="running", distance_m=5000.0),
    )
    assert collect_sorted_rows(
        goals.compute_week_history(activities_df, custom_goals),
        "long_runs_pct",
        "total_completion_pct",
    ) == [(0.25, 0.25)]


def test_pace_uses_current_week_in_account_time_zone(spark):
    accounts_df = make_table_df(
        spark,
        "accounts",
        {"time_zone": "Asia/Tokyo"},
        {"user_id": 2, "time_zone": "Nowhere/Land"},
    )
    sessions = [
        make_activity(f"2026-01-0{day} 05:00", kind="pilates", user_id=u)
        for u in (1, 2)
        for day in (3, 4, 5)
    ]
    sunday_night = datetime(2026, 1, 4, 21)
    pace_df = goals.compute_week_pace(
        accounts_df,
        make_table_df(spark, "activities", *sessions),
        sunday_night,
        [goals.FLEXIBILITY],
    )
    assert collect_sorted_rows(
        pace_df, "user_id", "progress", "elapsed_share", "on_pace"
    ) == [
        (1, 1.0, pytest.approx(6 / 168), True),
        (2, 2.0, pytest.approx(165 / 168), False),
    ]


def test_missed_week_ends_streak_and_current_week_is_excluded(spark):
    mondays = ["2025-11-24", "2025-12-01", "2025-12-15", "2025-12-22", "2025-12-29"]
    activities_df = make_table_df(
        spark,
        "activities",
        *[make_activity(day, "Martial Arts", minutes=60.0) for day in mondays],
    )
    streaks_df = goal_trends.compute_streaks(
        make_table_df(spark, "accounts", {}), activities_df, SATURDAY, [goals.SAUNA]
    )
    assert collect_sorted_rows(streaks_df) == [
        (1, "Sauna", 4, 2, date(2025, 12, 15), 2)
    ]
