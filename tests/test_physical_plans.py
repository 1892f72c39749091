"""Physical plan checks that keep views scalable: few scans and shuffles, predicate pushdown, and no row-wise Python UDFs."""

import inspect
import re

import pytest

from pulsemart.operators.skew import HOT_KEY_ROWS_SETTING
from pulsemart.plans.catalog import PLANS

READ_ONLY_PLANS = [
    name
    for name, plan in PLANS.items()
    if "out_dir" not in inspect.signature(plan).parameters
]


@pytest.fixture
def explain(spark, samples, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(name: str) -> str:
        PLANS[name](spark, str(samples / "sf0.001")).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", READ_ONLY_PLANS)
def test_views_avoid_cross_joins_and_single_partition_bottlenecks(explain, name):
    plan = explain(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in exchange_child
    if "BroadcastExchange" in plan:
        assert name in ("daily_totals_by_parent_type", "activity_type_rollup")


@pytest.mark.parametrize(
    "name",
    [
        *(
            "kpi_period_compare",
            "kpi_dashboard",
            "kpi_time_series",
            "kpi_trend_lines",
            "metric_carry_forward",
        ),
        *(
            "week_progress_history",
            "weekly_wellness_rollup",
            "weekly_intensity_minutes",
            "heart_rate_zone_shares",
        ),
        *(
            "recent_activity_cards",
            "latest_strength_sets",
            "activity_list_pages",
            "personal_records",
        ),
    ],
)
def test_plan_has_one_scan_and_one_shuffle(explain, name):
    plan = explain(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("hot_key_rows", ["0", "1000000"])
def test_join_shuffles_each_side_once_with_or_without_hot_keys(
    explain, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_SETTING, hot_key_rows)
    assert explain("activity_start_utc").count("Exchange") == 2


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("kpi_period_compare", "GreaterThanOrEqual(stat_date,2025-03-29)"),
        ("week_progress", "GreaterThanOrEqual(start_time,2025-06-16T00:00)"),
        ("progress_summary", "LessThan(start_time,2025-06-21T00:00)"),
        ("latest_hrv_lookback", "EqualTo(endpoint,hrv)"),
        ("export_changes", "EqualTo(file_name,daily_stats.csv)"),
    ],
)
def test_filters_are_pushed_down(explain, name, pushed):
    assert pushed in explain(name)


@pytest.mark.parametrize(
    "name",
    ["week_progress", "gear_usage", "activity_list_pages", "weekly_intensity_minutes"],
)
def test_unused_columns_are_pruned(explain, name):
    assert not re.search("exercise_sets|hr_zone", explain(name))


@pytest.mark.parametrize(
    "name", ["latest_hrv_lookback", "weigh_ins_normalized", "fitness_age_history"]
)
def test_json_is_not_reparsed_for_filters(explain, name):
    assert explain(name).count("parseJson") == 1
