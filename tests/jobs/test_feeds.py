"""Tests for ingesting and merging the raw feeds. The payloads are synthetic, and some are deliberately truncated."""

import json
from datetime import date
from pathlib import Path

import pytest

from pulsemart.jobs import ingest, restatement, sync
from pulsemart.jobs.increments import read_incremental
from pulsemart.operators import goals
from pulsemart.plans import calls, feeds
from pulsemart.sources.tables import read_table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import NOW, TODAY, collect_sorted_rows, make_table_df


def make_api_call(
    call_id: int, endpoint: str, calendar_date: str | None, payload: str = "{}"
) -> dict:
    return {
        "call_id": call_id,
        "endpoint": endpoint,
        "calendar_date": calendar_date,
        "payload": payload,
    }


def test_rejects_malformed_pages_and_items_without_id(spark, store):
    bodies = [
        '[{"activityId": 5}, {"activityName": "Run"}, {"activityId": 0}]',
        '[{"activityId": 6}',
        "{}",
        "[]",
    ]
    ingest.ingest_pages(
        make_table_df(spark, "activity_pages", *[{"body": body} for body in bodies]),
        store,
    )
    assert collect_sorted_rows(
        store.read(ingest.FETCHED_ACTIVITIES), "activity_id"
    ) == [(5,)]
    assert collect_sorted_rows(
        store.read(ingest.REJECTED_PAGE_ITEMS),
        "page_id",
        "place",
        "problem",
        "activity_name",
    ) == [
        (1, 2, "no_activity_id", "Run"),
        (1, 3, "no_activity_id", None),
        (2, None, "unreadable_page", None),
        (3, None, "unreadable_page", None),
    ]


def test_upsert_overwrites_with_nulls_but_preserves_columns_absent_from_pages(
    spark, store
):
    existing = {"activity_name": "Run", "calories": 300.0, "gear_uuid": "shoes"}
    sync.seed(
        store,
        sync.ACTIVITIES,
        make_table_df(
            spark, "activities", existing, {**existing, "synced_at": "2025-07-01"}
        ),
    )
    body = json.dumps(
        [
            {"activityId": activity_id, "activityName": "Edited"}
            for activity_id in (1, 2, 3)
        ]
    )
    sync.merge_pages(make_table_df(spark, "activity_pages", {"body": body}), store)
    assert collect_sorted_rows(
        store.read(sync.ACTIVITIES), "activity_id", *existing, "outcome"
    ) == [
        (1, "Edited", None, "shoes", "updated"),
        (2, "Run", 300.0, "shoes", "stale"),
        (3, "Edited", None, None, "inserted"),
    ]


def test_newer_response_updates_only_its_own_field(spark, store):
    existing = {
        "stat_date": "2025-06-01",
        "vo2_max": 40.0,
        "sleep_score": 70,
        "body_fat": 20.0,
    }
    sync.seed(
        store,
        sync.DAILY_STATS,
        make_table_df(spark, "daily_stats", {**existing, "synced_at": "2025-06-02"}),
    )
    responses = [
        make_api_call(1, "max_metrics", "2025-06-01", '{"vo2Max": 41}'),
        make_api_call(2, "sleep", "2025-06-01"),
    ]
    sync.merge_responses(make_table_df(spark, "api_calls", *responses), store)
    assert collect_sorted_rows(store.read(sync.DAILY_STATS), *existing, "outcome") == [
        (date(2025, 6, 1), 41.0, 70, 20.0, "updated")
    ]


def test_feed_upserts_are_idempotent(spark, awkward_dir, store):
    for plan, table_name in (
        (feeds.activities_upsert, sync.ACTIVITIES),
        (feeds.daily_stats_upsert, sync.DAILY_STATS),
    ):
        plan(spark, awkward_dir, store.root)
        first_run_df = store.read(table_name).drop("outcome")
        plan(spark, awkward_dir, store.root)
        assert_same_rows(store.read(table_name).drop("outcome"), first_run_df)


def test_landing_and_logging_deduplicate_calls(spark, store):
    first = make_api_call(1, "sleep", "2025-06-01", '{"cut')
    second = make_api_call(2, "Sleep", None)
    for batch in ([first, first], [first, second]):
        ingest.land_calls(make_table_df(spark, "api_calls", *batch), store)
        ingest.append_call_log(make_table_df(spark, "api_calls", *batch), store)
    assert collect_sorted_rows(store.read(ingest.CALL_LOG), "header") == [
        ("Sleep()",),
        ("sleep(2025-06-01)",),
    ]
    assert collect_sorted_rows(
        ingest.read_landed_calls(store, "sleep"), "payload", "outcome"
    ) == [('{"cut', "malformed")]
    assert collect_sorted_rows(
        ingest.read_landed_calls(store, "Sleep"), "call_id", "calendar_date"
    ) == [(2, None)]


def test_incremental_read_resumes_from_oldest_missing_call_even_if_late(spark, store):
    archive_df = make_table_df(
        spark,
        "api_calls",
        *[{"endpoint": "hrv", "called_at": f"2025-06-0{day}"} for day in (1, 2, 3, 4)],
    )

    def get_pending_call_ids() -> list:
        incremental_df = read_incremental(
            archive_df, store.snapshot(), ingest.CALL_LOG, ["call_id"], "called_at"
        )
        return [
            call_id for (call_id,) in collect_sorted_rows(incremental_df, "call_id")
        ]

    ingest.append_call_log(archive_df.filter("call_id IN (1, 3)"), store)
    assert get_pending_call_ids() == [2, 3, 4]
    ingest.append_call_log(archive_df, store)
    assert get_pending_call_ids() == [] and store.read(ingest.CALL_LOG).count() == 4


def test_landing_overwrites_only_the_matching_endpoint_and_date_partition(spark, store):
    landed = [
        make_api_call(1, "sleep", "2025-06-01"),
        make_api_call(2, "sleep", "2025-06-02"),
        make_api_call(3, "hrv", "2025-06-01"),
    ]
    ingest.land_calls(make_table_df(spark, "api_calls", *landed), store)
    files_before = set(Path(store.root).rglob("*.parquet"))
    for call_id in range(4, 16):
        ingest.land_calls(
            make_table_df(
                spark, "api_calls", make_api_call(call_id, "sleep", "2025-06-01")
            ),
            store,
            replace_days=True,
        )

    landed = store.read(ingest.LANDED_CALLS)
    assert collect_sorted_rows(landed, "call_id") == [(2,), (3,), (15,)]
    assert "Join" not in landed._jdf.queryExecution().executedPlan().toString()
    written_partitions = [
        path.parts[-3:-1]
        for path in set(Path(store.root).rglob("*.parquet")) - files_before
    ]
    assert (
        written_partitions
        == [("calendar_date=2025-06-01", "endpoint_folder=sleep")] * 12
    )


def test_validation_splits_measurements_into_valid_and_quarantined(
    spark, awkward_dir, store
):
    for plan, table_name in (
        (calls.weigh_in_validation, "weigh_ins"),
        (calls.blood_pressure_validation, "blood_pressure"),
    ):
        checked_df = plan(spark, awkward_dir, store.root)
        valid_df = store.read(table_name)
        quarantined_df = store.read(f"quarantined_{table_name}")
        assert_same_rows(valid_df, checked_df.filter("size(reasons) = 0"))
        assert_same_rows(quarantined_df, checked_df.filter("size(reasons) > 0"))
        assert not valid_df.isEmpty() and not quarantined_df.isEmpty()


def test_restatement_is_idempotent_and_matches_full_recomputation(
    spark, awkward_dir, store
):
    activities_df = read_table(spark, awkward_dir, "activities")
    key_cols = ["user_id", "week_start", "goal_name"]
    recomputed_df = goals.unpivot_goal_totals(
        goals.compute_weekly_totals(activities_df), key_cols[:2]
    )
    expected = to_tuples(
        recomputed_df.filter("week_start < '2025-06-16' AND progress > 0").select(
            *key_cols, "progress"
        )
    )

    restatement.store_on_time_figures(activities_df, store, TODAY)
    for _ in range(2):
        restatement.apply_late_rows(activities_df, store, TODAY)
        assert_same_rows(
            store.read(restatement.WEEKLY_FIGURES).select(*key_cols, "progress_after"),
            expected,
        )


def test_late_rows_accumulate_across_runs_and_rerun_writes_nothing(spark, store):
    def run_restatement(*activities: tuple[int, int, str]) -> list:
        columns = ("activity_id", "vigorous_intensity_minutes", "synced_at")
        rows = [
            {
                "start_time": "2025-06-03",
                "activity_name": "Run",
                **dict(zip(columns, row)),
            }
            for row in activities
        ]
        for step in (restatement.store_on_time_figures, restatement.apply_late_rows):
            step(make_table_df(spark, "activities", *rows), store, TODAY)
        return [
            row[3:]
            for row in collect_sorted_rows(
                restatement.find_restated_figures(
                    store.read(restatement.WEEKLY_FIGURES)
                )
            )
        ]

    on_time = (1, 2, "2025-06-03")
    first_late = (2, 50, "2025-06-10")
    second_late = (3, 45, "2025-06-12")
    assert run_restatement(on_time, first_late) == [(1, 2.0, 52.0, False)]
    assert run_restatement(second_late) == [(2, 2.0, 97.0, True)]
    files_before = set(Path(store.root).rglob("*.parquet"))
    assert run_restatement(on_time, first_late, second_late) == [(2, 2.0, 97.0, True)]
    assert set(Path(store.root).rglob("*.parquet")) == files_before
    assert run_restatement(second_late, second_late) == [(3, 2.0, 142.0, True)]


def test_sync_to_dashboard_commits_only_after_publishing_and_is_idempotent(
    spark, store, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    activity_name = ' say "hi",\r\n日本 '
    activity = {
        "start_time": "2025-06-17 08:00:00.5",
        "activity_name": activity_name,
        "duration_min": 1e-7,
    }
    input_dfs = [
        make_table_df(spark, "activities", activity),
        make_table_df(spark, "activity_pages"),
        make_table_df(spark, "daily_stats"),
        make_table_df(
            spark,
            "api_calls",
            {
                **make_api_call(1, "max_metrics", "2025-06-19", '{"vo2Max": 41}'),
                "user_id": 2,
            },
        ),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sync, "publish_loaded", interrupt)
        sync.sync_to_dashboard(*input_dfs, store, NOW)
    assert store.snapshot().table_names() == []

    assert sync.sync_to_dashboard(*input_dfs, store, NOW).rows_loaded == {
        "activities": 1,
        "daily_stats": 1,
    }
    entries = collect_sorted_rows(sync.get_synced_entries(store.snapshot()))
    assert (2, "health_kpis", 5, "VO2 Max", 41.0, 1, 0, 0) in entries
    assert collect_sorted_rows(
        store.read("export_activities"), "activity_name", "duration_min"
    ) == [(activity_name, 1e-7)]
    assert sync.sync_to_dashboard(*input_dfs, store, NOW).rows_loaded == {}
    assert collect_sorted_rows(sync.get_synced_entries(store.snapshot())) == entries
