"""Test that refresh commits atomically: restarting after a failure at any stage matches a single clean run."""

from datetime import timedelta

import pytest

from pulsemart.jobs import load, refresh
from pulsemart.jobs.export_tables import storage_table_name
from pulsemart.jobs.publish import read_documents
from pulsemart.sources.folders import Folder
from pulsemart.sources.store import Store
from tests.support.rows import NOW, TODAY, collect_sorted_rows, staged, make_table_df

ACTIVITIES_CSV = "StartTime,ActivityType\n" + "2025-06-17 08:00:00,pilates\n" * 2
MORNING_FILES = [
    staged(1, 1, "daily_stats.csv", "Date,VO2Max\n2025-06-19,40\n"),
    staged(1, 1, "activities.csv", ACTIVITIES_CSV),
]
EVENING_FILES = [
    staged(1, 2, "daily_stats.csv", "Date,VO2Max\n2025-06-19,44\n"),
    staged(2, 2, "sync.log", ""),
]


def run(spark, store: Store, files: list[dict], **options) -> load.LoadReport:
    return refresh.refresh(
        make_table_df(spark, "export_files", *files), store, TODAY, NOW, **options
    )


def read_committed_tables(store: Store) -> dict[str, list]:
    snapshot = store.snapshot()
    return {
        name: collect_sorted_rows(snapshot.read(name))
        for name in snapshot.table_names()
    }


def figure(store: Store, label: str) -> float:
    return (
        refresh.get_published_entries(store.snapshot())
        .filter(f"user_id = 1 AND label = '{label}'")
        .first()
        .figure
    )


def test_interrupted_refresh_commits_nothing_and_restart_is_idempotent(
    spark, store, tmp_path
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    run(spark, store, MORNING_FILES)
    tables_before = read_committed_tables(store)
    stages = [
        (load, "load_files"),
        (load, "run_outcomes"),
        (refresh, "to_documents"),
        (Folder, "create_text"),
    ]
    for target, stage in stages:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, stage, raise_interrupted)
            run(spark, store, MORNING_FILES + EVENING_FILES)
        assert read_committed_tables(store) == tables_before

    assert run(spark, store, MORNING_FILES + EVENING_FILES).runs == {
        "committed": 1,
        "empty": 1,
    }
    single_run_store = Store(spark, str(tmp_path / "other"))
    run(spark, single_run_store, MORNING_FILES + EVENING_FILES)
    assert read_committed_tables(store) == read_committed_tables(single_run_store)
    assert (figure(store, "VO2 Max"), figure(store, "Flexibility")) == (44.0, 0.6667)

    assert run(spark, store, MORNING_FILES + EVENING_FILES) == load.LoadReport(
        runs={}, rows_loaded={}
    )
    assert read_committed_tables(store) == read_committed_tables(single_run_store)


def test_refresh_without_restore_starts_from_empty_state(spark, store):
    run(spark, store, MORNING_FILES)
    run(spark, store, EVENING_FILES, restore=False)
    assert (
        store.read(load.LEDGER).count() == 2
        and store.read(storage_table_name("activities")).isEmpty()
    )


def test_republish_rolls_documents_over_to_new_week(spark, store):
    run(spark, store, MORNING_FILES)
    next_week = NOW + timedelta(weeks=1)
    refresh.republish(store, next_week.date(), next_week)
    assert figure(store, "Flexibility") == 0.0
    assert (
        collect_sorted_rows(read_documents(store.snapshot()), "updated_at")
        == [(next_week,)] * 4
    )


def test_documents_are_rebuilt_only_for_new_runs_or_new_day(spark, store):
    def refresh_and_get_updated_keys(files: list[dict], offset_hours: int) -> list:
        now = NOW + timedelta(hours=offset_hours)
        refresh.refresh(
            make_table_df(spark, "export_files", *files), store, now.date(), now
        )
        return [
            row[:2]
            for row in collect_sorted_rows(read_documents(store.snapshot()))
            if now in row
        ]

    def get_document_keys(user_id: int) -> list:
        return [
            (user_id, kind)
            for kind in (
                "health_kpis",
                "kpi_dashboard",
                "week_progress",
                "week_progress_historical",
            )
        ]

    assert refresh_and_get_updated_keys(MORNING_FILES, 0) == get_document_keys(1)
    assert refresh_and_get_updated_keys(
        [*MORNING_FILES, EVENING_FILES[1]], 1
    ) == get_document_keys(2)
    assert (
        refresh_and_get_updated_keys([], 24)
        == get_document_keys(1)[:3] + get_document_keys(2)[:3]
    )
