"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulsemart.jobs.export_tables import read_loaded_table
from pulsemart.jobs.load import QUARANTINE
from pulsemart.operators.skew import HOT_KEY_ROWS_SETTING
from pulsemart.plans import streams
from pulsemart.plans.catalog import PLANS
from pulsemart.sources.folders import Folder
from pulsemart.sources.tables import stream_table
from pulsemart.streaming import closed_weeks, goals
from tests.support.compare import assert_matches_statement
from tests.support.rows import (
    make_arrow_table,
    append_stream_file,
    collect_sorted_rows,
    staged,
)

SOURCES = {
    "stream_export_landing": "export_files",
    "stream_week_progress": "activities",
    "stream_goal_reached": "activities",
    "stream_closed_weeks": "activities",
    "stream_activity_store": "activity_pages",
    "stream_latest_metrics": "daily_stats",
    "stream_call_failures": "api_calls",
}
# These streams make one extra commit per run, when they process their buffered input.
ORDER_DEPENDENT_STREAMS = ("stream_goal_reached", "stream_closed_weeks")


def split_into_thirds(table: pa.Table) -> list[pa.Table]:
    return [table.take(list(range(offset, len(table), 3))) for offset in range(3)]


@pytest.mark.parametrize("name", SOURCES)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, awkward_dir, store, tmp_path, setting, name
):
    setting("spark.sql.shuffle.partitions", "4")
    setting(HOT_KEY_ROWS_SETTING, "0")
    source_table = SOURCES[name]
    input_dir = tmp_path / "inbox"
    original_create_text = Folder.create_text
    batches = split_into_thirds(
        pq.read_table(Path(awkward_dir, f"{source_table}.parquet"))
    )
    outcomes = iter(
        ["commit and stop", "stop", "commit", "commit"]
        + ["commit"] * (name in ORDER_DEPENDENT_STREAMS)
    )

    def create_text_with_faults(folder: Folder, file_name: str, text: str) -> None:
        outcome = next(outcomes)
        if "commit" in outcome:
            original_create_text(folder, file_name, text)
        if "stop" in outcome:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_with_faults)
        for batch in batches[:2]:
            append_stream_file(input_dir, source_table, batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                PLANS[name](spark, str(input_dir), store.root)
        append_stream_file(input_dir, source_table, batches[2])
        assert_matches_statement(
            PLANS[name](spark, str(input_dir), store.root), name, awkward_dir
        )
        assert next(outcomes, None) is None
        assert_matches_statement(
            PLANS[name](spark, str(input_dir), store.root), name, awkward_dir
        )


@pytest.mark.parametrize("name", ORDER_DEPENDENT_STREAMS)
def test_out_of_order_micro_batches_match_batch_result(spark, samples, tmp_path, name):
    for batch in split_into_thirds(
        pq.read_table(samples / "sf0.001" / "activities.parquet")
    ):
        append_stream_file(tmp_path, "activities", batch)
    assert_matches_statement(
        PLANS[name](spark, str(tmp_path), files_per_batch=1), name, samples / "sf0.001"
    )


@pytest.mark.parametrize("name", ORDER_DEPENDENT_STREAMS)
def test_restart_resumes_from_state_and_deduplicates(
    spark, awkward_dir, store, tmp_path, setting, name
):
    setting(HOT_KEY_ROWS_SETTING, "0")
    rows = pq.read_table(Path(awkward_dir, "activities.parquet"))
    for batch in (
        rows.filter(
            pc.field("synced_at")
            < sorted(rows["synced_at"].to_pylist())[len(rows) // 2]
        ),
        rows,
    ):
        append_stream_file(tmp_path, "activities", batch)
        result_df = PLANS[name](spark, str(tmp_path), store.root)
    assert_matches_statement(result_df, name, awkward_dir)


def test_rejects_store_copied_without_checkpoint(spark, store, tmp_path):
    append_stream_file(
        tmp_path,
        "daily_stats",
        make_arrow_table("daily_stats", {"stat_date": "2025-06-01"}),
    )
    streams.stream_latest_metrics(spark, str(tmp_path), store.root)
    copied_root = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(FileNotFoundError, match="new store"):
        streams.stream_latest_metrics(spark, str(tmp_path), str(copied_root))


@pytest.mark.parametrize("name", SOURCES)
def test_returns_empty_result_without_input_files(spark, tmp_path, name):
    assert PLANS[name](spark, str(tmp_path)).isEmpty()


def test_micro_batch_writes_only_changed_weeks(spark, store, tmp_path):
    for start_times in (["2025-06-02", "2025-06-09", "2030-01-01"], ["2025-06-03"]):
        append_stream_file(
            tmp_path,
            "activities",
            make_arrow_table(
                "activities", *[{"start_time": start} for start in start_times]
            ),
        )
    goals.track_progress(
        stream_table(spark, str(tmp_path), "activities", files_per_batch=1), store
    )

    output_paths = Path(store.root, "tables", goals.PROGRESS).iterdir()
    assert sorted(pq.read_table(path).num_rows for path in output_paths) == [4, 12]
    assert store.read(goals.PROGRESS).count() == 12


def test_closed_week_is_immutable_and_late_activities_are_stored_separately(
    spark, store, tmp_path
):
    def ingest_and_collect(*activities: tuple[int, str, str]) -> list:
        rows = [
            dict(zip(("activity_id", "start_time", "synced_at"), activity))
            for activity in activities
        ]
        append_stream_file(
            tmp_path, "activities", make_arrow_table("activities", *rows)
        )
        return collect_sorted_rows(
            streams.stream_closed_weeks(spark, str(tmp_path), store.root),
            "activity_count",
        )

    assert (
        ingest_and_collect(
            (1, "2025-06-08", "2025-06-11 23:59:59"),
            (2, "2030-01-01", "2025-06-11 23:59:59"),
        )
        == []
    )
    assert ingest_and_collect((3, "2025-06-08", "2025-06-12 00:00:00")) == [(1,)]
    assert ingest_and_collect(
        (3, "2025-06-08", "2025-06-12 00:00:00"), (4, "2025-06-08", "2025-06-09")
    ) == [(1,)]
    assert ingest_and_collect(
        (1, "2025-06-08", "2025-06-11 23:59:59"), (5, "2025-05-05", "2025-05-06")
    ) == [(1,), (1,)]
    assert collect_sorted_rows(
        store.read(closed_weeks.LATE_ACTIVITIES), "activity_id", "reason"
    ) == [
        (3, "synced_after_closing"),
        (4, "delivered_after_closing"),
    ]


def test_goal_reached_ignores_duplicates_and_counts_out_of_order_activities(
    spark, store, tmp_path
):
    def ingest_and_collect(*activity_ids: int) -> list:
        rows = [
            {
                "activity_id": activity_id,
                "start_time": "2025-06-17",
                "activity_type": "pilates",
            }
            for activity_id in activity_ids
        ]
        append_stream_file(
            tmp_path, "activities", make_arrow_table("activities", *rows)
        )
        return collect_sorted_rows(
            streams.stream_goal_reached(spark, str(tmp_path), store.root),
            "activity_id",
            "progress_then",
        )

    assert ingest_and_collect(1, 9) == ingest_and_collect(9, 1) == []
    assert ingest_and_collect(3, 4) == ingest_and_collect(3, 5) == [(3, 3.0)]


def test_stale_or_malformed_file_does_not_overwrite_loaded_data(spark, store, tmp_path):
    # The second file is intentionally malformed (unclosed quote).
    for files in (
        [staged(1, 2, "t.csv", "n\n2\n")],
        [staged(1, 3, "t.csv", '"'), staged(1, 1, "t.csv", "n\n1\n")],
    ):
        append_stream_file(
            tmp_path, "export_files", make_arrow_table("export_files", *files)
        )
        streams.stream_export_landing(spark, str(tmp_path), store.root)
    assert collect_sorted_rows(read_loaded_table(store.snapshot(), "t"), "n") == [(2,)]
    assert collect_sorted_rows(store.read(QUARANTINE), "reason", "file_text") == [
        ("bad_quote", '"')
    ]
