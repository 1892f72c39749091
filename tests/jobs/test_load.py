"""Tests for loading export runs. The files are synthetic, and MALFORMED_CSV is deliberately invalid."""

import logging
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulsemart.functions.csv_text import clean_name
from pulsemart.jobs import export_tables, load, refresh
from pulsemart.jobs.export_tables import (
    find_loaded_tables,
    read_inferred_table,
    read_loaded_table,
    storage_table_name,
)
from pulsemart.operators import csv_files
from pulsemart.operators.rows import apply_bloom_filter
from pulsemart.plans import loading
from pulsemart.sources.store import Store
from pulsemart.sources.tables import read_table
from tests.support.compare import assert_matches_statement, assert_same_rows
from tests.support.rows import (
    NOW,
    TODAY,
    collect_sorted_rows,
    get_run_timestamp,
    staged,
    make_table_df,
)

MALFORMED_CSV = 'a,b\n1,"never closed'


@pytest.fixture
def load_files(spark, store):
    return lambda *files, **options: load.load_exports(
        make_table_df(spark, "export_files", *files), store, **options
    )


def test_load_overwrites_only_accounts_with_newer_runs(store, load_files):
    load_files(
        *[
            staged(user_id, 1, "activities.csv", "ActivityId\n1\n2\n")
            for user_id in (1, 2, 3, 4)
        ]
    )
    report = load_files(
        staged(1, 2, "activities.csv", "ActivityId\n9\n9\n"),
        staged(2, 2, "activities.csv", "ActivityId\n"),
        staged(3, 0, "activities.csv", "ActivityId\n7\n"),
    )
    assert report.rows_loaded == {"activities": 2}
    stored_rows = collect_sorted_rows(
        store.read(storage_table_name("activities")), "user_id", "activity_id"
    )
    assert stored_rows == [(1, 9), (1, 9), (3, 1), (3, 2), (4, 1), (4, 2)]


def test_malformed_file_fails_entire_run_and_is_logged(store, load_files, caplog):
    caplog.set_level(logging.INFO, "pulsemart")
    report = load_files(
        staged(1, 1, "sleep.csv", "Hours\n7\n"),
        staged(1, 2, "sleep.csv", "Hours\n8\n"),
        staged(1, 2, "weight.csv", MALFORMED_CSV),
        staged(2, 1, "NOTES.CSV", MALFORMED_CSV),
    )
    assert report.runs == {"committed": 1, "failed": 1, "empty": 1}
    assert collect_sorted_rows(
        read_loaded_table(store.snapshot(), "sleep"), "exported_at", "Hours"
    ) == [(get_run_timestamp(1), 7)]
    assert storage_table_name("weight") not in store.snapshot()
    for message in (
        "Loaded 1 rows into sleep",
        "weight.csv is broken",
        "1 runs hold no CSV files",
    ):
        assert message in caplog.text


def test_schema_merges_columns_across_accounts_and_widens_types(store, load_files):
    load_files(
        staged(1, 1, "scale.csv", "Weight (kg),On,user_id,Fat %\n70,2025-06-01,true,\n")
    )
    assert read_loaded_table(store.snapshot(), "scale").dtypes[3:-1] == [
        ("Weight _kg_", "bigint"),
        ("On", "date"),
        ("source_user_id", "boolean"),
        ("Fat %", "string"),
    ]
    load_files(
        staged(
            2,
            1,
            "scale.csv",
            "weight [kg],on,write_id,Fat %\n70.5,2025-06-02 08:00:00,x,21\n",
        )
    )
    assert collect_sorted_rows(
        read_loaded_table(store.snapshot(), "scale").drop(
            "record_no", "exported_at", "unreadable_cells"
        )
    ) == [
        (1, 70.0, get_run_timestamp(0), True, None, None),
        (2, 70.5, get_run_timestamp(32), None, "x", 21),
    ]


def test_type_changes_are_lossless_for_other_accounts(store, load_files):
    load_files(staged(1, 1, "codes.csv", "code\n007\n"))
    for run, (other_code, expected) in enumerate(
        [("1.5", 7.0), ("3", 7), ("x", "007"), ("4", 7)]
    ):
        load_files(staged(2, run, "codes.csv", f"code\n{other_code}\n"))
        assert (
            read_loaded_table(store.snapshot(), "codes")
            .filter("user_id = 1")
            .first()
            .code
            == expected
        )


def test_later_load_backfills_previously_skipped_tables(store, load_files):
    files = [
        staged(1, 1, f"{name}.csv", "ActivityId\n1\n")
        for name in ("a", "b", "activities")
    ]
    assert load_files(*files, tables=["b"]).rows_loaded == {"b": 1}
    assert find_loaded_tables(store.snapshot(), ["A", "B"]) == ["b"]
    assert load_files().rows_loaded == {}
    assert load_files(*files) == load.LoadReport(
        runs={}, rows_loaded={"a": 1, "activities": 1}
    )
    assert collect_sorted_rows(
        read_loaded_table(store.snapshot(), "activities"), "activity_id"
    ) == [(1,)]


def test_refresh_succeeds_after_load_with_inferred_schemas(spark, store, load_files):
    file = staged(1, 1, "daily_stats.csv", "Date,VO2Max\n2025-06-19,40\n")
    load_files(file, declared={})
    refresh.refresh(make_table_df(spark, "export_files", file), store, TODAY, NOW)
    assert ("VO2 Max", 40.0) in collect_sorted_rows(
        refresh.get_published_entries(store.snapshot()), "label", "figure"
    )
    assert collect_sorted_rows(
        read_inferred_table(store.snapshot(), "daily_stats"), "VO2Max"
    ) == [(40,)]


def test_refresh_handles_thousands_of_accounts_with_distinct_headers(spark, store):
    def make_notes_csv(user_id: int) -> str:
        return (
            ",".join(f"note.{user_id}.{n}" for n in range(10))
            + "\n"
            + ",".join("1234567890")
        )

    files_df = make_table_df(
        spark,
        "export_files",
        *[
            staged(user_id, 1, "notes.csv", make_notes_csv(user_id))
            for user_id in range(5_001)
        ],
    )
    assert refresh.refresh(files_df, store, TODAY, NOW).rows_loaded == {"notes": 5_001}
    assert refresh.get_published_entries(store.snapshot()).count() == 4 * 5_001
    assert export_tables.get_inferred_columns(store.snapshot()).count() == 50_010
    user_df = read_inferred_table(store.snapshot(), "notes", user_id=42)
    assert (
        user_df.dtypes[3:-1] == [(f"note_42_{n}", "bigint") for n in range(10)]
        and user_df.first().note_42_2 == 3
    )


def test_spark_job_count_does_not_scale_with_table_count(spark, tmp_path):
    def count_jobs(num_tables: int) -> int:
        files_df = make_table_df(
            spark,
            "export_files",
            *[staged(n, 1, f"t{n % num_tables}.csv", f"x\n{n}\n") for n in range(150)],
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{num_tables} names")
        load.load_exports(files_df, Store(spark, str(tmp_path / str(num_tables))))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{num_tables} names")
        )

    assert 0 < count_jobs(150) <= count_jobs(1) + 2
    assert collect_sorted_rows(
        read_loaded_table(Store(spark, str(tmp_path / "150")).snapshot(), "t77"),
        "user_id",
        "x",
    ) == [(77, 77)]


def test_new_and_reordered_columns_do_not_rewrite_other_accounts(
    spark, store, load_files
):
    load_files(staged(1, 1, "scale.csv", "a,b\n1,2\n"))
    files_before = set(Path(store.root).rglob("*.parquet"))
    load_files(staged(2, 1, "scale.csv", "c,b,a\nx,2.5,3\n"))
    new_files = map(str, set(Path(store.root).rglob("*.parquet")) - files_before)
    assert set(
        collect_sorted_rows(spark.read.schema("user_id bigint").parquet(*new_files))
    ) == {(2,)}
    assert collect_sorted_rows(
        read_loaded_table(store.snapshot(), "scale"), "a", "b", "c"
    ) == [(1, 2.0, None), (3, 2.5, "x")]


def test_superseded_versions_are_filtered_before_file_text_is_shuffled(
    spark, samples, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    files_df = spark.read.parquet(str(samples / "sf0.01" / "export_files.parquet"))
    latest_keys_df = files_df.groupBy("user_id", "file_name").agg(
        F.max("exported_at").alias("exported_at")
    )
    plan = (
        csv_files.select_files_by_key(files_df, latest_keys_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_above_text_scan = re.split(r"FileScan parquet \[[^\]]*file_text", plan)[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_text_scan.rpartition("Exchange hashpartitioning")[2]
    )
    join_keys = csv_files.FILE_KEY
    assert_same_rows(
        apply_bloom_filter(files_df, latest_keys_df, join_keys),
        files_df.join(latest_keys_df, join_keys, "semi"),
    )


def test_loaded_tables_match_report_and_reload_is_idempotent(spark, awkward_dir, store):
    def load_and_read() -> tuple[list, dict]:
        report = collect_sorted_rows(
            loading.load_export_folders(spark, awkward_dir, store.root)
        )
        return report, {
            name: collect_sorted_rows(read_loaded_table(store.snapshot(), name))
            for name in {row[1] for row in report}
        }

    report, tables = load_and_read()
    for user_id, name, _, column_count, row_count, empty_cells, _ in report:
        user_rows = [row for row in tables[name] if row[0] == user_id]
        assert [row[1] for row in user_rows] == list(range(1, row_count + 1))
        assert (
            sum(value is not None for row in user_rows for value in row[3:-1])
            == column_count * row_count - empty_cells
        )
    assert load_and_read() == (report, tables)


def test_out_of_order_incremental_loads_match_full_load(
    spark, awkward_dir, store, tmp_path
):
    files_df = read_table(spark, awkward_dir, "export_files")
    full_load_store = Store(spark, str(tmp_path / "other"))
    load.load_exports(files_df, full_load_store)
    for max_bucket in range(3):
        load.load_exports(
            files_df.filter(F.pmod(F.hash("user_id", "exported_at"), 3) <= max_bucket),
            store,
        )

    assert store.snapshot().table_names() == full_load_store.snapshot().table_names()
    for name in store.snapshot().table_names():
        assert store.read(name).dtypes == full_load_store.read(name).dtypes
        assert_same_rows(store.read(name), full_load_store.read(name))


def test_single_table_load_uses_latest_valid_file_regardless_of_run_status(
    spark, store
):
    def load_daily_stats(*files: dict) -> list:
        load.load_latest_valid_files(
            make_table_df(spark, "export_files", *files), store, ["daily_stats"]
        )
        return collect_sorted_rows(
            store.read(storage_table_name("daily_stats")),
            "user_id",
            "sleep_score",
            "unreadable_cells",
        )

    assert load_daily_stats(
        staged(1, 1, "daily_stats.csv", "SleepScore,Date\n70,--\n"),
        staged(1, 1, "other.csv", MALFORMED_CSV),
        staged(1, 2, "daily_stats.csv", MALFORMED_CSV),
        staged(2, 1, "daily_stats.csv", "SleepScore\n80\n"),
    ) == [(1, 70, 1), (2, 80, 0)]
    assert load_daily_stats(staged(2, 2, "daily_stats.csv", "SleepScore\n")) == [
        (1, 70, 1)
    ]
    assert load_daily_stats(staged(1, 0, "daily_stats.csv", "SleepScore\n40\n")) == [
        (1, 70, 1)
    ]


def test_malformed_files_are_quarantined_once_and_unchanged(spark, store):
    files_df = make_table_df(
        spark,
        "export_files",
        *[staged(1, 1, "a.csv", MALFORMED_CSV)] * 2,
        staged(1, 1, "b.csv", "x\n"),
    )
    for _ in range(2):
        load.quarantine_malformed_files(files_df, store)
    assert collect_sorted_rows(
        store.read(load.QUARANTINE), "file_name", "reason", "file_text"
    ) == [("a.csv", "bad_quote", MALFORMED_CSV)]


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_column_names_are_sanitized_and_unique(spark, samples, awkward_dir, source):
    data_dir = awkward_dir if source == "awkward" else str(samples / "sf0.01")
    names_df = loading.export_column_names(spark, data_dir)
    assert_matches_statement(
        names_df.drop("column_name"), "cleaned_header_fields", data_dir
    )

    rows = names_df.withColumn(
        "cleaned_again", clean_name(F.col("column_name"))
    ).collect()
    assert len(
        {(row.user_id, row.file_name, row.column_name.lower()) for row in rows}
    ) == len(rows)
    for row in rows:
        assert row.cleaned_again == row.column_name and row.column_name.startswith(
            row.cleaned_name
        )
        assert row.collides == (row.column_name != row.cleaned_name)
