"""Round-trip tests for file exports and staging folders."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pulsemart.jobs import export
from pulsemart.jobs.export_tables import read_loaded_table
from pulsemart.jobs.load import INVENTORY, load_exports
from pulsemart.operators.csv_files import FILE_KEY, select_files_by_key, is_csv
from pulsemart.sources import exports, staging
from pulsemart.sources.files import write_files
from pulsemart.sources.staging import (
    find_staged_files,
    read_staging_folders,
    with_file_text,
    write_staging_folders,
)
from pulsemart.sources.store import Store
from pulsemart.sources.tables import read_table
from pulsemart.streaming.landing import land_files
from tests.support.awkward import TEXTS
from tests.support.compare import assert_same_rows
from tests.support.rows import collect_sorted_rows, staged, make_table_df


def test_csv_export_round_trips_all_values(spark, awkward_dir, store):
    tables = {
        name: read_table(spark, awkward_dir, name)
        for name in ("daily_stats", "activities")
    }
    for name, exported_df in export.export_csv(tables, store).items():
        assert collect_sorted_rows(exported_df) == collect_sorted_rows(
            tables[name].drop("exercise_sets").distinct()
        )


def test_csv_round_trips_special_characters_in_any_column(spark, tmp_path):
    texts = [None, "\r", "\n", "\r\n", "\0", "a\0b", "\\", '\\"', "'", *TEXTS]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    exports.write_csv(df, str(tmp_path / "texts"))
    assert collect_sorted_rows(
        exports.read_csv(spark, str(tmp_path / "texts"), df.schema)
    ) == collect_sorted_rows(df)


def test_export_overwrites_previous_export(spark, store):
    for row_count in (5, 2):
        export.export_csv({"numbers": spark.range(row_count)}, store)
    assert collect_sorted_rows(
        exports.read_csv(spark, store.snapshot().folder("numbers_csv"), "id bigint")
    ) == [(0,), (1,)]


@pytest.mark.parametrize("indented", [False, True])
def test_json_export_contains_all_columns_of_distinct_rows(
    spark, awkward_dir, store, indented
):
    activities_df = read_table(spark, awkward_dir, "activities")
    exported_df = export.export_json(
        "activities", activities_df, ["activity_id"], store, indented
    )
    timestamp_columns = ["start_time", "synced_at"]
    assert collect_sorted_rows(
        exported_df.drop(*timestamp_columns)
    ) == collect_sorted_rows(activities_df.distinct().drop(*timestamp_columns))

    part_files = Path(store.snapshot().folder("activities_json")).glob("part-*")
    texts = [
        text
        for path in part_files
        for text in path.read_text().split("\n\n" if indented else "\n")
        if text
    ]
    expected = activities_df.distinct().orderBy("activity_id").toArrow().to_pylist()
    expected_json = json.loads(
        json.dumps(
            expected, default=lambda timestamp: timestamp.isoformat(timespec="seconds")
        )
    )
    assert (
        sorted(map(json.loads, texts), key=lambda document: document["activity_id"])
        == expected_json
    )
    assert any("😀" in text for text in texts) and all(
        ("\n" in text) == indented for text in texts
    )


def test_staging_folders_round_trip_and_unexpected_files_are_logged(
    spark, tmp_path, caplog
):
    files_df = make_table_df(
        spark,
        "export_files",
        staged(-1, 0, "daily_stats.csv", "Date\r\n2025-06-01\r\n"),
        staged(-1, 0, "empty.csv", ""),
        staged(-1, 0, "_under.csv", "a\n"),
        staged(-1, 0, ".dot.csv", "a\n"),
        staged(-1, 0, "old.csv.gz", "not compressed at all"),
        staged(2, 1, "my table=1%20+é.csv", "Größe\n"),
        {
            **staged(2, 0, "sync.log", "done"),
            "exported_at": datetime(2025, 3, 30, 1, 30, 0, 120000),
        },
    )
    write_staging_folders(files_df.union(files_df), str(tmp_path / "staging area"))
    for unexpected_path in (
        "README",
        "2/20251399T000000/a.csv",
        "2/2025-06-01T090000/a.csv",
    ):
        (tmp_path / "staging area" / unexpected_path).parent.mkdir(exist_ok=True)
        (tmp_path / "staging area" / unexpected_path).write_text("not part of a run")
    expected_df = files_df.withColumn("file_text", F.when(is_csv(), F.col("file_text")))
    assert_same_rows(
        read_staging_folders(spark, str(tmp_path / "staging area")), expected_df
    )
    assert (
        "3 files lie outside" in caplog.text
        and "2/2025-06-01T090000/a.csv" in caplog.text
    )


@pytest.mark.parametrize("take_in", [load_exports, land_files])
def test_already_ingested_runs_are_not_reread(spark, store, tmp_path, take_in):
    """The first run is newer and its file is deleted after listing, so rereading it would fail."""
    root = tmp_path / "staging"
    write_staging_folders(
        make_table_df(spark, "export_files", staged(1, 2, "t.csv", "n\n1\n")), str(root)
    )
    take_in(find_staged_files(spark, str(root)), store)
    write_staging_folders(
        make_table_df(spark, "export_files", staged(2, 1, "t.csv", "n\n2\n")), str(root)
    )
    files_df = find_staged_files(spark, str(root))
    (root / "1" / "20250601T020000" / "t.csv").unlink()
    take_in(files_df, store)
    assert collect_sorted_rows(
        read_loaded_table(store.snapshot(), "t"), "user_id", "n"
    ) == [(1, 1), (2, 2)]


def test_selected_file_reads_are_spread_across_all_partitions(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    files_df = make_table_df(
        spark,
        "export_files",
        *[staged(user_id, 0, "t.csv", "n\n1\n") for user_id in range(100)],
    )
    write_staging_folders(files_df, str(tmp_path))
    selected_df = with_file_text(
        select_files_by_key(
            find_staged_files(spark, str(tmp_path)), files_df.select(*FILE_KEY)
        )
    )
    selected_df.withColumn("task", F.spark_partition_id()).write.parquet(
        str(tmp_path / "read")
    )
    partition_ids_df = (
        spark.read.parquet(str(tmp_path / "read")).select("task").distinct()
    )
    assert partition_ids_df.count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_chunked_load_matches_whole_file_load(spark, store, tmp_path, monkeypatch):
    # The exports, including their malformed records, are synthetic.
    monkeypatch.setattr(staging, "_PIECE_BYTES", 16)
    names = ["plain", '"two\nlines, ""quoted""\r\n\n"', "é😀", "lone\rreturn", ""] * 8
    text = "ActivityId,ActivityName\r\n" + "".join(
        f"{n},{name}\r\n" + "\n" * n for n, name in enumerate(names)
    )
    texts = [
        text,
        "\n" * 40 + text + "7,last",
        text + "1,2,3\n" + text + "4\n",
        text + '1,"open\n' + text,
        "\n" * 40,
        "",
    ]
    rows = [
        staged(user_id, 0, "activities.csv", text) for user_id, text in enumerate(texts)
    ]
    files_df = make_table_df(
        spark,
        "export_files",
        *rows,
        staged(0, 0, "other.csv", text),
        staged(0, 0, "sync.log", "done"),
    )
    write_staging_folders(files_df, str(tmp_path / "staging"))
    staged_df = find_staged_files(spark, str(tmp_path / "staging"))
    reference_store = Store(spark, str(tmp_path / "whole"))
    assert staging.read_file_chunks(staged_df).count() > 100
    load_exports(staged_df, store)
    load_exports(files_df, reference_store)
    assert_same_rows(store.read(INVENTORY), reference_store.read(INVENTORY))
    for name in ("activities", "other"):
        assert_same_rows(
            read_loaded_table(store.snapshot(), name),
            read_loaded_table(reference_store.snapshot(), name),
        )
    assert read_loaded_table(store.snapshot(), "activities").count() == 81


@pytest.mark.parametrize("path", ["../outside.txt", "/absolute.txt"])
def test_write_files_rejects_paths_outside_output_folder(spark, tmp_path, path):
    with pytest.raises(PythonException, match="Not a plain relative path"):
        write_files(
            spark.createDataFrame([(path, "text")], "path string, content string"),
            str(tmp_path / "files"),
        )
    assert list(Path(tmp_path).rglob("*.txt")) == []
