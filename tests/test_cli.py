"""End-to-end CLI tests using on-disk staging directories. The files are synthetic, and some are deliberately invalid."""

from pathlib import Path

import pytest

from pulsemart import cli
from pulsemart.jobs.export_tables import read_loaded_table
from pulsemart.jobs.load import QUARANTINE
from pulsemart.jobs.publish import read_documents
from pulsemart.jobs.refresh import get_published_entries
from pulsemart.plans.catalog import PLANS
from pulsemart.sources.staging import write_staging_folders
from pulsemart.sources.tables import read_table
from tests.support.compare import assert_matches_statement
from tests.support.rows import NOW, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

NOW_ARGS = ["--now", NOW.isoformat()]


def write_staged_file(root: Path, path: str, text: str) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(text)


def test_refresh_from_staging_dir_matches_refresh_from_table(
    spark, samples, store, tmp_path
):
    data_dir = str(samples / "sf0.001")
    staging_dir = str(tmp_path / "staging")
    write_staging_folders(read_table(spark, data_dir, "export_files"), staging_dir)
    assert (
        cli.main(
            ["refresh", "--staging", staging_dir, "--store", store.root, *NOW_ARGS]
        )
        != cli.FAILURE
    )
    assert_matches_statement(
        get_published_entries(store.snapshot()), "scheduled_refresh", data_dir
    )


def test_refresh_publish_and_query(spark, store, tmp_path):
    staging_dir = tmp_path / "staging"
    result_path = str(tmp_path / "result")
    refresh_args = [
        "refresh",
        "--staging",
        str(staging_dir),
        "--store",
        store.root,
        *NOW_ARGS,
    ]
    write_staged_file(
        staging_dir,
        "7/20250620T090000/activities.csv",
        "StartTime,ActivityType\n2025-06-17 08:00:00,pilates\n",
    )
    write_staged_file(staging_dir, "7/20250620T090000/weight.csv", "Kilograms\n70.5\n")
    assert cli.main(refresh_args) == cli.SUCCESS
    write_staged_file(staging_dir, "7/20250620T220000/activities.csv", "")
    assert cli.main([*refresh_args, "--skip-restore"]) == cli.EXIT_RUNS_FAILED

    assert (
        cli.main(
            ["publish", "--store", store.root, "--now", "2025-06-21T01:00:00+02:00"]
        )
        == cli.SUCCESS
    )
    assert set(collect_sorted_rows(read_documents(store.snapshot()), "updated_at")) == {
        (NOW.replace(hour=23),)
    }

    query = "SELECT user_id, goal_name, Kilograms FROM week_progress JOIN weight USING (user_id) WHERE progress > 0"
    assert (
        cli.main(
            [
                "sql",
                query,
                "--store",
                store.root,
                "--as-of",
                "2025-06-22",
                "--result",
                result_path,
            ]
        )
        == cli.SUCCESS
    )
    assert collect_sorted_rows(spark.read.parquet(result_path)) == [
        (7, "Flexibility", 70.5)
    ]


def test_load_publish_and_read_kpi_cards(spark, store, tmp_path):
    staging_dir = tmp_path / "staging"
    result_path = str(tmp_path / "result")
    write_staged_file(
        staging_dir,
        "7/20250620T090000/daily_stats.csv",
        "Date,RestingHeartRate\n2025-04-01,60\n2025-06-19,57\n",
    )
    assert (
        cli.main(["load", "--staging", str(staging_dir), "--store", store.root])
        == cli.SUCCESS
    )
    assert read_documents(store.snapshot()).isEmpty()
    assert cli.main(["publish", "--store", store.root, *NOW_ARGS]) == cli.SUCCESS

    query = "SELECT display_name, value_text, diff_text, status FROM kpi_cards WHERE status <> 'neutral'"
    assert (
        cli.main(["sql", query, "--store", store.root, "--result", result_path])
        == cli.SUCCESS
    )
    assert collect_sorted_rows(spark.read.parquet(result_path)) == [
        ("Resting HR", "57", "▼ -5%", "good")
    ]

    for name, doc_ids in {"page": [], "document": ["week_progress"]}.items():
        assert (
            cli.main(
                [
                    "fetch",
                    "7",
                    *doc_ids,
                    "--store",
                    store.root,
                    "--result",
                    str(tmp_path / name),
                ]
            )
            == cli.SUCCESS
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "page")).groupBy("tab").count()
    ) == [("kpis", 18), ("week", 4)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "document")), "doc_id", "entry_count"
    ) == [("week_progress", 4)]


def test_land_ingests_only_new_files_and_can_be_published(store, tmp_path):
    staging_dir = tmp_path / "staging"
    for user_id in (1, 2):
        write_staged_file(
            staging_dir, f"{user_id}/20250620T090000/sleep.csv", "Hours\n7\n"
        )
        write_staged_file(staging_dir, f"{user_id}/20250620T090000/_empty.csv", "")
        assert (
            cli.main(["land", "--staging", str(staging_dir), "--store", store.root])
            == cli.SUCCESS
        )
    assert collect_sorted_rows(
        read_loaded_table(store.snapshot(), "sleep"), "user_id", "Hours"
    ) == [(1, 7), (2, 7)]
    assert (
        collect_sorted_rows(store.read(QUARANTINE), "file_name", "reason")
        == [("_empty.csv", "no_header")] * 2
    )
    assert cli.main(["publish", "--store", store.root]) == cli.SUCCESS
    assert read_documents(store.snapshot()).count() == 8


def test_missing_staging_dir_fails_without_committing(store, tmp_path):
    assert (
        cli.main(
            ["refresh", "--staging", str(tmp_path / "missing"), "--store", store.root]
        )
        == cli.FAILURE
    )
    assert store.snapshot().table_names() == []


def test_score_succeeds_only_after_training(spark, samples, store, tmp_path):
    common_args = [
        "sleep_score_estimates",
        "--data",
        str(samples / "sf0.001"),
        "--store",
        store.root,
        *NOW_ARGS,
    ]
    assert cli.main(["score", *common_args]) == cli.FAILURE
    assert cli.main(["run", *common_args]) == cli.SUCCESS
    assert (
        cli.main(["score", *common_args, "--result", str(tmp_path / "scores")])
        == cli.SUCCESS
    )
    imputed_count = store.read("sleep_score_estimates").filter("is_imputed").count()
    assert spark.read.parquet(str(tmp_path / "scores")).count() == imputed_count > 0


def test_list_describes_every_plan(capsys):
    assert cli.main(["list"]) == cli.SUCCESS
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(PLANS)
