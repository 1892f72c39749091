"""Tests that retrying a task that failed after emitting its rows does not affect a job's committed output."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from pulsemart.jobs import ingest, refresh
from pulsemart.operators import activities
from pulsemart.operators.skew import HOT_KEY_ROWS_SETTING
from pulsemart.sources.files import write_files
from pulsemart.sources.tables import read_table
from tests.support.compare import assert_matches_statement
from tests.support.rows import NOW, TODAY


def inject_task_failure(df: DataFrame) -> DataFrame:
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError("made to fail")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_refresh_tolerates_task_retry(spark, awkward_dir, store):
    refresh.refresh(
        inject_task_failure(read_table(spark, awkward_dir, "export_files")),
        store,
        TODAY,
        NOW,
    )
    assert_matches_statement(
        refresh.get_published_entries(store.snapshot()),
        "scheduled_refresh",
        awkward_dir,
    )


def test_write_without_shuffle_tolerates_task_retry(spark, awkward_dir, store):
    ingest.ingest_pages(
        inject_task_failure(read_table(spark, awkward_dir, "activity_pages")), store
    )
    assert_matches_statement(
        store.read(ingest.FETCHED_ACTIVITIES), "activities_from_pages", awkward_dir
    )


def test_hot_key_row_numbering_tolerates_task_retry(spark, awkward_dir, setting):
    setting(HOT_KEY_ROWS_SETTING, "0")
    pages_df = activities.paginate_activities(
        inject_task_failure(read_table(spark, awkward_dir, "activities"))
    )
    assert_matches_statement(pages_df, "activity_list_pages", awkward_dir)


def test_write_files_tolerates_task_retry(spark, tmp_path):
    write_files(
        inject_task_failure(
            spark.range(20).selectExpr("string(id) AS path", "string(id) AS content")
        ),
        str(tmp_path),
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        str(n): str(n) for n in range(20)
    }
