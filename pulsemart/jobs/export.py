"""Export jobs: CSV and JSON exports, workout uploads, download manifests and health reports.

Each export is committed to a store and atomically replaces the previous version, so an
interrupted export changes nothing.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from pulsemart.operators.activities import build_file_manifest
from pulsemart.operators.report_pages import render_pages
from pulsemart.operators.rows import deduplicate_by_key
from pulsemart.operators.workouts import prepare_for_upload
from pulsemart.session import run_concurrently
from pulsemart.sources import exports
from pulsemart.sources.files import write_files
from pulsemart.sources.store import Store

PREPARED_WORKOUTS = "prepared_workouts"
WORKOUT_FILES = "workout_uploads"
FILE_MANIFEST = "activity_file_manifest"
REPORTS = "health_reports"
REPORT_PAGES = "health_report_pages"
REPORT_FILES = "health_report_files"

logger = logging.getLogger(__name__)


def export_csv(tables: Mapping[str, DataFrame], store: Store) -> dict[str, DataFrame]:
    """Export the distinct rows of each table to the folder ``<name>_csv`` and return the data read back from it.

    Nested columns are dropped because CSV cannot represent them.
    """

    def export_table(name: str, df: DataFrame) -> DataFrame:
        flat_df = df.select(
            *[
                field.name
                for field in df.schema
                if isinstance(field.dataType, AtomicType)
            ]
        )
        commit.attach(f"{name}_csv", partial(exports.write_csv, flat_df.distinct()))
        return exports.read_csv(
            store.spark, commit.folder(f"{name}_csv"), flat_df.schema
        )

    with store.commit() as commit:
        return dict(
            zip(
                tables,
                run_concurrently(
                    store.spark,
                    [partial(export_table, *item) for item in tables.items()],
                ),
            )
        )


def export_json(
    name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    store: Store,
    indented: bool = False,
) -> DataFrame:
    """Deduplicate by ``key_columns`` and export each row as a JSON object to the folder ``<name>_json``.

    Returns the data read back from the export, with timestamps left as their serialized strings.
    """
    with store.commit() as commit:
        commit.attach(
            f"{name}_json",
            partial(
                exports.write_json,
                deduplicate_by_key(df, key_columns),
                indented=indented,
            ),
        )
    string_casts = {
        column: F.col(column).cast("string")
        for column, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return exports.read_json(
        store.spark,
        commit.folder(f"{name}_json"),
        df.withColumns(string_casts).schema,
        indented,
    )


def prepare_workout_uploads(
    workouts: DataFrame, store: Store, now: datetime
) -> DataFrame:
    """Write the upload payloads as JSON Lines and return them, logging the number of invalid workouts."""
    with store.commit() as commit:
        prepared = commit.replace(PREPARED_WORKOUTS, prepare_for_upload(workouts, now))
        is_valid = F.col("workout_name").isNotNull()
        write_lines = partial(
            commit.attach,
            WORKOUT_FILES,
            prepared.filter(is_valid).select("body").write.text,
        )
        invalid_count, _ = run_concurrently(
            store.spark, [prepared.filter(~is_valid).count, write_lines]
        )
    if invalid_count:
        logger.warning(
            "%d workouts are not JSON objects; they have no body in %s",
            invalid_count,
            PREPARED_WORKOUTS,
        )
    return prepared.filter(is_valid)


def write_file_manifest(
    activities: DataFrame, store: Store, start_date: date, end_date: date
) -> None:
    """Write the manifest of activity files to download for a date range."""
    with store.commit() as commit:
        commit.replace(
            FILE_MANIFEST, build_file_manifest(activities, start_date, end_date)
        )


def write_reports(reports: DataFrame, store: Store) -> None:
    """Write one nested report document per account, overwriting the previous reports."""
    with store.commit() as commit:
        commit.replace(REPORTS, reports)


def write_report_pages(reports: DataFrame, store: Store) -> None:
    """Render the reports and write them both to a serving table and as individual HTML files."""
    with store.commit() as commit:
        pages = commit.replace(REPORT_PAGES, render_pages(reports))
        commit.attach(
            REPORT_FILES,
            partial(write_files, pages.withColumnRenamed("html", "content")),
        )
