"""Plans for CSV and JSON exports, workout upload payloads and download manifests."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs import export
from pulsemart.operators.export_checks import (
    compute_control_totals,
    extract_activity_check_values,
)
from pulsemart.plans.defaults import AS_OF, NOW, get_output_store, get_past_week_range
from pulsemart.sources.tables import read_table


def export_tables_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the daily stats and activity tables as CSV, and compute control totals from the written files.

    Values round-trip unchanged, including the distinction between null and the empty string. Totals are
    computed per table and account.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("daily_stats", "activities")
    }
    exported_tables = export.export_csv(tables, get_output_store(spark, out_dir))
    return compute_control_totals(
        exported_tables["daily_stats"], "daily_stats", "stat_date", "total_steps"
    ).union(
        compute_control_totals(
            exported_tables["activities"],
            "activities",
            "start_time",
            "vigorous_intensity_minutes",
        )
    )


def activities_json_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    indented: bool = False,
) -> DataFrame:
    """Export each activity as a compact or indented JSON document, and return values for verifying the output.

    Unlike CSV, JSON preserves the nested exercise sets. The result is read back from the files, one row per activity.
    """
    activities = read_table(spark, data_dir, "activities")
    store = get_output_store(spark, out_dir)
    return extract_activity_check_values(
        export.export_json("activities", activities, ["activity_id"], store, indented)
    )


def workout_upload_copies(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Write each workout as a JSON payload for upload as a new workout, with no ids and a new name and timestamps.

    The service assigns ids to new workouts itself. Fields unknown to this library are passed through
    unchanged.
    """
    return export.prepare_workout_uploads(
        read_table(spark, data_dir, "workouts"), get_output_store(spark, out_dir), now
    )


def activity_file_manifest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest of files to download for the past week's activities, in all four formats.

    File names contain the start time and activity id, so they sort chronologically and never collide.
    """
    store = get_output_store(spark, out_dir)
    export.write_file_manifest(
        read_table(spark, data_dir, "activities"), store, *get_past_week_range(as_of)
    )
    return store.read(export.FILE_MANIFEST)
