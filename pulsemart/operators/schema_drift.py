"""Detect schema drift between consecutive exports of an account's files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.csv_text import can_widen
from pulsemart.operators import csv_files
from pulsemart.operators.skew import HotKeys, Running, with_running_aggregates


def detect_schema_changes(files: DataFrame) -> DataFrame:
    """Return one row per valid CSV file and column that was added, removed or changed type since the previous export.

    A column is identified by its exact header name and its occurrence number among duplicate names.
    Each file is profiled in the task that reads it, so only its column list is shuffled.
    """

    def build_schema_entry(profile: Column, index: Column) -> Column:
        occurrences = F.filter(
            F.slice("header", 1, index + 1), lambda name: name == profile["name"]
        )
        column_key = F.struct(
            profile["name"].alias("source_name"), F.size(occurrences).alias("name_no")
        )
        return F.struct(
            column_key.alias("column"), profile["detected_type"].alias("type")
        )

    profiled = csv_files.with_column_profiles(
        csv_files.split_header_and_records(csv_files.get_valid_files(files))
    )
    schemas = profiled.select(
        *csv_files.FILE_KEY,
        F.transform("profiles", build_schema_entry).alias("columns")
    )
    previous_schema_agg = {
        "before": Running.max(F.struct("exported_at", "columns"), includes_row=False)
    }
    hot_keys = HotKeys.find(files, "user_id", F.xxhash64("exported_at", "file_name"))
    with_previous_schema = with_running_aggregates(
        schemas,
        ["user_id", "file_name"],
        [F.asc("exported_at")],
        previous_schema_agg,
        hot_keys,
    )

    schema_maps = [
        F.map_from_entries(F.coalesce(column, F.array()))
        for column in ("before.columns", "columns")
    ]
    type_pairs = F.map_zip_with(
        *schema_maps,
        lambda _, old, new: F.struct(old.alias("old_type"), new.alias("new_type"))
    )
    old_type = F.col("value.old_type")
    new_type = F.col("value.new_type")
    change_kind = F.when(old_type.isNull(), "added").when(new_type.isNull(), "removed")
    change_kind = (
        change_kind.when(can_widen(old_type, new_type), "widened")
        .when(can_widen(new_type, old_type), "narrowed")
        .otherwise("retyped")
    )
    return (
        with_previous_schema.select(
            *csv_files.FILE_KEY,
            F.col("before.exported_at").alias("old_run"),
            F.explode(type_pairs)
        )
        .filter(~old_type.eqNullSafe(new_type))
        .withColumnRenamed("exported_at", "new_run")
        .select(
            "user_id",
            "file_name",
            "new_run",
            "key.*",
            "old_run",
            "value.*",
            change_kind.alias("change_kind"),
        )
    )
