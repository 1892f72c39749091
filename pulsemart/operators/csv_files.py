"""Validation, selection and parsing of staged CSV files, stored one file per row.

A file is invalid if it has no header, quoting that violates RFC 4180, or a record whose field count
differs from the header's. Otherwise it is valid. Files are validated in the task that reads them,
and only the text of selected files is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions import csv_text
from pulsemart.functions.reuse import evaluate_once
from pulsemart.functions.text import default_if_null
from pulsemart.operators.rows import (
    get_latest_per_key,
    apply_bloom_filter,
    with_column_evaluated_once,
)
from pulsemart.operators.skew import HotKeys, get_top_n_distinct

RUN_KEY = ["user_id", "exported_at"]
FILE_KEY = [*RUN_KEY, "file_name"]
ERROR_COLUMNS = ["reason", "record_no", "expected_fields", "found_fields"]
CSV_EXTENSION = ".csv"


class CsvColumn(NamedTuple):
    """A CSV column mapping: source header name, target column name, and cell type."""

    header: str
    name: str
    cell_type: str


# Schemas of the two exports that the views read, using the exporter's header names.
DECLARED_TABLES = {
    "daily_stats": (
        CsvColumn("Date", "stat_date", "date"),
        CsvColumn("VO2Max", "vo2_max", "double"),
        CsvColumn("BodyFat", "body_fat", "double"),
        CsvColumn("RestingHeartRate", "resting_heart_rate", "bigint"),
        CsvColumn("YouthBonus", "youth_bonus", "double"),
        CsvColumn("AverageStress", "average_stress", "bigint"),
        CsvColumn("SleepScore", "sleep_score", "bigint"),
        CsvColumn("TotalSteps", "total_steps", "bigint"),
    ),
    "activities": (
        CsvColumn("ActivityId", "activity_id", "bigint"),
        CsvColumn("StartTime", "start_time", "datetime"),
        CsvColumn("ActivityName", "activity_name", "string"),
        CsvColumn("ActivityType", "activity_type", "string"),
        CsvColumn("DurationMin", "duration_min", "double"),
        CsvColumn("VigorousIntensityMinutes", "vigorous_intensity_minutes", "bigint"),
        CsvColumn("Distance (m)", "distance_m", "double"),
    ),
}


def is_csv() -> Column:
    """Return whether the file name has the CSV extension (case-sensitive)."""
    return F.col("file_name").endswith(CSV_EXTENSION)


def table_name() -> Column:
    """Return the file's target table name, or null if it is not a CSV file."""
    return F.when(
        is_csv(), F.left("file_name", F.length("file_name") - len(CSV_EXTENSION))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add ``table_name``, ``column_count``, ``record_count`` and the first validation error in each file.

    ``reason`` is null for valid files and non-CSV files. The header is record 0.
    """
    widths = F.col("widths")
    record_no = F.col("record_no")
    expected = F.get(widths, 0)
    found = F.get(widths, record_no)
    error_position = F.array_position(
        F.transform(widths, lambda width: (width == 0) | (width != expected)), True
    )
    field_counts = F.transform(
        csv_text.split_records(F.col("file_text")), csv_text.field_count
    )
    is_blank = F.array_size(widths) == 0
    return (
        with_column_evaluated_once(files, "widths", F.when(is_csv(), field_counts))
        .withColumn(
            "record_no",
            F.when(is_blank, 0)
            .when(error_position > 0, error_position - 1)
            .cast("int"),
        )
        .withColumns(
            {
                "table_name": table_name(),
                "column_count": expected,
                "record_count": (F.array_size(widths) - 1).cast("bigint"),
                "reason": F.when(is_blank, "no_header")
                .when(found == 0, "bad_quote")
                .when(found > 0, "field_count"),
                "expected_fields": F.when(found > 0, expected),
                "found_fields": F.when(found > 0, found),
            }
        )
        .drop("widths")
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each distinct file's validation result, without its text. Chunked files get one combined result."""
    validated = validate_files(files).drop("file_text")
    if "records_before" not in files.columns:
        return validated.distinct()
    offset = F.col("records_before")
    is_invalid = F.col("reason").isNotNull()
    chunks = validated.withColumns(
        {
            "record_no": offset + F.col("record_no"),
            "weight": F.struct(is_invalid, -offset),
        }
    )
    merged = get_latest_per_key(
        chunks,
        [*FILE_KEY, "location"],
        ["weight"],
        F.max(offset + F.col("record_count")).alias("total"),
    )
    columns = validated.drop("location", "records_before").columns
    return merged.withColumn("record_count", F.col("total")).select(*columns).distinct()


def get_invalid_files(files: DataFrame) -> DataFrame:
    """Return each distinct invalid CSV file with its original text and first validation error."""
    invalid_files = validate_files(files.filter(is_csv())).filter(
        F.col("reason").isNotNull()
    )
    return invalid_files.select(*FILE_KEY, *ERROR_COLUMNS, "file_text").dropDuplicates(
        FILE_KEY
    )


def get_valid_files(files: DataFrame) -> DataFrame:
    """Return the CSV files that pass validation."""
    return (
        validate_files(files.filter(is_csv()))
        .filter(F.col("reason").isNull())
        .select(*files.columns)
    )


def get_latest_valid_files(files: DataFrame) -> DataFrame:
    """Return the latest valid file per account and file name, even if other files in its run are invalid."""
    return get_latest_per_key(
        get_valid_files(files), ["user_id", "file_name"], ["exported_at"]
    )


def select_files_by_key(files: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Return one copy of each file in ``file_keys``. Other files and duplicates are pruned before the shuffle."""
    return (
        apply_bloom_filter(files, file_keys, FILE_KEY)
        .dropDuplicates(FILE_KEY)
        .join(file_keys, FILE_KEY, "left_semi")
    )


def split_header_and_records(valid_files: DataFrame) -> DataFrame:
    """Replace the text of valid files with ``header`` (parsed header fields) and ``records`` (raw data records)."""
    lines = F.col("lines")
    return (
        with_column_evaluated_once(
            valid_files, "lines", csv_text.split_records(F.col("file_text"))
        )
        .withColumns(
            {
                "header": csv_text.split_fields(F.get(lines, 0)),
                "records": F.slice(lines, 2, F.size(lines)),
            }
        )
        .drop("lines", "file_text")
    )


def with_column_names(files: DataFrame) -> DataFrame:
    """Add ``cleaned_names`` from ``header``, and ``column_names``, which are also deduplicated case-insensitively."""
    cleaned = with_column_evaluated_once(
        files, "cleaned_names", F.transform("header", csv_text.clean_name)
    )
    return with_column_evaluated_once(
        cleaned, "column_names", csv_text.deduplicate_names(F.col("cleaned_names"))
    )


def extract_header_fields(files: DataFrame) -> DataFrame:
    """Return one row per header field in each account's latest valid files, with its target column name."""
    headers = get_valid_files(files).select(
        *FILE_KEY, csv_text.extract_header(F.col("file_text")).alias("file_text")
    )
    names = F.posexplode(F.arrays_zip("header", "cleaned_names", "column_names")).alias(
        "index", "names"
    )
    return (
        with_column_names(
            split_header_and_records(
                get_latest_per_key(headers, ["user_id", "file_name"], ["exported_at"])
            )
        )
        .select("user_id", "file_name", names)
        .select(
            "user_id",
            "file_name",
            (F.col("index") + 1).alias("column_no"),
            F.col("names.header").alias("source_name"),
            F.col("names.cleaned_names").alias("cleaned_name"),
            (F.col("names.column_names") != F.col("names.cleaned_names")).alias(
                "collides"
            ),
            F.col("names.column_names").alias("column_name"),
        )
    )


def with_column_profiles(files: DataFrame, names_col: str = "header") -> DataFrame:
    """Add ``profiles``: each column's position, name from ``names_col``, inferred type and cell counts.

    Expects the output of ``split_header_and_records``. All records are scanned in the task that holds
    the file, and each distinct cell value is type-checked once.
    """

    def build_profiles(rows: Column) -> Column:
        def get_non_empty_cells(_: Column, index: Column) -> Column:
            return F.array_remove(
                F.transform(rows, lambda fields: F.get(fields, index)), ""
            )

        def profile_column(non_empty_cells: Column, index: Column) -> Column:
            return F.struct(
                (index + 1).alias("column_no"),
                F.get(names_col, index).alias("name"),
                evaluate_once(
                    F.array_distinct(non_empty_cells), csv_text.detected_type
                ).alias("detected_type"),
                F.size(non_empty_cells).cast("bigint").alias("filled_cells"),
                (F.size(rows) - F.size(non_empty_cells))
                .cast("bigint")
                .alias("empty_cells"),
            )

        return F.transform(F.transform(names_col, get_non_empty_cells), profile_column)

    return with_column_evaluated_once(
        files,
        "profiles",
        evaluate_once(F.transform("records", csv_text.split_fields), build_profiles),
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's non-empty cells in each account's latest valid files."""
    profiled = with_column_profiles(
        split_header_and_records(get_latest_valid_files(files))
    )
    return profiled.select(
        "user_id", "file_name", F.inline("profiles")
    ).withColumnRenamed("name", "source_name")


def extract_record_cells(
    files: DataFrame, columns: Sequence[CsvColumn], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no`` and the raw values of ``columns`` in ``cells``.

    Expects the output of ``split_header_and_records``. Columns are resolved by exact header name, once
    per file. A missing column yields empty cells.
    """

    def select_cells(fields: Column) -> Column:
        return F.transform(
            "places", lambda index: default_if_null(F.get(fields, index), "")
        )

    header_names = F.lit([column.header for column in columns]).cast("array<string>")
    column_indices = F.transform(
        header_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    first_record_no = (
        F.col("records_before") + 1 if "records_before" in files.columns else F.lit(1)
    )
    indexed_files = files.withColumns(
        {"places": column_indices, "first_no": first_record_no}
    )
    records = indexed_files.select(
        *passthrough_cols,
        "places",
        "first_no",
        F.posexplode("records").alias("index", "text"),
    )
    cells = evaluate_once(csv_text.split_fields(F.col("text")), select_cells)
    record_no = (F.col("first_no") + F.col("index")).alias("record_no")
    return with_column_evaluated_once(records, "cells", cells).select(
        *passthrough_cols, record_no, "cells"
    )


def parse_typed_records(files: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Parse the output of ``split_header_and_records`` into typed rows.

    Missing columns and empty cells become null. Cells that cannot be parsed as their type also become
    null and are counted per record in ``unreadable_cells``.
    """
    lineage_cols = ["user_id", "record_no", "exported_at"]
    values = {
        f"value_{index}": csv_text.parse_cell(F.col("cells")[index], column.cell_type)
        for index, column in enumerate(columns)
    }
    parsed_count = F.size(
        F.array_remove(F.array(*[F.isnotnull(name) for name in values]), False)
    )
    return (
        extract_record_cells(files, columns, RUN_KEY)
        .withColumns(values)
        .select(
            *lineage_cols, *values, F.size(F.array_remove("cells", "")) - parsed_count
        )
        .toDF(*lineage_cols, *[column.name for column in columns], "unreadable_cells")
    )


def diff_daily_exports(files: DataFrame) -> DataFrame:
    """Return the days added, removed or revised between each account's two latest valid daily exports.

    Cells are compared as strings. If a date is duplicated within a file, its last record is used.
    """
    columns = DECLARED_TABLES["daily_stats"]
    daily_files = files.filter(F.col("file_name") == f"daily_stats{CSV_EXTENSION}")
    hot_keys = HotKeys.find(daily_files, "user_id", "exported_at")
    user_window = Window.partitionBy("user_id")
    latest_two = (
        get_top_n_distinct(
            get_valid_files(daily_files), hot_keys, [F.desc("exported_at")], 2, "place"
        )
        .withColumns(
            {
                "old_run": F.min("exported_at").over(user_window),
                "new_run": F.max("exported_at").over(user_window),
            }
        )
        .filter(F.col("old_run") < F.col("new_run"))
    )

    def get_last_record(run_col: str) -> Column:
        return F.max_by(
            "cells", F.when(F.col("exported_at") == F.col(run_col), F.col("record_no"))
        )

    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",",
        *[F.when(old[i] != new[i], column.header) for i, column in enumerate(columns)],
    )
    return (
        extract_record_cells(
            split_header_and_records(latest_two),
            columns,
            [*RUN_KEY, "old_run", "new_run"],
        )
        .withColumn("stat_date", csv_text.parse_cell(F.col("cells")[0], "date"))
        .filter(F.col("stat_date").isNotNull())
        .groupBy("user_id", "stat_date", "old_run", "new_run")
        .agg(
            get_last_record("old_run").alias("old"),
            get_last_record("new_run").alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "user_id",
            "stat_date",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("revised")
            .alias("change_kind"),
            F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            "old_run",
            "new_run",
        )
    )
