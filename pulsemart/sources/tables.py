"""Schemas and readers for the input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.sources.folders import join_path

SCHEMAS = {
    "accounts": """
        user_id bigint, full_name string, unit_system string, time_zone string, birth_date date, joined_on date""",
    "daily_stats": """
        user_id bigint, stat_date date, vo2_max double, body_fat double, resting_heart_rate bigint,
        youth_bonus double, average_stress bigint, sleep_score bigint, total_steps bigint, step_goal bigint,
        total_kilocalories bigint, total_distance_m bigint, endurance_score bigint, threshold_heart_rate bigint,
        synced_at timestamp_ntz""",
    "activities": """
        activity_id bigint, user_id bigint, start_time timestamp_ntz, activity_name string, activity_type string,
        duration_min double, vigorous_intensity_minutes bigint, moderate_intensity_minutes bigint,
        distance_m double, calories double, average_hr double, hr_zone_1_s bigint, hr_zone_2_s bigint,
        hr_zone_3_s bigint, hr_zone_4_s bigint, hr_zone_5_s bigint, total_sets bigint, total_reps bigint,
        exercise_sets array<struct<category:string, set_count:bigint, reps:bigint, volume_g:double,
                                   max_weight_g:double>>,
        gear_uuid string, device_id bigint, synced_at timestamp_ntz""",
    "activity_types": "type_id bigint, type_key string, parent_type_id bigint, is_hidden boolean",
    "devices": """
        device_id bigint, user_id bigint, display_name string, product_display_name string,
        software_version string, registered_at timestamp_ntz""",
    "gear": """
        gear_uuid string, user_id bigint, display_name string, gear_type string, gear_status_name string,
        created_at timestamp_ntz""",
    "user_goals": """
        goal_id bigint, user_id bigint, goal_name string, match_field string, match_text string,
        is_negated boolean, measure_kind string, weekly_target double, starts_on date, ends_on date""",
    "export_files": "user_id bigint, exported_at timestamp_ntz, file_name string, file_text string",
    "activity_pages": "page_id bigint, user_id bigint, fetched_at timestamp_ntz, body string",
    "api_calls": """
        call_id bigint, user_id bigint, endpoint string, calendar_date date, device_id bigint, plan_id bigint,
        called_at timestamp_ntz, status_code int, error_text string, payload string""",
    "health_dumps": "dump_id bigint, user_id bigint, dumped_at timestamp_ntz, body string",
    "workouts": "workout_id bigint, user_id bigint, body string",
}

# Tables in which each row holds an entire file or document.
_DOCUMENT_TABLES = {"export_files", "activity_pages", "api_calls", "health_dumps"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )
    return repartition_for_parsing(df) if name in _DOCUMENT_TABLES else df


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise return it unchanged.

    CSV and JSON text compresses so well that a few megabytes of Parquet can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir`` and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))
