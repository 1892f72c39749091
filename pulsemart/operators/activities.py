"""Activity list transformations: latest activities, pagination, overviews, UTC start times and download manifests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    date_of,
    in_date_range,
    format_timestamp,
    whole_seconds_between,
)
from pulsemart.functions.numbers import zero_if_null, round_half_away
from pulsemart.functions.text import default_if_null
from pulsemart.functions.zones import iana_zone, to_utc
from pulsemart.operators.skew import (
    HotKeys,
    Running,
    distinct_by_key,
    get_top_n_distinct,
    salted_join,
    with_running_aggregates,
)

# Supported activity download formats, mapped to their file extensions.
DOWNLOAD_FORMATS = {"GPX": "gpx", "TCX": "tcx", "ORIGINAL": "zip", "CSV": "csv"}


def find_hot_keys(activities: DataFrame, column: str = "user_id") -> HotKeys:
    """Find the values of ``column`` (accounts by default) that have too many activities for a single task."""
    return HotKeys.find(activities, column, "activity_id")


def deduplicate_activities(
    activities: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Return one row per activity with its ID, ``key`` and ``columns``, partitioned for grouping by ``key``.

    Redelivered rows are exact duplicates, so comparing only the selected columns is enough to remove them.
    """
    return distinct_by_key(
        activities.select("activity_id", key, *columns), find_hot_keys(activities, key)
    )


def get_timed_activities(activities: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct activities that have a start time, with ``user_id``, ``start_time`` and ``columns``."""
    return deduplicate_activities(
        activities.filter(F.col("start_time").isNotNull()),
        "user_id",
        "start_time",
        *columns,
    )


def latest_first_order() -> list[Column]:
    """Return the sort order for activity lists: start time descending, nulls last."""
    return [F.desc_nulls_last("start_time"), F.desc("activity_id")]


def get_latest_activities(
    activities: DataFrame, limit: int, rank_column: str, *columns: Column | str
) -> DataFrame:
    """Return each account's latest ``limit`` distinct activities, with their rank in ``rank_column``."""
    selected_df = activities.select("activity_id", "user_id", "start_time", *columns)
    return get_top_n_distinct(
        selected_df, find_hot_keys(activities), latest_first_order(), limit, rank_column
    )


def last_activity_agg(*columns: str) -> Column:
    """Aggregate to a struct of ``start_time``, ``activity_id`` and ``columns`` for the latest timed activity."""
    return F.max(
        F.when(
            F.col("start_time").isNotNull(),
            F.struct("start_time", "activity_id", *columns),
        )
    )


def build_recent_cards(activities: DataFrame, limit: int = 5) -> DataFrame:
    """Return each account's latest activities in display units, with defaults for null values."""
    display_columns = [
        "activity_name",
        "activity_type",
        "duration_min",
        "distance_m",
        "calories",
        "average_hr",
    ]
    activity_name = default_if_null("activity_name", "Unknown Activity")
    activity_type = default_if_null("activity_type", "Unknown")
    return get_latest_activities(activities, limit, "card_no", *display_columns).select(
        "user_id",
        "card_no",
        "activity_id",
        F.concat(activity_name, F.lit(" ("), activity_type, F.lit(")")).alias("title"),
        default_if_null(date_of("start_time").cast("string"), "Unknown").alias(
            "date_text"
        ),
        round_half_away(zero_if_null("duration_min"), 1).alias("duration_min"),
        round_half_away(zero_if_null("distance_m") / 1000, 2).alias("distance_km"),
        zero_if_null("calories").alias("calories"),
        zero_if_null("average_hr").alias("average_hr"),
    )


def paginate_activities(activities: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each account's full activity list, latest first, into pages that can be served by offset."""
    numbered_df = with_running_aggregates(
        activities.select("activity_id", "user_id", "start_time"),
        ["user_id"],
        latest_first_order(),
        {"place": Running.count()},
        find_hot_keys(activities),
    )
    row_index = F.col("place") - 1
    own_page_offset = row_index - row_index % page_size
    # Also emit each page's first activity to the previous page, as a lookahead row for computing ``has_more``.
    page_offsets = F.when(
        (row_index == own_page_offset) & (row_index > 0),
        F.array(own_page_offset, own_page_offset - page_size),
    ).otherwise(F.array(own_page_offset))
    is_on_page = own_page_offset == F.col("page_offset")
    start_time = F.when(is_on_page, F.col("start_time"))
    page_items = F.sort_array(
        F.collect_list(F.when(is_on_page, F.struct("place", "activity_id")))
    )
    return (
        numbered_df.withColumn("page_offset", F.explode(page_offsets))
        .groupBy("user_id", "page_offset")
        .agg(
            F.count_if(is_on_page).cast("int").alias("item_count"),
            page_items["activity_id"].alias("activity_ids"),
            F.max(start_time).alias("newest_start"),
            F.min(start_time).alias("oldest_start"),
            F.bool_or(~is_on_page).alias("has_more"),
        )
    )


def build_account_overview(
    accounts: DataFrame, activities: DataFrame, gear: DataFrame
) -> DataFrame:
    """Summarize each account's activity count, latest activity, active gear count and oldest active gear."""
    activity_stats_df = (
        deduplicate_activities(
            activities, "user_id", "start_time", "activity_name", "activity_type"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("activity_count"),
            last_activity_agg("activity_name", "activity_type").alias("last"),
        )
    )
    gear_stats_df = (
        gear.filter(F.col("gear_status_name") == "active")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_gear_count"),
            F.min(F.struct("created_at", "gear_uuid")).alias("first_gear"),
        )
    )
    return (
        accounts.join(activity_stats_df, "user_id", "left")
        .join(gear_stats_df, "user_id", "left")
        .select(
            "user_id",
            zero_if_null("activity_count").alias("activity_count"),
            *[
                F.col(f"last.{name}").alias(f"last_{name}")
                for name in (
                    "activity_id",
                    "start_time",
                    "activity_name",
                    "activity_type",
                )
            ],
            zero_if_null("active_gear_count").alias("active_gear_count"),
            F.col("first_gear.gear_uuid").alias("active_gear_uuid"),
        )
    )


def convert_starts_to_utc(activities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Convert each activity's start time to UTC using its account's time zone, and compute the sync delay.

    There is no default time zone: the derived columns are null if the zone is unknown.
    """
    zones_df = accounts.select("user_id", iana_zone("time_zone").alias("zone"))
    timestamps_df = activities.select(
        "activity_id", "user_id", "start_time", "synced_at"
    )
    start_utc = F.col("start_utc")
    return (
        salted_join(
            timestamps_df, zones_df, ["user_id"], "left", find_hot_keys(activities)
        )
        .withColumn("start_utc", to_utc(F.col("start_time"), F.col("zone")))
        .select(
            "activity_id",
            "user_id",
            start_utc,
            (whole_seconds_between(start_utc, F.col("start_time")) / 60)
            .cast("int")
            .alias("utc_offset_minutes"),
            whole_seconds_between(start_utc, F.col("synced_at")).alias(
                "sync_delay_seconds"
            ),
        )
    )


def build_file_manifest(
    activities: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """List the files to download for the activities in a date range, one row per activity and format."""
    filtered_df = activities.filter(
        in_date_range(F.col("start_time"), start_date, end_date)
        & (F.col("activity_id") != 0)
    )
    extension_map = F.create_map(
        *[F.lit(text) for pair in DOWNLOAD_FORMATS.items() for text in pair]
    )
    timestamp_prefix = F.translate(format_timestamp(F.col("start_time")), ":", "-")
    return (
        filtered_df.select("activity_id", "user_id", "start_time", "activity_name")
        .distinct()
        .select("*", F.explode(extension_map).alias("file_format", "ending"))
        .select(
            "activity_id",
            "file_format",
            "user_id",
            default_if_null("activity_name", "Unknown").alias("activity_name"),
            F.concat(
                timestamp_prefix,
                F.lit("_"),
                "activity_id",
                F.lit("_ACTIVITY."),
                "ending",
            ).alias("file_name"),
        )
    )
