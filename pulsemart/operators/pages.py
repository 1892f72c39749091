"""Flatten fetched JSON pages of the activity list and prepare upserts for the activity store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import parse_time
from pulsemart.functions.json_text import parse_if_valid
from pulsemart.functions.numbers import zero_if_null
from pulsemart.operators.rows import get_latest_per_key, with_column_evaluated_once
from pulsemart.operators.training import HEART_RATE_ZONES
from pulsemart.sources.payloads import ACTIVITY_PAGE_SCHEMA

# Sort key for the versions of an activity; the latest version sorts last.
VERSION_ORDER = ["fetched_at", "page_id", "place"]

_PAGE_COLUMNS = ["page_id", "user_id", "fetched_at"]
_EXERCISE_SETS_SCHEMA = "array<struct<category string, set_count bigint, reps bigint, volume_g double, max_weight_g double>>"


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode each page into one flat row per item, with its 1-based position in ``place``.

    ``problem`` flags invalid rows: an item without an id, or an entire page that is not a JSON
    array. ``is_first_on_page`` is true for the first occurrence of an activity on each page.
    """
    items = F.col("items")
    activity_id = F.col("item.activityId")
    problem = F.when(F.col("index").isNull(), "unreadable_page").when(
        zero_if_null(activity_id) == 0, "no_activity_id"
    )
    return (
        with_column_evaluated_once(
            pages, "items", parse_if_valid(F.col("body"), ACTIVITY_PAGE_SCHEMA)["value"]
        )
        .filter(items.isNull() | (F.size(items) > 0))
        .withColumn("ids", items["activityId"])
        .select(*_PAGE_COLUMNS, "ids", F.posexplode_outer(items).alias("index", "item"))
        .select(
            *_PAGE_COLUMNS,
            (F.col("index") + 1).alias("place"),
            problem.alias("problem"),
            (F.array_position("ids", activity_id) == F.col("index") + 1).alias(
                "is_first_on_page"
            ),
            *_flatten_activity(F.col("item")),
        )
    )


def get_latest_versions(items: DataFrame, *columns: str) -> DataFrame:
    """Return one row per activity, with ``user_id``, ``fetched_at`` and ``columns`` all from its latest version."""
    valid_items = items.filter(F.col("problem").isNull()).select(
        "activity_id", "user_id", *columns, *VERSION_ORDER
    )
    return get_latest_per_key(valid_items, ["activity_id"], VERSION_ORDER).drop(
        "page_id", "place"
    )


def build_fetch_records(items: DataFrame, *columns: str) -> DataFrame:
    """Convert each valid item to a single-fetch history record with ``columns`` and the ``VERSION_ORDER`` columns."""
    return items.filter(F.col("problem").isNull()).select(
        "activity_id",
        "user_id",
        *columns,
        *VERSION_ORDER,
        *[
            F.col("fetched_at").alias(f"{prefix}_fetched_at")
            for prefix in ("first", "last")
        ],
        F.col("is_first_on_page").cast("bigint").alias("page_count"),
    )


def merge_fetch_histories(histories: DataFrame) -> DataFrame:
    """Merge histories from distinct pages into each activity's latest version, fetch time range and page count."""
    aggregations = {
        "first_fetched_at": F.min,
        "last_fetched_at": F.max,
        "page_count": F.sum,
    }
    latest_version = F.max_by(
        F.struct(*histories.drop("activity_id", *aggregations).columns),
        F.struct(*VERSION_ORDER),
    )
    merged = histories.groupBy("activity_id").agg(
        latest_version.alias("version"),
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()],
    )
    return merged.select("activity_id", "version.*", *aggregations)


def get_fetched_versions(pages: DataFrame, stored_columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each fetched activity, limited to the ``stored_columns`` that pages provide."""
    items = explode_page_items(pages)
    shared_columns = [
        name
        for name in stored_columns
        if name in items.columns and name not in ("activity_id", "user_id")
    ]
    return get_latest_versions(items, *shared_columns).withColumnRenamed(
        "fetched_at", "synced_at"
    )


def activity_changes(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the row to upsert and its ``outcome`` for each activity from ``get_fetched_versions``.

    'inserted' and 'updated' rows take all fetched values, including nulls; columns that pages do not provide
    keep their stored values. A stored row synced after the fetch is left unchanged and marked 'stale'.
    """
    is_stale = F.col("new.synced_at") < F.col("old.synced_at")

    def merge_column(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        return (
            F.when(is_stale, old).otherwise(new) if name in fetched.columns else old
        ).alias(name)

    outcome = F.when(is_stale, "stale").when(~is_stale, "updated").otherwise("inserted")
    return (
        fetched.alias("new")
        .join(
            stored.alias("old"),
            F.col("new.activity_id") == F.col("old.activity_id"),
            "left",
        )
        .select(*map(merge_column, stored.columns), outcome.alias("outcome"))
    )


def _flatten_activity(item: Column) -> list[Column]:
    activity_type = item["activityType"]
    exercise_sets = item["summarizedExerciseSets"]
    columns = {
        "activity_id": item["activityId"],
        "start_time": parse_time(item["startTimeLocal"]),
        "activity_name": item["activityName"],
        "activity_type": activity_type["typeKey"],
        "parent_type_id": F.coalesce(
            activity_type["parentTypeId"], activity_type["typeId"]
        ),
        "duration_min": item["duration"] / 60,
        "distance_m": item["distance"],
        "calories": item["calories"],
        "average_hr": item["averageHR"],
        "vigorous_intensity_minutes": item["vigorousIntensityMinutes"],
        "moderate_intensity_minutes": item["moderateIntensityMinutes"],
        **{
            column: item[f"hrTimeInZone_{zone}"]
            for zone, column in HEART_RATE_ZONES.items()
        },
        "total_sets": item["totalSets"],
        "total_reps": item["totalReps"],
        "exercise_sets": exercise_sets.cast(_EXERCISE_SETS_SCHEMA),
        "exercise_count": zero_if_null(F.array_size(exercise_sets)),
    }
    return [value.alias(name) for name, value in columns.items()]
