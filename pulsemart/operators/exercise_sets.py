"""Flatten, aggregate and reconcile the exercise sets nested in strength activities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.json_text import compact_array
from pulsemart.functions.numbers import zero_if_null, total
from pulsemart.functions.text import contains_any
from pulsemart.operators.activities import (
    deduplicate_activities,
    get_latest_activities,
    latest_first_order,
)
from pulsemart.operators.rows import get_top_n_per_key

# An activity is classified as strength training if its type contains any of these keywords.
STRENGTH_KEYWORDS = ("strength", "training")


def latest_strength_sets(activities: DataFrame, search_limit: int = 20) -> DataFrame:
    """Return the sets of each account's latest strength activity among its ``search_limit`` latest activities.

    An activity without sets yields one row with ``set_no`` 0.
    """
    is_strength = contains_any(F.lower("activity_type"), STRENGTH_KEYWORDS)
    extra_columns = [
        is_strength.alias("is_strength"),
        F.when(is_strength, F.col("exercise_sets")).alias("exercise_sets"),
    ]
    candidates = get_latest_activities(
        activities, search_limit, "list_rank", *extra_columns
    ).filter("is_strength")
    return (
        get_top_n_per_key(candidates, ["user_id"], latest_first_order(), 1, "place")
        .select(
            "user_id",
            "activity_id",
            "list_rank",
            F.posexplode_outer("exercise_sets").alias("index", "done"),
        )
        .select(
            "user_id",
            zero_if_null(F.col("index") + 1).alias("set_no"),
            "activity_id",
            "list_rank",
            *[
                f"done.{name}"
                for name in ("category", "set_count", "reps", "max_weight_g")
            ],
        )
    )


def summarize_by_category(activities: DataFrame) -> DataFrame:
    """Aggregate sets, repetitions, volume and maximum weight per account and exercise category."""
    activities_with_sets = activities.filter(F.array_size("exercise_sets") > 0)
    # Count each activity only at a category's first occurrence in its array to avoid the shuffle of a distinct count.
    categories = F.transform(
        "sets", lambda exercise_set: F.array(exercise_set["category"])
    )
    is_first_occurrence = (
        F.array_position(categories, F.array("done.category")) == F.col("index") + 1
    )
    return (
        deduplicate_activities(
            activities_with_sets,
            "user_id",
            "start_time",
            compact_array(F.col("exercise_sets")).alias("sets"),
        )
        .select("*", F.posexplode("sets").alias("index", "done"))
        .select(
            "user_id",
            "start_time",
            "done.*",
            is_first_occurrence.alias("is_first_mention"),
        )
        .groupBy("user_id", "category")
        .agg(
            F.count_if("is_first_mention").alias("activity_count"),
            total("set_count").alias("total_sets"),
            total("reps").alias("total_reps"),
            (total("volume_g") / 1000).alias("total_volume_kg"),
            (F.max("max_weight_g") / 1000).alias("max_weight_kg"),
            F.max("start_time").alias("last_done"),
        )
    )


def find_total_mismatches(activities: DataFrame) -> DataFrame:
    """Return activities whose reported set or repetition totals differ from the sums of their nested sets."""

    def sum_set_field(field: str) -> Column:
        values = F.col("exercise_sets")[field]
        return zero_if_null(
            F.aggregate(
                values,
                F.lit(0).cast("bigint"),
                lambda acc, value: acc + zero_if_null(value),
            )
        )

    return (
        activities.select(
            "activity_id",
            "user_id",
            "total_sets",
            sum_set_field("set_count").alias("summed_sets"),
            "total_reps",
            sum_set_field("reps").alias("summed_reps"),
        )
        .withColumns(
            {
                f"{name}_differ": zero_if_null(f"total_{name}")
                != F.col(f"summed_{name}")
                for name in ("sets", "reps")
            }
        )
        .filter(F.col("sets_differ") | F.col("reps_differ"))
        .distinct()
    )
