"""Aggregate activities over the activity type hierarchy."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import date_of, in_date_range
from pulsemart.functions.numbers import zero_if_null, total
from pulsemart.operators.activities import deduplicate_activities, get_timed_activities
from pulsemart.operators.skew import broadcast_if_small
from pulsemart.sources.folders import written


def aggregate_daily_by_parent(
    activities: DataFrame, activity_types: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate duration and distance by account, day and direct parent type. A root type is its own parent."""
    types_df = broadcast_if_small(activity_types)
    parents_df = types_df.select(
        F.col("type_id").alias("parent_type_id"), F.col("type_key").alias("parent_key")
    )
    parent_type = F.coalesce("parent_key", "type_key", F.lit("unknown"))
    in_range_df = activities.filter(
        in_date_range(F.col("start_time"), start_date, end_date)
    )
    return (
        get_timed_activities(
            in_range_df,
            F.lower("activity_type").alias("kind"),
            "duration_min",
            "distance_m",
        )
        .join(types_df, F.col("kind") == F.col("type_key"), "left")
        .join(parents_df, "parent_type_id", "left")
        .groupBy(
            "user_id",
            date_of("start_time").alias("activity_date"),
            parent_type.alias("parent_type"),
        )
        .agg(
            F.count("*").alias("activity_count"),
            total(F.col("duration_min") * 60).alias("duration_seconds"),
            total("distance_m").alias("distance_m"),
        )
    )


def build_ancestor_closure(activity_types: DataFrame) -> DataFrame:
    """Build the reflexive transitive closure of the hierarchy: type_id, ancestor_id and the minimum steps between them.

    Each iteration self-joins the known paths, doubling the maximum path length. Depth is unbounded,
    and the loop also terminates on cycles because they eventually yield no new paths.
    """
    self_and_parent = F.posexplode(
        F.array("type_id", F.nullif("parent_type_id", "type_id"))
    )
    paths_df = activity_types.select(
        "type_id", self_and_parent.alias("steps", "ancestor_id")
    ).dropna()
    max_steps = 1
    while True:
        next_hops_df = paths_df.select(
            F.col("type_id").alias("ancestor_id"),
            F.col("ancestor_id").alias("further"),
            F.col("steps").alias("more"),
        )
        extended_paths_df = (
            paths_df.join(next_hops_df, "ancestor_id")
            .groupBy("type_id", F.col("further").alias("ancestor_id"))
            .agg(F.min(F.col("steps") + F.col("more")).alias("steps"))
        )
        paths_df = written(extended_paths_df, "ancestry")
        max_steps = 2 * max_steps
        if paths_df.filter(F.col("steps") == max_steps).isEmpty():
            return paths_df


def roll_up_subtrees(activity_types: DataFrame, activities: DataFrame) -> DataFrame:
    """Return every type with its root, its depth and the activity, minute and account totals of its subtree.

    A type is a root if its parent is null, not in the table, or itself. Types that lead into a cycle have no root.
    """
    closure_df = build_ancestor_closure(activity_types)
    type_ids_df = activity_types.select(F.col("type_id").alias("listed_id"))
    has_parent = (F.col("parent_type_id") == F.col("listed_id")) & (
        F.col("listed_id") != F.col("type_id")
    )
    roots_df = activity_types.join(type_ids_df, has_parent, "left_anti").select(
        F.col("type_id").alias("ancestor_id"), F.col("type_key").alias("root_key")
    )
    root_depths_df = closure_df.join(roots_df, "ancestor_id").select(
        "type_id", "root_key", F.col("steps").alias("tree_depth")
    )

    subtree_totals_df = (
        deduplicate_activities(
            activities,
            "user_id",
            F.lower("activity_type").alias("type_key"),
            "duration_min",
        )
        .groupBy("type_key", "user_id")
        .agg(F.count("*").alias("activities"), total("duration_min").alias("minutes"))
        .join(
            broadcast_if_small(
                activity_types.select("type_key", "type_id").join(closure_df, "type_id")
            ),
            "type_key",
        )
        .groupBy(F.col("ancestor_id").alias("type_id"))
        .agg(
            F.sum(F.when(F.col("steps") == 0, F.col("activities"))).alias(
                "own_activities"
            ),
            F.sum("activities").alias("subtree_activities"),
            F.sum("minutes").alias("subtree_minutes"),
            F.count_distinct("user_id").alias("subtree_accounts"),
        )
    )
    return (
        activity_types.join(root_depths_df, "type_id", "left")
        .join(subtree_totals_df, "type_id", "left")
        .select(
            "type_id",
            "type_key",
            "root_key",
            "tree_depth",
            *[zero_if_null(name).alias(name) for name in subtree_totals_df.columns[1:]]
        )
    )
