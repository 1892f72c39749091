"""Status and progress of the user-defined goals in the ``user_goals`` table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import start_of_week, timestamp_literal
from pulsemart.functions.numbers import zero_if_null, round_half_away
from pulsemart.operators.activities import find_hot_keys
from pulsemart.operators.goals import MATCH_FIELDS, MEASURES, get_measure_amount
from pulsemart.operators.rows import get_top_n_per_key
from pulsemart.operators.skew import (
    HotKeys,
    Running,
    salted_join,
    with_running_aggregates,
)

# Wildcard field and text for goals that match every activity.
_ANY_FIELD, _ALL_TEXTS = "*", "*"
_RULE_KEY = ["user_id", "measure_kind", "field"]


def get_goal_status(as_of: date) -> Column:
    """Return 'future', 'past' or 'active'. A goal's start and end dates are both inclusive."""
    return (
        F.when(F.col("starts_on") > as_of, "future")
        .when(F.col("ends_on") < as_of, "past")
        .otherwise("active")
    )


def list_by_status(user_goals: DataFrame, as_of: date) -> DataFrame:
    """Return every goal with its status, numbered per account and status by descending start date."""
    goals = user_goals.select("goal_id", "user_id", "goal_name", "starts_on", "ends_on")
    numbered = with_running_aggregates(
        goals.withColumn("status", get_goal_status(as_of)),
        ["user_id", "status"],
        [F.desc("starts_on"), F.asc("goal_id")],
        {"list_no": Running.count()},
        HotKeys.find(user_goals, "user_id", "goal_id"),
    )
    return numbered.select(
        "goal_id",
        "user_id",
        "goal_name",
        "status",
        F.col("list_no").cast("int"),
        F.when(F.col("status") == "active", F.datediff("ends_on", F.lit(as_of))).alias(
            "days_left"
        ),
    )


def compute_user_goal_progress(
    user_goals: DataFrame, activities: DataFrame, as_of: date
) -> DataFrame:
    """Compute the current week's progress for every active goal with a supported measure.

    Goals are never joined to individual activities. Activities are pre-aggregated by name and by type,
    and each goal looks up the sum for its match text; a negated goal sums all other texts. That sum is
    built from the largest amount and the remainder, because subtracting a dominant amount from the
    total would cause catastrophic cancellation.
    """
    weekly_activities = activities.filter(
        F.col("start_time") >= timestamp_literal(start_of_week(as_of))
    )
    goals = _get_active_rules(user_goals, as_of)
    amounts_by_text = _aggregate_amounts_by_text(weekly_activities)
    is_negated = F.col("is_negated")
    negated_rules = goals.filter(is_negated).select(*_RULE_KEY).distinct()
    activity_hot_keys = find_hot_keys(weekly_activities)
    summaries = _summarize_rule_amounts(
        salted_join(
            amounts_by_text,
            negated_rules,
            ["user_id", "field"],
            "inner",
            activity_hot_keys,
        ),
        activity_hot_keys,
    )

    matched_amount = zero_if_null(_select_by_measure_kind("amount"))
    remainder = zero_if_null("rest")
    unmatched_amount = F.when(
        F.col("largest.text") != F.col("text"),
        F.col("largest.amount") + (remainder - matched_amount),
    )
    progress = F.when(is_negated, unmatched_amount.otherwise(remainder)).otherwise(
        matched_amount
    )
    last_unmatched_time = F.array_max(
        F.filter("latest_texts", lambda entry: entry["text"] != F.col("text"))["last"]
    )
    goal_hot_keys = HotKeys.find(user_goals, "user_id", "goal_id")
    goals_with_amounts = salted_join(
        goals, amounts_by_text, ["user_id", "field", "text"], "left", goal_hot_keys
    )
    return salted_join(
        goals_with_amounts, summaries, _RULE_KEY, "left", goal_hot_keys
    ).select(
        "goal_id",
        "user_id",
        progress.alias("progress"),
        "weekly_target",
        F.when(is_negated, last_unmatched_time)
        .otherwise(_select_by_measure_kind("last"))
        .alias("last_recorded"),
        round_half_away(F.try_divide(progress, "weekly_target"), 4).alias("percentage"),
    )


def _get_active_rules(user_goals: DataFrame, as_of: date) -> DataFrame:
    """Return active goals with their ``field`` and ``text`` join keys; ``field`` is null if nothing can match."""
    matches_all = F.col("match_field").isNull()
    field = F.when(matches_all, _ANY_FIELD).when(
        F.col("match_field").isin(*MATCH_FIELDS) & F.col("match_text").isNotNull(),
        F.col("match_field"),
    )
    return user_goals.filter(
        (get_goal_status(as_of) == "active") & F.col("measure_kind").isin(*MEASURES)
    ).withColumns(
        {
            "field": field,
            "text": F.when(matches_all, _ALL_TEXTS).otherwise(F.lower("match_text")),
            "is_negated": F.col("is_negated") & ~matches_all,
        }
    )


def _aggregate_amounts_by_text(activities: DataFrame) -> DataFrame:
    """Aggregate ``<measure>_amount`` and ``<measure>_last`` for every measure by account, field and text."""
    field_texts = [
        (_ANY_FIELD, F.lit(_ALL_TEXTS)),
        *[(field, F.lower(column)) for field, column in MATCH_FIELDS.items()],
    ]
    match_keys = [
        F.struct(F.lit(field).alias("field"), text.alias("text"))
        for field, text in field_texts
    ]
    amounts = {measure: get_measure_amount(measure) for measure in MEASURES}
    return (
        activities.select("*", F.inline(F.array(*match_keys)))
        .filter(F.col("text").isNotNull())
        .groupBy("user_id", "field", "text")
        .agg(
            *[
                F.sum(amount).alias(f"{name}_amount")
                for name, amount in amounts.items()
            ],
            *[
                F.max(F.when(amount > 0, F.col("start_time"))).alias(f"{name}_last")
                for name, amount in amounts.items()
            ],
        )
    )


def _summarize_rule_amounts(rule_amounts: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each rule's text with the ``largest`` amount, the sum of the ``rest``, and its two most recent texts.

    Two are enough because a negated goal excludes only one text.
    """
    text_stats = rule_amounts.select(
        *_RULE_KEY,
        "text",
        zero_if_null(_select_by_measure_kind("amount")),
        _select_by_measure_kind("last"),
    )
    text_stats = text_stats.toDF(*_RULE_KEY, "text", "amount", "last")
    largest = text_stats.groupBy(*_RULE_KEY).agg(
        F.max(F.struct("amount", "text")).alias("largest")
    )
    amounts = (
        salted_join(text_stats, largest, _RULE_KEY, "inner", hot_keys)
        .groupBy(*_RULE_KEY, "largest")
        .agg(
            F.sum(
                F.when(F.col("text") != F.col("largest.text"), F.col("amount"))
            ).alias("rest")
        )
    )
    latest = get_top_n_per_key(
        text_stats, _RULE_KEY, [F.desc("last"), F.asc("text")], 2, "place"
    ).groupBy(*_RULE_KEY)
    return amounts.join(
        latest.agg(F.collect_list(F.struct("text", "last")).alias("latest_texts")),
        _RULE_KEY,
    )


def _select_by_measure_kind(suffix: str) -> Column:
    """Select ``<measure>_<suffix>`` for each row's ``measure_kind``, where ``suffix`` is 'amount' or 'last'."""
    return F.coalesce(
        *[
            F.when(F.col("measure_kind") == name, F.col(f"{name}_{suffix}"))
            for name in MEASURES
        ]
    )
