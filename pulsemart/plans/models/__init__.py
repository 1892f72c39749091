"""Model training plans. Each model is saved to ``out_dir`` with its predictions and evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemart.models import (
    cardio_forecast,
    habit_clusters,
    sleep_estimates,
    type_suggestions,
)
from pulsemart.plans.defaults import AS_OF, get_output_store
from pulsemart.sources.tables import read_table


def cardio_goal_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Predict the midweek probability of reaching the Cardio goal for the last six completed weeks.

    Intended for reminding users who are likely to miss the goal. These weeks are held out from training, so they
    also serve as the evaluation set.
    """
    activities = read_table(spark, data_dir, "activities")
    return cardio_forecast.train_and_evaluate(
        activities, get_output_store(spark, out_dir), as_of
    )


def activity_type_suggestions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Predict the most likely type of unlabeled and recent activities so that type-based goals can count them.

    The last six weeks are held out from training; their labeled activities form the evaluation set.
    """
    activities = read_table(spark, data_dir, "activities")
    return type_suggestions.train_and_evaluate(
        activities, get_output_store(spark, out_dir), as_of
    )


def sleep_score_estimates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Estimate a sleep score for every day of the current KPI period, for imputing missing nights.

    The period is held out from training; its scored nights are used to evaluate the model against a baseline of
    the account's typical score.
    """
    daily_stats = read_table(spark, data_dir, "daily_stats")
    return sleep_estimates.train_and_evaluate(
        daily_stats, get_output_store(spark, out_dir), as_of
    )


def training_habit_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group accounts into up to five clusters by their mix of sports, to inform the design of goal sets.

    Returns one row per account with at least ten activities. Cluster IDs are arbitrary.
    """
    return habit_clusters.train_and_evaluate(
        read_table(spark, data_dir, "activities"), get_output_store(spark, out_dir)
    )
