"""Expanded totals and upload payloads for planned workouts. Neither operator shuffles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.workout_trees import step_totals, build_upload_payload
from pulsemart.operators.rows import with_column_evaluated_once


def compute_expanded_totals(workouts: DataFrame) -> DataFrame:
    """Compute the step count, planned time and distance of each parseable workout, with repeat groups expanded."""
    totals_df = with_column_evaluated_once(
        workouts, "totals", step_totals(F.col("body"))
    )
    return totals_df.filter(F.col("totals").isNotNull()).select(
        "workout_id", "user_id", "totals.*"
    )


def prepare_for_upload(workouts: DataFrame, now: datetime) -> DataFrame:
    """Build each workout's upload payload, timestamped ``now``; ``body`` is null if it was not a JSON object.

    Removes the workout and owner ids and every ``stepId`` inside the segments. All other fields are kept.
    """
    payload = build_upload_payload(
        F.col("body"), f"{now:%Y-%m-%d %H:%M:%S}", f"{now:%Y-%m-%dT%H:%M:%S}.0"
    )
    return workouts.select("workout_id", "user_id", payload.alias("copy")).select(
        "workout_id", "user_id", "copy.*"
    )
