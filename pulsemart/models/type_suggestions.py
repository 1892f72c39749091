"""Suggest a type for untyped activities based on their measurements, never on their name.

Measurements are discretized into fixed bands, including one for missing values, and a naive Bayes model
counts how often each type falls into each band. These counts come from one aggregation and are the entire model.
Types are free text, so the counts are stored as a table and joined to the distinct band combinations for scoring.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import date_of, timestamp_literal
from pulsemart.functions.numbers import zero_if_null, total
from pulsemart.models import registry
from pulsemart.operators.metrics import Periods
from pulsemart.operators.skew import broadcast_if_small
from pulsemart.sources.folders import written
from pulsemart.sources.store import Store

NAME = "activity_type_suggestions"
BAND_COUNTS_TABLE = "activity_type_band_counts"
UNTYPED = "other"

_SMOOTHING = 0.05
_LOG_SCALE_FACTOR = 1e12
_BANDS_PER_ACTIVITY = 6
_MISSING_BAND = -1


def known_type() -> Column:
    """Return the lowercased activity type, or null if it is missing or ``UNTYPED``."""
    return F.nullif(F.lower("activity_type"), F.lit(UNTYPED))


def build_band_features(activities: DataFrame) -> DataFrame:
    """Return distinct activities with ``known_type`` and ``bands``, an array with one band ID per measurement."""

    def per_minute(column: str) -> Column:
        return F.try_divide(column, "duration_min")

    def log_scale(value: Column, bands_per_doubling: int) -> Column:
        return F.log2(F.abs(value) + 1) * bands_per_doubling

    scaled_features = [
        log_scale(F.col("duration_min"), 3),
        log_scale(per_minute("distance_m"), 8),
        log_scale(per_minute("calories"), 8),
        log_scale(F.col("average_hr"), 18),
        log_scale(per_minute("vigorous_intensity_minutes"), 10),
        F.signum(zero_if_null(F.array_size("exercise_sets"))),
    ]
    band_columns = {
        f"band_{index}": F.coalesce(feature.try_cast("int"), F.lit(_MISSING_BAND))
        * _BANDS_PER_ACTIVITY
        + index
        for index, feature in enumerate(scaled_features)
    }
    banded_df = activities.withColumns(band_columns).select(
        "activity_id", "user_id", known_type().alias("known_type"), *band_columns
    )
    return (
        banded_df.distinct()
        .withColumn("bands", F.array(*band_columns))
        .drop(*band_columns)
    )


def train(labeled_df: DataFrame) -> DataFrame:
    """Fit the model by counting the rows from ``build_band_features`` per ``known_type`` and ``band``."""
    exploded_df = labeled_df.select("known_type", F.explode("bands").alias("band"))
    return written(exploded_df.groupBy("known_type", "band").count(), NAME)


def score(counts_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Predict each activity's most likely type and its probability; both are null if the model is empty."""
    features_df = written(features_df, "described")
    predictions_df = written(
        _predict_types(counts_df, features_df.select("bands").distinct()), "verdicts"
    )
    scored_df = features_df.join(broadcast_if_small(predictions_df), "bands", "left")
    return scored_df.select(
        "activity_id", "user_id", "known_type", "suggested_type", "confidence"
    )


def train_and_evaluate(activities: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Train on the typed activities before the current KPI period, save the model and score the rest."""
    timed_df = activities.filter(F.col("start_time").isNotNull())
    is_training = known_type().isNotNull() & (
        F.col("start_time") < timestamp_literal(Periods(as_of).current_start)
    )
    counts_df = train(build_band_features(timed_df.filter(is_training)))
    suggestions_df = score(
        counts_df, build_band_features(timed_df.filter(~is_training))
    )
    return registry.save_model(
        store,
        NAME,
        None,
        suggestions_df,
        _evaluate_suggestions,
        {BAND_COUNTS_TABLE: counts_df},
    )


def apply_kept(activities: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Use the saved model to suggest types for all untyped activities that started on or before ``as_of``."""
    untyped_df = activities.filter(
        known_type().isNull() & (date_of("start_time") <= as_of)
    )
    return score(
        registry.load_lookup_table(store.snapshot(), NAME, BAND_COUNTS_TABLE),
        build_band_features(untyped_df),
    ).drop("known_type")


def _predict_types(counts_df: DataFrame, band_sets_df: DataFrame) -> DataFrame:
    """Predict the most likely type and its probability for each band combination.

    A type's weight is its smoothed baseline (``floor``) times a gain for each band it was observed in,
    so only observed (type, band) pairs need to be joined.
    """
    n_bands = counts_df.select("band").distinct().count()
    type_total = F.sum("count")
    baselines_df = counts_df.groupBy("known_type").agg(
        (
            type_total
            * F.pow(
                _SMOOTHING / (type_total + _SMOOTHING * n_bands), _BANDS_PER_ACTIVITY
            )
        ).alias("floor")
    )
    max_baseline = F.max(F.struct("floor", "known_type"))
    baseline_sum, fallback_weight, fallback_type = baselines_df.agg(
        F.sum("floor"), max_baseline["floor"], max_baseline["known_type"]
    ).first()
    fallback = F.struct(F.lit(fallback_weight), F.lit(fallback_type)).cast(
        "struct<weight double, known_type string>"
    )

    # Use fixed-point integers so that the sum does not depend on aggregation order.
    log_gain = (F.log1p(F.col("count") / _SMOOTHING) * _LOG_SCALE_FACTOR).cast("bigint")
    gains_df = counts_df.join(baselines_df, "known_type").withColumn(
        "log_gain", log_gain
    )
    top_prediction = F.greatest(F.max(F.struct("weight", "known_type")), fallback)
    total_weight = F.lit(baseline_sum) + total(F.col("weight") - F.col("floor"))
    return (
        band_sets_df.select("bands", F.explode("bands").alias("band"))
        .join(broadcast_if_small(gains_df), "band", "left")
        .groupBy("bands", "known_type", "floor")
        .agg(
            (F.col("floor") * F.exp(F.sum("log_gain") / _LOG_SCALE_FACTOR)).alias(
                "weight"
            )
        )
        .groupBy("bands")
        .agg(
            top_prediction["known_type"].alias("suggested_type"),
            F.round(
                top_prediction["weight"] / total_weight, registry.PREDICTION_DIGITS
            ).alias("confidence"),
        )
    )


def _evaluate_suggestions(suggestions: DataFrame) -> registry.EvaluationMetrics:
    is_correct = (F.col("suggested_type") == F.col("known_type")).cast("int")
    metrics_df = suggestions.agg(
        F.count("known_type").alias("activities"), F.avg(is_correct).alias("accuracy")
    )
    return metrics_df.first().asDict()
