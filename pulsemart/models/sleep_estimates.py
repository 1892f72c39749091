"""Estimate a night's sleep score from the day's other metrics.

A linear regression predicts the deviation from the account's mean sleep score, using each metric's
deviation from its own mean. The means are computed from the training days only.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pulsemart.models import registry
from pulsemart.operators.metrics import Periods, deduplicate_days
from pulsemart.operators.wellness import valid_stress_level
from pulsemart.sources.folders import written
from pulsemart.sources.store import Store

NAME = "sleep_score_estimates"
PROFILES = "sleep_profiles"
LOWEST_SCORE, HIGHEST_SCORE = 0.0, 100.0

_FEATURE_COLUMNS = ("average_stress", "resting_heart_rate", "total_steps", "vo2_max")
_MEASUREMENT_COLUMNS = ("sleep_score", *_FEATURE_COLUMNS)


def build_nightly_features(daily: DataFrame) -> DataFrame:
    """Return one row per account and date with the sleep score and the features used to estimate it."""
    return deduplicate_days(
        daily.withColumn("average_stress", valid_stress_level()), *_MEASUREMENT_COLUMNS
    )


def score(
    model: PipelineModel | None, profiles_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return each night's estimated score and the account's baseline ``usual_score``; both are null without a model."""
    baseline = estimate = F.lit(None).cast("double")
    if model is not None:
        features_df = model.transform(features_df.join(profiles_df, "user_id", "left"))
        baseline = F.col("usual_score")
        estimate = F.least(
            F.greatest(baseline + F.col("prediction"), F.lit(LOWEST_SCORE)),
            F.lit(HIGHEST_SCORE),
        )
    return features_df.select(
        "user_id",
        "stat_date",
        "sleep_score",
        F.col("sleep_score").isNull().alias("is_imputed"),
        F.round(estimate, registry.PREDICTION_DIGITS).alias("estimated_score"),
        baseline.alias("usual_score"),
    )


def train_and_evaluate(daily: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Train on the nights before the current KPI period, save the model and return estimates for that period."""
    features_df = written(build_nightly_features(daily), NAME)
    is_holdout = F.col("stat_date") >= Periods(as_of).current_start
    train_df = features_df.filter(~is_holdout & F.col("sleep_score").isNotNull())
    mean_columns = [F.avg(name).alias(f"usual_{name}") for name in _MEASUREMENT_COLUMNS]
    profiles_df = written(train_df.groupBy("user_id").agg(*mean_columns), PROFILES)
    global_means = train_df.agg(*mean_columns).first()

    model = None
    if global_means.usual_sleep_score is not None:
        assembler = registry.build_vector_assembler(
            [f"{name}_shift" for name in _FEATURE_COLUMNS]
        )
        estimator = LinearRegression(
            labelCol="sleep_score_shift", solver="normal", regParam=0.001
        )
        model = Pipeline(
            stages=[_build_centering_stage(global_means), assembler, estimator]
        ).fit(train_df.join(profiles_df, "user_id"))
    estimates_df = score(model, profiles_df, features_df.filter(is_holdout))
    return registry.save_model(
        store, NAME, model, estimates_df, _evaluate_estimates, {PROFILES: profiles_df}
    ).drop("usual_score")


def apply_kept(daily: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Use the saved model to impute missing sleep scores in the KPI period of ``as_of``."""
    snapshot = store.snapshot()
    missing_scores_df = daily.filter(
        F.col("sleep_score").isNull()
        & (F.col("stat_date") >= Periods(as_of).current_start)
    )
    estimates_df = score(
        registry.load_model(snapshot, NAME),
        snapshot.read(PROFILES),
        build_nightly_features(missing_scores_df),
    )
    return estimates_df.select("user_id", "stat_date", "estimated_score")


def _build_centering_stage(global_means: Row) -> SQLTransformer:
    """Build the stage that centers values on the account's means, falling back to global means for new accounts."""
    mean_exprs = {
        name: f"coalesce(usual_{name}, double('{global_means[f'usual_{name}'] or 0}'))"
        for name in _MEASUREMENT_COLUMNS
    }
    centered_sql = ", ".join(
        f"coalesce({name} - {mean_expr}, 0) AS {name}_shift"
        for name, mean_expr in mean_exprs.items()
    )
    return SQLTransformer(
        statement=f"SELECT *, {mean_exprs['sleep_score']} AS usual_score, {centered_sql} FROM __THIS__"
    )


def _evaluate_estimates(estimates: DataFrame) -> registry.EvaluationMetrics:
    prediction_columns = {"rmse": "estimated_score", "baseline_rmse": "usual_score"}
    rmse_columns = [
        F.sqrt(F.avg((F.col(column) - F.col("sleep_score")) ** 2)).alias(metric)
        for metric, column in prediction_columns.items()
    ]
    return (
        estimates.agg(F.count("sleep_score").alias("nights"), *rmse_columns)
        .first()
        .asDict()
    )
