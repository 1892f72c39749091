"""Predict, as of Wednesday night, whether an account still short of its weekly Cardio goal will reach it.

A logistic regression compares the remaining minutes with the account's typical activity from
Thursday to Sunday. Features use only activities that started before the week's Thursday.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    date_of,
    start_of_week,
    timestamp_literal,
    week_start,
)
from pulsemart.functions.numbers import zero_if_null, total
from pulsemart.models import registry
from pulsemart.operators.activities import get_timed_activities
from pulsemart.operators.goals import CARDIO
from pulsemart.sources.folders import written
from pulsemart.sources.store import Store

NAME = "cardio_goal_forecast"
HOLDOUT_WEEKS = 6

_THURSDAY = 3
_HISTORY_WEEKS = 26
_FEATURES = (
    "missing",
    "early_sessions",
    "usual_early",
    "usual_late",
    "odds_of_enough",
    "is_newcomer",
)
_DEFAULT_PROBABILITY = 0.5


def cases(activities: DataFrame) -> DataFrame:
    """Build features and labels for account-weeks that have Monday-Wednesday activity but are short of the goal."""
    is_before_thursday = F.weekday(date_of("start_time")) < _THURSDAY
    minutes = F.col("minutes")
    weekly_df = (
        get_timed_activities(
            activities, CARDIO.amount().cast("bigint").alias("minutes")
        )
        .groupBy("user_id", week_start("start_time").alias("week_start"))
        .agg(
            F.count_if(is_before_thursday).alias("sessions_so_far"),
            total(F.when(is_before_thursday, minutes)).alias("minutes_so_far"),
            total(F.when(~is_before_thursday, minutes)).alias("later_minutes"),
        )
    )
    history_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * _HISTORY_WEEKS, -7)
    )
    history = F.col("past")
    remaining_minutes = CARDIO.target - F.col("minutes_so_far")
    sufficient_week_count = F.size(
        F.filter(history, lambda week: week["later_minutes"] >= remaining_minutes)
    )

    def sqrt_historical_mean(field: str) -> Column:
        field_sum = F.aggregate(
            history[field], F.lit(0.0), lambda acc, value: acc + value
        )
        return _sqrt_transform(zero_if_null(F.try_divide(field_sum, F.size(history))))

    return (
        weekly_df.withColumn(
            "past",
            F.collect_list(F.struct("minutes_so_far", "later_minutes")).over(
                history_window
            ),
        )
        .filter((F.col("sessions_so_far") > 0) & (remaining_minutes > 0))
        .select(
            "user_id",
            "week_start",
            "minutes_so_far",
            (F.col("later_minutes") >= remaining_minutes).alias("reached"),
            _sqrt_transform(remaining_minutes).alias("missing"),
            _sqrt_transform(F.col("sessions_so_far")).alias("early_sessions"),
            sqrt_historical_mean("minutes_so_far").alias("usual_early"),
            sqrt_historical_mean("later_minutes").alias("usual_late"),
            F.log(
                (sufficient_week_count + 0.5)
                / (F.size(history) - sufficient_week_count + 0.5)
            ).alias("odds_of_enough"),
            (F.size(history) == 0).cast("double").alias("is_newcomer"),
        )
    )


def score(
    model: PipelineModel | None, features_df: DataFrame, base_rate: float
) -> DataFrame:
    """Predict the probability of reaching the goal for each row from ``cases``, or ``base_rate`` without a model."""
    probability = F.lit(base_rate)
    if model is not None:
        features_df = model.transform(features_df)
        probability = vector_to_array(F.col("probability"))[1]
    rounded_probability = F.round(probability, registry.PREDICTION_DIGITS)
    return features_df.select(
        "user_id",
        "week_start",
        "minutes_so_far",
        "reached",
        rounded_probability.alias("probability"),
    )


def train_and_evaluate(activities: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Train on all but the last ``HOLDOUT_WEEKS`` completed weeks, save the model and return the holdout forecasts."""
    current_week_start = start_of_week(as_of)
    holdout_start = current_week_start - timedelta(weeks=HOLDOUT_WEEKS)
    completed_weeks_df = written(
        cases(activities).filter(F.col("week_start") < current_week_start), NAME
    )
    train_df = completed_weeks_df.filter(
        F.col("week_start") < holdout_start
    ).withColumn("label", F.col("reached").cast("double"))

    base_rate, has_both_classes = train_df.agg(
        F.coalesce(F.avg("label"), F.lit(_DEFAULT_PROBABILITY)),
        F.min("label") < F.max("label"),
    ).first()
    estimator = LogisticRegression(
        regParam=0.001, maxIter=25, tol=1e-5, family="binomial"
    )
    model = (
        Pipeline(stages=[registry.build_vector_assembler(_FEATURES), estimator]).fit(
            train_df
        )
        if has_both_classes
        else None
    )
    forecasts_df = score(
        model,
        completed_weeks_df.filter(F.col("week_start") >= holdout_start),
        base_rate,
    )
    return registry.save_model(
        store,
        NAME,
        model,
        forecasts_df,
        lambda saved_df: _evaluate_forecasts(saved_df, base_rate),
    )


def apply_kept(activities: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Use the saved model to forecast the week of ``as_of``, whose outcome is not yet known."""
    current_week_start = start_of_week(as_of)
    recent_df = activities.filter(
        F.col("start_time")
        >= timestamp_literal(current_week_start - timedelta(weeks=_HISTORY_WEEKS))
    )
    features_df = cases(recent_df).filter(F.col("week_start") == current_week_start)
    model = registry.load_model(store.snapshot(), NAME)
    base_rate = registry.load_metrics(store, NAME)["training_rate"]
    return score(model, features_df, base_rate).drop("reached")


def _evaluate_forecasts(
    forecasts_df: DataFrame, training_rate: float
) -> registry.EvaluationMetrics:
    labeled_df = forecasts_df.withColumn("label", F.col("reached").cast("double"))
    error_metrics = labeled_df.agg(
        F.count("*").alias("cases"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("squared_error"),
        F.avg((training_rate - F.col("label")) ** 2).alias("baseline_squared_error"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labeled_df) if error_metrics.cases else None
    return {
        **error_metrics.asDict(),
        "area_under_roc": auc,
        "training_rate": training_rate,
    }


def _sqrt_transform(value: Column) -> Column:
    """Take the square root, clamping negatives to zero, so that outlier weeks do not dominate the fit."""
    return F.sqrt(F.greatest(value, F.lit(0)))
