"""Tests that models beat their baselines on held-out data, avoid data leakage, and can be reloaded for scoring."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemart.models import (
    cardio_forecast,
    habit_clusters,
    registry,
    sleep_estimates,
    type_suggestions,
)
from pulsemart.plans import models
from pulsemart.plans.catalog import PLANS, SCORERS
from pulsemart.sources.tables import read_table
from tests.support.compare import assert_matches_statement, assert_same_rows, run_sql
from tests.support.rows import TODAY, collect_sorted_rows, make_table_df

# Maps each model to the SQL statement that defines its expected rows and to its prediction columns.
MODEL_BASE_STATEMENTS = {
    "cardio_goal_forecast": ("open_cardio_weeks", ["probability"]),
    "activity_type_suggestions": (
        "activities_to_type",
        ["suggested_type", "confidence"],
    ),
    "sleep_score_estimates": ("nights_to_estimate", ["estimated_score"]),
    "training_habit_clusters": ("sport_shares", ["cluster_id", "centre_distance"]),
}


@pytest.fixture
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def assert_complete(predictions_df, model_name: str, data_dir: str) -> None:
    statement_name, prediction_columns = MODEL_BASE_STATEMENTS[model_name]
    assert_matches_statement(
        predictions_df.drop(*prediction_columns), statement_name, data_dir
    )
    assert (
        predictions_df.dropna(subset=prediction_columns).count()
        == predictions_df.count()
        > 0
    )


@pytest.mark.parametrize("name", MODEL_BASE_STATEMENTS)
def test_all_edge_case_rows_get_predictions(spark, awkward_dir, name):
    assert_complete(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", MODEL_BASE_STATEMENTS)
def test_output_is_deterministic_regardless_of_partitioning(
    spark, data_dir, setting, name
):
    first_run_df = PLANS[name](spark, data_dir)
    assert_complete(first_run_df, name, data_dir)
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.adaptive.enabled", "false")
    assert_same_rows(PLANS[name](spark, data_dir), first_run_df)


@pytest.mark.parametrize("name", SCORERS)
def test_scoring_without_trained_model_raises(spark, store, name):
    source_table, scorer = SCORERS[name]
    with pytest.raises(KeyError, match="No model"):
        scorer(make_table_df(spark, source_table), store, TODAY)


def test_cardio_forecast(spark, data_dir, store):
    forecasts_df = models.cardio_goal_forecast(spark, data_dir, out_dir=store.root)
    pdf = forecasts_df.toPandas()
    metrics = registry.load_metrics(store, cardio_forecast.NAME)
    positive_probs = pdf.probability[pdf.reached].to_numpy()
    negative_probs = pdf.probability[~pdf.reached].to_numpy()
    auc = np.mean(np.sign(positive_probs[:, None] - negative_probs) + 1) / 2
    assert auc >= 0.8 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert np.mean((pdf.probability - pdf.reached) ** 2) <= 0.8 * np.mean(
        (pdf.reached.mean() - pdf.reached) ** 2
    )

    wednesday = date(2025, 6, 11)
    point_in_time_df = read_table(spark, data_dir, "activities").where(
        "start_time < '2025-06-12'"
    )
    assert_same_rows(
        cardio_forecast.apply_kept(point_in_time_df, store, wednesday),
        forecasts_df.where("week_start = '2025-06-09'").drop("reached"),
    )


def test_cardio_forecast_with_single_class_training_data(spark, store):
    walks = [
        {"start_time": day, "activity_name": "Walk"}
        for day in ("2025-04-01", "2025-04-08", "2025-06-03")
    ]
    forecasts_df = cardio_forecast.train_and_evaluate(
        make_table_df(spark, "activities", *walks), store, TODAY
    )
    assert collect_sorted_rows(forecasts_df, "reached", "probability") == [(False, 0.0)]


def test_type_suggestions(spark, data_dir, store):
    suggestions_df = models.activity_type_suggestions(
        spark, data_dir, out_dir=store.root
    )
    labeled_pdf = suggestions_df.toPandas().dropna(subset="known_type")
    accuracy = np.mean(labeled_pdf.suggested_type == labeled_pdf.known_type)
    assert accuracy >= 0.6 and registry.load_metrics(store, type_suggestions.NAME)[
        "accuracy"
    ] == pytest.approx(accuracy)
    assert labeled_pdf.confidence.between(0, 1).all()

    masked_columns = dict.fromkeys(
        ["activity_name", "activity_type"], F.lit(None).cast("string")
    )
    predictions_df = type_suggestions.apply_kept(
        read_table(spark, data_dir, "activities").withColumns(masked_columns),
        store,
        date.max,
    )
    assert_same_rows(
        predictions_df.join(suggestions_df, "activity_id", "left_semi"),
        suggestions_df.drop("known_type"),
    )


def test_type_suggestions_with_single_class_training_data(spark, store):
    activities_df = make_table_df(
        spark,
        "activities",
        *[{"start_time": "2025-01-01", "activity_type": t} for t in ("Yoga", None)]
    )
    assert collect_sorted_rows(
        type_suggestions.train_and_evaluate(activities_df, store, TODAY)
    ) == [(2, 1, None, "yoga", 1.0)]


def test_sleep_estimates(spark, data_dir, store):
    estimates_df = models.sleep_score_estimates(spark, data_dir, out_dir=store.root)
    labeled_pdf = estimates_df.toPandas().dropna(subset="sleep_score")
    train_pdf = run_sql(
        "SELECT DISTINCT * FROM daily_stats WHERE stat_date < DATE '2025-05-10'",
        data_dir,
    ).to_pandas()
    baseline = labeled_pdf.user_id.map(
        train_pdf.groupby("user_id").sleep_score.mean()
    ).fillna(train_pdf.sleep_score.mean())
    rmse = np.sqrt(
        np.mean((labeled_pdf.estimated_score - labeled_pdf.sleep_score) ** 2)
    )
    assert rmse <= 0.85 * np.sqrt(np.mean((baseline - labeled_pdf.sleep_score) ** 2))
    assert labeled_pdf.estimated_score.between(0, 100).all()
    assert registry.load_metrics(store, sleep_estimates.NAME)["rmse"] == pytest.approx(
        rmse
    )

    unlabeled_df = read_table(spark, data_dir, "daily_stats").withColumn(
        "sleep_score", F.lit(None).cast("bigint")
    )
    predictions_df = sleep_estimates.apply_kept(unlabeled_df, store, TODAY)
    assert_same_rows(predictions_df, estimates_df.select(*predictions_df.columns))


def test_habit_clusters(spark, data_dir, store):
    clusters_df = models.training_habit_clusters(spark, data_dir, out_dir=store.root)
    pdf = clusters_df.toPandas()
    sports = list(habit_clusters.SPORT_KEYWORDS)
    shares = pdf[sports].to_numpy()
    centroids = pdf.groupby("cluster_id")[sports].mean()
    assert set(centroids.index) <= set(range(5))
    assigned_distances = np.linalg.norm(
        shares - centroids.loc[pdf.cluster_id].to_numpy(), axis=1
    )
    min_distances = np.linalg.norm(shares[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert np.allclose(
        pdf.centre_distance, assigned_distances, atol=1e-9
    ) and np.allclose(assigned_distances, min_distances, atol=1e-9)
    assert np.sum(assigned_distances**2) <= 0.3 * np.sum(
        (shares - shares.mean(axis=0)) ** 2
    )
    assert_same_rows(
        habit_clusters.apply_kept(
            read_table(spark, data_dir, "activities"), store, date.max
        ),
        clusters_df,
    )


def test_habit_clusters_with_fewer_accounts_than_clusters(spark, store):
    clusters_df = habit_clusters.train_and_evaluate(
        make_table_df(spark, "activities", *[{"activity_type": "yoga"}] * 10), store
    )
    assert collect_sorted_rows(clusters_df) == [(1, 0.0, 0.0, 0.0, 1.0, 0.0, 0, 0.0)]
