"""Cluster accounts by their mix of sports with k-means."""

from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import date_of
from pulsemart.functions.text import contains_any
from pulsemart.models import registry
from pulsemart.operators.activities import deduplicate_activities
from pulsemart.session import run_concurrently
from pulsemart.sources.folders import written
from pulsemart.sources.store import Store

NAME = "training_habit_clusters"

# An activity counts toward a share if its type contains any of that share's keywords.
SPORT_KEYWORDS = {
    "run_share": ("running",),
    "ride_share": ("biking", "cycling"),
    "strength_share": ("training",),
    "studio_share": ("pilates", "yoga"),
    "walk_share": ("walking", "hiking"),
}

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_ACCOUNTS_PER_TASK = 100_000


def sport_shares(activities: DataFrame, min_activities: int = 10) -> DataFrame:
    """Compute each sport's share of activities for accounts with at least ``min_activities`` activities."""
    share_columns = [
        (F.count_if(contains_any(F.col("kind"), keywords)) / F.count("*")).alias(name)
        for name, keywords in SPORT_KEYWORDS.items()
    ]
    return (
        deduplicate_activities(
            activities, "user_id", F.lower("activity_type").alias("kind")
        )
        .groupBy("user_id")
        .agg(*share_columns, F.count("*").alias("activity_count"))
        .filter(F.col("activity_count") >= min_activities)
        .drop("activity_count")
    )


def score(model: PipelineModel | None, shares_df: DataFrame) -> DataFrame:
    """Add each account's nearest cluster and distance to its centroid. Without a model, all are in cluster 0."""
    if model is None:
        return shares_df.selectExpr(
            "*", "0 AS cluster_id", "double(NULL) AS centre_distance"
        )
    centroid = F.lit([center.tolist() for center in model.stages[-1].clusterCenters()])[
        F.col("cluster_id")
    ]
    distance = F.sqrt(
        sum(
            (F.col(name) - centroid[index]) ** 2
            for index, name in enumerate(SPORT_KEYWORDS)
        )
    )
    return model.transform(shares_df).select(
        *shares_df.columns, "cluster_id", distance.alias("centre_distance")
    )


def train_and_evaluate(
    activities: DataFrame, store: Store, max_clusters: int = 5
) -> DataFrame:
    """Fit up to ``max_clusters`` clusters, save the model and return each account's shares and cluster."""
    shares_df = written(sport_shares(activities), NAME)
    feature_struct = F.struct(*SPORT_KEYWORDS)
    account_count, has_distinct_points = shares_df.agg(
        F.count("*"), F.min(feature_struct) < F.max(feature_struct)
    ).first()
    # Spark's k-means fails if all points are identical. In that case each point is the centroid, at distance 0.
    model = (
        _fit_best_clustering(shares_df, account_count, max_clusters)
        if has_distinct_points
        else None
    )
    return registry.save_model(
        store,
        NAME,
        model,
        score(model, shares_df).fillna({"centre_distance": 0.0}),
        _evaluate_clusters,
    )


def apply_kept(activities: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Assign accounts, including new ones, to the saved clusters based on their activities up to ``as_of``."""
    activities_to_date_df = activities.filter(
        F.col("start_time").isNull() | (date_of("start_time") <= as_of)
    )
    return score(
        registry.load_model(store.snapshot(), NAME), sport_shares(activities_to_date_df)
    )


def _fit_best_clustering(
    shares_df: DataFrame, account_count: int, max_clusters: int
) -> PipelineModel:
    # Seeded initialization samples by row position, so make partitioning and row order depend only on the accounts.
    partitioned_df = shares_df.repartition(
        1 + account_count // _ACCOUNTS_PER_TASK, "user_id"
    ).sortWithinPartitions("user_id")

    def fit(seed: int) -> PipelineModel:
        estimator = KMeans(
            k=max_clusters,
            seed=seed,
            maxIter=200,
            tol=1e-12,
            predictionCol="cluster_id",
        )
        return Pipeline(
            stages=[registry.build_vector_assembler(SPORT_KEYWORDS), estimator]
        ).fit(partitioned_df)

    models = run_concurrently(
        shares_df.sparkSession, [partial(fit, seed) for seed in _SEEDS]
    )
    return min(
        models,
        key=lambda model: round(
            model.stages[-1].summary.trainingCost / account_count, 9
        ),
    )


def _evaluate_clusters(grouped: DataFrame) -> registry.EvaluationMetrics:
    total_variance = sum(F.var_pop(name) for name in SPORT_KEYWORDS)
    unexplained_ratio = F.try_divide(
        F.avg(F.col("centre_distance") ** 2), total_variance
    )
    return (
        grouped.agg(
            F.count("*").alias("accounts"),
            unexplained_ratio.alias("unexplained_variance"),
        )
        .first()
        .asDict()
    )
