"""Save and load trained models along with their holdout predictions and evaluation metrics."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from pulsemart.session import run_concurrently
from pulsemart.sources.store import Snapshot, Store

# Floating-point summation order during fitting depends on partitioning. Predictions are rounded to a
# precision much coarser than that noise, so that the output is deterministic.
PREDICTION_DIGITS = 6

EvaluationMetrics = dict[str, float | int | None]

logger = logging.getLogger(__name__)


def build_vector_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles numeric columns into the ``features`` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def save_model(
    store: Store,
    name: str,
    model: PipelineModel | None,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], EvaluationMetrics],
    lookup_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Commit a model, its predictions (as the table ``name``) and their metrics, and return the saved predictions.

    ``lookup_tables`` are the tables needed for scoring. ``model`` is None if those tables are the entire
    model, or if there was no usable training data.
    """
    with store.commit() as commit:

        def write_predictions() -> None:
            commit.notes[f"{name} quality"] = evaluate(
                commit.replace(name, predictions_df)
            )

        def write_model() -> None:
            commit.drop(f"{name}_model")
            if model is not None:
                commit.attach(f"{name}_model", model.save)

        run_concurrently(
            store.spark,
            [
                write_predictions,
                write_model,
                partial(commit.replace_all, lookup_tables or {}),
            ],
        )
    logger.info("Quality of %s: %s", name, load_metrics(store, name))
    return store.read(name)


def load_model(snapshot: Snapshot, name: str) -> PipelineModel | None:
    """Load the latest model saved under ``name``, or return None if it had no usable training data."""
    _require_trained(snapshot, name)
    return (
        PipelineModel.load(snapshot.folder(f"{name}_model"))
        if f"{name}_model" in snapshot
        else None
    )


def load_lookup_table(snapshot: Snapshot, name: str, table_name: str) -> DataFrame:
    """Load a lookup table that was saved with the model ``name``."""
    _require_trained(snapshot, name)
    return snapshot.read(table_name)


def load_metrics(store: Store, name: str) -> EvaluationMetrics:
    """Load the evaluation metrics recorded when the model was saved."""
    return store.snapshot().notes[f"{name} quality"]


def _require_trained(snapshot: Snapshot, name: str) -> None:
    if name not in snapshot:
        raise KeyError(f"No model {name} has been trained in {snapshot.root}")
