"""Registry of all plans and models by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pulsemart.models import (
    cardio_forecast,
    habit_clusters,
    sleep_estimates,
    type_suggestions,
)
from pulsemart.plans import (
    activities,
    calls,
    dashboard,
    exports,
    feeds,
    goals,
    kpis,
    loading,
    models,
    streams,
    wellness,
)

PLAN_MODULES = (
    loading,
    dashboard,
    kpis,
    goals,
    wellness,
    activities,
    feeds,
    calls,
    exports,
    streams,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each model to its input table and a function of (df, store, as_of) that scores without retraining.
SCORERS: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    cardio_forecast.NAME: ("activities", cardio_forecast.apply_kept),
    type_suggestions.NAME: ("activities", type_suggestions.apply_kept),
    sleep_estimates.NAME: ("daily_stats", sleep_estimates.apply_kept),
    habit_clusters.NAME: ("activities", habit_clusters.apply_kept),
}
