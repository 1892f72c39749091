"""Build and incrementally update the wide daily table from API responses and dumps."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.operators.calls import filter_usable_calls
from pulsemart.operators.dumps import (
    BODY_COMP,
    FITNESS_AGE,
    parse_family_entries,
    compute_sample_mean,
    youth_bonus,
)
from pulsemart.operators.metrics import KPI_METRICS
from pulsemart.sources.payloads import BODY_COMP_FIELDS, FITNESS_AGE_FIELDS

DAY_KEY = ["user_id", "stat_date"]

# Maps each daily column populated from calls to its endpoint and field path in the response.
CALL_FIELDS = {
    "vo2_max": ("max_metrics", "vo2Max"),
    "resting_heart_rate": ("heart_rates", "restingHeartRate"),
    "average_stress": ("stress", "avgStressLevel"),
    "sleep_score": ("sleep", "dailySleepDTO.sleepScore"),
    "total_steps": ("user_summary", "totalSteps"),
}


def build_daily_rows(calls: DataFrame, dumps: DataFrame) -> DataFrame:
    """Build one row per account and day with data, taking each column from its source's latest record.

    A null in the latest record is preserved. Sources are unioned and aggregated once rather than joined.
    """
    columns = [*KPI_METRICS, "total_steps"]
    candidates = _extract_call_candidates(calls).unionByName(
        _extract_dump_candidates(dumps), allowMissingColumns=True
    )
    daily_rows = candidates.groupBy(*DAY_KEY).agg(
        *[F.max(name)["value"].alias(name) for name in columns]
    )
    return daily_rows.dropna(how="all", subset=columns)


def get_latest_candidates(calls: DataFrame) -> DataFrame:
    """Return each call field's latest non-null value and its timestamp, per account and day."""
    latest_aggs = [
        F.max(F.when(F.col(f"{n}.value").isNotNull(), F.col(n))).alias(f"{n}_offer")
        for n in CALL_FIELDS
    ]
    return _extract_call_candidates(calls).groupBy(*DAY_KEY).agg(*latest_aggs)


def daily_changes(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the rows to upsert: new days, and stored days with newer candidate values.

    ``offers`` is the output of ``get_latest_candidates``. For each field, the latest non-null candidate
    replaces the stored value if it is newer than the row's ``synced_at``. ``outcome`` is 'inserted',
    'updated', or 'unchanged' if only ``synced_at`` advanced.
    """
    is_new = F.col("synced_at").isNull()
    updates = {
        name: F.when(
            is_new | (F.col(f"{name}_offer.at") > F.col("synced_at")),
            F.col(f"{name}_offer"),
        )
        for name in CALL_FIELDS
    }
    has_changes = reduce(
        or_,
        (
            update.isNotNull() & ~update["value"].eqNullSafe(F.col(n))
            for n, update in updates.items()
        ),
    )
    merged = {
        name: F.coalesce(update["value"], name) for name, update in updates.items()
    }
    merged["synced_at"] = F.greatest(*[update["at"] for update in updates.values()])
    merged["outcome"] = (
        F.when(is_new, "inserted").when(has_changes, "updated").otherwise("unchanged")
    )
    return (
        offers.join(stored, DAY_KEY, "left")
        .withColumns(merged)
        .filter(F.col("synced_at").isNotNull())
        .select(*stored.columns, "outcome")
    )


def _build_candidate(timestamp_col: str, tiebreaker_col: str, value: Column) -> Column:
    """Wrap a value in a struct with its timestamp first, so that ``max`` selects the latest candidate."""
    return F.struct(
        F.col(timestamp_col).alias("at"),
        F.col(tiebreaker_col).alias("id"),
        value.alias("value"),
    )


def _extract_call_candidates(calls: DataFrame) -> DataFrame:
    def extract_candidate(endpoint: str, path: str) -> Column:
        return F.when(
            F.col("endpoint") == endpoint,
            _build_candidate("called_at", "call_id", F.col(f"{endpoint}.{path}")),
        )

    dated_calls = calls.filter(F.col("calendar_date").isNotNull())
    return filter_usable_calls(
        dated_calls, *[endpoint for endpoint, _ in CALL_FIELDS.values()]
    ).select(
        "user_id",
        F.col("calendar_date").alias("stat_date"),
        *[
            extract_candidate(*source).alias(name)
            for name, source in CALL_FIELDS.items()
        ],
    )


def _extract_dump_candidates(dumps: DataFrame) -> DataFrame:
    def extract_candidate(family: str, value: Column) -> Column:
        return F.when(
            F.col("family") == family, _build_candidate("dumped_at", "dump_id", value)
        )

    return parse_family_entries(
        dumps, f"{BODY_COMP_FIELDS}, {FITNESS_AGE_FIELDS}", BODY_COMP, FITNESS_AGE
    ).select(
        "user_id",
        F.col("entry_date").alias("stat_date"),
        extract_candidate(
            BODY_COMP, compute_sample_mean(F.col("entry.dateWeightList"), "bodyFat")
        ).alias("body_fat"),
        extract_candidate(FITNESS_AGE, youth_bonus(F.col("entry"))).alias(
            "youth_bonus"
        ),
    )
