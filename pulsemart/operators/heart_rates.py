"""Parse daily heart rate series from raw API responses into individual readings and hourly curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import from_epoch_millis, hour_start
from pulsemart.functions.json_text import parse_if_valid, cast_variant
from pulsemart.functions.numbers import zero_if_null
from pulsemart.operators.calls import CALL_ORDER, is_failed_call
from pulsemart.operators.rows import with_column_evaluated_once
from pulsemart.sources.payloads import HEART_RATE_SERIES_SCHEMA

_DAY_KEY = ["user_id", "calendar_date"]
# Limit on the magnitude of epoch milliseconds, to avoid timestamp overflow.
_MAX_EPOCH_MILLIS = 9 * 10**15


def get_daily_series(calls: DataFrame) -> DataFrame:
    """Return the latest call's ``resting_heart_rate`` and the latest non-empty ``series`` per account and day."""
    heart_rate_calls = calls.filter(
        (F.col("endpoint") == "heart_rates")
        & F.col("calendar_date").isNotNull()
        & ~is_failed_call()
    )
    responses = with_column_evaluated_once(
        heart_rate_calls,
        "parsed",
        parse_if_valid(F.col("payload"), HEART_RATE_SERIES_SCHEMA, _leniently),
    )
    sort_key = F.struct(*CALL_ORDER)
    series = F.col("parsed.value.heartRateValues")
    return (
        responses.filter(F.col("parsed").isNotNull())
        .groupBy(*_DAY_KEY)
        .agg(
            F.max_by("parsed.value.restingHeartRate", sort_key).alias(
                "resting_heart_rate"
            ),
            F.max_by(series, F.when(F.array_size(series) > 0, sort_key)).alias(
                "series"
            ),
        )
    )


def explode_readings(daily_series: DataFrame) -> DataFrame:
    """Explode the output of ``get_daily_series`` to one row per integer pair, as ``measured_at`` (UTC) and ``bpm``.

    Readings with the same timestamp are deduplicated, keeping the last. Out-of-range timestamps become null.
    """
    millis, bpm = F.get("pair", 0), F.get("pair", 1)
    is_in_range = F.col("millis").between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    measured_at = F.when(is_in_range, from_epoch_millis(F.col("millis")))
    return (
        daily_series.select(*_DAY_KEY, F.posexplode("series").alias("place", "pair"))
        .filter((F.array_size("pair") == 2) & millis.isNotNull() & bpm.isNotNull())
        .groupBy(*_DAY_KEY, millis.alias("millis"))
        .agg(F.max_by(bpm, "place").alias("bpm"))
        .select(*_DAY_KEY, measured_at.alias("measured_at"), "bpm")
    )


def compute_hourly_curves(daily_series: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate each day's readings by hour and add its resting heart rate. A day without readings keeps one row."""
    hourly_stats = readings.groupBy(
        *_DAY_KEY, hour_start(F.col("measured_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("reading_count"),
        *[
            agg_func("bpm").alias(f"{agg_func.__name__}_bpm")
            for agg_func in (F.min, F.avg, F.max)
        ],
    )
    reading_count = zero_if_null("reading_count").alias("reading_count")
    return daily_series.join(hourly_stats, _DAY_KEY, "left").select(
        *_DAY_KEY,
        "hour_start",
        "resting_heart_rate",
        reading_count,
        "min_bpm",
        "avg_bpm",
        "max_bpm",
    )


def _leniently(answer: Column) -> Column:
    """Parse a response with malformed series elements. A plain cast would coerce strings and decimals to integers."""

    def parse_integers(element: Column) -> Column:
        values = cast_variant(element, "array<variant>")
        return F.transform(
            values,
            lambda value: F.when(
                F.schema_of_variant(value) == "BIGINT", cast_variant(value, "bigint")
            ),
        )

    series = F.transform(
        F.try_variant_get(answer, "$.heartRateValues", "array<variant>"), parse_integers
    )
    return F.struct(
        F.try_variant_get(answer, "$.restingHeartRate", "bigint"), series
    ).cast(HEART_RATE_SERIES_SCHEMA)
