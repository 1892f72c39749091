"""Flatten, normalize and validate weigh-ins and blood pressure readings from nested API responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    DATE_PATTERN,
    parse_date,
    parse_time,
    format_timestamp,
)
from pulsemart.functions.json_text import compact_array, cast_variant
from pulsemart.functions.numbers import round_half_up
from pulsemart.functions.text import (
    duration_text,
    default_if_null,
    strip,
    null_if_empty,
)
from pulsemart.operators.calls import (
    CALL_ORDER,
    get_distinct_responses,
    filter_usable_calls,
)
from pulsemart.operators.rows import get_latest_per_key
from pulsemart.sources.payloads import WEIGH_IN_ID_FIELDS, WEIGH_IN_TIME_FIELDS

# Weights above this threshold are assumed to be in grams.
GRAMS_THRESHOLD = 1000
DEFAULT_WEIGHT_UNIT = "kg"

# Values accepted by the service; ranges are inclusive.
WEIGHT_UNITS = ("kg", "lbs")
WEIGHT_RANGE = (30, 300)
SYSTOLIC_RANGE = (50, 300)
DIASTOLIC_RANGE = (30, 200)
PULSE_RANGE = (30, 250)

_ISO_TIME_PATTERN = rf"\A({DATE_PATTERN}[T ]\d\d:\d\d)(?:(:\d\d)(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_SECONDS_PER_DAY = 24 * 3600


def with_validation_result(
    df: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add ``is_valid`` and ``reasons``, which lists the names of the ``error_conditions`` a row meets, in order."""
    reasons = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in error_conditions.items()]
        )
    )
    return df.withColumns({"is_valid": F.size(reasons) == 0, "reasons": reasons})


def normalize_weigh_ins(calls: DataFrame) -> DataFrame:
    """Return the weigh-ins from each day's latest response with normalized ID, weight (grams to kg), date and time."""
    day_key = ["user_id", "calendar_date"]
    usable_calls = filter_usable_calls(
        calls.filter(F.col("calendar_date").isNotNull()), "weigh_ins"
    )
    latest_responses = get_latest_per_key(
        usable_calls.select(*day_key, *CALL_ORDER, "weigh_ins"), day_key, CALL_ORDER
    )
    weight = F.col("weight")
    return (
        _explode_weigh_ins(latest_responses, day_key)
        .withColumn("time", _coalesce_non_empty(WEIGH_IN_TIME_FIELDS))
        .select(
            *day_key,
            "entry_no",
            cast_variant(_coalesce_non_empty(WEIGH_IN_ID_FIELDS), "string").alias(
                "weigh_in_id"
            ),
            F.when(weight > GRAMS_THRESHOLD, round_half_up(weight / 1000, 1))
            .otherwise(weight)
            .alias("weight"),
            default_if_null("unitKey", DEFAULT_WEIGHT_UNIT).alias("unit"),
            F.coalesce(parse_date(F.col("calendarDate")), "calendar_date").alias(
                "weighed_on"
            ),
            default_if_null(_format_clock_time(F.col("time")), "Unknown time").alias(
                "time_text"
            ),
        )
    )


def validate_weigh_ins(calls: DataFrame) -> DataFrame:
    """Return every weigh-in from every usable call, with any reasons the service would reject it."""
    weight = F.col("weight")
    entries = _explode_weigh_ins(
        get_distinct_responses(calls, "weigh_ins"), ["call_id", "user_id"]
    ).select(
        "call_id",
        "entry_no",
        "user_id",
        F.when(weight > GRAMS_THRESHOLD, weight / 1000)
        .otherwise(weight)
        .alias("weight"),
        default_if_null(
            null_if_empty(F.lower(strip(F.col("unitKey")))), DEFAULT_WEIGHT_UNIT
        ).alias("unit"),
    )
    error_conditions = {
        "weight_missing": weight.isNull(),
        "weight_out_of_range": ~weight.between(*WEIGHT_RANGE),
        "unit_unknown": ~F.col("unit").isin(*WEIGHT_UNITS),
    }
    return with_validation_result(entries, error_conditions)


def blood_pressure_readings(calls: DataFrame) -> DataFrame:
    """Return the latest complete version of each reading, with its date and display text."""
    responses = filter_usable_calls(calls, "blood_pressure")
    timestamp = null_if_empty(F.col("measurementTimestampLocal"))
    is_complete = (
        (F.col("reading_id") != 0)
        & (F.col("systolic") != 0)
        & (F.col("diastolic") != 0)
    )
    complete_readings = (
        _explode_readings(responses, ["user_id", *CALL_ORDER])
        .withColumn(
            "measured_on", F.coalesce(F.substring_index(timestamp, "T", 1), "startDate")
        )
        .filter(is_complete & (F.col("measured_on") != ""))
    )
    display_text = F.concat_ws(
        " ",
        F.format_string("%d/%d", "systolic", "diastolic"),
        F.when(F.col("pulse") != 0, F.format_string("pulse %d", "pulse")),
        F.concat(F.lit("at "), timestamp),
        F.concat(F.lit("("), null_if_empty(F.col("notes")), F.lit(")")),
    )
    return get_latest_per_key(
        complete_readings, ["user_id", "reading_id"], [*CALL_ORDER, "reading_no"]
    ).select(
        "user_id",
        "reading_id",
        "measured_on",
        "systolic",
        "diastolic",
        "pulse",
        display_text.alias("reading_text"),
    )


def validate_blood_pressure(calls: DataFrame) -> DataFrame:
    """Return every reading from every usable call, with any reasons the service would reject it."""
    reading_id = F.col("reading_id")
    systolic = F.col("systolic")
    diastolic = F.col("diastolic")
    readings = _explode_readings(
        get_distinct_responses(calls, "blood_pressure"), ["call_id", "user_id"]
    ).select(
        "call_id", "reading_no", "user_id", reading_id, systolic, diastolic, "pulse"
    )
    error_conditions = {
        "id_missing": reading_id.isNull() | (reading_id == 0),
        "systolic": systolic.isNull() | ~systolic.between(*SYSTOLIC_RANGE),
        "diastolic": diastolic.isNull() | ~diastolic.between(*DIASTOLIC_RANGE),
        "pulse": ~F.col("pulse").between(*PULSE_RANGE),
    }
    return with_validation_result(readings, error_conditions)


def _explode_weigh_ins(responses: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    return (
        responses.select(
            *keep_columns,
            F.posexplode(compact_array(F.col("weigh_ins.dateWeightList"))).alias(
                "index", "entry"
            ),
        )
        .select(*keep_columns, (F.col("index") + 1).alias("entry_no"), "entry.*")
        .withColumn("weight", F.coalesce("weight", "weightValue"))
    )


def _explode_readings(responses: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    def extract_readings(summary: Column) -> Column:
        return F.transform(
            compact_array(summary["measurements"]),
            lambda reading: reading.withField("startDate", summary["startDate"]),
        )

    readings = F.flatten(
        F.transform("blood_pressure.measurementSummaries", extract_readings)
    )
    return (
        responses.select(
            *keep_columns, F.posexplode(readings).alias("index", "reading")
        )
        .select(*keep_columns, (F.col("index") + 1).alias("reading_no"), "reading.*")
        .withColumnRenamed("version", "reading_id")
    )


def _is_json_string(value: Column) -> Column:
    return F.to_json(value).startswith('"')


def _coalesce_non_empty(fields: Sequence[str]) -> Column:
    """Return the first variant field that is not missing, null, numeric 0 or an empty string."""

    def is_non_empty(value: Column) -> Column:
        return F.when(
            _is_json_string(value), cast_variant(value, "string") != ""
        ).otherwise(cast_variant(value, "double") != 0)

    return F.get(F.filter(F.array(*fields), is_non_empty), 0)


def _format_clock_time(time: Column) -> Column:
    """Format an ISO timestamp string (ignoring its offset) or epoch milliseconds (in UTC) as HH:mm:ss."""
    text = cast_variant(time, "string")
    seconds = default_if_null(
        null_if_empty(F.regexp_extract(text, _ISO_TIME_PATTERN, 2)), ":00"
    )
    iso_timestamp = parse_time(
        F.concat(F.regexp_extract(text, _ISO_TIME_PATTERN, 1), seconds)
    )
    second_of_day = F.pmod(
        F.floor(cast_variant(time, "double") / 1000), _SECONDS_PER_DAY
    )
    epoch_time_text = F.lpad(duration_text(second_of_day), len("HH:mm:ss"), "0")
    return F.when(
        _is_json_string(time),
        F.substring_index(format_timestamp(iso_timestamp), " ", -1),
    ).otherwise(epoch_time_text)
