"""Plans for device service API calls and their response payloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs import ingest
from pulsemart.operators import answers, calls, equipment, heart_rates, measurements
from pulsemart.plans.defaults import AS_OF, get_output_store
from pulsemart.sources.tables import read_table, read_tables


def endpoint_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land raw API responses partitioned by endpoint and day, and count them by outcome.

    Payloads are stored unmodified, including truncated ones, so that any view can be rebuilt without calling the
    service again.
    """
    store = get_output_store(spark, out_dir)
    ingest.land_calls(read_table(spark, data_dir, "api_calls"), store)
    return calls.summarize_landed_calls(store.read(ingest.LANDED_CALLS))


def call_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append API calls that have not been logged yet to a human-readable log.

    One row per call. The body is a small JSON error object for a failed call, and ``{}`` for a call that
    returned no data.
    """
    store = get_output_store(spark, out_dir)
    ingest.append_call_log(read_table(spark, data_dir, "api_calls"), store)
    return store.read(ingest.CALL_LOG)


def call_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed call by its status code or error message, for reporting and retries.

    Codes are checked in a fixed order and the first match wins. Uploads have their own codes and rules.
    """
    return calls.classify_failed_calls(read_table(spark, data_dir, "api_calls"))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that never got a successful response, as a backlog for the next extraction.

    One row per account, endpoint and arguments. ``next_step`` is 'retry', 'wait', 'sign_in' or 'give_up'.
    """
    return calls.unanswered_requests(read_table(spark, data_dir, "api_calls"))


def weigh_ins_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the field names, units and time formats of weigh-ins to a single schema.

    Scales and manual entries differ in all three. One row per entry in each day's latest response; weights above
    1000 are assumed to be in grams.
    """
    return measurements.normalize_weigh_ins(read_table(spark, data_dir, "api_calls"))


def weigh_in_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid weigh-ins and quarantine invalid ones with all their rejection reasons.

    A weight must be between 30 and 300, in 'kg' or 'lbs'. One row per call and entry.
    """
    validated_df = measurements.validate_weigh_ins(
        read_table(spark, data_dir, "api_calls")
    )
    return ingest.write_with_quarantine(
        validated_df, get_output_store(spark, out_dir), "weigh_ins"
    )


def blood_pressure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated blood pressure readings with their date and display text.

    Responses cover overlapping date ranges, which produces duplicates; the latest complete version is kept.
    """
    return measurements.blood_pressure_readings(
        read_table(spark, data_dir, "api_calls")
    )


def blood_pressure_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid blood pressure readings and quarantine invalid ones with all their rejection reasons.

    A reading requires an id and pressures within the ranges that the service accepts; pulse is optional.
    One row per call and reading.
    """
    validated_df = measurements.validate_blood_pressure(
        read_table(spark, data_dir, "api_calls")
    )
    return ingest.write_with_quarantine(
        validated_df, get_output_store(spark, out_dir), "blood_pressure"
    )


def training_plan_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's training plan and whether it routes to the adaptive endpoint.

    Adaptive plans have a separate endpoint. A request that specifies no plan defaults to the last one listed.
    """
    return answers.route_training_plans(read_table(spark, data_dir, "api_calls"))


def device_details(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the settings, solar minutes and last use of each device.

    One row per device. Each account's most recently used device is flagged, as it is the one to query for new data.
    """
    return equipment.device_details(
        *read_tables(spark, data_dir, "devices", "api_calls", "activities"), as_of
    )


def latest_hrv_lookback(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's latest heart rate variability response within a 30-day lookback window.

    Some nights have no data, and a failed call does not override an earlier response. Accounts with no response
    are still included.
    """
    return answers.get_latest_hrv(
        *read_tables(spark, data_dir, "accounts", "api_calls"), as_of
    )


def daily_goal_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line banner of each day's steps, calories and water intake.

    One row per account and day with a summary, including its activity band: 'low' below 5,000 steps and 'high'
    above 15,000.
    """
    return answers.build_daily_banners(read_table(spark, data_dir, "api_calls"))


def body_battery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy charged and drained per day, with the net balance over the trailing week.

    A persistently negative balance indicates insufficient recovery. One row per account and day in any response.
    """
    return answers.compute_daily_body_battery(read_table(spark, data_dir, "api_calls"))


def intraday_heart_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the heart rate series as individual readings and return each day's hourly curve.

    One row per account, day and UTC hour with a reading, including the day's resting heart rate. A day without
    readings still gets one row.
    """
    store = get_output_store(spark, out_dir)
    ingest.ingest_heart_rates(read_table(spark, data_dir, "api_calls"), store)
    return heart_rates.compute_hourly_curves(
        store.read(ingest.HEART_RATE_DAYS), store.read(ingest.HEART_RATE_READINGS)
    )
