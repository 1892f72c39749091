"""Device service API calls: outcome classification, logging, and response parsing.

A call is failed if its error text is non-null, even if empty. It is usable if it did not fail and
its entire payload is valid JSON. The latest call is determined by timestamp, then by id.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import hour_start
from pulsemart.functions.json_text import is_valid_json, parse_if_valid
from pulsemart.functions.numbers import total
from pulsemart.functions.text import default_if_null
from pulsemart.operators.rows import with_column_evaluated_once
from pulsemart.operators.skew import HotKeys, distinct_by_key
from pulsemart.sources.payloads import RESPONSE_SCHEMAS

CALL_ORDER = ["called_at", "call_id"]
CALL_ARGUMENTS = ["device_id", "plan_id", "calendar_date"]
OUTCOMES = ("failed", "no_data", "malformed", "usable")
FILLED_OBJECT = "filled"
EMPTY_OBJECT = "empty"
NO_OBJECT = "other"

# HTTP status codes in match order, each mapped to the phrase that the error text must contain
# in addition to the code.
READ_ERRORS = {400: "Bad Request", 401: "", 403: "", 404: "", 429: "", 500: "", 503: ""}
UPLOAD_ERRORS = {
    409: "409 Client Error: Conflict",
    413: "Request Entity Too Large",
    422: "Unprocessable Entity",
    400: "Bad Request",
    401: "Unauthorized",
    429: "Too Many Requests",
}
UPLOAD_ENDPOINT = "upload_activity"

# Recommended actions for error classes that an immediate retry will not resolve.
NEXT_STEPS = {
    "400": "give_up",
    "401": "sign_in",
    "403": "give_up",
    "404": "give_up",
    "429": "wait",
}


def is_failed_call() -> Column:
    """Return whether a call failed."""
    return F.col("error_text").isNotNull()


def filter_usable_calls(calls: DataFrame, *endpoints: str) -> DataFrame:
    """Return usable calls to ``endpoints``, with each parsed response in a column named after its endpoint."""
    endpoint = F.col("endpoint")
    payload = F.col("payload")
    parsed = [
        F.when(endpoint == name, parse_if_valid(payload, RESPONSE_SCHEMAS[name])).alias(
            name
        )
        for name in endpoints
    ]
    return (
        with_column_evaluated_once(
            calls.filter(endpoint.isin(*endpoints) & ~is_failed_call()),
            "parsed",
            F.struct(*parsed),
        )
        .filter(reduce(or_, [F.isnotnull(f"parsed.{name}") for name in endpoints]))
        .withColumns({name: F.col(f"parsed.{name}.value") for name in endpoints})
        .drop("parsed")
    )


def get_distinct_responses(calls: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    """Return the deduplicated usable calls to an endpoint, with call_id, user_id and ``columns``."""
    distinct_calls = calls.select(
        "call_id", "user_id", *columns, "endpoint", "error_text", "payload"
    ).distinct()
    return filter_usable_calls(distinct_calls, endpoint)


def get_latest_responses(
    calls: DataFrame, key: Sequence[str], *endpoints: str
) -> DataFrame:
    """Return one row per key with each endpoint's latest usable response, using one scan and one shuffle.

    Each endpoint produces two columns. ``<endpoint>`` is the parsed response. ``<endpoint>_shape`` is
    ``FILLED_OBJECT``, ``EMPTY_OBJECT`` or ``NO_OBJECT``, or null if there was no usable call.
    """
    payload = F.col("payload")
    shape = F.when(payload.rlike(r'\A\s*\{\s*"'), FILLED_OBJECT).when(
        payload.rlike(r"\A\s*\{"), EMPTY_OBJECT
    )
    versions = {
        name: F.when(F.col("endpoint") == name, F.struct(*CALL_ORDER, "shape", name))
        for name in endpoints
    }
    return (
        filter_usable_calls(calls, *endpoints)
        .withColumn("shape", shape.otherwise(NO_OBJECT))
        .groupBy(*key)
        .agg(*[F.max(version).alias(name) for name, version in versions.items()])
        .select(
            *key,
            *[f"{name}.{name}" for name in endpoints],
            *[F.col(f"{name}.shape").alias(f"{name}_shape") for name in endpoints],
        )
    )


def with_outcome(calls: DataFrame) -> DataFrame:
    """Add an ``outcome`` column that classifies each call as one of ``OUTCOMES``."""
    payload = F.col("payload")
    outcome = F.when(is_failed_call(), "failed").when(payload.isNull(), "no_data")
    return calls.withColumn(
        "outcome", outcome.when(is_valid_json(payload), "usable").otherwise("malformed")
    )


def summarize_landed_calls(landed_calls: DataFrame) -> DataFrame:
    """Aggregate call statistics per endpoint and day. Expects deduplicated calls with an ``outcome`` column."""
    return landed_calls.groupBy("endpoint", "calendar_date").agg(
        F.count("*").alias("call_count"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_calls")
            for outcome in OUTCOMES
        ],
        F.count_distinct("user_id").alias("account_count"),
        total(F.length("payload")).alias("payload_chars"),
        F.max("called_at").alias("last_called_at"),
    )


def build_log_entries(calls: DataFrame) -> DataFrame:
    """Build a log header and body for each call. Errors and empty responses get standardized JSON bodies."""
    arguments = F.concat_ws(
        ", ", *[F.col(name).cast("string") for name in CALL_ARGUMENTS]
    )
    header_suffix = F.when(is_failed_call(), ") [ERROR]").otherwise(")")
    error_body = F.to_json(F.struct(F.col("error_text").alias("error")))
    return calls.select(
        "call_id",
        "user_id",
        "called_at",
        (~is_failed_call()).alias("ok"),
        F.concat("endpoint", F.lit("("), arguments, header_suffix).alias("header"),
        F.when(is_failed_call(), error_body)
        .otherwise(default_if_null("payload", "{}"))
        .alias("body"),
    ).distinct()


def classify_error() -> Column:
    """Return the first status code matching a failed call as a string, or 'other'.

    Reads match on status or error text. Uploads fall back to the error text only when the status is null.
    """
    status = F.col("status_code")
    error_text = F.col("error_text")

    def match_first_code(errors: dict[int, str], use_text: Column) -> Column:
        matches = [
            F.when(
                (status == code)
                | (
                    use_text
                    & error_text.contains(str(code))
                    & error_text.contains(phrase)
                ),
                str(code),
            )
            for code, phrase in errors.items()
        ]
        return F.coalesce(*matches, F.lit("other"))

    upload_error = match_first_code(UPLOAD_ERRORS, status.isNull())
    read_error = match_first_code(READ_ERRORS, F.lit(True))
    return F.when(F.col("endpoint") == UPLOAD_ENDPOINT, upload_error).otherwise(
        read_error
    )


def classify_failed_calls(calls: DataFrame) -> DataFrame:
    """Return the deduplicated failed calls with their ``error_class``."""
    failed_calls = calls.filter(is_failed_call())
    return failed_calls.select(
        "call_id", "user_id", "endpoint", classify_error().alias("error_class")
    ).distinct()


def unanswered_requests(calls: DataFrame) -> DataFrame:
    """Find read requests whose attempts all failed or were malformed, with the next step for the latest error.

    A request is identified by its account, endpoint and arguments. A no-data response counts as a success.
    """
    request_key = ["user_id", "endpoint", *CALL_ARGUMENTS]
    problem = F.when(is_failed_call(), classify_error()).when(
        F.col("outcome") == "malformed", "malformed"
    )
    next_step = F.coalesce(
        *[
            F.when(F.col("last_problem") == code, step)
            for code, step in NEXT_STEPS.items()
        ]
    )
    read_calls = with_outcome(calls.filter(F.col("endpoint") != UPLOAD_ENDPOINT))
    attempts = read_calls.select(*request_key, *CALL_ORDER, problem.alias("problem"))
    return (
        distinct_by_key(attempts, HotKeys.find(calls, "user_id", "call_id"))
        .groupBy(*request_key)
        .agg(
            F.count("*").alias("attempts"),
            F.max("called_at").alias("last_called_at"),
            F.max_by("problem", F.struct(*CALL_ORDER)).alias("last_problem"),
            F.count("problem").alias("problems"),
        )
        .filter(F.col("problems") == F.col("attempts"))
        .withColumn("next_step", default_if_null(next_step, "retry"))
        .drop("problems")
    )


def count_hourly_failures(distinct_calls: DataFrame) -> DataFrame:
    """Count calls and failures by type per endpoint and clock hour. Supports batch and streaming input."""
    status = F.col("status_code")
    return (
        distinct_calls.groupBy(
            "endpoint", hour_start(F.col("called_at")).alias("hour_start")
        )
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(is_failed_call()).alias("failed_calls"),
            F.count_if(is_failed_call() & (status == 429)).alias("rate_limited_calls"),
            F.count_if(is_failed_call() & status.isin(401, 403)).alias("auth_failures"),
            F.count_if(is_failed_call() & status.between(500, 599)).alias(
                "server_errors"
            ),
        )
        .withColumn("failure_share", F.col("failed_calls") / F.col("call_count"))
    )
