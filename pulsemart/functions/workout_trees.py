"""Tree traversal of workout documents, whose repeat groups can nest to any depth.

Spark has no recursive types, and flattening one level per pass would rewrite the whole table
once per level. Each document is instead traversed in a single pass by an Arrow UDF.
"""

import json
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEP_TOTALS_SCHEMA = """struct<plain_steps bigint, repeat_groups bigint, max_depth int, executed_steps bigint,
                         planned_seconds bigint, planned_meters bigint>"""
_UPLOAD_PAYLOAD_SCHEMA = "struct<workout_name string, step_ids_removed bigint, keys_left bigint, body string>"
_TOTAL_FIELD_BY_CONDITION = {"time": "planned_seconds", "distance": "planned_meters"}


def step_totals(body: Column) -> Column:
    """Compute a workout's step totals, both as defined and with repeats expanded; null if ``body`` is not a JSON object."""
    return _apply_workout_udf(_compute_step_totals, _STEP_TOTALS_SCHEMA, body)


def build_upload_payload(body: Column, name_suffix: str, timestamp: str) -> Column:
    """Strip a workout's server-assigned IDs and update its name and timestamps; null if ``body`` is not a JSON object."""
    return _apply_workout_udf(
        lambda workout: _build_upload_record(workout, name_suffix, timestamp),
        _UPLOAD_PAYLOAD_SCHEMA,
        body,
    )


def _apply_workout_udf(
    func: Callable[[dict], dict], schema: str, body: Column
) -> Column:
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_document(text: str) -> dict | None:
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            workout = _parse_json(text)
            return func(workout) if isinstance(workout, dict) else None
        finally:
            sys.setrecursionlimit(original_limit)

    def process_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [process_document(text or "") for text in bodies.to_pylist()], arrow_type
        )

    return F.arrow_udf(process_batch, result_type)(body)


def _parse_json(text: str) -> object:
    # NaN and Infinity are not valid JSON; int() rejects them with a ValueError.
    decoder = json.JSONDecoder(parse_float=_parse_float_lossless, parse_constant=int)
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            # Fall back to the pure-Python scanner, which is slower but not limited by the C stack.
            decoder.scan_once = json.scanner.py_make_scanner(decoder)
            return decoder.decode(text)
    except ValueError:
        return None


class _RawNumber:
    """A JSON number kept as its original text because it would not round-trip through ``float``."""

    def __init__(self, text: str):
        self.text = text


def _parse_float_lossless(text: str) -> float | _RawNumber:
    return float(text) if repr(float(text)) == text else _RawNumber(text)


def _serialize_json(value: object) -> str:
    try:
        return json.dumps(value, separators=(",", ":"))
    except (TypeError, RecursionError):
        return _serialize_json_fallback(value)


def _serialize_json_fallback(value: object) -> str:
    """Serialize values the standard encoder cannot handle: ``_RawNumber`` instances and very deep nesting."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{json.dumps(key)}:{_serialize_json_fallback(child)}"
                    for key, child in value.items()
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return (
            "[" + ",".join([_serialize_json_fallback(child) for child in value]) + "]"
        )
    return value.text if isinstance(value, _RawNumber) else json.dumps(value)


def _get_objects(parent: dict, key: str) -> list[dict]:
    elements = parent.get(key)
    return (
        [element for element in elements if isinstance(element, dict)]
        if isinstance(elements, list)
        else []
    )


def _get_int(parent: dict, key: str, default: int) -> int:
    value = parent.get(key)
    return value if isinstance(value, int) else default


def _compute_step_totals(workout: dict) -> dict:
    totals = dict.fromkeys(
        ["plain_steps", "repeat_groups", "max_depth", "executed_steps"], 0
    )
    totals |= dict.fromkeys(_TOTAL_FIELD_BY_CONDITION.values(), 0)
    stack = [(segment, 1, 1) for segment in _get_objects(workout, "workoutSegments")]
    while stack:
        parent, depth, repetitions = stack.pop()
        for step in _get_objects(parent, "workoutSteps"):
            totals["max_depth"] = max(totals["max_depth"], depth)
            if step.get("stepType") == "repeat":
                totals["repeat_groups"] += 1
                stack.append(
                    (
                        step,
                        depth + 1,
                        repetitions * _get_int(step, "numberOfIterations", 1),
                    )
                )
                continue
            totals["plain_steps"] += 1
            totals["executed_steps"] += repetitions
            if total_field := _TOTAL_FIELD_BY_CONDITION.get(
                str(step.get("endCondition"))
            ):
                totals[total_field] += repetitions * _get_int(
                    step, "endConditionValue", 0
                )
    # Nested repeats multiply, so a total can overflow bigint. Return null for it instead of failing the job.
    return {
        name: total if total.bit_length() < 64 else None
        for name, total in totals.items()
    }


def _build_upload_record(workout: dict, name_suffix: str, timestamp: str) -> dict:
    old_name = workout.get("workoutName")
    name = f"Uploaded {'Workout' if old_name is None else old_name} - {name_suffix}"
    payload = {
        key: value
        for key, value in workout.items()
        if key not in ("workoutId", "ownerId")
    }
    payload |= {"workoutName": name, "createdDate": timestamp, "updatedDate": timestamp}
    nodes_with_step_id = [
        node
        for node in _collect_objects(payload.get("workoutSegments"))
        if "stepId" in node
    ]
    for node in nodes_with_step_id:
        del node["stepId"]
    return {
        "workout_name": name.encode(errors="replace").decode(),
        "step_ids_removed": len(nodes_with_step_id),
        "keys_left": sum(map(len, _collect_objects(payload))),
        "body": _serialize_json(payload),
    }


def _collect_objects(value: object) -> list[dict]:
    containers = [[value]]
    for container in containers:
        children = container.values() if isinstance(container, dict) else container
        containers.extend(
            child for child in children if isinstance(child, (dict, list))
        )
    return [container for container in containers if isinstance(container, dict)]
