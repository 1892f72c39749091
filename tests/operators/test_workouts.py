"""Test workout JSON transformations against a recursive reference implementation. The documents are synthetic."""

import json
from pathlib import Path

import pytest

from pulsemart.jobs import export
from pulsemart.operators import workouts
from pulsemart.plans.exports import workout_upload_copies
from tests.support.compare import run_sql, to_tuples
from tests.support.rows import NOW, collect_sorted_rows, make_table_df


def without_step_ids(value):
    if isinstance(value, dict):
        return {
            key: without_step_ids(child)
            for key, child in value.items()
            if key != "stepId"
        }
    return (
        [without_step_ids(child) for child in value]
        if isinstance(value, list)
        else value
    )


def key_count(value) -> int:
    if isinstance(value, dict):
        return len(value) + key_count(list(value.values()))
    return sum(map(key_count, value)) if isinstance(value, list) else 0


def expected_copy(body: str | None) -> tuple | None:
    try:
        original = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(original, dict):
        return None
    name = "Workout" if original.get("workoutName") is None else original["workoutName"]
    updated = {
        key: value
        for key, value in original.items()
        if key not in ("workoutId", "ownerId")
    }
    updated |= dict.fromkeys(["createdDate", "updatedDate"], "2025-06-20T22:00:00.0")
    updated["workoutName"] = f"Uploaded {name} - 2025-06-20 22:00:00"
    cleaned = {
        key: without_step_ids(value) if key == "workoutSegments" else value
        for key, value in updated.items()
    }
    return (
        updated["workoutName"],
        key_count(updated) - key_count(cleaned),
        key_count(cleaned),
        cleaned,
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_upload_copies_match_reference(
    spark, samples, awkward_dir, store, caplog, source
):
    data_dir = awkward_dir if source == "awkward" else str(samples / "sf0.01")
    expected = {
        row[0]: expected_copy(row[2])
        for row in to_tuples(run_sql("FROM workouts", data_dir))
    }
    copies = workout_upload_copies(spark, data_dir, out_dir=store.root).collect()

    actual = {row.workout_id: (*row[2:5], json.loads(row.body)) for row in copies}
    assert actual == {workout_id: copy for workout_id, copy in expected.items() if copy}
    assert f"{len(expected) - len(actual)} workouts are not JSON objects" in caplog.text
    part_files = Path(store.snapshot().folder(export.WORKOUT_FILES)).glob("part-*")
    assert sorted(
        line for path in part_files for line in path.read_text().splitlines()
    ) == sorted(r.body for r in copies)


def test_handles_deeply_nested_steps(spark):
    depth = 20_000
    step = '{"stepId":1,"endCondition":"time","endConditionValue":30}'
    nested_steps = (
        '{"stepId":2,"stepType":"repeat","workoutSteps":[' * depth + step + "]}" * depth
    )
    outer_repeat = f'{{"stepType":"repeat","numberOfIterations":2,"workoutSteps":[{nested_steps}]}}'
    workouts_df = make_table_df(
        spark,
        "workouts",
        {
            "workout_id": 1,
            "body": f'{{"workoutSegments":[{{"workoutSteps":[{outer_repeat}]}}]}}',
        },
    )

    assert collect_sorted_rows(workouts.compute_expanded_totals(workouts_df)) == [
        (1, 1, 1, depth + 1, depth + 2, 2, 60, 0)
    ]
    copy = workouts.prepare_for_upload(workouts_df, NOW).first()
    assert (
        copy.step_ids_removed,
        copy.body.count("repeat"),
        "stepId" in copy.body,
    ) == (depth + 1, depth + 1, False)


def test_preserves_numeric_precision(spark):
    numbers = '"exact":[0.10000000000000000001,1e400,123456789012345678901234567890]'
    assert (
        numbers
        in workouts.prepare_for_upload(
            make_table_df(spark, "workouts", {"body": f"{{{numbers}}}"}), NOW
        )
        .first()
        .body
    )
