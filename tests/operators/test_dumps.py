"""Tests for splitting date-keyed JSON dumps into entries. The dumps are synthetic, and some are deliberately truncated."""

import json
from datetime import date

import pytest

from pulsemart.jobs import ingest
from pulsemart.operators import dumps
from pulsemart.plans.feeds import dump_entries
from pulsemart.plans.statements import build_statement
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.rows import collect_sorted_rows, make_table_df


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_entries_use_values_from_latest_dump(spark, samples, awkward_dir, source):
    data_dir = awkward_dir if source == "awkward" else str(samples / "sf0.01")
    actual = dump_entries(spark, data_dir)
    expected = run_sql(build_statement("newest_dump_entries"), data_dir)
    assert_same_rows(
        *[
            [(*row[:-1], json.loads(row[-1])) for row in to_tuples(rows)]
            for rows in (actual, expected)
        ]
    )


def test_accepts_non_object_entries_and_rejects_invalid_keys_and_dumps(spark, store):
    entries = {
        "note_2025-06-01": 'say "hi"',
        "list_2025-06-01": [1],
        "nothing_2025-06-01": None,
    }
    entries |= {"meta": {}, "x_2025-02-30": {}, "_2025-06-01": {}}
    bodies = [json.dumps(entries), '{"cut_2025-06-01": {}', "[]", None, "{}"]
    ingest.ingest_dumps(
        make_table_df(spark, "health_dumps", *[{"body": body} for body in bodies]),
        store,
    )

    assert collect_sorted_rows(
        store.read(ingest.DUMP_ENTRIES), "family", "field_names", "payload"
    ) == [
        ("list", [], "[1]"),
        ("note", [], '"say \\"hi\\""'),
    ]
    assert collect_sorted_rows(
        store.read(ingest.REJECTED_DUMP_KEYS), "dump_id", "key", "problem"
    ) == [
        *[(1, key, "unusable_key") for key in ("_2025-06-01", "meta", "x_2025-02-30")],
        *[(dump_id, None, "unreadable_dump") for dump_id in (2, 3, 4)],
    ]


def test_newer_malformed_entry_overrides_older_entry_but_null_does_not(spark):
    older = {f"fitness_age_2025-06-0{day}": {"fitnessAge": 30} for day in (1, 2)}
    newer = {"fitness_age_2025-06-01": "pending", "fitness_age_2025-06-02": None}
    dumps_df = make_table_df(
        spark, "health_dumps", {"body": json.dumps(older)}, {"body": json.dumps(newer)}
    )
    history_df = dumps.fitness_age_history(dumps_df)
    assert collect_sorted_rows(history_df, "entry_date", "fitness_age") == [
        (date(2025, 6, 1), None),
        (date(2025, 6, 2), 30.0),
    ]


def test_json_like_strings_are_not_parsed_as_objects(spark, store):
    bodies = [
        json.dumps({"a_2025-06-01": '{"a":1}', "b_2025-06-01": "{oops"}),
        r'{"c_2025-06-01": "\u007b}"}',
    ]
    ingest.ingest_dumps(
        make_table_df(spark, "health_dumps", *[{"body": body} for body in bodies]),
        store,
    )
    entries = collect_sorted_rows(
        store.read(ingest.DUMP_ENTRIES), "family", "field_names", "payload"
    )
    assert [(names, json.loads(payload)) for _, names, payload in entries] == [
        ([], '{"a":1}'),
        ([], "{oops"),
        ([], "{}"),
    ]
