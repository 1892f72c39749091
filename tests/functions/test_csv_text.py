"""Test the CSV expressions against a character-by-character reference parser on synthetic, mostly malformed input."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from pulsemart.functions import csv_text
from pulsemart.operators import csv_files
from tests.support.rows import collect_sorted_rows, staged, make_table_df


def reference_parse_csv(text: str) -> tuple[list[list[str]], tuple]:
    """Return the records before the first error, and that error's reason, record number and field counts."""
    records, pos = [], 0

    def at_line_end() -> bool:
        return pos == len(text) or text.startswith(("\n", "\r\n"), pos)

    while pos < len(text):
        if at_line_end():
            pos = text.index("\n", pos) + 1
            continue
        fields, state = [""], "start"
        while state == "quoted" or not at_line_end():
            char = text[pos : pos + 1]
            pos += 1
            if state == "quoted" and char:
                state, to_append = ("closed", "") if char == '"' else ("quoted", char)
            elif char == ",":
                fields = [*fields, ""]
                state = "start"
                to_append = ""
            elif char == '"' and state != "plain":
                state, to_append = "quoted", '"' * (state == "closed")
            elif char in ('"', "") or state == "closed":
                return records, ("bad_quote", len(records), None, None)
            else:
                state, to_append = "plain", char
            fields[-1] += to_append
        if records and len(fields) != len(records[0]):
            return records, ("field_count", len(records), len(records[0]), len(fields))
        records.append(fields)
    return records, (
        (None, None, None, None) if records else ("no_header", 0, None, None)
    )


def test_validation_and_parsing_match_reference_for_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n\r', repeat=length)
    ]
    files_df = make_table_df(
        spark,
        "export_files",
        *[staged(i, 0, "t.csv", text) for i, text in enumerate(texts)],
    )
    expected = [reference_parse_csv(text) for text in texts]

    errors = collect_sorted_rows(
        csv_files.validate_files(files_df), "user_id", *csv_files.ERROR_COLUMNS
    )
    assert errors == [(i, *error) for i, (_, error) in enumerate(expected)]

    parsed_df = csv_files.split_header_and_records(csv_files.get_valid_files(files_df))
    parsed_rows = collect_sorted_rows(
        parsed_df.select(
            "user_id", "header", F.transform("records", csv_text.split_fields)
        )
    )
    assert parsed_rows == [
        (i, records[0], records[1:])
        for i, (records, error) in enumerate(expected)
        if not error[0]
    ]


def test_long_fields_wide_records_and_long_files_do_not_overflow_stack(spark):
    texts = [
        'a\n"' + 'x""\n' * 100_000 + '"',
        ",".join(['"f"'] * 50_000),
        "a,b\n" * 100_000,
    ]
    files_df = make_table_df(
        spark,
        "export_files",
        *[staged(i, 0, "t.csv", text) for i, text in enumerate(texts)],
    )
    assert collect_sorted_rows(
        csv_files.validate_files(files_df),
        "user_id",
        "reason",
        "column_count",
        "record_count",
    ) == [
        (0, None, 1, 1),
        (1, None, 50_000, 0),
        (2, None, 2, 99_999),
    ]


def test_infers_first_type_matching_all_column_values(spark):
    expected = {
        ("007", "+1", "-9223372036854775808"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1.", ".5", "1e5", "-2E-3"): "double",
        ("TRUE", "false"): "boolean",
        ("2024-02-29",): "date",
        ("2024-02-29", "2025-01-01T23:59:59", "2025-01-01 00:00:00"): "timestamp",
        (): "string",
        ("1", "true"): "string",
        **{
            (cell,): "string"
            for cell in [
                " 1",
                "1\n",
                "NaN",
                "1d",
                "٣",
                "2025-02-29",
                "2025-01-01 24:00:00",
                ".",
            ]
        },
    }
    cells_df = spark.createDataFrame(
        [(list(cells),) for cells in expected], "cells array<string>"
    )
    actual = cells_df.select("cells", csv_text.detected_type(F.col("cells"))).collect()
    assert {tuple(cells): cell_type for cells, cell_type in actual} == expected


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        (["bigint"], "bigint"),
        (["bigint", "double"], "double"),
        (["timestamp", "date"], "timestamp"),
        (["bigint", "date"], "string"),
        ([], "string"),
    ],
)
def test_common_type(parts, expected):
    assert csv_text.common_type(parts) == expected


def test_renamed_columns_do_not_collide_with_existing_names(spark):
    files_df = make_table_df(
        spark, "export_files", staged(1, 0, "t.csv", "Zone,zone,Zone_2,ZONE,a.b,a_b,,")
    )
    names = [
        name
        for _, name in collect_sorted_rows(
            csv_files.extract_header_fields(files_df), "column_no", "column_name"
        )
    ]
    assert names == [
        "Zone",
        "zone__2",
        "Zone_2",
        "ZONE__3",
        "a_b",
        "a_b__2",
        "_",
        "___2",
    ]
