"""Strict RFC 4180 parsing of CSV files stored in a string column.

Spark's CSV source applies one header to all files and silently repairs stray quotes. Export headers
vary by account and malformed files must be rejected, so the files are parsed with regular expressions
instead. All repetition is possessive, so matching runs in linear time and cannot overflow the stack.
"""

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemart.functions.dates import CLOCK_PATTERN, DATE_PATTERN, format_timestamp

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_WELL_QUOTED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# A record ends at the next LF or CRLF outside quotes. An unclosed quote consumes the rest of the file.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'

# Inferable cell types, most specific first, each mapped to its regex pattern and Spark type.
CELL_TYPES = {
    "bigint": (r"[+-]?\d++", "bigint"),
    "double": (r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?", "double"),
    "boolean": (r"(?i:true|false)", "boolean"),
    "date": (DATE_PATTERN, "date"),
    "timestamp": (rf"{DATE_PATTERN}(?:[ T]{CLOCK_PATTERN})?", "timestamp_ntz"),
}
_WIDER_TYPE = {"bigint": "double", "date": "timestamp"}

# Declared schemas also support 'datetime', which must match 'yyyy-MM-dd HH:mm:ss' exactly.
_READABLE_TYPES = {
    **CELL_TYPES,
    "datetime": (f"{DATE_PATTERN} {CLOCK_PATTERN}", "timestamp_ntz"),
}

# Characters not allowed in column names; \p{Cc} matches control characters.
_INVALID_NAME_CHARS = r'[!"$()*,./;?@\[\\\]^`{}~\p{Cc}]'


def split_records(text: Column) -> Column:
    """Split a file into records, header first, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def extract_header(text: Column) -> Column:
    """Extract the header record without scanning the rest of the file."""
    return F.regexp_extract(text, _RECORD, 0)


def split_csv_stream(stream: BinaryIO, chunk_size: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(record_offset, chunk)`` pairs; each chunk is about ``chunk_size`` bytes and includes the header."""

    def read_chunk() -> bytes:
        lines = [stream.read(chunk_size)]
        quote_count = lines[0].count(b'"')
        while lines[-1] and (quote_count % 2 or not lines[-1].endswith(b"\n")):
            lines.append(stream.readline())
            quote_count += lines[-1].count(b'"')
        return b"".join(lines)

    record_offset, chunk = 0, read_chunk()
    while next_chunk := read_chunk():
        if records := re.findall(_RECORD.encode(), chunk):
            yield record_offset, chunk
            record_offset = record_offset + len(records) - 1
            next_chunk = records[0] + b"\r\n" + next_chunk
        chunk = next_chunk
    yield record_offset, chunk


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, or 0 if its quoting is invalid."""

    def count_unquoted_fields(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1

    return (
        F.when(~record.contains('"'), count_unquoted_fields(record))
        .when(
            record.rlike(_WELL_QUOTED_RECORD),
            count_unquoted_fields(F.regexp_replace(record, _QUOTED_FIELD, "")),
        )
        .otherwise(0)
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. The record's quoting must be valid."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def parse_cell(cell: Column, cell_type: str) -> Column:
    """Parse a cell as ``cell_type``, returning null if it is empty or does not match the type's format."""
    if cell_type == "string":
        return F.when(cell != "", cell)
    pattern, spark_type = _READABLE_TYPES[cell_type]
    return F.when(cell.rlike(rf"\A{pattern}\z"), cell).try_cast(spark_type)


def detected_type(cells: Column) -> Column:
    """Infer the type of an array of non-empty cells: the first of ``CELL_TYPES`` to match all, else (or if empty) 'string'."""

    def all_cells_match(cell_type: str) -> Column:
        return F.forall(cells, lambda cell: parse_cell(cell, cell_type).isNotNull())

    candidate_types = [
        F.when(all_cells_match(cell_type), cell_type) for cell_type in CELL_TYPES
    ]
    return F.coalesce(
        F.when(F.size(cells) == 0, "string"), *candidate_types, F.lit("string")
    )


def common_type(cell_types: Iterable[str]) -> str:
    """Return the narrowest type compatible with all the given types, falling back to 'string'."""
    distinct_types = set(cell_types)
    widened_types = distinct_types - {
        narrow for narrow, wide in _WIDER_TYPE.items() if wide in distinct_types
    }
    return widened_types.pop() if len(widened_types) == 1 else "string"


def can_widen(from_type: Column, to_type: Column) -> Column:
    """Check whether ``from_type`` can be widened to ``to_type``. Assumes the two types differ."""
    wider_type = F.coalesce(
        *[F.when(from_type == narrow, wide) for narrow, wide in _WIDER_TYPE.items()]
    )
    return (to_type == "string") | (to_type == wider_type)


def format_cell(value: Column, cell_type: str) -> Column:
    """Format a value as a CSV field that round-trips through ``parse_cell``, except fractional seconds and empty strings."""
    text = format_timestamp(value) if cell_type == "datetime" else value.cast("string")
    if cell_type == "string":
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        text = F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def clean_name(name: Column) -> Column:
    """Sanitize a header field into a valid column name by replacing invalid characters with underscores."""
    return F.when(name == "", "_").otherwise(
        F.regexp_replace(name, _INVALID_NAME_CHARS, "_")
    )


def deduplicate_names(names: Column) -> Column:
    """Deduplicate column names case-insensitively: the second 'Zone' becomes 'Zone_2', and so on.

    The separator has one more underscore than any existing numeric suffix, so a renamed
    column can never collide with an existing name.
    """
    separator_lengths = F.transform(
        names, lambda name: F.length(F.regexp_extract(name, r"(_++)\d++\z", 1))
    )
    separator = F.repeat(F.lit("_"), F.array_max(separator_lengths) + 1)

    def suffix_duplicate(name: Column, index: Column) -> Column:
        occurrence = F.size(
            F.filter(
                F.slice(names, 1, index + 1),
                lambda other: F.lower(other) == F.lower(name),
            )
        )
        return F.when(occurrence == 1, name).otherwise(
            F.concat(name, separator, occurrence.cast("string"))
        )

    return F.transform(names, suffix_duplicate)
