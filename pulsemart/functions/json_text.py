"""JSON parsing and serialization.

Input is valid only if the entire string is a single JSON value. Declared schemas are applied
leniently: a field with an unexpected type becomes null without affecting the other fields.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemart.functions.reuse import evaluate_once

# Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
# wrapped in a larger JSON value between random sentinels that it cannot forge or bypass.
_START_MARK = uuid.uuid4().hex
_END_MARK = uuid.uuid4().hex

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def parse_variant(text: Column) -> Column:
    """Parse a JSON string into a variant, returning null if it is invalid."""

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_MARK,
            F.variant_get(pair, "$[0]", "variant"),
        )

    return evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]'))), unwrap
    )


def parse_if_valid(
    text: Column, schema: str, fallback_parser: Callable[[Column], Column] | None = None
) -> Column:
    """Parse JSON with a declared schema into a struct with a ``value`` field, returning null for invalid JSON.

    Input that matches the schema uses the streaming parser, which is twice as fast. Other input is
    parsed as a variant and converted by ``fallback_parser`` (default: ``cast_variant``). The streaming
    parser supports any nesting depth; variants are limited to 1,000 levels.
    """

    def from_variant(variant: Column) -> Column:
        value = (
            fallback_parser(variant)
            if fallback_parser
            else cast_variant(variant, schema)
        )
        return F.when(variant.isNotNull(), F.struct(value.alias("value")))

    def unwrap(parsed: Column) -> Column:
        entries = parsed["found"]
        is_single_value = F.map_keys(entries) == F.lit([_START_MARK, _END_MARK])
        fallback_value = evaluate_once(parse_variant(text), from_variant)
        return F.when(parsed["refused"].isNotNull(), fallback_value).when(
            is_single_value, F.struct(entries[_START_MARK].alias("value"))
        )

    wrapped = F.concat(
        F.lit(f'{{"found":{{"{_START_MARK}":'), text, F.lit(f',"{_END_MARK}":null}}}}')
    )
    return evaluate_once(
        F.from_json(
            wrapped,
            f"found map<string, {schema}>, refused string",
            _STRICT_PARSE_OPTIONS,
        ),
        unwrap,
    )


def is_valid_json(text: Column) -> Column:
    """Check whether the text is valid JSON."""
    # Empty struct schemas let the parser skip the contents of typical responses, at any nesting depth.
    is_valid_array, is_valid_object = (
        parse_if_valid(text, schema).isNotNull()
        for schema in ("array<struct<>>", "struct<>")
    )
    return F.when(text.rlike(r"\A\s*\["), is_valid_array).otherwise(is_valid_object)


def cast_variant(value: Column | str, schema: str) -> Column:
    """Cast a variant to a declared schema. Missing fields become null and unknown fields are ignored."""
    return F.try_variant_get(value, "$", schema)


def variant_to_map(value: Column | str) -> Column:
    """Convert a variant object to a map, returning null for non-objects."""
    return cast_variant(value, "map<string,variant>")


def compact_array(elements: Column) -> Column:
    """Remove null elements from an array. A null array becomes an empty one."""
    return F.coalesce(
        F.filter(elements, lambda element: element.isNotNull()), F.array()
    )


def serialize_json(value: Column, indented: bool = False) -> Column:
    """Serialize a value to JSON, keeping nulls and writing dates and timestamps in ISO format at any depth."""
    return F.to_json(value, {**_WRITE_OPTIONS, "pretty": str(indented).lower()})
