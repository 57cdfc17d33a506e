"""Strict JSON parsing and serialization to the JSON wire format."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.evaluation import with_value
from duewatch.functions.times import format_epoch_seconds

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The sentinel and marker are random per process to avoid collisions with input text. They never appear in results.
SENTINEL_FIELD = f"_{uuid.uuid4().hex[:12]}"
SENTINEL_JSON = f'{{"{SENTINEL_FIELD}":true}}'
NUMBER_MARKER = uuid.uuid4().hex[:12]

# Starting at the end of the previous match, capture the text before the next unquoted number, then the number.
NEXT_NUMBER_PATTERN = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)'


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct of `fields_ddl`. Return null unless the text is exactly one valid object.

    Spark stops parsing after the first value and keeps any fields read before an error. To detect both cases,
    the text is wrapped in an array and followed by a sentinel, which the parser only reaches after a
    well-formed value with no trailing content.
    """

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & F.get(pair, 1)[SENTINEL_FIELD], F.get(pair, 0)
        )

    return with_value(
        F.from_json(
            _wrap_with_sentinel(text),
            f"array<struct<{fields_ddl}, {SENTINEL_FIELD} boolean>>",
            STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def quote_numbers(text: Column | str) -> Column:
    """Rewrite JSON numbers as marker-prefixed strings so Spark's parser doesn't round them to doubles.

    Parse the fields as strings, then use `is_number` and `strip_number_markers`. Malformed JSON stays malformed.
    """
    return F.regexp_replace(text, NEXT_NUMBER_PATTERN, f'$1"\\{NUMBER_MARKER}$2"')


def is_number(field: Column) -> Column:
    return field.startswith(NUMBER_MARKER)


def strip_number_markers(field: Column) -> Column:
    """Remove number markers, returning a string's content, a number's original digits, or nested JSON text."""
    return (
        F.when(is_number(field), F.substr(field, F.lit(len(NUMBER_MARKER) + 1)))
        .when(
            field.contains(NUMBER_MARKER),
            F.regexp_replace(field, f'"{NUMBER_MARKER}([^"]*)"', "$1"),
        )
        .otherwise(field)
    )


def parse_value(text: Column | str, data_type: str) -> Column:
    """Parse exactly one JSON value as an array or map type. Return null for malformed JSON or a type mismatch."""

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (F.to_json(F.get(pair, 1)) == SENTINEL_JSON),
            F.get(pair, 0),
        )

    return with_value(
        F.try_parse_json(_wrap_with_sentinel(text)).try_cast("array<variant>"),
        unwrap_if_valid,
    ).try_cast(data_type)


def json_number(value: Column, number_type: str) -> Column:
    """Extract a number from a variant. Return null for any other type, including numeric strings."""
    return F.to_json(value).try_cast(number_type)


def to_json_message(columns: Sequence[str], time_column: str) -> Column:
    """Serialize flat columns to compact JSON, keeping nulls and appending `time_column` in epoch seconds."""
    payload = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    epoch_seconds = F.coalesce(format_epoch_seconds(time_column), F.lit("null"))
    return F.concat(
        F.rtrim(payload, F.lit("}")),
        F.lit(f',"{time_column}":'),
        epoch_seconds,
        F.lit("}"),
    )


def _wrap_with_sentinel(text: Column | str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{SENTINEL_JSON}]"))
