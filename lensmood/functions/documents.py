"""Strict JSON parsing."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    get,
    json_object_keys,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flawed')"
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:16]}"


def once(value: Column) -> Column:
    """Evaluate an expensive column once per row. Must be a top-level expression in `select` or `withColumn`.

    Predicate pushdown inlines an ordinary expression into every filter that references it. Filters on a
    generator's output cannot be pushed down, so the value is wrapped in one that yields exactly one row.
    """
    return explode(array(value))


def parse_json_object(text: str, fields: str) -> Column:
    """Parse the declared `fields` of a JSON object, returning null unless the text is one well-formed object.

    A field of the wrong type becomes null without affecting the others. Plain `from_json` flags type
    mismatches the same way as syntax errors, and ignores trailing text. The text is therefore parsed as the
    first element of an array whose second is a random sentinel that the input cannot forge. Like `once`,
    this must be used as a top-level expression.
    """
    envelope = f"""concat('{{"{_SENTINEL_FIELD}":[', {text}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    schema = f"{_SENTINEL_FIELD} array<struct<{fields}, {_SENTINEL_FIELD}: boolean>>, flawed string"

    def extract_payload(parsed: Column) -> Column:
        has_sentinel = (size(parsed[_SENTINEL_FIELD]) == 2) & get(
            parsed[_SENTINEL_FIELD], 1
        )[_SENTINEL_FIELD]
        is_well_formed = (
            parsed["flawed"].isNull() | json_object_keys(parsed["flawed"]).isNotNull()
        )
        return when(
            has_sentinel & is_well_formed,
            get(parsed[_SENTINEL_FIELD], 0).dropFields(_SENTINEL_FIELD),
        )

    return explode(
        transform(
            expr(f"array(from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS}))"),
            extract_payload,
        )
    )
