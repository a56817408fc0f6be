"""Parse the JSON payloads that the ad platform sends with each delivery row."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    transform,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:["\\]|u0022)'


def json_field(payload: Column | str, name: str, data_type: str = "string") -> Column:
    """Extract a top-level JSON field; return null if it is missing or the payload is malformed.

    Spark's parser ignores trailing content and returns partial results for truncated payloads.
    To reject these, the payload is parsed inside both an object and an array, which succeeds only
    for a single complete value. Numbers are quoted first to preserve their original formatting.
    """
    quoted = regexp_replace(
        payload, rf'("{re.escape(name)}"\s*:\s*)({JSON_NUMBER})', '$1"$2"'
    )
    envelope = from_json(
        concat(lit('{"payload":'), quoted, lit(',"complete":true}')),
        f"payload struct<`{name}`: {data_type}>, complete boolean",
        STRICT_JSON,
    )
    is_single_value = json_array_length(concat(lit("["), payload, lit("]"))) == 1
    return when(envelope["complete"] & is_single_value, envelope["payload"][name])


def json_entries(payload: Column | str, name: str, schema: str) -> Column:
    """Parse a top-level array field into ``schema`` structs; return null if there is no array.

    Entries are parsed independently, so a malformed entry does not affect the others. Non-object
    entries have null fields. Quotes and backslashes inside strings are replaced with ``_`` so
    that a string cannot be parsed as an object.
    """
    sanitized = regexp_replace(payload, ESCAPED_QUOTE_OR_BACKSLASH, "_")
    entries = json_field(sanitized, name, "array<string>")
    return transform(entries, lambda entry: from_json(entry, schema, STRICT_JSON))
