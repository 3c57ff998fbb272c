"""Strict parsing of raw JSON responses.

By default, `from_json` ignores text after the first value, returns partial results for a malformed
payload and coerces numbers to strings. These functions reject a malformed payload entirely, and keep
a field only if it has the declared JSON type.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_FIELD = f"seal_{secrets.token_hex(16)}"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "_"  # no JSON value starts with this character


def parse_payload(payload: Column | str, schema: str) -> Column:
    """Parse a payload wrapped in an array with a trailing sentinel, which is reached only if the payload is complete.

    The array and the sentinel use a random field name, so a payload cannot spoof them. Store the result
    in its own column so that it is parsed only once, and unwrap it with `get_payload_body`.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        payload,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    return F.from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<struct<{schema}, {_SENTINEL_FIELD}: boolean>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def get_payload_body(parsed: Column) -> Column:
    """Return the payload as a struct; null unless it is exactly one well-formed object that matches the schema."""
    return F.when(
        F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD] & parsed["fault"].isNull(),
        F.get(parsed[_SENTINEL_FIELD], 0),
    )


def cast_variant_strict(value: Column, sql_type: str) -> Column:
    """Cast a variant to `string`, `boolean` or `bigint`; null if it holds any other type than the one requested."""
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )


def parse_untyped_array(payload: Column | str, field_name: str) -> Column:
    """Parse a payload with an array field of arbitrary element types. Unwrap it with `get_array_elements`.

    Elements are read as strings, which never fails. Every JSON string, including keys, is prefixed first
    so that the string "1" can still be distinguished from the number 1.
    """
    return parse_payload(
        F.regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1'),
        f"{_STRING_PREFIX}{field_name}: array<string>",
    )


def get_array_elements(parsed: Column, field_name: str) -> Column:
    return get_payload_body(parsed)[_STRING_PREFIX + field_name]


def cast_element(element: Column, sql_type: str) -> Column:
    """Like `cast_variant_strict`, for an element of `get_array_elements` or a value from `get_element_field`."""
    match sql_type:
        case "string":
            return F.when(
                element.startswith(_STRING_PREFIX), F.substr(element, F.lit(2))
            )
        case "boolean":
            return F.when(element.isin("true", "false"), element == "true")
        case _:
            return F.when(element.rlike(r"\A-?[0-9]+\z"), element.try_cast(sql_type))


def parse_element_fields(element: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a `get_array_elements` element for `get_element_field`; null unless it is an object."""
    return F.from_json(
        F.when(element.startswith("{"), element),
        ", ".join(f"{_STRING_PREFIX}{name} string" for name in field_names),
    )


def get_element_field(parsed_fields: Column, field_name: str) -> Column:
    return parsed_fields[_STRING_PREFIX + field_name]
