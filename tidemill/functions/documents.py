"""Strict JSON parsing using Spark's variant type. Paths look like ``$.data.records[0].id``."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.values import is_true

JsonScalar = str | int | float | bool

# Spark's parser rejects strings with more characters than this, in the same way as it rejects malformed JSON.
MAX_JSON_LENGTH = 20_000_000


def parse_json(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless the entire string is exactly one JSON value.

    Spark ignores anything after the first value. To detect trailing content, the text is parsed as the first element
    of an array whose second and last element must be the text's hash. If parsing fails and the text is long enough
    for ``MAX_JSON_LENGTH`` to be the cause, the job fails rather than treating the text as malformed JSON.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    may_be_oversized_json = (F.octet_length(text) > MAX_JSON_LENGTH) & text.rlike(
        r'\A\s*[\[{"]'
    )
    error_message = (
        f"a text of over {MAX_JSON_LENGTH} bytes may be JSON, but is too large to parse"
    )
    wrapped = F.coalesce(
        wrapped, F.when(may_be_oversized_json, F.raise_error(error_message))
    )

    def unwrap(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.to_json(F.get(items, 1)) == sentinel),
            F.get(items, 0),
        )

    return F.get(F.transform(F.array(get_variant_array(wrapped)), unwrap), 0)


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is a complete JSON object."""
    return F.when(text.rlike(r"\A\s*\{"), parse_json(text))


def get_variant(document: Column, path: str = "$") -> Column:
    """Return the variant at ``path``. The result is SQL null for a missing path, but not for a JSON null."""
    return document if path == "$" else F.try_variant_get(document, path, "variant")


def has_path(document: Column, path: str) -> Column:
    """Check whether ``path`` exists, even if its value is JSON null."""
    return get_variant(document, path).isNotNull()


def has_value(document: Column, path: str) -> Column:
    """Check whether ``path`` exists and its value is not JSON null."""
    return has_path(document, path) & ~F.is_variant_null(get_variant(document, path))


def _get_typed_value(
    document: Column, path: str, type_pattern: str, data_type: str
) -> Column:
    type_matches = F.schema_of_variant(get_variant(document, path)).rlike(
        f"^(?:{type_pattern})"
    )
    return F.when(type_matches, F.try_variant_get(document, path, data_type))


def string_at(document: Column, path: str = "$") -> Column:
    """Return the unescaped string at ``path``; null for any other type."""
    return _get_typed_value(document, path, "STRING", "string")


def integer_at(document: Column, path: str = "$") -> Column:
    """Return the 64-bit integer at ``path``; null for any other type."""
    return _get_typed_value(document, path, "BIGINT", "bigint")


def number_at(document: Column, path: str = "$") -> Column:
    """Return the number at ``path`` as a double; null for any other type."""
    return _get_typed_value(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def get_variant_array(document: Column, path: str = "$") -> Column:
    """Return the JSON array at ``path`` as an array of variants; null for any other type."""
    return F.try_variant_get(document, path, "array<variant>")


def json_path_equals(document: Column, path: str, expected: JsonScalar) -> Column:
    """Check whether the value at ``path`` equals ``expected``. Types must match: the string "1" is not the number 1."""
    if isinstance(expected, bool):
        is_equal = _get_typed_value(document, path, "BOOLEAN", "boolean") == expected
    elif isinstance(expected, str):
        is_equal = string_at(document, path) == expected
    else:
        is_equal = F.coalesce(
            integer_at(document, path) == expected,
            number_at(document, path) == expected,
        )
    return is_true(is_equal)


def prepend_key(object_text: Column, key: str, value: Column) -> Column:
    """Prepend ``key`` with a variant ``value`` to a non-empty JSON object string, leaving the rest unchanged."""
    remainder = F.substr(object_text, F.instr(object_text, "{") + 1)
    return F.concat(
        F.lit("{" + json.dumps(key) + ": "), F.to_json(value), F.lit(", "), remainder
    )


def is_json_content_type(content_type: Column) -> Column:
    """Check whether a content type indicates JSON."""
    return is_true(F.lower(content_type).contains("application/json"))
