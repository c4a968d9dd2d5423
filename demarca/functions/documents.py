"""Strict JSON parsing.

``from_json`` coerces any value into a string field, making ``1`` and ``"1"`` indistinguishable. To
tell them apart, every string in the document, including keys, is first prefixed with a marker.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "_"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+")'


def parse_json_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse ``fields`` (name to type) from ``text``; null unless it is exactly one JSON object.

    Parsed strings keep their marker prefix, and duplicate keys take the last value. On its own,
    ``from_json`` returns partial results for truncated input and ignores trailing content. To
    reject both, the text is wrapped in an envelope ending in a sentinel key, which the parser
    reaches only if neither occurs. Input keys are prefixed, so they cannot spoof the sentinel.
    """
    marked = F.regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_MARKER}$1')
    envelope = F.concat(F.lit('{"documents":['), marked, F.lit('],"complete":true}'))
    schema = f"documents ARRAY<{_build_struct_ddl(fields, _STRING_MARKER)}>, complete BOOLEAN"

    def extract_document(parsed: Column) -> Column:
        is_single = (F.size(parsed["documents"]) == 1) & (
            F.size(F.json_object_keys(envelope)) == 2
        )
        return F.when(
            parsed["complete"] & is_single,
            parsed["documents"][0].cast(_build_struct_ddl(fields)),
        )

    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_document
    )[0]


def parse_nested_object(nested_json: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse ``fields`` from a nested object that ``parse_json_object`` returned as a string."""
    return F.from_json(nested_json, _build_struct_ddl(fields, _STRING_MARKER)).cast(
        _build_struct_ddl(fields)
    )


def string_value(field: Column) -> Column:
    """Return the field's value without its marker if it was a JSON string, otherwise null."""
    return F.when(
        field.startswith(_STRING_MARKER),
        F.substr(field, F.lit(len(_STRING_MARKER) + 1)),
    )


def get_text_value(field: Column) -> Column:
    """Return the field's string value, or its JSON text for other types, with markers removed."""
    unmarked = F.regexp_replace(field, f'"{_STRING_MARKER}{_REST_OF_STRING}', '"$1')
    return F.coalesce(string_value(field), unmarked)


def _build_struct_ddl(fields: Mapping[str, str], prefix: str = "") -> str:
    return f"STRUCT<{', '.join(f'{prefix}{name}: {dtype}' for name, dtype in fields.items())}>"
