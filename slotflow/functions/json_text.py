"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_single_value(text: Column) -> Column:
    """Return a JSON string's content, or any other value's JSON text; null unless the input is exactly one value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in
    an array with its own MD5 hash as a sentinel second element, which is only read back if the input parses cleanly.
    """
    sentinel = F.md5(text)
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(parsed_array),
        lambda parsed: F.when(F.get(parsed, 1) == sentinel, F.get(parsed, 0)),
    )[0]


def json_object(text: ColumnOrName) -> Column:
    """Return the column's JSON object as a string, decoding it once if double-encoded; null if not a valid object."""
    text = as_column(text)
    decoded = F.when(text.rlike(r'^\s*"'), _parse_single_value(text)).otherwise(text)
    return F.transform(
        F.array(decoded),
        lambda value: F.when(value.rlike(r"^\s*\{"), _parse_single_value(value)),
    )[0]


def json_field(document: ColumnOrName, path: str, data_type: str = "string") -> Column:
    """Extract the value at a dotted path; null if missing, null or of another type. Any value can be read as a string."""
    field_names = path.split(".")
    for field_name in reversed(field_names):
        data_type = f"struct<`{field_name}`:{data_type}>"
    value = F.from_json(document, data_type)
    for field_name in field_names:
        value = value[field_name]
    return value


def json_element_count(document: ColumnOrName, path: str) -> Column:
    """Return the length of the array at a dotted path; null if there is no array."""
    return F.array_size(json_field(document, path, "array<string>"))


def json_key_count(document: ColumnOrName) -> Column:
    """Count the distinct top-level keys."""
    return F.array_size(F.array_distinct(F.json_object_keys(document)))
