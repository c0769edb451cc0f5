"""Strict parsing of typed values and JSON from strings.

Spark's casts are lenient: they accept ``NaN``, ``1e3`` or ``2024-1``. To keep guessed values out of the data,
a string is cast only when it exactly matches the expected format, and becomes null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Accepted formats per type, matched after trimming. Dates before the year 1900 are rejected.
_DATE_PATTERN = r"(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_TYPE_PATTERNS = {
    "integer": r"-?[0-9]{1,9}",
    "long": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,12}(\.[0-9]{1,2})?",
    "boolean": r"true|false",
    "date": _DATE_PATTERN,
    "timestamp": _TIMESTAMP_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it does not match the type's accepted format."""
    if isinstance(data_type, StringType):
        return text
    pattern = _TYPE_PATTERNS.get(data_type.typeName())
    if pattern is None:
        return F.lit(None).cast(data_type)
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(rf"\A({pattern})\z"), trimmed.try_cast(data_type))


def json_field_names(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, or null unless the whole string is one valid object.

    Spark's parser ignores trailing content after the first value. To detect it, the string is parsed as the first
    element of an array whose second element, a sentinel, is only reached if there is no trailing content.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"'), sentinel, F.lit('":""}]'))
    items = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return F.when(
        F.map_contains_key(F.get(items, 1), sentinel),
        F.array_distinct(F.map_keys(F.get(items, 0))),
    )


def json_string_field(text: Column, name: str) -> Column:
    """Extract a field by exact name, or return null unless ``text`` is a valid JSON object and the field is a string."""
    value = F.from_json(text, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name]
    is_string = json_field_names(text).isNotNull() & (
        F.schema_of_variant(value) == "STRING"
    )
    return F.when(is_string, value.cast("string"))
