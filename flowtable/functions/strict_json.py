"""Strict (RFC 8259) JSON parsing on top of Spark's lenient ``from_json``.

``from_json`` ignores content after the first value and does not distinguish ``"42"`` from ``42``. Two small input
rewrites fix both problems in a single parse:

* The input is wrapped in an array and followed by a sentinel with a random name that the input cannot forge. The
  input is exactly one value if the sentinel is the second element.
* Strings that could be mistaken for another type are prefixed with a marker character.

The parser's own limits apply: numbers of over 1,000 digits and nesting about 1,000 levels deep are errors.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from flowtable.functions.columns import ColumnOrName, as_column

_END_SENTINEL = f"end{secrets.token_hex(6)}"
_STRING_MARKER = "~"
# Possible first characters of a parsed non-string value. The parser quotes numbers that overflow a double.
_NON_STRING_STARTS = '-0123456789[{tf"'
# A closing quote is never followed by one of these characters, so only opening quotes match in valid JSON.
_AMBIGUOUS_STRING = (
    rf':[ \t\r\n]*+"(?=(?!")[\\{re.escape(_STRING_MARKER + _NON_STRING_STARTS)}])'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_object(text: ColumnOrName, names: Sequence[str] | None = None) -> Column:
    """Parse JSON, keeping all members or only ``names``. Store the result in a column for :func:`object_members`."""
    schema = (
        MapType(StringType(), StringType())
        if names is None
        else _build_string_schema([*names, _END_SENTINEL])
    )
    return _parse_wrapped(
        F.regexp_replace(text, _AMBIGUOUS_STRING, f"$0{_STRING_MARKER}"),
        schema,
        f'{{"{_END_SENTINEL}":""}}',
    )


def object_members(parsed: ColumnOrName) -> Column:
    """Return the top-level members, or null if the input was not exactly one JSON object.

    If parsed with ``names``, the result is a struct with the last value of each member. Otherwise it is a map that
    retains duplicate keys. Read the values with :func:`typed_value` and :func:`value_kind`.
    """
    elements = _get_valid_elements(parsed)
    return F.when(F.get(elements, 1)[_END_SENTINEL].isNotNull(), F.get(elements, 0))


def is_array(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one JSON array."""
    is_single_value = F.get(
        _get_valid_elements(_parse_wrapped(text, StringType(), f'"{_END_SENTINEL}"')), 1
    ).eqNullSafe(_END_SENTINEL)
    return as_column(text).rlike(r"\A[ \t\r\n]*+\[") & is_single_value


def member_names(members: ColumnOrName) -> Column:
    """Return the distinct, unescaped keys of a member map in ascending order."""
    return F.sort_array(F.array_distinct(F.map_keys(members)))


def typed_value(value: ColumnOrName, data_type: DataType) -> Column:
    """Cast a member value to ``data_type``, returning null if its JSON type differs or the value does not fit."""
    value = as_column(value)
    if isinstance(data_type, StringType):
        return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))).when(
            _is_string(value), value
        )
    if isinstance(data_type, BooleanType):
        return F.when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, NumericType):
        return F.when(~_is_string(value), value.try_cast(data_type))
    raise TypeError(
        f"only strings, numbers and booleans can be declared as members, not {data_type}"
    )


def value_kind(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'integer', 'number', 'boolean', 'array' or 'object'; null for a JSON null."""
    value = as_column(value)
    return (
        F.when(_is_string(value), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(value.isNotNull(), "number")
    )


def _is_string(value: Column) -> Column:
    return ~F.substring(value, 1, 1).isin(*_NON_STRING_STARTS)


def _build_string_schema(names: Sequence[str]) -> StructType:
    schema = StructType()
    for name in names:
        schema.add(name, StringType())
    return schema


def _parse_wrapped(
    text: ColumnOrName, element_type: DataType, sentinel_json: str
) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")
    )
    return F.from_json(
        wrapped,
        StructType()
        .add(_END_SENTINEL, ArrayType(element_type))
        .add("broken", StringType()),
        _STRICT_JSON_OPTIONS,
    )


def _get_valid_elements(parsed: ColumnOrName) -> Column:
    parsed = as_column(parsed)
    return F.when(parsed["broken"].isNull(), parsed[_END_SENTINEL])
