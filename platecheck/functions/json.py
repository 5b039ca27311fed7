"""Validation and typed extraction of JSON message values.

A message value is accepted when it is non-NULL, valid UTF-8 and holds
exactly one JSON value whose top level is an object.  Validation uses
Spark's JSON functions only: wrapping the text in brackets and asking for
the array length makes the parser reject trailing text (``{"a":1} x``) and
a second value (``{"a":1}{"b":2}``); a strict parse of it as the only field of an object
rejects text that closes the brackets itself (``{"a":1}]``), single quotes and
raw control characters.  Objects that repeat a field name are accepted;
extraction takes the last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
NOT_OBJECT = "not_object"

_NUMBER = r"^[ \t\n\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r]*$"
# The same with an exponent that exact arithmetic can expand.
_EXACT_NUMBER = r"^[ \t\n\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?[ \t\n\r]*$"
_OBJECT_START = r"^[ \t\n\r]*\{"
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_STRICT = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false"}

# Marks quoted numbers.  Unicode reserves this code point for internal use,
# so texts that are exchanged don't have it.
_NUMBER_MARK = "\ufdd0"
# From the end of the last number: other characters and whole strings, then a
# number.  Nothing is given back, so the time is linear in the text.
_NEXT_NUMBER = r"""\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)"""


def value_text(value: Column) -> Column:
    """The UTF-8 text of a binary message value."""
    return value.cast("string")


def rejection_reason(value: Column) -> Column:
    """Why a binary message value is rejected, or NULL when it is accepted.
    The first reason that applies wins."""
    text = value_text(value)
    json_values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.concat(F.lit('{"k":'), text, F.lit("}"))
    fields = F.size(F.from_json(as_field, "map<string,string>", _STRICT))
    one_value = F.coalesce((json_values == 1) & (fields == 1), F.lit(False))
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
        .when(~one_value, F.lit(MALFORMED_JSON))
        .when(~text.rlike(_OBJECT_START), F.lit(NOT_OBJECT))
    )


def _number(text: Column) -> Column:
    """Casting alone would also take Java's suffixes, as in ``12d``."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parsed_fields(value: Column, fields: list[str]) -> Column:
    """A struct of the top-level ``fields`` of a binary JSON object, each as
    marked text (see ``field_text``), from a single parse.

    The parser writes bare numbers anew (``12.50`` as ``12.5``), so they are
    quoted before, with a mark."""
    quoted = F.regexp_replace(value_text(value), _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    schema = ", ".join(f"`{name}` string" for name in fields)
    return F.from_json(quoted, schema)


def field_text(parsed: Column) -> Column:
    """A parsed field as text, its numbers as the message has them."""
    nested = F.regexp_replace(parsed, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.when(parsed.startswith(_NUMBER_MARK), F.substr(parsed, F.lit(2))).when(
        parsed.contains(_NUMBER_MARK), nested
    ).otherwise(parsed)


def json_integer(text: Column, integer_type: str = "int") -> Column:
    """A JSON number or numeric string rounded half away from zero; NULL for
    anything else or for values out of range.  Exact for every 64-bit value."""
    exact = F.when(text.rlike(_EXACT_NUMBER), text.try_cast("decimal(38,0)").try_cast(integer_type))
    return exact.otherwise(F.round(_number(text)).try_cast(integer_type))


def json_double(text: Column) -> Column:
    """A JSON number or numeric string as a double; NaN and infinities and
    anything non-numeric give NULL."""
    number = _number(text)
    finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(finite, number)


def json_date(text: Column) -> Column:
    """The date in the first ten characters (``YYYY-MM-DD``) of a string,
    with or without a time after it; NULL when they are not a valid date."""
    head = F.substr(text, F.lit(1), F.lit(10))
    return F.when(head.rlike(_ISO_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))
