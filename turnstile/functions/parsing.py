"""Strict parsers for numbers, dates and JSON stored as strings.

Malformed input becomes null and never raises, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    nanvl,
    size,
    substring_index,
    transform,
    when,
)

PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.0+)? *\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def plain_decimal(text: Column) -> Column:
    """Parse an optional sign, digits and an optional fraction as a double; `NaN`, `1e3` and `18,250` return null."""
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse a plain decimal such as `2019.0` as an integer; null if it is fractional or overflows."""
    return when(
        text.rlike(WHOLE_NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast(data_type),
    )


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, so that one bad value does not propagate through an aggregate."""
    return nanvl(value, lit(None))


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark cannot inline it into every downstream filter that uses it."""
    return explode(array(value))


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse a string containing exactly one complete JSON value of the given schema; otherwise return null.

    `from_json` alone accepts the valid prefix of a truncated document and ignores trailing content after
    the first value. Wrapping the text and requiring the wrapper's last field rules out both.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"complete":true}'))
    parsed = from_json(
        wrapped,
        f"struct<values: array<{schema}>, complete: boolean>",
        STRICT_JSON_OPTIONS,
    )

    def extract_single_value(document: Column) -> Column:
        return when(
            document["complete"] & (size(document["values"]) == 1),
            get(document["values"], 0),
        )

    # Binding the document to a lambda variable keeps it from being parsed once per field.
    return transform(array(parsed), extract_single_value)[0]
