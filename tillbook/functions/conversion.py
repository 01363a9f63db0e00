"""Type conversion rules for raw strings, shared by workbook cells, CSV fields and staged rows.

String columns accept any value unchanged. Other types trim surrounding spaces and read empty strings as null.
A value that does not match its type's pattern, or is out of range for the type, is invalid: it becomes
null and never fails a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
)

from tillbook.schema import MAX_LENGTHS, TEXT

# Spark's casts also accept exponents, partial dates and trailing words, so validate the format first.
# The capture group is the part to cast.
_INTEGER_PATTERN = r"([+-]?[0-9]+)(?:\.0+)?"
_DECIMAL_PATTERN = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
_DATE_PATTERN = r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_PATTERNS_BY_TYPE = {
    LongType: _INTEGER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    DecimalType: _DECIMAL_PATTERN,
    DateType: _DATE_PATTERN,
}


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a raw string as `data_type`. Monetary amounts are rounded to cents, half away from zero."""
    if data_type == TEXT:
        return text
    return regexp_extract(
        text, rf"\A *{_PATTERNS_BY_TYPE[type(data_type)]} *\z", 1
    ).try_cast(data_type)


def coerce(value: Column, inferred_type: DataType, declared_type: DataType) -> Column:
    """Cast from the inferred to the declared type by the same rules, e.g. a fractional ID becomes null."""
    if inferred_type == declared_type:
        return value
    if isinstance(inferred_type, DoubleType) and isinstance(declared_type, NumericType):
        cast_value = value.try_cast(declared_type)
        return (
            cast_value
            if isinstance(declared_type, DecimalType)
            else when(cast_value == value, cast_value)
        )
    return parse_as_type(value.cast("string"), declared_type)


def is_invalid_for_type(text: Column, data_type: DataType) -> Column:
    """Return whether a raw string is non-blank and cannot be parsed as `data_type`."""
    if data_type == TEXT:
        return lit(False)
    return (
        text.isNotNull() & (trim(text) != "") & parse_as_type(text, data_type).isNull()
    )


def is_too_long(column: str) -> Column:
    """Return whether a value exceeds its column's maximum length. Never null."""
    if column not in MAX_LENGTHS:
        return lit(False)
    return col(column).isNotNull() & (length(column) > MAX_LENGTHS[column])


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order, or an empty string if none is."""
    return concat_ws(
        ", ", *[when(condition, name) for name, condition in conditions.items()]
    )
