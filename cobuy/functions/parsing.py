"""Column expressions that parse comma-separated integers without raising on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    explode,
    get,
    regexp_extract,
    size,
    sort_array,
    split,
    when,
)

# ASCII digits with an optional sign, padded by spaces only. The quantifiers are possessive so that
# a line of any length is matched without backtracking.
_INTEGER = r" *+[+-]?+[0-9]++ *+"
_REMAINING_INTEGERS = rf"(?:,(?:{_INTEGER})?+)*+\z"
_FIRST_FIELD = r"\A,*+([^,]*+)"

_ALL_FIELDS = 1 << 30


def parse_integer(field: Column) -> Column:
    """Parse the field as a 64-bit integer, returning null if it is invalid."""
    return when(field.rlike(rf"\A{_INTEGER}\z"), field.try_cast("bigint"))


def first_field(text: Column) -> Column:
    """Extract the first non-empty field."""
    return regexp_extract(text, _FIRST_FIELD, 1)


def parse_integer_fields(text: Column, *, skip_first: bool = False) -> Column:
    """Parse non-empty fields as 64-bit integers. Validate the result with :func:`all_parsed`."""
    fields = array_remove(split(text, ","), "")
    prefix = rf"\A(?:{_INTEGER})?+"
    if skip_first:
        fields = F.slice(fields, 2, _ALL_FIELDS)
        prefix = _FIRST_FIELD
    return when(
        text.rlike(prefix + _REMAINING_INTEGERS), fields.try_cast("array<bigint>")
    )


def all_parsed(numbers: Column) -> Column:
    """Check that every field parsed as an integer. Overflows become null, which sorts first."""
    has_no_nulls = (size(numbers) == 0) | get(sort_array(numbers), 0).isNotNull()
    return numbers.isNotNull() & has_no_nulls


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return explode(array(expression))
