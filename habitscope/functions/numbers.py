"""Strict numeric parsing, rounded ratios and row-wise aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    octet_length,
    rint,
    try_divide,
    when,
)

# Spark's casts also accept whitespace, plus signs, exponents and 'NaN', which are invalid in logs.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign; return null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_flag(text: Column) -> Column:
    """Parse a smallint, skipping the regex match for the common values 0 and 1."""
    is_valid = (text == "0") | (text == "1") | text.rlike(INTEGER_PATTERN)
    return when(is_valid, text.try_cast("smallint"))


def parse_decimal(text: Column) -> Column:
    """Parse an integer or decimal string as a double; return null on invalid input or overflow."""
    value = text.try_cast("double")
    is_finite = (octet_length(text) < 300) | (F.abs(value) < float("inf"))
    return when(text.rlike(DECIMAL_PATTERN) & is_finite, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding down even for negatives such as pre-1970 timestamps."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def ratio_in_thousandths(numerator: Column, denominator: Column) -> Column:
    """Return the ratio in whole thousandths, rounded half to even, so that sums are exact."""
    return rint(try_divide(numerator, denominator) * 1000)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded to three decimals, or null for a null operand or zero divisor."""
    return ratio_in_thousandths(numerator, denominator) / 1000


def row_argmax(values: Sequence[Column]) -> Column:
    """Return the 0-based index of the first maximum, ignoring nulls; null if all are null."""
    return _index_of(greatest(*values), values)


def row_argmin(values: Sequence[Column]) -> Column:
    """Return the 0-based index of the first minimum, ignoring nulls; null if all are null."""
    return _index_of(least(*values), values)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean, ignoring nulls; null if all are null."""
    total = sum(coalesce(value, lit(0.0)) for value in values)
    return try_divide(total, sum(value.isNotNull().cast("int") for value in values))


def _index_of(target: Column, values: Sequence[Column]) -> Column:
    return coalesce(
        *(when(value == target, index) for index, value in enumerate(values))
    )
