"""Exact integer arithmetic that avoids floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, pmod, when


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded down."""
    return truncating_div(dividend - pmod(dividend, lit(divisor)), divisor)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def positive_part(value: Column) -> Column:
    """Return the value as a bigint if it is positive, otherwise 0."""
    return greatest(value, lit(0)).cast("bigint")
