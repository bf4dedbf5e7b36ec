"""Strict number parsing and exact comparison of ratios.

Spark's casts are too permissive for data files (``NaN``, ``1e5``, ``7d``), so strings are validated against
a regex first. Values that do not match, or that overflow the target type, become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
)

from flowtable.functions.columns import ColumnOrName, as_column

# Accepted number formats. Every match fits a 64-bit integer or decimal(18,9).
_INTEGER = r"[+-]?[0-9]{1,18}"
_DECIMAL = r"[+-]?[0-9]{1,9}(?:\.[0-9]{1,9})?"
_PADDING = r"[\x00-\x20]*+"


def number_pattern(data_type: NumericType) -> str:
    """Return the regex for a number of ``data_type`` in plain decimal notation."""
    return _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL


def can_cast_without_overflow(data_type: NumericType) -> bool:
    """Return whether the type is known to be wide enough for every string that matches its pattern."""
    return data_type in (LongType(), DoubleType(), DecimalType(18, 9))


def parse_number(
    text: ColumnOrName, data_type: NumericType = LongType(), *, padded: bool = False
) -> Column:
    """Parse a plain decimal string as ``data_type``. ``padded`` allows surrounding whitespace."""
    padding = _PADDING if padded else ""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{padding}{number_pattern(data_type)}{padding}\z"),
        text.try_cast(data_type),
    )


def truncated_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum an integer column as decimal(38,0), which no table of 64-bit values can overflow."""
    return F.sum(as_column(value).cast("decimal(28,0)"))


def mean_sort_key(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Build a sort key that orders rows exactly by ``total / count``, for means of decimal(18,9) values.

    Floating-point error can make distinct means equal, or equal means differ. The key holds the quotient to 45
    decimal places, computed by long division, which distinguishes any two means of fewer than 10^18 values.
    """
    total, count = as_column(total), as_column(count)
    integer_part = F.floor(total)
    dividend = _scale_to_integer(integer_part, 9) + _scale_to_integer(
        F.pmod(total, F.lit(1)), 9
    )
    digit_groups = []
    for _ in range(3):
        remainder = F.pmod(dividend, count)
        digit_groups.append(truncated_divide(dividend - remainder, count))
        dividend = _scale_to_integer(remainder, 18)
    return F.array(*digit_groups)


def _scale_to_integer(number: Column, places: int) -> Column:
    return (number * F.lit(10**places)).cast("decimal(38,0)")
