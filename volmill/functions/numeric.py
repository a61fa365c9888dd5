"""Arithmetic and numeric parsing helpers that return null for invalid input instead of an error or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from volmill.functions import ColumnOrName, to_column

DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = to_column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive. A plain ``> 0`` would also be true for NaN."""
    value = to_column(value)
    return (value > 0) & (value < math.inf)


def log_return(close: ColumnOrName, prev_close: ColumnOrName) -> Column:
    """Return ``ln(close / prev_close)``, or null unless both prices are positive."""
    close = to_column(close)
    prev_close = to_column(prev_close)
    return F.when(
        (close > 0) & (prev_close > 0), F.log(F.try_divide(close, prev_close))
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null input returns ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def square(value: ColumnOrName) -> Column:
    """Square the value by multiplication, which is much cheaper than ``pow``."""
    value = to_column(value)
    return value * value


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A cast alone would accept ``NaN``, ``1d`` and hexadecimal."""
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer without losing precision, or return null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
