"""Numeric coercion and exact ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName, as_column, built_once
from slotflow.functions.text import null_unless_match

# Stricter than Spark's cast, which also accepts Java literals such as "1d" and "0x1p3".
_FLOAT_PATTERN = (
    r"(?i)\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity|nan)\s*"
)


@built_once
def narrow_to_digits(number: ColumnOrName, digits: int) -> Column:
    """Round half away from zero to an ``int``; null if the result does not fit in ``digits`` digits (at most 9)."""
    rounded = F.round(number)
    max_value = 10**digits - 1
    return F.when(rounded.between(-max_value, max_value), rounded.cast("int"))


@built_once
def nearest_bigint(number: ColumnOrName) -> Column:
    """Round an identifier exported as a double to ``bigint``; null if it is not finite or overflows 64 bits."""
    number = as_column(number)
    return F.when(
        (number >= -(2.0**63)) & (number < 2.0**63), F.round(number).cast("bigint")
    )


@built_once
def parse_float(text: ColumnOrName) -> Column:
    """Parse a string as a double; null if invalid, including values with a decimal comma such as ``7,5``."""
    return null_unless_match(text, _FLOAT_PATTERN).try_cast("double")


def exceeds(number: ColumnOrName, threshold: float) -> Column:
    """Return ``number > threshold``, but false for NaN, which Spark orders above all other values."""
    return (as_column(number) > threshold) & ~F.isnan(number)


def floor_divide(number: ColumnOrName, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor``, discarding the remainder."""
    return F.call_function("div", as_column(number), F.lit(divisor))


def bucket_decades(number: ColumnOrName) -> Column:
    """Round an integer down to a multiple of ten."""
    return as_column(number) - F.pmod(number, F.lit(10))


@built_once
def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute ``100 * part / whole`` in decimal arithmetic, rounded half up to two places; null if ``whole`` is 0."""
    ratio = F.try_divide(as_column(part).cast("decimal(20,0)") * 100, as_column(whole))
    return ratio.cast("decimal(23,2)")


def sum_if(condition: Column, number: ColumnOrName) -> Column:
    """Aggregate function: sum over the rows that match the condition; 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(number))), F.lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum amounts to two decimal places, ignoring nulls; 0.00 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")
