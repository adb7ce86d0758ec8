"""Parsing for amounts and identifiers, and arithmetic helpers shared by the marts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadweave.functions.text import trim_spaces

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_RATE_SCALE = 10_000


def parse_amount(text: Column) -> Column:
    """Parse a finite number with a dot or comma decimal separator, returning null if invalid.

    A comma is never a thousands separator: '1,234' is 1.234 and '1.234,56' is invalid. The regex
    rejects values that a plain cast would accept, such as '85d', 'NaN' and hexadecimal.
    """
    normalized = F.replace(text, F.lit(","), F.lit("."))
    is_numeric = normalized.rlike(rf"\A\p{{Zs}}*+\s*+{_DECIMAL}\s*+\p{{Zs}}*+\z")
    amount = F.when(is_numeric, trim_spaces(normalized).try_cast("double"))
    return F.nullif(F.nullif(amount, F.lit(math.inf)), F.lit(-math.inf))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return F.when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast("bigint"))


def is_decimal_numeral(text: Column) -> Column:
    """Check whether untrimmed text is digits with an optional sign, decimal point and exponent."""
    return text.rlike(rf"\A{_DECIMAL}\z")


def rounded_rate(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` rounded to four decimals, or null if the denominator is 0.

    The double is scaled before rounding, so 57 / 800 (just under 0.07125 in floating point) gives
    0.0712.
    """
    return F.round(F.try_divide(numerator, denominator) * _RATE_SCALE) / _RATE_SCALE


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, F.col(col_name))))
