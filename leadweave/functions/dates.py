"""Parsing for dates in mixed formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats used by the sources. The separator alone determines the order of day and month.
ISO_LAYOUT = "YYYY-MM-DD"
DATE_LAYOUTS = (ISO_LAYOUT, "DD.MM.YYYY", "MM/DD/YYYY")
OTHER_LAYOUT = "OTHER"

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def parse_date(text: Column) -> Column:
    """Parse a date in any supported format, returning null if it is invalid.

    Surrounding ASCII whitespace is ignored, and day and month need not be zero-padded. The format
    is detected before parsing, because trying each one in turn would incur a Java exception for
    every failed attempt.
    """
    pattern = "|".join(
        _layout_to_regex(fmt, "(?!0000)[0-9]{4}", "[0-9]{1,2}") for fmt in DATE_LAYOUTS
    )
    trimmed = F.btrim(text, F.lit(_ASCII_WHITE_SPACE))
    parsed_date = (
        F.when(text.contains("."), F.try_to_date(trimmed, "d.M.yyyy"))
        .when(text.contains("/"), F.try_to_date(trimmed, "M/d/yyyy"))
        .otherwise(text.try_cast("date"))
    )
    return F.when(text.rlike(rf"\A\s*(?:{pattern})\s*\z"), parsed_date)


def date_layout(text: Column) -> Column:
    """Return the zero-padded date format that the text matches exactly, or 'OTHER'."""
    patterns = {
        fmt: _layout_to_regex(fmt, "[0-9]{4}", "[0-9]{2}") for fmt in DATE_LAYOUTS
    }
    labels = [
        F.when(text.rlike(rf"\A{pattern}\z"), fmt) for fmt, pattern in patterns.items()
    ]
    return F.coalesce(*labels, F.lit(OTHER_LAYOUT))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("bigint")


def _layout_to_regex(fmt: str, year_pattern: str, day_month_pattern: str) -> str:
    pattern = fmt.replace(".", "[.]").replace("YYYY", year_pattern)
    return pattern.replace("MM", day_month_pattern).replace("DD", day_month_pattern)
