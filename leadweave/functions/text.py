"""Text normalization for emails and category labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)
UNKNOWN = "unknown"


def trim_spaces(text: Column) -> Column:
    """Trim space separators from both ends. Space-only input becomes an empty string, not null."""
    # Fast path: nearly all values are ASCII, where trim is equivalent and several times faster.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text so that variants of the same email or label compare equal."""
    return F.lower(trim_spaces(text))


def label_or_unknown(col_name: str) -> Column:
    """Replace nulls in the named column with 'unknown', the label used in reports."""
    return F.coalesce(F.col(col_name), F.lit(UNKNOWN)).alias(col_name)


def text_shape(text: Column) -> Column:
    """Replace each run of ASCII digits with a single 9, so '1.234,56' becomes '9.9,9'."""
    return F.regexp_replace(text, "[0-9]+", "9")
