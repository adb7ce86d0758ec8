"""Single-table profiling: shape, null counts, value frequencies and duplicate ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import date_layout, parse_date
from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.text import normalize_text
from leadweave.operators.duplicates import RECORD_COUNT, key_counts, repeated_keys
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import cross_join_totals, sort_by_key
from leadweave.operators.sieve import split_duplicate_candidates


def profile_table(rows: DataFrame, id_column: str, date_column: str) -> DataFrame:
    """Summarize a table's shape, duplicate counts, distinct emails and date range in one row."""
    parsed_date = parse_date(F.col(date_column))
    # Duplicate rows also share an id, so both duplicate counts only need these candidates.
    candidates = split_duplicate_candidates(rows, [id_column]).possible
    duplicate_count = coalesce_zero(F.sum(F.col(RECORD_COUNT) - 1))
    metrics = cross_join_totals(
        rows.select(parsed_date.alias("day")).agg(
            F.count("*").alias("row_count"),
            F.count("day").alias("parsed_dates"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        ),
        key_counts(candidates, rows.columns).agg(
            duplicate_count.alias("duplicate_rows")
        ),
        key_counts(candidates, [id_column]).agg(duplicate_count.alias("duplicate_ids")),
        rows.select("email")
        .distinct()
        .agg(
            F.count("email").alias("raw_emails"),
            F.count_distinct(normalize_text(F.col("email"))).alias("normalized_emails"),
        ),
    )
    row_count = F.col("row_count")
    return metrics.select(
        row_count,
        F.lit(len(rows.columns)).cast("bigint").alias("column_count"),
        F.lit(",".join(rows.columns)).alias("column_names"),
        "duplicate_rows",
        "duplicate_ids",
        "raw_emails",
        "normalized_emails",
        (row_count - F.col("parsed_dates")).alias("unparsed_dates"),
        "first_date",
        "last_date",
    )


def null_counts(rows: DataFrame) -> DataFrame:
    """Return null and total row counts per column. Empty strings and text like NA are not null."""
    non_null_counts = [F.count(name).alias(name) for name in rows.columns]
    counts = rows.agg(F.count("*").alias("row_count"), *non_null_counts)
    return counts.unpivot("row_count", rows.columns, "column_name", "filled").select(
        "column_name",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        "row_count",
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each distinct value in the given string columns, including null."""
    values = rows.unpivot([], list(columns), "column_name", "value")
    return values.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def count_date_formats(rows: DataFrame, column: str) -> DataFrame:
    """Count rows by the date format used in ``column``."""
    date_format = date_layout(F.col(column)).alias("date_format")
    return rows.groupBy(date_format).agg(F.count("*").alias("row_count"))


def find_duplicate_id_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate id and that id's ``record_count``, ordered by id."""
    rows = split_duplicate_candidates(rows, [key]).possible
    return _join_duplicate_keys(rows, repeated_keys(rows, [key]), key)


def find_duplicate_id_versions(rows: DataFrame, key: str) -> DataFrame:
    """Return :func:`find_duplicate_id_rows` plus ``version_count`` (1 for exact duplicates)."""
    rows = split_duplicate_candidates(rows, [key]).possible
    duplicate_keys = (
        key_counts(rows, rows.columns)
        .groupBy(key)
        .agg(
            F.sum(RECORD_COUNT).alias(RECORD_COUNT), F.count("*").alias("version_count")
        )
        .filter(F.col(RECORD_COUNT) > 1)
    )
    return _join_duplicate_keys(rows, duplicate_keys, key)


def _join_duplicate_keys(
    rows: DataFrame, duplicate_keys: DataFrame, key: str
) -> DataFrame:
    return sort_by_key(
        lookup_join(rows, duplicate_keys, [key], "inner", nulls_match=True), key
    )
