"""Staging models that add cleaned columns next to raw ones, without dropping rows or shuffling."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import parse_date
from leadweave.functions.numbers import parse_amount
from leadweave.functions.text import normalize_text, trim_spaces


class CleaningRule(NamedTuple):
    """The output name and cleaning function for a source column."""

    cleaned_name: str
    clean: Callable[[Column], Column]


LEAD_RULES = {
    "email": CleaningRule("email_normalized", normalize_text),
    "vertical": CleaningRule("vertical", normalize_text),
    "source": CleaningRule("source", normalize_text),
    "created_at": CleaningRule("created_date", parse_date),
    "region": CleaningRule("region", trim_spaces),
}
CONVERSION_RULES = {
    "email": CleaningRule("email_normalized", normalize_text),
    "premium": CleaningRule("premium", parse_amount),
    "signed_date": CleaningRule("signed_date", parse_date),
    "status": CleaningRule("status", normalize_text),
}


def standardize(df: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Apply cleaning rules, keeping each original as ``<name>_raw``. Other columns pass through."""
    columns = []
    for name in df.columns:
        raw = F.col(name)
        if rule := rules.get(name):
            columns += [
                raw.alias(f"{name}_raw"),
                rule.clean(raw).alias(rule.cleaned_name),
            ]
        else:
            columns.append(raw)
    return df.select(*columns)


def restore_raw_columns(
    staged: DataFrame, rules: Mapping[str, CleaningRule]
) -> DataFrame:
    """Undo :func:`standardize` by dropping cleaned columns and restoring the original names."""
    raw = staged.drop(*[rule.cleaned_name for rule in rules.values()])
    return raw.withColumnsRenamed({f"{name}_raw": name for name in rules})


def stage_leads(leads: DataFrame) -> DataFrame:
    """Clean lead records from a table, feed or stream. Region casing is preserved."""
    return standardize(leads, LEAD_RULES)


def stage_conversions(conversions: DataFrame) -> DataFrame:
    """Clean contract records. Negative premiums and unknown statuses are preserved."""
    return standardize(conversions, CONVERSION_RULES)
