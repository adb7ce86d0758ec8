"""Report the attribute values that trigger conflict flags on canonical leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.models.resolution import lead_attribute_values
from leadweave.models.staging import stage_leads
from leadweave.operators.duplicates import RECORD_COUNT, key_counts, repeated_keys
from leadweave.operators.joins import lookup_join
from leadweave.sources.scratch import materialize


def conflicting_values(leads: DataFrame) -> DataFrame:
    """Return each cleaned value of a conflicting attribute with its record count and majority flag.

    Only duplicate ids can conflict, so other raw leads are dropped before cleaning and unpivoting.
    """
    duplicate_leads = lookup_join(
        leads, repeated_keys(leads, ["lead_id"]), ["lead_id"], "semi"
    )
    group_keys = ["lead_id", "attribute"]
    values = lead_attribute_values(stage_leads(duplicate_leads))
    counts = materialize(key_counts(values, [*group_keys, "value"]))
    conflicts = (
        counts.groupBy(*group_keys)
        .agg(F.count("*").alias("rivals"), F.sum(RECORD_COUNT).alias("turnout"))
        .filter(F.col("rivals") > 1)
    )
    is_majority = (F.col(RECORD_COUNT) * 2 > F.col("turnout")).alias("is_majority")
    return lookup_join(counts, conflicts, group_keys, "inner").select(
        *counts.columns, is_majority
    )
