"""Row-level lineage from attributed conversions back to their source CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.models.attribution import attribute_conversions
from leadweave.models.resolution import canonicalize_leads, deduplicate_conversions
from leadweave.models.staging import stage_leads
from leadweave.operators.duplicates import keep_first
from leadweave.operators.joins import lookup_join
from leadweave.sources.exports import EXPORTED_TABLES, filter_table_lines, parse_lines
from leadweave.sources.scratch import Scratch

_LOCATION_COLUMNS = ("file_name", "line_no")


def trace_attribution(lines: DataFrame) -> DataFrame:
    """Return the first source line of each conversion id's retained record and its matched lead."""
    scratch = Scratch(lines.sparkSession)
    leads, contracts = (
        parse_lines(filter_table_lines(lines, table), table)
        for table in EXPORTED_TABLES
    )
    lead_lines, conversions = scratch.keep_all(
        leads.accepted,
        deduplicate_conversions(contracts.accepted, tie_break=_LOCATION_COLUMNS),
    )
    attribution = attribute_conversions(
        conversions, canonicalize_leads(stage_leads(lead_lines))
    )
    conversion_locations = attribution.filter(
        F.col("conversion_id").isNotNull()
    ).select(
        "conversion_id",
        "matched_lead_id",
        "match_method",
        F.col("file_name").alias("conversion_file"),
        F.col("line_no").alias("conversion_line"),
        F.col("source_record_count").alias("conversion_line_count"),
    )
    lead_locations = keep_first(lead_lines, ["lead_id"], _LOCATION_COLUMNS).toDF(
        "matched_lead_id", "lead_file", "lead_line", "lead_line_count"
    )
    lineage = lookup_join(
        scratch.keep(conversion_locations), lead_locations, ["matched_lead_id"]
    )
    return lineage.withColumn("lead_line_count", coalesce_zero("lead_line_count"))
