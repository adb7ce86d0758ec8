"""Detect likely typos in contract email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.operators.rows import union_with_label
from leadweave.operators.typos import one_edit_pairs
from leadweave.sources.scratch import materialize


def find_typo_candidates(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Pair each contract email that matches no lead with every lead email at edit distance 1.

    Values without an '@' are ignored. Each pair includes the row counts of both emails.
    """
    email = F.col("email_normalized")
    sides = {
        "lead_rows": leads.select(email),
        "conversion_rows": conversions.select(email),
    }
    email_counts = materialize(
        union_with_label("side", sides)
        .groupBy(email)
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
        .filter(email.contains("@"))
    )
    has_lead = F.col("lead_rows") > 0
    unmatched_emails = email_counts.filter(~has_lead).select(
        email.alias("conversion_email"), "conversion_rows"
    )
    lead_emails = email_counts.filter(has_lead).select(
        email.alias("lead_email"), "lead_rows"
    )
    pairs = one_edit_pairs(
        unmatched_emails, "conversion_email", lead_emails, "lead_email"
    )
    return pairs.select(
        "conversion_email", "lead_email", "conversion_rows", "lead_rows"
    )
