"""Models for lead conversion, cancellation risk and expected premium."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.statuses import CANCELLED, has_accepted_status, is_pending
from leadweave.learning.regression import (
    TrainingResult,
    fit_amount_model,
    fit_probability_model,
    log_bucket,
    temporal_split,
    traits,
)
from leadweave.models.attribution import select_matched_lead_attributes
from leadweave.operators.asof import running_daily_window
from leadweave.operators.joins import lookup_join
from leadweave.sources.scratch import materialize

# An email with this many prior leads is a broker's or a placeholder, so higher counts add no signal.
_LEAD_COUNT_CAP = 16


def score_leads(lead_mart: DataFrame, cutoff: date) -> TrainingResult:
    """Predict each dated lead's conversion probability from features as of its creation date."""
    input_cols = [
        "lead_id",
        "customer_id",
        "vertical",
        "source",
        "region",
        "created_date",
    ]
    dated_leads = lead_mart.dropna(subset=["lead_id", "created_date"])
    leads = materialize(dated_leads.select(*input_cols, "has_conversion"))
    join_keys = ["customer_id", "created_date"]
    prior_count = F.sum("count").over(
        running_daily_window(["customer_id"], "created_date")
    ) - F.col("count")
    lead_history = (
        leads.groupBy(*join_keys)
        .count()
        .select(*join_keys, prior_count.alias("earlier"))
    )
    leads_with_history = lookup_join(
        leads, lead_history.filter(F.col("earlier") > 0), join_keys
    )
    earlier_leads = F.least(coalesce_zero("earlier"), F.lit(_LEAD_COUNT_CAP))
    examples = leads_with_history.select(
        "lead_id",
        "vertical",
        "source",
        temporal_split("created_date", cutoff).alias("split"),
        F.col("has_conversion").alias("label"),
        traits(
            vertical=F.col("vertical"),
            source=F.col("source"),
            offer=F.struct("vertical", "source"),
            region=F.lower("region"),
            earlier_leads=F.when(F.isnotnull("customer_id"), log_bucket(earlier_leads)),
        ),
    )
    trained = fit_probability_model(
        materialize(examples), baseline_by=["vertical", "source"]
    )
    return _rename_result_columns(trained, "lead_id", "has_conversion", "score")


def score_cancellations(
    attribution: DataFrame, leads: DataFrame, cutoff: date
) -> TrainingResult:
    """Predict cancellation risk. Pending and undated contracts are scored but not in train or test."""
    contracts = attribution.filter(F.isnotnull("conversion_id") & has_accepted_status())
    is_score_only = is_pending() | F.isnull("signed_date")
    examples = _with_lead_attributes(contracts, leads).select(
        "conversion_id",
        "vertical",
        F.when(is_score_only, "score")
        .otherwise(temporal_split("signed_date", cutoff))
        .alias("split"),
        F.when(~is_pending(), F.col("status") == CANCELLED).alias("label"),
        traits(
            vertical=F.col("vertical"),
            source=F.col("source"),
            premium=log_bucket(F.col("premium")),
            match_method=F.col("match_method"),
        ),
    )
    trained = fit_probability_model(materialize(examples), baseline_by=["vertical"])
    return _rename_result_columns(trained, "conversion_id", "is_cancelled", "risk")


def estimate_premiums(
    attribution: DataFrame, leads: DataFrame, cutoff: date
) -> TrainingResult:
    """Estimate each matched contract's expected premium, training only on positive premiums."""
    has_positive_premium = F.col("premium") > 0
    matched = attribution.filter(F.isnotnull("matched_lead_id"))
    examples = _with_lead_attributes(matched, leads).select(
        "conversion_id",
        "vertical",
        F.when(has_positive_premium, temporal_split("signed_date", cutoff))
        .otherwise("review")
        .alias("split"),
        F.col("premium").alias("label"),
        traits(vertical=F.col("vertical"), region=F.lower("region")),
    )
    trained = fit_amount_model(materialize(examples), baseline_by=["vertical"])
    return _rename_result_columns(
        trained, "conversion_id", "premium", "expected_premium"
    )


def _with_lead_attributes(attribution: DataFrame, leads: DataFrame) -> DataFrame:
    """Drop the raw columns and join the matched lead's vertical, source and region."""
    cleaned = materialize(
        attribution.drop(*[c for c in attribution.columns if c.endswith("_raw")])
    )
    return lookup_join(
        cleaned,
        select_matched_lead_attributes(leads, "vertical", "source", "region"),
        ["matched_lead_id"],
    )


def _rename_result_columns(
    trained: TrainingResult, id_col: str, label_col: str, prediction_col: str
) -> TrainingResult:
    results = trained.results.select(id_col, "split", "label", "prediction")
    return trained._replace(
        results=results.toDF(id_col, "split", label_col, prediction_col)
    )
