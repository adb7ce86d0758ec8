"""Jobs that train models on the raw tables.

Each scoring job writes its results to a table named after the job, the model and baseline holdout
errors to ``<name>_evaluation``, and the model to ``<name>_model``, which ``Effects.from_table`` reads.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadweave.learning import scores
from leadweave.learning.forecast import forecast_rates
from leadweave.learning.linkage import suggest_leads
from leadweave.learning.regression import DEFAULT_CUTOFF, TrainingResult
from leadweave.learning.segments import describe_segments, segment_customers
from leadweave.models.catalog import RESOLVED, Models
from leadweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def lead_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on leads created before the cutoff, and predict each lead's conversion probability."""
    models = Models.read(spark, data_dir).keep_intermediate()
    training_result = scores.score_leads(models["mart_lead_conversion"], cutoff)
    return _write_training_result(
        Warehouse(spark, output_dir), "lead_conversion_scores", training_result
    )


def cancellation_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on contracts signed before the cutoff, and score every contract's cancellation risk."""
    training_result = scores.score_cancellations(
        *_read_attribution_and_leads(spark, data_dir), cutoff
    )
    return _write_training_result(
        Warehouse(spark, output_dir), "cancellation_risk_scores", training_result
    )


def expected_premiums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate each contract's expected premium, so outliers can be reviewed without modifying them."""
    training_result = scores.estimate_premiums(
        *_read_attribution_and_leads(spark, data_dir), cutoff
    )
    return _write_training_result(
        Warehouse(spark, output_dir), "expected_premiums", training_result
    )


def learned_lead_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_negatives: int = 8,
    holdout_fraction: float = 0.1,
) -> DataFrame:
    """Suggest the most likely lead for each unmatched conversion, with a confidence score for review."""
    training_result = suggest_leads(
        *_read_attribution_and_leads(spark, data_dir), num_negatives, holdout_fraction
    )
    return _write_training_result(
        Warehouse(spark, output_dir), "learned_lead_matching", training_result
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments, storing each segment's centroid and size."""
    segmented = segment_customers(Models.read(spark, data_dir)["mart_customer"])
    tables = Warehouse(spark, output_dir).store(
        customer_segments=segmented, segment_centres=describe_segments(segmented)
    )
    return tables["customer_segments"]


def cohort_rate_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each monthly cohort's final conversion rate, with a 95% prediction interval."""
    return forecast_rates(Models.read(spark, data_dir)["mart_lead_conversion"], as_of)


def _read_attribution_and_leads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    models = Models.read(spark, data_dir).sifting().keep(*RESOLVED)
    return models["conversion_attribution"], models["leads_canonical"]


def _write_training_result(
    warehouse: Warehouse, name: str, training_result: TrainingResult
) -> DataFrame:
    tables = {
        name: training_result.results,
        f"{name}_evaluation": training_result.evaluation,
    }
    txn = warehouse.draft()
    if training_result.model:
        tables[f"{name}_model"] = training_result.model.to_table()
    else:
        txn.forget(f"{name}_model")
    txn.replace(**tables)
    txn.commit()
    log.info("%s: %s", name, txn[f"{name}_evaluation"].first().asDict())
    return txn[name]
