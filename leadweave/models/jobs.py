"""Jobs that each build one model from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from leadweave.models.catalog import RESOLVED, Models
from leadweave.models.marts import sort_cohorts
from leadweave.models.precedence import resolve_by_precedence
from leadweave.models.resolution import canonicalize_leads, deduplicate_conversions
from leadweave.models.staging import stage_conversions, stage_leads
from leadweave.sources.scratch import Scratch
from leadweave.sources.tables import read_table, read_tables
from leadweave.sources.warehouse import Warehouse


def stg_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize lead emails, categories and dates, keeping every row and its raw values."""
    return stage_leads(read_table(spark, data_dir, "leads"))


def stg_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize contract emails, premiums, dates and statuses, keeping every row."""
    return stage_conversions(read_table(spark, data_dir, "conversions"))


def conversions_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate conversions by id deterministically and count the source records."""
    return deduplicate_conversions(read_table(spark, data_dir, "conversions"))


def leads_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records for each lead id by consensus and flag conflicting attributes."""
    return canonicalize_leads(stg_leads(spark, data_dir))


def leads_by_source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting lead attributes by source system precedence instead of nulling them."""
    tables = read_tables(spark, data_dir, "leads", "lead_feed", "source_systems")
    return resolve_by_precedence(*tables)


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions by valid lead id, falling back to the latest prior lead by email."""
    return Models.read(spark, data_dir)["conversion_attribution"]


def mart_lead_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write contract counts, active premium and first conversion date for each lead."""
    return _write_attributed_mart(spark, data_dir, output_dir, "mart_lead_conversion")


def mart_monthly_conversion_kpi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write conversion rates by lead month, vertical and source."""
    mart = _write_attributed_mart(
        spark, data_dir, output_dir, "mart_monthly_conversion_kpi"
    )
    return sort_cohorts(mart)


def mart_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lead activity and contract totals per customer, identified by normalized email."""
    mart = Models.read(spark, data_dir)["mart_customer"]
    return Warehouse(spark, output_dir).store(mart_customer=mart)["mart_customer"]


def _write_attributed_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None, mart_name: str
) -> DataFrame:
    """Write a mart that depends on attribution.

    These marts read the leads twice, so the resolved models are materialized first.
    """
    models = Models.read(spark, data_dir)
    with Scratch(spark) as scratch:
        models.update(
            zip(RESOLVED, scratch.keep_all(*[models[name] for name in RESOLVED]))
        )
        return Warehouse(spark, output_dir).store(**{mart_name: models[mart_name]})[
            mart_name
        ]
