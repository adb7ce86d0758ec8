"""Identity resolution jobs that go beyond exact email matching."""

from pyspark.sql import DataFrame, SparkSession

from leadweave.identity import accounts, clusters
from leadweave.identity.mistyped import find_typo_candidates
from leadweave.models.catalog import RESOLVED, Models
from leadweave.models.jobs import leads_canonical, stg_conversions, stg_leads
from leadweave.session import run_concurrently
from leadweave.sources.scratch import materialize
from leadweave.sources.tables import read_table
from leadweave.sources.warehouse import Warehouse


def shared_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that are unreliable identity keys because accounts shared or reused them."""
    addresses = accounts.stage_addresses(read_table(spark, data_dir, "crm_emails"))
    return accounts.find_ambiguous_addresses(
        leads_canonical(spark, data_dir), addresses
    )


def crm_id_at_lead_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lead to the account that owned its email on the lead's creation date."""
    addresses = accounts.stage_addresses(read_table(spark, data_dir, "crm_emails"))
    return accounts.get_owners_at_lead_date(leads_canonical(spark, data_dir), addresses)


def identity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster accounts linked by shared addresses and store the account and address mappings."""
    identities = clusters.resolve_identities(read_table(spark, data_dir, "crm_emails"))
    stored = Warehouse(spark, output_dir).store(
        account_clusters=identities.accounts, address_clusters=identities.addresses
    )
    return clusters.with_cluster_sizes(
        clusters.Identities(stored["account_clusters"], stored["address_clusters"])
    )


def mart_customer_resolved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the customer mart by resolved identity, so customers who change email count once."""
    identities = clusters.resolve_identities(read_table(spark, data_dir, "crm_emails"))
    customers = Models.read(spark, data_dir)["mart_customer"]
    mart = clusters.merge_customers(customers, identities.addresses)
    return Warehouse(spark, output_dir).store(mart_customer_resolved=mart)[
        "mart_customer_resolved"
    ]


def attribution_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute unmatched conversions using other addresses of the same resolved identity."""
    crm_emails = read_table(spark, data_dir, "crm_emails")
    models, address_clusters = run_concurrently(
        spark,
        [
            lambda: Models.read(spark, data_dir).keep(*RESOLVED),
            lambda: materialize(clusters.resolve_identities(crm_emails).addresses),
        ],
    )
    return clusters.rematch_by_cluster(
        models["conversion_attribution"], models["leads_canonical"], address_clusters
    )


def email_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lead emails at edit distance 1 from contract emails that match no lead."""
    return find_typo_candidates(
        stg_leads(spark, data_dir), stg_conversions(spark, data_dir)
    )
