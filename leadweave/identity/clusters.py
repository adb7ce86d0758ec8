"""Identity resolution that treats accounts linked by shared email addresses as one person."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.identity.accounts import stage_addresses
from leadweave.models.attribution import UNMATCHED, match_leads, matchable_leads
from leadweave.models.marts import CONTRACT_COUNTS
from leadweave.operators.components import connected_components
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import union_by_name
from leadweave.sources.scratch import Scratch, materialize

IDENTITY_METHODS = ("identity_lead_id", "identity_temporal")


class Identities(NamedTuple):
    """Mappings from ``crm_id`` and ``email_normalized`` to ``cluster_id``."""

    accounts: DataFrame
    addresses: DataFrame


def resolve_identities(crm_emails: DataFrame) -> Identities:
    """Cluster accounts transitively by shared address, labeled by their smallest ``crm_id``.

    Accounts sharing an address are linked only to the smallest ``crm_id`` for that address. This
    gives the same connected components as linking all pairs, with one edge per account and address.
    """
    links = materialize(
        stage_addresses(crm_emails).select("email_normalized", "crm_id")
    )
    min_ids = links.groupBy("email_normalized").agg(F.min("crm_id").alias("node"))
    edges = (
        lookup_join(links, min_ids, ["email_normalized"])
        .select("crm_id", "node")
        .toDF("a", "b")
    )
    components = connected_components(edges)

    cluster_id = F.coalesce("component", "node").alias("cluster_id")
    accounts = crm_emails.select(F.col("crm_id").alias("node")).distinct()
    return Identities(
        accounts.join(components, "node", "left").select(
            F.col("node").alias("crm_id"), cluster_id
        ),
        lookup_join(min_ids, components, ["node"]).select(
            "email_normalized", cluster_id
        ),
    )


def with_cluster_sizes(identities: Identities) -> DataFrame:
    """Return each account with its cluster id and the cluster's account and address counts."""
    sizes = (
        union_by_name(identities)
        .groupBy("cluster_id")
        .agg(
            F.count("crm_id").alias("account_count"),
            F.count("email_normalized").alias("email_count"),
        )
    )
    return lookup_join(identities.accounts, sizes, ["cluster_id"], "inner")


def merge_customers(customer_mart: DataFrame, address_clusters: DataFrame) -> DataFrame:
    """Merge customer mart rows by cluster, using their smallest address as ``customer_id``."""
    clusters = address_clusters.withColumnRenamed("email_normalized", "customer_id")
    customers = customer_mart.dropna(subset=["customer_id"]).join(
        clusters, "customer_id", "left"
    )
    unclustered_id = F.when(F.isnull("cluster_id"), F.col("customer_id")).alias("alone")
    # Exclude zeros that mean "no active contract" so the sum is null if all active premiums are.
    has_active = F.col("has_active_contract")
    premium = F.sum(F.when(has_active, F.col("total_active_premium")))
    merged = customers.groupBy("cluster_id", unclustered_id).agg(
        F.min("customer_id").alias("customer_id"),
        F.count("*").alias("email_count"),
        *[F.sum(name).alias(name) for name in ("lead_count", *CONTRACT_COUNTS)],
        F.when(F.bool_or(has_active), premium)
        .otherwise(0)
        .alias("total_active_premium"),
        F.min("first_lead_date").alias("first_lead_date"),
        F.max("latest_lead_date").alias("latest_lead_date"),
    )
    return merged.select("customer_id", *merged.drop("alone", "customer_id").columns)


def rematch_by_cluster(
    attribution: DataFrame, leads: DataFrame, address_clusters: DataFrame
) -> DataFrame:
    """Rematch unmatched conversions using ``cluster_id`` instead of email as the join key."""
    scratch = Scratch(leads.sparkSession)
    email_key = ["email_normalized"]
    unmatched = attribution.filter(
        (F.col("match_method") == UNMATCHED) & F.col("conversion_id").isNotNull()
    )
    candidates = matchable_leads(leads).select("lead_id", *email_key, "created_date")
    unmatched, candidates = scratch.keep_all(
        unmatched.select("conversion_id", "lead_id", *email_key, "signed_date"),
        lookup_join(candidates, address_clusters, email_key, "inner"),
    )
    unmatched = scratch.keep(lookup_join(unmatched, address_clusters, email_key))
    return match_leads(
        unmatched, candidates, "cluster_id", methods=IDENTITY_METHODS
    ).select(
        "conversion_id",
        "cluster_id",
        "matched_lead_id",
        "match_method",
        "days_to_conversion",
    )
