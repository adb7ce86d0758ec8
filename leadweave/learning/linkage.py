"""Probabilistic record linkage: suggest leads for conversions the attribution rules leave unmatched.

A model trained on direct matches learns the features of a true pair: vertical, source, conversion
lag and premium. It can't learn how reliable a lead id or a similar email is, since both always
agree in direct matches. Instead, a prior is estimated per evidence type (``clue``) from the score
distribution of its candidates (Saerens, Latinne and Decaestecker, 2002).
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadweave.functions.dates import days_between
from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.text import label_or_unknown
from leadweave.learning.regression import (
    TEST,
    TRAIN,
    TrainingResult,
    fit_probability_model,
    log_bucket,
    traits,
)
from leadweave.models.attribution import DIRECT, UNMATCHED
from leadweave.operators.asof import asof_join, running_daily_window
from leadweave.operators.joins import join_many_to_many, lookup_join
from leadweave.operators.rows import union_by_name
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.operators.typos import one_edit_pairs
from leadweave.sources.scratch import Scratch, materialize

_CONTRACT_COLUMNS = (
    "conversion_id",
    "lead_id",
    "email_normalized",
    "premium",
    "signed_date",
)
_CANDIDATE_COLUMNS = (
    "suggested_lead_id",
    "lead_email",
    "vertical",
    "source",
    "created_date",
)
# Enough power-of-two buckets to cover the full date range.
_LAG_BUCKETS = 22
_EM_ITERATIONS = 200


def suggest_leads(
    attribution: DataFrame,
    leads: DataFrame,
    num_negatives: int = 8,
    test_fraction: float = 0.1,
) -> TrainingResult:
    """Return one row per unmatched conversion with an id, with its best candidate lead, if any.

    ``confidence`` is the probability that this lead is the true match, rather than another
    candidate or none. ``clue`` is the evidence type. A suggested lead never postdates the signing.

    Each direct match is a positive example, paired with about ``num_negatives`` unrelated leads as
    negatives. A ``test_fraction`` of the matches is held out for evaluation.
    """
    categories = label_or_unknown("vertical"), label_or_unknown("source")
    leads = leads.select(
        "lead_id", "email_normalized", *categories, "created_date"
    ).toDF(*_CANDIDATE_COLUMNS)
    leads = leads.dropna(subset=["suggested_lead_id", "created_date"])
    with Scratch(leads.sparkSession) as scratch:
        contracts = scratch.keep(attribution.select(*_CONTRACT_COLUMNS, "match_method"))
        direct_matches = contracts.filter(F.col("match_method") == DIRECT).select(
            *_CONTRACT_COLUMNS
        )
        unmatched = contracts.filter(F.col("match_method") == UNMATCHED).select(
            *_CONTRACT_COLUMNS
        )
        unmatched = unmatched.filter(F.isnotnull("conversion_id"))

        examples = scratch.keep(
            _build_labeled_pairs(direct_matches, leads, num_negatives, test_fraction)
        )
        trained = fit_probability_model(examples, baseline_by=["vertical"])
        candidates = _weigh(
            _find_candidates(unmatched, leads, scratch), trained, examples
        )
        suggestions = _select_best_candidates(unmatched, scratch.keep(candidates))
        return TrainingResult(
            trained.model, materialize(suggestions), materialize(trained.evaluation)
        )


def _select_best_candidates(unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
    odds = F.exp("log_ratio") * _estimate_prior_odds(candidates)
    lag = days_between("created_date", "signed_date").alias("days_to_conversion")
    sort_key = F.struct(
        odds, "created_date", "suggested_lead_id", "lead_email", "clue", lag
    )
    best_candidates = candidates.groupBy("conversion_id").agg(
        F.max(sort_key).alias("best"),
        (F.max(odds) / (1 + F.sum(odds * F.col("alike")))).alias("confidence"),
        F.sum("alike").alias("candidate_count"),
    )
    return unmatched.join(best_candidates, "conversion_id", "left").select(
        "conversion_id",
        "email_normalized",
        "best.suggested_lead_id",
        "best.lead_email",
        "best.clue",
        "best.days_to_conversion",
        coalesce_zero("candidate_count").alias("candidate_count"),
        "confidence",
    )


def _find_candidates(
    contracts: DataFrame, leads: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair each contract with earlier leads, by lead id or by an email at edit distance 1."""
    distance = F.levenshtein("email_normalized", "lead_email", 1)
    evidence_type = (
        F.when(distance.isNull(), "lead_id_without_email")
        .when(distance >= 0, "lead_id_and_similar_email")
        .otherwise("lead_id_with_other_email")
    )
    id_matches = _join_referenced_lead(contracts, leads).withColumns(
        {"clue": evidence_type, "alike": F.lit(1)}
    )
    is_id_match = F.col("lead_id").eqNullSafe(F.col("suggested_lead_id"))
    fuzzy_matches = _join_similar_leads(contracts, leads, scratch).filter(~is_id_match)
    return union_by_name(
        [id_matches, fuzzy_matches.withColumn("clue", F.lit("similar_email"))]
    )


def _join_referenced_lead(contracts: DataFrame, leads: DataFrame) -> DataFrame:
    keyed = leads.withColumn("lead_id", F.col("suggested_lead_id"))
    pairs = lookup_join(
        contracts,
        split_by_bloom_filter(keyed, contracts, ["lead_id"]).possible,
        ["lead_id"],
        "inner",
    )
    return pairs.filter(F.col("created_date") <= F.col("signed_date"))


def _join_similar_leads(
    contracts: DataFrame, leads: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join contracts to earlier leads with similar emails, collapsing equivalent leads.

    Leads with the same email, vertical, source and lag bucket are identical to the model, so the
    latest one represents the group and ``alike`` holds the group size. Buckets are computed once
    per email and signing date, regardless of how many contracts share them.
    """
    contract_emails = contracts.filter(F.col("email_normalized").contains("@")).select(
        "email_normalized"
    )
    lead_emails = leads.filter(F.col("lead_email").contains("@")).select("lead_email")
    email_pairs = scratch.keep(
        one_edit_pairs(
            contract_emails.distinct(),
            "email_normalized",
            lead_emails.distinct(),
            "lead_email",
        )
    )
    lead_keys = ["lead_email", "vertical", "source"]
    prefiltered_leads = split_by_bloom_filter(
        leads, email_pairs, ["lead_email"]
    ).possible
    timeline = scratch.keep(
        lookup_join(
            prefiltered_leads,
            email_pairs.select("lead_email").distinct(),
            ["lead_email"],
            "semi",
        )
        .groupBy(*lead_keys, "created_date", F.col("created_date").alias("day"))
        .agg(
            F.max("suggested_lead_id").alias("suggested_lead_id"),
            F.count("*").alias("so_far"),
        )
        .withColumn("so_far", F.sum("so_far").over(running_daily_window(lead_keys)))
    )
    first_days = timeline.groupBy(*lead_keys).agg(F.min("day").alias("first_day"))
    contract_keys = ["email_normalized", "signed_date"]
    lookups = lookup_join(
        contracts.select(*contract_keys).distinct(),
        email_pairs,
        contract_keys[:1],
        "inner",
    )
    buckets = (
        join_many_to_many(lookups, first_days, ["lead_email"])
        .withColumn(
            "shortest_lag",
            F.explode(F.lit([2**bucket - 1 for bucket in range(_LAG_BUCKETS)])),
        )
        .withColumn("band_end", F.date_sub("signed_date", "shortest_lag"))
        .filter(F.col("band_end") >= F.col("first_day"))
    )
    lag_window = Window.partitionBy(*contract_keys, *lead_keys).orderBy("shortest_lag")
    candidates = (
        asof_join(
            scratch.keep(buckets), timeline, lead_keys, "band_end", "email_normalized"
        )
        .withColumn(
            "alike", F.col("so_far") - coalesce_zero(F.lead("so_far").over(lag_window))
        )
        .filter(F.col("alike") > 0)
        .select(*contract_keys, *_CANDIDATE_COLUMNS, "alike")
    )
    return lookup_join(contracts, candidates, contract_keys, "inner")


def _build_labeled_pairs(
    direct_matches: DataFrame,
    leads: DataFrame,
    num_negatives: int,
    test_fraction: float,
) -> DataFrame:
    """Pair each directly matched contract with its own lead and with hash-sampled negatives."""
    num_slots = F.lit(leads.count() // num_negatives + 1)

    def with_hash_slot(df: DataFrame, id_col: str) -> DataFrame:
        return df.withColumn(
            "slot", F.pmod(F.xxhash64(F.lit(id_col), id_col), num_slots)
        )

    positives = _join_referenced_lead(direct_matches, leads)
    negatives = (
        with_hash_slot(direct_matches, "conversion_id")
        .join(with_hash_slot(leads, "suggested_lead_id"), "slot")
        .filter(F.col("lead_id") != F.col("suggested_lead_id"))
        .filter(F.col("created_date") <= F.col("signed_date"))
    )
    pairs = union_by_name(
        [
            positives.withColumn("label", F.lit(True)),
            negatives.withColumn("label", F.lit(False)),
        ]
    )
    is_test = F.abs(F.hash("conversion_id") / 2**31) < test_fraction
    split = F.when(is_test, TEST).otherwise(TRAIN).alias("split")
    return pairs.select("vertical", "label", split, _pair_features())


def _pair_features() -> Column:
    lag = log_bucket(days_between("created_date", "signed_date"))
    premium = log_bucket(F.col("premium"), steps_per_doubling=2)
    return traits(
        vertical=F.col("vertical"),
        source=F.col("source"),
        lag=lag,
        pace=F.struct("vertical", lag),
        price=F.struct("vertical", premium),
    )


def _weigh(
    candidates: DataFrame, trained: TrainingResult, examples: DataFrame
) -> DataFrame:
    """Add ``log_ratio``, each pair's log-likelihood ratio of match versus non-match."""
    class_counts = dict(
        examples.filter(F.col("split") == TRAIN).groupBy("label").count().collect()
    )
    if len(class_counts) < 2:
        return candidates.withColumn("log_ratio", F.lit(0.0))
    log_ratio = F.col("score") + math.log(class_counts[False] / class_counts[True])
    scored = trained.model.add_score(candidates.select("*", _pair_features()))
    return scored.select(*candidates.columns, log_ratio.alias("log_ratio"))


def _estimate_prior_odds(candidates: DataFrame) -> Column:
    """Estimate the prior odds of a match for each ``clue`` by expectation-maximisation.

    Predictions are clipped away from 0 and 1, so the collected histogram has only a few hundred
    bins per ``clue``.
    """
    bins = candidates.groupBy("clue", F.round("log_ratio", 1)).count().collect()
    odds = F.lit(1.0)
    for evidence_type in {row.clue for row in bins}:
        log_ratios, counts = np.array(
            [row[1:] for row in bins if row.clue == evidence_type]
        ).T
        prior = 1.0
        for _ in range(_EM_ITERATIONS):
            posterior = prior * np.exp(log_ratios)
            expected_matches = counts @ (posterior / (1 + posterior))
            prior = (expected_matches + 1) / (counts.sum() - expected_matches + 1)
        odds = F.when(F.col("clue") == evidence_type, float(prior)).otherwise(odds)
    return odds
