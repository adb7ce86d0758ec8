"""Tests for long account chains and high-cardinality lead sources. All data is synthetic."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest

from leadweave.analytics.channels import compute_removal_effects
from leadweave.identity.jobs import identity_clusters
from leadweave.operators import markov
from leadweave.sources.scratch import Scratch
from tests.brute_force import reach_probability
from tests.support import make_df, rows_of, write_tables


def test_long_chain_of_shared_emails_forms_one_cluster(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    crm_ids = range(1, 1_500)
    emails = [
        (n, f"user{n + offset}@example.com", None, None)
        for n in crm_ids
        for offset in (0, 1)
    ]
    clusters = identity_clusters(spark, write_tables(tmp_path, crm_emails=emails))
    assert rows_of(clusters, "crm_id", "cluster_id") == [(n, 1) for n in crm_ids]


def test_transitions_stay_sparse_when_placeholder_customer_links_rare_sources(
    spark, monkeypatch
):
    rng, start_date = Random(5), date(2024, 1, 1)
    sources = [f"tracking {rng.randrange(3_000)}" for _ in range(6_000)]
    sources[::4] = rng.choices(["search", "mail"], k=len(sources[::4]))
    converted = [rng.random() < 0.2 for _ in sources]
    customers = ["desk"] * 5_000 + [f"user {n // 2}" for n in range(1_000)]
    rows = [
        (n, customer, start_date + timedelta(days=n // 20), source, has_conversion)
        for n, (customer, source, has_conversion) in enumerate(
            zip(customers, sources, converted)
        )
    ]
    row_counts = []

    class RowCountingScratch(Scratch):
        def keep(self, df):
            materialized = super().keep(df)
            row_counts.append(materialized.count())
            return materialized

    monkeypatch.setattr(markov, "Scratch", RowCountingScratch)
    schema = "lead_id long, customer_id string, created_date date, source string"
    effects = compute_removal_effects(
        make_df(spark, f"{schema}, has_conversion boolean", rows)
    )
    actual = dict(rows_of(effects, "source", "success_without"))
    assert set(actual) == set(sources)
    assert max(row_counts) < 2 * row_counts[0]

    transitions = [("start", sources[0])]
    for (_, customer, _, source, has_conversion), next_row in pairwise(
        [*rows, [None] * 5]
    ):
        journey_continues = customer == next_row[1] and not has_conversion
        boundary_transitions = [
            (source, "goal" if has_conversion else None),
            ("start", next_row[3]),
        ]
        transitions += (
            [(source, next_row[3])] if journey_continues else boundary_transitions
        )
    for source in ("search", sources[1], sources[-1]):
        assert actual[source] == pytest.approx(
            reach_probability(Counter(transitions[:-1]), source), 1e-9
        )
