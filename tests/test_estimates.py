"""Tests that sketches stay within their error bounds and Markov removal effects are exact."""

from collections import Counter, defaultdict
from itertools import groupby

import pytest

from leadweave.analytics.jobs import source_removal_effects
from leadweave.models.jobs import stg_leads
from leadweave.plain_sql import plain_sql
from leadweave.profiling import jobs, sketches
from tests.brute_force import reach_probability
from tests.support import assert_same_rows, query_duckdb, rows_of, sample_dir


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    if request.param == "sample":
        return sample_dir("sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


def select(columns, query_name, data_dir, clauses=""):
    return query_duckdb(
        f"SELECT {columns} FROM ({plain_sql(query_name)}) {clauses}", data_dir
    )[1]


def test_approx_distinct_customers_is_accurate_at_every_grouping_level(spark, data_dir):
    emails = defaultdict(list)
    columns = "date_trunc('month', created_date)::DATE, ifnull(source, 'unknown'), email_normalized"
    for month, source, email in select(
        columns, "stg_leads", data_dir, "WHERE email_raw NOT NULL"
    ):
        emails["month_source", month, source].append(email)
        emails["month", month, None].append(email)
        emails["source", None, source].append(email)
        emails["total", None, None].append(email)

    estimates = jobs.approx_distinct_customers(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in estimates} == {
        k: len(v) for k, v in emails.items()
    }
    for row in estimates:
        assert row.customer_estimate == pytest.approx(
            len(set(emails[row[:3]])), rel=0.03
        )


def test_merged_batch_sketches_match_single_pass_estimates(spark, odd_dir):
    staged = stg_leads(spark, odd_dir)
    first, second = (
        staged.filter(f"lead_id < 200 IS {value}") for value in ("TRUE", "NOT TRUE")
    )
    merged = sketches.customer_sketches(first).union(sketches.customer_sketches(second))
    single_pass = sketches.estimate_customers(sketches.customer_sketches(staged))
    assert rows_of(sketches.estimate_customers(merged)) == rows_of(single_pass)


def test_approx_premium_quantiles_are_within_rank_error(spark, data_dir):
    columns = "status, date_trunc('month', signed_date)::DATE, list(premium)"
    groups = select(
        columns, "stg_conversions", data_dir, "WHERE premium NOT NULL GROUP BY ALL"
    )
    premiums = {(status, month): values for status, month, values in groups}

    estimates = jobs.approx_premium_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(premiums)
    for status, month, percentile, count, estimate in estimates:
        values = premiums[status, month]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) / 100 * count
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) / 100 * count
        )


def test_approx_frequent_emails_match_exact_counts(spark, data_dir):
    expected = []
    for table in ("leads", "conversions"):
        emails = select(
            "email_normalized", f"stg_{table}", data_dir, "WHERE email_raw NOT NULL"
        )
        expected += [
            (table, email, count, len(emails))
            for (email,), count in Counter(emails).items()
            if count * 500 >= len(emails)
        ]
    assert_same_rows(jobs.approx_frequent_emails(spark, data_dir).collect(), expected)


def test_removal_effects_match_brute_force(spark, data_dir):
    leads = select(
        "customer_id, ifnull(source, 'unknown'), has_conversion",
        "mart_lead_conversion",
        data_dir,
        "WHERE lead_id NOT NULL AND customer_id NOT NULL AND created_date NOT NULL "
        "ORDER BY customer_id, created_date, lead_id",
    )
    transitions = Counter()
    for _, customer_leads in groupby(leads, key=lambda lead: lead[0]):
        state = "start"
        for _, source, converted in customer_leads:
            transitions[state, (source,)] += 1
            transitions[(source,), "goal"] += converted
            state = "start" if converted else (source,)
        transitions[state, None] += state != "start"

    baseline_prob = reach_probability(transitions)
    expected = []
    for source, count in Counter(lead[1] for lead in leads).items():
        prob_without = reach_probability(transitions, avoiding=(source,))
        expected.append((source, count, prob_without, 1 - prob_without / baseline_prob))
    assert_same_rows(source_removal_effects(spark, data_dir).collect(), expected)
