"""Test analysis, identity and profiling jobs against hand-calculated worked example results."""

from collections import Counter
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest

from leadweave.cli import iter_jobs
from leadweave.session import run_concurrently
from tests.support import assert_same_rows, rows_of, write_tables
from tests.worked_example import CONVERSIONS, CRM_EMAILS, LEADS

JOBS = {job.__name__: job for job in iter_jobs()}
JAN, FEB, MAR, MAY = (date(2023, month, 1) for month in (1, 2, 3, 5))
ADA, BO, CY, DI, ED, ZED = (
    f"{name}@example.com" for name in "ada bo cy di ed zed".split()
)
DESK_EMAIL = "desk@example.com"
BY_EMAIL, UNKNOWN = "email_temporal", "unknown"
PREMIUMS = [-5, 3, 7, 8, 9, 20.25, 100.5, 100.5]

EXPECTED = {
    "match_method_summary": [
        (JAN, BY_EMAIL, 2, 1.0, 3.0),
        (FEB, BY_EMAIL, 1, 0.5, 0.0),
        (FEB, "lead_id", 1, 0.5, 31.0),
        (MAR, BY_EMAIL, 1, 1.0, 1.0),
        (MAY, "unmatched", 2, 1.0, None),
        (None, "unmatched", 1, 1.0, None),
    ],
    "match_failure_reasons": [
        (11, BY_EMAIL, "no_lead_id", None),
        (12, BY_EMAIL, "unknown_lead", None),
        (13, BY_EMAIL, "email_differs", None),
        (14, BY_EMAIL, "lead_later", None),
        (15, "unmatched", "date_missing", "no_prior_lead"),
        (16, "unmatched", "no_lead_id", "unknown_email"),
        (17, "unmatched", "email_missing", "no_email"),
    ],
    "fallback_ambiguity": [
        (11, 3, 3, 2, 2, 2),
        (12, 1, 1, 1, 1, None),
        (13, 4, 1, 1, 0, None),
        (14, 1, 1, 1, 1, None),
    ],
    "attribution_window_sensitivity": [
        ("direct_only", 1, 0, 7, 1, 1 / 6),
        *[
            (policy, 1, 4, 3, 3, 0.5)
            for policy in ("days_30", "days_60", "days_90", "unlimited")
        ],
    ],
    "kpi_definition_comparison": [
        (JAN, "auto", "search", 2, 0.5, 0.5, 0.5, 1.0),
        (FEB, "life", "direct", 2, 0.5, 0.5, 0.0, 0.5),
        (MAR, "life", UNKNOWN, 1, 1.0, 1.0, 1.0, 1.0),
        (None, "auto", "search", 1, 0.0, 0.0, 0.0, 0.0),
    ],
    "signed_month_kpi": [
        (JAN, True, "auto", "search", 1, -5.0, -5.0, -5.0),
        (FEB, True, "auto", "search", 1, 100.5, 0.0, 95.5),
        (FEB, True, "life", "direct", 1, 0.0, 0.0, 0.0),
        (MAR, True, "life", UNKNOWN, 1, 0.0, 0.0, 0.0),
        (MAY, False, UNKNOWN, UNKNOWN, 1, 0.0, 0.0, 0.0),
        (None, False, UNKNOWN, UNKNOWN, 1, 3.0, 0.0, None),
    ],
    "cohort_conversion_curve": [
        (JAN, 0, 2, 1, 1, 0.5),
        (FEB, 0, 2, 1, 1, 0.5),
        (MAR, 0, 1, 1, 1, 1.0),
    ],
    "days_to_conversion_distribution": [
        ("auto", BY_EMAIL, 1, 5.0, 5.0, 5.0, 5),
        ("auto", "lead_id", 1, 31.0, 31.0, 31.0, 31),
        ("life", BY_EMAIL, 2, 0.5, 0.5, 0.9, 1),
    ],
    "multi_touch_source_credit": [
        ("search", 3, 1, 5 / 3),
        ("direct", 0, 2, 4 / 3),
        (UNKNOWN, 1, 1, 1.0),
    ],
    "top_customers": [
        ("auto", "North", 1, ADA, 2, 95.5),
        ("life", "East", 1, BO, 1, 0.0),
    ],
    "source_removal_effects": [
        (*source, 2 / 3, 1 / 3)
        for source in [("search", 1), ("direct", 2), (UNKNOWN, 1)]
    ],
    "shared_email_report": [(ADA, 2, 1, "reused", 3), (BO, 2, 2, "shared", 1)],
    "crm_id_at_lead_date": [
        *[(1, 1, 1), (2, 1, 2), (3, 1, 2)],
        *[(4, 2, None), (5, 0, None), (6, 0, None)],
    ],
    "identity_clusters": [
        (1, 1, 2, 2),
        (2, 1, 2, 2),
        (3, 3, 2, 1),
        (4, 3, 2, 1),
        (5, 5, 1, 0),
    ],
    "mart_customer_resolved": [
        (ADA, 1, 2, 3, 3, 2, 1, 95.5, date(2023, 1, 10), FEB),
        (BO, 3, 1, 1, 1, 1, 0, None, date(2023, 3, 5), date(2023, 3, 5)),
        (CY, None, 1, 1, 1, 0, 0, 0.0, None, None),
    ],
    "attribution_by_identity": [
        (15, None, None, "unmatched", None),
        (16, 1, 3, "identity_temporal", 89),
        (17, None, None, "unmatched", None),
    ],
    "email_typo_candidates": [(ZED, ED, 1, 1)],
    "date_format_counts": [
        *[
            ("leads", "YYYY-MM-DD", 6),
            ("leads", "DD.MM.YYYY", 2),
            ("leads", "MM/DD/YYYY", 1),
        ],
        ("conversions", "YYYY-MM-DD", 7),
        *[("conversions", fmt, 1) for fmt in ("DD.MM.YYYY", "MM/DD/YYYY", "OTHER")],
    ],
    "premium_text_shapes": [
        *[("9,9", 2, 2, "100,50"), ("9.9", 5, 5, "20.25"), ("-9.9", 1, 1, "-5.00")],
        *[("9.9,9", 1, 0, "1.234,56"), (None, 1, 0, None)],
    ],
    "premium_summary": [
        (8, 30.40625, np.std(PREMIUMS, ddof=1), -5, 6, 8.5, 40.3125, 100.5)
    ],
    "negative_premiums": [(12, "-5.00", -5, "active")],
    "foreign_key_coverage": [(2, 1, 7)],
    "orphan_conversions": [
        (11, None, ADA, ADA, "01.02.2023", True),
        (12, 999, ADA, ADA, "01/15/2023", True),
        (16, None, ZED, ZED, "2023-05-01", False),
    ],
    "orphan_prior_lead_counts": [
        (11, ADA, FEB, 3),
        (12, ADA, date(2023, 1, 15), 1),
        (16, ZED, MAY, 0),
    ],
    "unresolved_orphan_leads": [(16, ZED, MAY, False, None, None)],
    "email_agreement_counts": [(True, 6), (False, 3)],
    "email_mismatch_pairs": [(13, 1, BO, ADA), (17, 6, None, DI), (17, 6, None, ED)],
    "join_fanout": [(10, 2, 2), (14, 2, 2), (15, 2, 1), (17, 2, 1)],
    "lead_conflict_values": [
        *[(4, "source", value, 1, False) for value in ("direct", "search")],
        *[
            (5, "created_date", value, 1, False)
            for value in ("2023-04-01", "2023-04-02")
        ],
        *[(5, "region", value, 1, False) for value in ("West", "west")],
        *[(6, "email_normalized", value, 1, False) for value in (DI, ED)],
    ],
    "reconcile_mart_totals": [(CY, 1, 0, 1, 0)],
    "profile_findings": [
        *[("missing_lead_id", "high", 2), ("unknown_lead_id", "high", 1)],
        *[("repeated_lead_id", "high", 3), ("copied_conversion", "high", 1)],
        *[("negative_premium", "high", 1), ("only_future_leads", "high", 0)],
        *[("missing_vertical", "medium", 1), ("missing_premium", "medium", 1)],
        *[("decimal_comma", "medium", 3), ("untidy_email", "medium", 3)],
        ("mixed_date_format", "medium", 6),
        *[("missing_region", "low", 2), ("untidy_status", "low", 2)],
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    tables = {"leads": LEADS, "conversions": CONVERSIONS, "crm_emails": CRM_EMAILS}
    return write_tables(tmp_path_factory.mktemp("example"), **tables)


@pytest.fixture(scope="module")
def results(spark, example_dir):
    def run_job(job):
        return JOBS[job](spark, example_dir).collect()

    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, [partial(run_job, job) for job in EXPECTED]),
        )
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(results, job):
    assert_same_rows(results[job], EXPECTED[job])


def test_every_subtotal_counts_each_lead_once(spark, example_dir):
    subtotals = JOBS["kpi_subtotals"](spark, example_dir).collect()
    lead_counts = Counter()
    for row in subtotals:
        lead_counts[row[:3]] += row.lead_count
    assert list(lead_counts.values()) == [6] * 8
    assert (True, True, True, None, None, None, 6, 3, 4, 3, 0.5) in subtotals


def test_only_nulls_count_as_missing(spark, example_dir):
    rows = JOBS["profile_null_counts"](spark, example_dir).collect()
    null_counts = {row.column_name: row.null_count for row in rows if row.null_count}
    assert len(rows) == 12
    assert null_counts == {
        "vertical": 1,
        "region": 2,
        "lead_id": 2,
        "email": 1,
        "premium": 1,
    }


def test_fanout_details_include_rows_from_both_join_sides(spark, example_dir):
    rows = rows_of(JOBS["fanout_details"](spark, example_dir), "side", "conversion_id")
    assert [conv_id for _, conv_id in rows] == [
        10,
        10,
        14,
        14,
        15,
        17,
        10,
        14,
        15,
        15,
        17,
        17,
    ]


@pytest.mark.parametrize("job", ["duplicate_lead_rows", "duplicate_conversion_rows"])
def test_duplicate_rows_are_sorted_by_id_with_nulls_last(
    spark, odd_rows, tmp_path, job
):
    tables = {name: [(None,) * 6, *odd_rows[name]] for name in ("leads", "conversions")}
    rows = JOBS[job](spark, write_tables(tmp_path, **tables)).collect()
    ids = [row[0] for row in rows]
    assert (
        ids == sorted(ids, key=lambda row_id: (row_id is None, row_id))
        and ids[-1] is None
    )
    assert all(row.record_count == ids.count(row[0]) > 1 for row in rows)


def test_value_counts_are_sorted_by_column_then_descending_count(spark, odd_dir):
    rows = JOBS["category_value_counts"](spark, odd_dir).collect()
    sort_keys = [(row.column_name, -row.row_count) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_attribution_lineage_points_to_first_matching_source_lines(spark, tmp_path):
    lead = f"1,{ADA},auto,search,2023-01-10,"
    contract = f"10,1,{ADA},5,2023-02-10,active"
    lines = [
        ("leads_b.csv", 2, lead),
        ("leads_a.csv", 7, lead),
        ("conversions_a.csv", 3, contract),
    ]
    lines += [("conversions_a.csv", 2, contract.replace(",5,", ",6,"))]
    lineage = JOBS["trace_attribution_to_files"](
        spark, write_tables(tmp_path, export_lines=lines)
    )
    assert rows_of(lineage) == [
        (10, 1, "lead_id", "conversions_a.csv", 3, 2, "leads_a.csv", 7, 2)
    ]


def test_feed_lateness_is_computed_only_for_valid_dates(spark, tmp_path):
    dates = ["2025-02-03", "1.2.2025", "2025-01-24", "soon"]
    metadata = ("web", datetime(2025, 2, 3))
    feed = [
        (n, n, ADA, None, None, day, None, *metadata) for n, day in enumerate(dates)
    ]
    lateness = JOBS["feed_lateness"](spark, write_tables(tmp_path, lead_feed=feed))
    assert_same_rows(lateness.collect(), [("lead_feed", "web", 4, 3, 1, 2.0, 9.2, 10)])


def test_shared_email_does_not_affect_personal_repeat_enquiry_rates(spark, tmp_path):
    dates = [date.fromisocalendar(2023, week, 1) for week in range(1, 9)] * 3
    shared_rows = [
        (n, DESK_EMAIL, "auto", None, str(day), None) for n, day in enumerate(dates, 20)
    ]
    data_dir = write_tables(
        tmp_path, leads=LEADS + shared_rows, conversions=CONVERSIONS
    )
    assert rows_of(JOBS["repeat_enquiry_rates"](spark, data_dir)) == [
        (JAN, "auto", "missing", 1, None, 0, None),
        (JAN, "auto", "personal", 1, 1, 1, 1),
        (JAN, "auto", "shared", 15, None, 0, None),
        (FEB, "auto", "shared", 9, None, 0, None),
        (FEB, "life", "personal", 2, 1, 0.5, 1),
        (MAR, "life", "personal", 1, 1, 1, 1),
        (None, "auto", "personal", 1, None, 0, None),
    ]


def test_surplus_counts_only_personal_contracts_within_duplicate_window(
    spark, tmp_path
):
    contracts = [
        ("80.001", "2023-01-01"),
        ("80", "2023-01-31"),
        ("80,00", "2023-03-03"),
    ]
    personal_rows = [
        (n, None, ADA, *contract, "active") for n, contract in enumerate(contracts)
    ]
    shared_rows = [
        (n, None, DESK_EMAIL, "80", "2023-01-01", "active") for n in range(10, 31)
    ]
    data_dir = write_tables(tmp_path, conversions=personal_rows + shared_rows)
    assert rows_of(JOBS["suspected_double_contracts"](spark, data_dir)) == [
        (ADA, "personal", 80, JAN, 2, 0, 1, 30, 80),
        (DESK_EMAIL, "shared", 80, JAN, 21, 10, 30, 0, None),
    ]
