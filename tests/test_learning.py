"""Tests that evaluate the machine learning models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadweave.learning import jobs, scores
from leadweave.learning.forecast import forecast_rates
from leadweave.learning.linkage import suggest_leads
from leadweave.learning.regression import (
    DEFAULT_CUTOFF,
    Effects,
    fit_amount_model,
    fit_probability_model,
    traits,
)
from leadweave.learning.segments import LEVEL_FEATURES, segment_customers
from leadweave.models.attribution import attribute_conversions
from leadweave.models.catalog import Models
from leadweave.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, rows_of, sample_dir


@pytest.fixture(scope="module")
def models(spark):
    catalog = Models.read(spark, sample_dir("sf0.01")).keep_intermediate()
    return catalog.keep("mart_lead_conversion")


def log_loss(labels, chances):
    return -np.log(np.where(labels, chances, 1 - chances)).mean()


def log_ratio(amounts, estimates):
    return np.abs(np.log(estimates / amounts)).mean()


def make_labelled_df(spark, label_type, rows):
    labelled = make_df(spark, f"kind string, split string, label {label_type}", rows)
    return labelled.select("*", traits(kind=F.col("kind")))


@pytest.mark.parametrize(
    ("job", "error"),
    [
        (jobs.lead_conversion_scores, log_loss),
        (jobs.cancellation_risk_scores, log_loss),
        (jobs.expected_premiums, log_ratio),
    ],
)
def test_stored_model_beats_baseline_on_test_split(spark, warehouse, job, error):
    results = job(spark, sample_dir("sf0.01"), warehouse.root).toPandas()
    id_col, _, label_col, prediction_col = results.columns
    assert results[id_col].is_unique and (results[prediction_col] > 0).all()

    held_out = results[results.split == "test"]
    metrics = warehouse.snapshot()[f"{job.__name__}_evaluation"].first()
    assert metrics.test_rows == len(held_out) > 1000
    assert metrics.test_error == pytest.approx(
        error(held_out[label_col], held_out[prediction_col])
    )
    assert metrics.test_error < metrics.baseline_error
    model = Effects.from_table(warehouse.snapshot()[f"{job.__name__}_model"])
    assert ('{"vertical":"motor"}',) in rows_of(model.tables[0], "trait")


def make_categorical_examples(spark, labels):
    """Build examples with one category per row of ``labels``, plus a noise feature.

    The last ten columns of ``labels`` form the test split.
    """
    categories, positions = np.indices(labels.shape).reshape(2, -1)
    split = np.where(positions < labels.shape[1] - 10, "train", "test")
    columns = {
        "kind": categories,
        "place": positions,
        "split": split,
        "label": labels.ravel(),
    }
    noise_feature = F.pmod(F.hash("kind", "place"), F.lit(3_000))
    df = spark.createDataFrame(pa.table(columns))
    return materialize(
        df.select("*", traits(kind=F.col("kind"), useless=noise_feature))
    )


def test_probability_model_fits_high_cardinality_feature(spark):
    rng = np.random.default_rng(0)
    labels = rng.random((5_000, 50)) < rng.choice([0.05, 0.2, 0.7], (5_000, 1))
    training = labels[:, :-10]
    held_out = labels[:, -10:]
    baseline = (training.sum(axis=1, keepdims=True) + 20 * training.mean()) / (40 + 20)
    metrics = fit_probability_model(
        make_categorical_examples(spark, labels), ["kind"]
    ).evaluation.first()
    assert metrics.baseline_error == pytest.approx(log_loss(held_out, baseline))
    assert metrics.test_error <= log_loss(held_out, baseline) + 0.005


def test_amount_model_fits_high_cardinality_feature(spark):
    rng = np.random.default_rng(0)
    labels = rng.lognormal(5, 1, (5_000, 1)) * rng.lognormal(0, 0.1, (5_000, 30))
    baseline_error = log_ratio(
        labels[:, -10:], np.median(labels[:, :-10], axis=1, keepdims=True)
    )
    metrics = fit_amount_model(
        make_categorical_examples(spark, labels), ["kind"]
    ).evaluation.first()
    assert metrics.baseline_error == pytest.approx(baseline_error)
    assert metrics.test_error <= 1.02 * baseline_error


def test_post_cutoff_labels_do_not_leak_into_lead_scores(models):
    mart = models["mart_lead_conversion"]
    flipped_label = F.col("has_conversion") != (F.col("created_date") >= DEFAULT_CUTOFF)
    original_scores, flipped_scores = (
        rows_of(scores.score_leads(df, DEFAULT_CUTOFF).results, "lead_id", "score")
        for df in (mart, mart.withColumn("has_conversion", flipped_label))
    )
    assert_same_rows(flipped_scores, original_scores)


def test_baseline_is_smoothed_training_rate(spark):
    training = [("a", "train", True)] * 10 + [(None, "train", False)] * 30
    held_out = [("a", "test", True), (None, "test", False), ("unseen", "test", True)]
    fit = fit_probability_model(
        make_labelled_df(spark, "boolean", training + held_out), ["kind"]
    )
    expected = log_loss([True, False, True], np.array([15 / 30, 5 / 50, 1 / 4]))
    assert fit.evaluation.first().baseline_error == pytest.approx(expected)


def test_empty_training_set_yields_uninformative_predictions(spark):
    probability_fit = fit_probability_model(
        make_labelled_df(spark, "boolean", [("a", "test", True)]), ["kind"]
    )
    amount_fit = fit_amount_model(
        make_labelled_df(spark, "double", [("a", "test", 5.0)]), ["kind"]
    )
    assert rows_of(probability_fit.results, "prediction") == [(0.5,)]
    assert rows_of(amount_fit.results, "prediction") == [(None,)]


@pytest.mark.parametrize("label", [False, True])
def test_predicted_probability_is_never_zero_or_one(spark, label):
    fit = fit_probability_model(
        make_labelled_df(spark, "boolean", [("a", "train", label)] * 3), ["kind"]
    )
    assert 0 < abs(fit.results.first().prediction - label) < 0.5


@pytest.mark.parametrize("usual", [1.0, 100.0])
def test_amount_model_is_robust_to_outliers(spark, usual):
    rows = [("a", "train", usual)] * 9 + [("a", "train", 1e6)]
    fit = fit_amount_model(make_labelled_df(spark, "double", rows), ["kind"])
    assert fit.results.first().prediction == pytest.approx(usual)


def test_segments_converge_with_low_within_cluster_variance(spark, warehouse):
    customers = jobs.customer_segments(
        spark, sample_dir("sf0.01"), warehouse.root
    ).toPandas()
    points = customers[list(LEVEL_FEATURES)].to_numpy()
    points = points / points.std(axis=0)
    centroids = np.array(
        [points[customers.segment == i].mean(axis=0) for i in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.99
    assert (
        distances.min(axis=1).sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )

    sizes = rows_of(
        warehouse.snapshot()["segment_centres"], "segment", "customer_count"
    )
    assert dict(sizes) == customers.segment.value_counts().to_dict()


@pytest.mark.parametrize("kinds", [0, 1, 2])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, kinds):
    rows = [
        (f"{i}{premium}", i, 0, premium)
        for i in range(kinds)
        for premium in (None, -5.0, 0.0)
    ]
    schema = "customer_id string, lead_count int, conversion_count int, total_active_premium double"
    segmented = segment_customers(make_df(spark, schema, rows))
    assert len(set(rows_of(segmented, "segment"))) == kinds


def test_suggestions_recover_leads_of_corrupted_direct_matches(models):
    direct_matches = (
        models["conversion_attribution"].where("match_method = 'lead_id'").collect()
    )
    ground_truth = {
        row.conversion_id: row.lead_id for row in sorted(direct_matches)[::10]
    }
    without_lead_id = list(ground_truth)[::2]
    # Simulate corruption: add a typo to every sampled match's email and null half their lead ids.
    is_sampled = F.col("conversion_id").isin(list(ground_truth))
    email = F.col("email_normalized")
    corrupted = models["conversions_deduplicated"].withColumns(
        {
            "email_normalized": F.when(
                is_sampled, F.concat(F.lit("#"), email)
            ).otherwise(email),
            "lead_id": F.when(
                ~F.col("conversion_id").isin(without_lead_id), F.col("lead_id")
            ),
        }
    )
    leads = models["leads_canonical"]
    fit = suggest_leads(attribute_conversions(corrupted, leads), leads)
    suggestions = fit.results.toPandas().set_index("conversion_id")
    assert suggestions.days_to_conversion.min() >= 0
    assert suggestions.confidence.dropna().between(0, 1).all()

    sampled = suggestions.loc[list(ground_truth)]
    is_correct = sampled.suggested_lead_id == list(ground_truth.values())
    assert is_correct.drop(without_lead_id).mean() > 0.95
    assert is_correct[without_lead_id].mean() > 0.8
    assert (
        sampled.confidence[is_correct].mean() > sampled.confidence[~is_correct].mean()
    )


@pytest.mark.parametrize(
    "day", [date(2023, 9, 30), date(2023, 12, 31), date(2024, 3, 31)]
)
def test_backtested_forecast_interval_contains_final_rate(models, day):
    mart = models["mart_lead_conversion"]
    in_month = F.col("lead_month") == day.replace(day=1)
    backtest = forecast_rates(mart, as_of=day).where(in_month).first()
    final_rate = forecast_rates(mart).where(in_month).first().rate_so_far
    assert backtest.rate_so_far < backtest.lower_rate < final_rate < backtest.upper_rate
    assert (
        abs(backtest.forecast_rate - final_rate)
        < (final_rate - backtest.rate_so_far) / 3
    )


def run_forecast(spark, date_pairs):
    schema = (
        "vertical string, source string, created_date date, first_conversion_date date"
    )
    return forecast_rates(
        make_df(spark, schema, [("motor", None, *pair) for pair in date_pairs])
    )


def test_outlier_dates_do_not_shift_as_of_date_or_drop_cohorts(spark):
    days = [date(2024, 1, 1) + timedelta(days=i % 50) for i in range(500)]
    outliers = [date(2024, 10, 3), date(2042, 1, 1), None]
    forecast = run_forecast(
        spark,
        [*[(day, None) for day in [*days, *outliers]], (outliers[0], outliers[0])],
    )
    assert set(rows_of(forecast, "as_of")) == {(max(days),)}
    assert rows_of(
        forecast, "lead_month", "lead_count", "converted_so_far", "doubt"
    ) == [
        (date(2024, 1, 1), 310, 0, None),
        (date(2024, 2, 1), 190, 0, None),
        (date(2024, 10, 1), 2, 1, "dated_after_the_data"),
        (date(2042, 1, 1), 1, 0, "dated_after_the_data"),
    ]


def test_lagging_cohort_is_flagged_and_upper_bound_allows_recovery(spark):
    conversions_by_month = {**dict.fromkeys(range(1, 10), 100), 10: 50}
    counts = {
        date(2024, month, 1): count for month, count in conversions_by_month.items()
    }
    dates = [
        (day, day if n < count else None)
        for day, count in counts.items()
        for n in range(400)
    ]
    *on_pace, lagging = sorted(run_forecast(spark, dates).collect())
    assert {cohort.doubt for cohort in on_pace} == {None}
    assert (lagging.doubt, lagging.lower_rate) == ("behind_usual_pace", 0.125)
    assert (lagging.pace, lagging.upper_rate) == pytest.approx((50 / 95, 95 / 400))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_suggestions_cover_all_unmatched_conversions_on_edge_case_input(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    attribution = Models.read(spark, data_dir)["conversion_attribution"]
    unmatched = attribution.where(
        "match_method = 'unmatched' AND conversion_id IS NOT NULL"
    )
    suggestions = jobs.learned_lead_matching(spark, data_dir)
    assert rows_of(suggestions, "conversion_id") == rows_of(unmatched, "conversion_id")
