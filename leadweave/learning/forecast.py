"""Forecast the final conversion rate of cohorts whose leads can still convert."""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadweave.functions.dates import days_between
from leadweave.functions.numbers import coalesce_zero, sum_where
from leadweave.models.marts import with_cohort
from leadweave.operators.asof import running_daily_window
from leadweave.sources.scratch import materialize

# Dates beyond this quantile plus the grace period may be typos, so they don't set the as-of date.
_DATE_QUANTILE = 0.99
_GRACE_DAYS = 60
# A cohort is behind if its shortfall exceeds both this fraction of its expected conversions and
# this many standard errors.
_SHORTFALL_SHARE = 0.1
_SHORTFALL_STD_ERRORS = 3


def forecast_rates(
    lead_mart: DataFrame,
    as_of: date | None = None,
    cohort_cols: Sequence[str] = ("lead_month",),
    coverage: float = 0.95,
) -> DataFrame:
    """Return each cohort's observed rate, forecast final rate and prediction interval at ``coverage``.

    The probability of converting after a given age is estimated per vertical from older leads,
    using the Nelson-Aalen estimator with open leads right-censored at their current age. Each open
    lead adds that probability to its cohort's forecast. The interval accounts for both sampling
    variance and estimation error in the probabilities.

    By default, all dated leads and all conversions are included, and ages are measured up to the
    latest plausible lead date. With ``as_of``, later events are excluded, so a past date reproduces
    the forecast as of that day.

    ``pace`` is the ratio of observed to expected conversions for the cohort's age. ``doubt`` is
    'dated_after_the_data' if the cohort has leads after the latest plausible date, and
    'behind_usual_pace' if it is significantly below expectation. A lagging cohort's interval spans
    from continuing at that pace to fully catching up, as it would if its contracts were merely
    reported late.
    """
    group_cols = list(dict.fromkeys([*cohort_cols, "vertical"]))
    dated_leads = with_cohort(lead_mart.dropna(subset=["created_date"]))
    leads = materialize(
        dated_leads.groupBy(
            *group_cols, "created_date", "first_conversion_date"
        ).count()
    )
    conversion_date = F.col("first_conversion_date")
    if as_of:
        leads = leads.filter(F.col("created_date") <= as_of)
        conversion_date = F.when(conversion_date <= as_of, conversion_date)
    as_of_date = F.lit(as_of or _last_plausible_day(leads)).cast("date")
    age = days_between(
        "created_date",
        F.coalesce(conversion_date, F.greatest(as_of_date, "created_date")),
    )
    leads = leads.withColumn("age", age)
    is_converted = conversion_date.isNotNull()

    open_leads = F.when(is_converted, 0).otherwise(F.col("count"))
    probability = F.col("chance")
    aggregations = {
        "lead_count": F.sum("count"),
        "converted_so_far": sum_where(is_converted, "count"),
        "expected_further": F.sum(open_leads * probability),
        "usual_so_far": F.sum(F.col("count") * F.col("hazard_so_far")),
        "future_leads": sum_where(F.col("created_date") > as_of_date, "count"),
        "variance": (
            F.sum(open_leads * probability * (1 - probability))
            + F.sum(open_leads * F.col("chance_error")) ** 2
        ),
    }
    cohorts = (
        leads.join(
            _estimate_late_conversion_probability(leads, is_converted),
            ["vertical", "age"],
        )
        .groupBy(*group_cols)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .groupBy(*cohort_cols)
        .agg(*[F.sum(name).alias(name) for name in aggregations])
    )
    return cohorts.select(
        *cohort_cols, as_of_date.alias("as_of"), *_forecast_columns(coverage)
    )


def _forecast_columns(coverage: float) -> list[Column]:
    lead_count, observed, expected_remaining = map(
        F.col, ["lead_count", "converted_so_far", "expected_further"]
    )
    expected = F.col("usual_so_far")
    pace = F.try_divide(observed, expected)
    is_behind = expected - observed > F.greatest(
        _SHORTFALL_SHARE * expected, _SHORTFALL_STD_ERRORS * F.sqrt(expected)
    )
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt("variance")
    lower_bound = (
        observed
        + F.when(is_behind, pace * expected_remaining).otherwise(expected_remaining)
        - margin
    )
    upper_bound = (
        F.when(is_behind, expected).otherwise(observed) + expected_remaining + margin
    )
    warning = F.when(F.col("future_leads") > 0, "dated_after_the_data")
    return [
        *[lead_count, observed, expected_remaining],
        (observed / lead_count).alias("rate_so_far"),
        ((observed + expected_remaining) / lead_count).alias("forecast_rate"),
        (F.greatest(lower_bound, observed) / lead_count).alias("lower_rate"),
        (F.least(upper_bound, lead_count) / lead_count).alias("upper_rate"),
        pace.alias("pace"),
        warning.when(is_behind, "behind_usual_pace").alias("doubt"),
    ]


def _estimate_late_conversion_probability(
    leads: DataFrame, is_converted: Column
) -> DataFrame:
    """Estimate an open lead's conversion probability and its standard error, by vertical and age."""
    event_table = leads.groupBy("vertical", "age").agg(
        F.sum("count").alias("exits"),
        sum_where(is_converted, "count").alias("conversions"),
    )
    oldest_first = Window.partitionBy("vertical").orderBy(F.desc("age"))
    later_ages = oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    hazard = F.col("conversions") / F.col("at_risk")
    survival_probability = F.exp(-coalesce_zero(F.sum(hazard).over(later_ages)))
    hazard_variance = coalesce_zero(F.sum(hazard / F.col("at_risk")).over(later_ages))
    return event_table.withColumn("at_risk", F.sum("exits").over(oldest_first)).select(
        "vertical",
        "age",
        F.sum(hazard)
        .over(running_daily_window(["vertical"], "age"))
        .alias("hazard_so_far"),
        (1 - survival_probability).alias("chance"),
        (survival_probability * F.sqrt(hazard_variance)).alias("chance_error"),
    )


def _last_plausible_day(lead_counts: DataFrame) -> date | None:
    epoch_day = F.unix_date("created_date")
    quantile_day = lead_counts.agg(
        F.percentile(epoch_day, _DATE_QUANTILE, F.col("count"))
    ).scalar()
    return (
        lead_counts.filter(epoch_day <= quantile_day + _GRACE_DAYS)
        .agg(F.max("created_date"))
        .first()[0]
    )
