"""Marketing source attribution based on each customer's full lead history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadweave.functions.numbers import sum_where
from leadweave.functions.statuses import is_conversion
from leadweave.functions.text import label_or_unknown
from leadweave.models.attribution import matchable_leads
from leadweave.operators.asof import running_daily_window
from leadweave.operators.markov import reach_without
from leadweave.operators.ordered import SplitWindow
from leadweave.operators.rows import union_by_name
from leadweave.sources.scratch import materialize

# Prefix source states so that source names cannot collide with the start and success states.
_START = "start"
_SUCCESS = "success"
_SOURCE_PREFIX = "source:"
_EFFECT_TOLERANCE = 1e-9
_EMAIL_DAY = ["email_normalized", "day"]


def attribute_conversions_to_sources(
    leads: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Attribute conversions to sources using first-touch, last-touch and linear attribution.

    A conversion's touches are all leads with the same email up to its signing date, but individual
    leads and conversions are never joined. Instead, each day's conversion credit is divided by the
    cumulative lead count, and each lead receives the shares from its own day onward. Window
    functions process one row per email and day.
    """
    touches = (
        matchable_leads(leads)
        .groupBy(*_EMAIL_DAY, label_or_unknown("source"))
        .agg(
            F.count("*").alias("touches"),
            F.min("lead_id").alias("first_id"),
            F.max("lead_id").alias("last_id"),
        )
    )
    signings = (
        conversions.filter(is_conversion())
        .select("email_normalized", F.col("signed_date").alias("day"), "conversion_id")
        .dropna()
    )
    source = F.col("source")
    return (
        touches.join(_compute_daily_credit(touches, signings), _EMAIL_DAY)
        .groupBy(source)
        .agg(
            sum_where(source == F.col("opener"), "as_first").alias("first_touch"),
            sum_where(source == F.col("last_source"), "as_last").alias("last_touch"),
            F.sum(F.col("touches") * F.col("per_touch")).alias("linear_credit"),
        )
    )


def compute_removal_effects(lead_mart: DataFrame) -> DataFrame:
    """Compute each source's Markov removal effect: the relative drop in conversion probability.

    Each customer's ordered leads are split into journeys after every converted lead. Transitions
    between sources are counted across all customers.
    """
    window = SplitWindow(keys=["customer_id"], order=["created_date", "lead_id"])
    sort_cols = [*window.keys, *window.order]
    state = F.concat(F.lit(_SOURCE_PREFIX), label_or_unknown("source")).alias("state")
    visits = window.cut(
        lead_mart.dropna(subset=sort_cols).select(*sort_cols, state, "has_conversion")
    )

    unconverted_state = F.when(~F.col("has_conversion"), F.col("state"))
    visit_counts = materialize(
        window.with_previous(visits, "origin", unconverted_state)
        .groupBy(F.coalesce("origin", F.lit(_START)).alias("origin"), "state")
        .agg(
            F.count("*").alias("count"), F.count_if("has_conversion").alias("successes")
        )
    )
    sources = visit_counts.groupBy("state").agg(F.sum("count").alias("lead_count"))
    effect = 1 - F.try_divide("reach_without", "reach")
    return sources.join(
        reach_without(_build_transitions(visit_counts), _START, _SUCCESS), "state"
    ).select(
        F.substr("state", F.lit(len(_SOURCE_PREFIX) + 1)).alias("source"),
        "lead_count",
        F.col("reach_without").alias("success_without"),
        F.when(effect < _EFFECT_TOLERANCE, 0.0)
        .otherwise(effect)
        .alias("removal_effect"),
    )


def _compute_daily_credit(touches: DataFrame, signings: DataFrame) -> DataFrame:
    """Compute attribution credit per email and day, for days on or before a signing.

    ``as_first`` is credited to the ``opener`` source, which is set only on the email's first touch
    day. ``as_last`` is credited to the day's ``last_source``, and ``per_touch`` to each lead
    created that day.
    """
    daily_counts = (
        union_by_name([touches, signings])
        .groupBy(*_EMAIL_DAY)
        .agg(
            F.count("conversion_id").alias("signings"),
            F.sum("touches").alias("touches"),
            F.min_by("source", "first_id").alias("first_source"),
            F.max_by("source", "last_id").alias("last_source"),
        )
        .withColumn(
            "touches_so_far",
            F.sum("touches").over(running_daily_window(["email_normalized"])),
        )
    )
    reverse_window = running_daily_window(["email_normalized"]).orderBy(F.desc("day"))
    last_touch_window = Window.partitionBy("email_normalized", "touches_so_far")
    return daily_counts.select(
        *_EMAIL_DAY,
        F.when(
            F.col("touches") == F.col("touches_so_far"), F.col("first_source")
        ).alias("opener"),
        "last_source",
        F.sum("signings").over(reverse_window).alias("as_first"),
        F.sum("signings").over(last_touch_window).alias("as_last"),
        F.sum(F.col("signings") / F.col("touches_so_far"))
        .over(reverse_window)
        .alias("per_touch"),
    ).filter(F.col("as_first") > 0)


def _build_transitions(visit_counts: DataFrame) -> DataFrame:
    """Build Markov transition counts. Visits with no conversion and no next visit are failures."""
    parts = [
        visit_counts.select("origin", "state", "count"),
        visit_counts.select("state", F.lit(_SUCCESS), "successes"),
        visit_counts.select("state", F.lit(None), F.col("count") - F.col("successes")),
        visit_counts.filter(F.col("origin") != _START).select(
            "origin", F.lit(None), -F.col("count")
        ),
    ]
    transitions = union_by_name(df.toDF("origin", "target", "count") for df in parts)
    return transitions.groupBy("origin", "target").agg(F.sum("count").alias("count"))
