"""Additive models over categorical features, shared by all scoring jobs.

*Examples* have ``traits`` (the features), a ``label`` and a ``split``. Models are fitted on 'train'
rows and evaluated on 'test' rows. Features are fitted sequentially: each value's effect is estimated
from the residuals of the earlier features, then shrunk to account for sampling noise (empirical
Bayes). Effects are stored as tables and joined in, so feature cardinality is not limited.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.operators.joins import lookup_join
from leadweave.operators.ordered import exact_medians, exact_quantiles
from leadweave.operators.rows import literal_rows, union_by_name
from leadweave.sources.scratch import Scratch, materialize

TRAIN = "train"
TEST = "test"
DEFAULT_CUTOFF = date(2024, 7, 1)

# Minimum number of pseudo-observations used to smooth a rate towards its expected value.
_PSEUDO_COUNT = 20
_MIN_PROBABILITY = 1e-6
# For normal data, the variance of the median of n rows is this factor * IQR^2 / n.
_MEDIAN_VARIANCE_FACTOR = math.pi / 2 / 1.349**2


@dataclass(frozen=True)
class Effects:
    """An additive model with one (``trait``, ``effect``) table per feature index (``place``)."""

    intercept: float
    tables: Sequence[DataFrame] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> "Effects":
        """Load a model serialised by :meth:`to_table`."""
        intercept_effect = F.when(F.isnull("place"), table.effect)
        max_index, intercept = table.agg(
            F.max("place"), F.max(intercept_effect)
        ).first()
        tables = (
            table.filter(table.place == index).drop("place")
            for index in range(max_index + 1)
        )
        return cls(intercept, list(tables))

    def to_table(self) -> DataFrame:
        """Serialise the model to a DataFrame. The intercept has a null ``place`` and ``trait``."""
        schema = "place int, trait string, effect double"
        intercept_row = literal_rows(
            self.tables[0].sparkSession, [{"effect": self.intercept}], schema
        )
        indexed_tables = (
            df.withColumn("place", F.lit(index)) for index, df in enumerate(self.tables)
        )
        return union_by_name([intercept_row, *indexed_tables])

    def add_score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` computed from each row's ``traits``. Unseen values contribute zero."""
        df = df.withColumn("score", F.lit(self.intercept))
        updated_score = F.col("score") + coalesce_zero("effect")
        for index, effects in enumerate(self.tables):
            joined = lookup_join(
                df.withColumn("trait", F.col("traits")[index]), effects, ["trait"]
            )
            df = joined.withColumn("score", updated_score).drop("trait", "effect")
        return df


class TrainingResult(NamedTuple):
    """A fitted model (None without training rows), its results, and one row of test metrics."""

    model: Effects | None
    results: DataFrame
    evaluation: DataFrame


def traits(**features: Column) -> Column:
    """Build the ``traits`` array, ideally ordered general to specific. Null is its own category."""
    tokens = [
        F.to_json(F.struct(value.alias(name))) for name, value in features.items()
    ]
    return F.array(*tokens).alias("traits")


def log_bucket(value: Column, steps_per_doubling: int = 1) -> Column:
    """Return the log-scale bucket of a count or amount, or null if it is negative."""
    return F.when(value >= 0, F.floor(F.log2(value + 1) * steps_per_doubling))


def temporal_split(date_col: str, cutoff: date) -> Column:
    """Return 'train' before the cutoff and 'test' otherwise, for out-of-time evaluation."""
    return F.when(F.col(date_col) < cutoff, TRAIN).otherwise(TEST)


def fit_probability_model(
    examples: DataFrame, baseline_by: Sequence[str]
) -> TrainingResult:
    """Fit a binary classifier and add a ``prediction`` in (0, 1), or 0.5 without training rows.

    Scores are log odds and the metric is log loss. The baseline is the positive rate in training
    per ``baseline_by`` group, smoothed with 20 pseudo-observations at the overall rate.
    """
    training = examples.filter(F.col("split") == TRAIN)
    num_rows, num_positives = training.agg(F.count("*"), F.count_if("label")).first()
    probability = 1 / (1 + F.exp(-F.col("score")))
    probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )

    def log_odds(rate: Column) -> Column:
        return F.log(rate / (1 - rate))

    def shift_to_effect(shift: Column) -> Column:
        return log_odds(F.col("expected") + shift) - log_odds(F.col("expected"))

    def log_loss(predicted: Column) -> Column:
        return -F.log(F.when(F.col("label"), predicted).otherwise(1 - predicted))

    model = None
    results = examples.withColumn("prediction", F.lit(0.5))
    if num_rows:
        residual = F.col("label").cast("double") - probability
        residual_stats = {
            "shift": F.avg(residual),
            "noise": F.variance(residual),
            "expected": F.avg(probability),
        }
        initial_model = Effects(
            math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
        )
        model = _fit(
            training, initial_model, residual_stats, shift_to_effect, _PSEUDO_COUNT
        )
        results = (
            model.add_score(examples)
            .withColumn("prediction", probability)
            .drop("score")
        )

    overall_rate = num_positives / num_rows if num_rows else 0.5
    smoothed_rate = (F.count_if("label") + overall_rate * _PSEUDO_COUNT) / (
        F.count("*") + _PSEUDO_COUNT
    )
    group_key = F.struct(*baseline_by).alias("group")
    baselines = training.groupBy(group_key).agg(smoothed_rate.alias("baseline"))
    return TrainingResult(
        model, results, _evaluate(results, log_loss, group_key, baselines, overall_rate)
    )


def fit_amount_model(examples: DataFrame, baseline_by: Sequence[str]) -> TrainingResult:
    """Fit a positive label and add a positive ``prediction``, or null without training rows.

    Scores are on a log scale and fitted to medians for robustness to outliers. The metric is the
    absolute log ratio. The baseline is the exact training median per ``baseline_by`` group.
    """
    training = examples.filter(F.col("split") == TRAIN)
    (overall_median,) = exact_quantiles(training, "label", median=0.5).first()

    def abs_log_error(amount: Column) -> Column:
        return F.abs(F.log(amount) - F.log("label"))

    model = None
    results = examples.withColumn("prediction", F.lit(None).cast("double"))
    if overall_median is not None:
        # The two middle ranks differ for an even number of rows.
        quantiles = F.percentile_approx(
            F.log("label") - F.col("score"), [0.25, 0.5, 0.500001, 0.75]
        )
        noise = _MEDIAN_VARIANCE_FACTOR * (quantiles[3] - quantiles[0]) ** 2
        residual_stats = {"shift": (quantiles[1] + quantiles[2]) / 2, "noise": noise}
        model = _fit(
            training,
            Effects(math.log(overall_median)),
            residual_stats,
            lambda shift: shift,
            0,
        )
        results = (
            model.add_score(examples)
            .withColumn("prediction", F.exp("score"))
            .drop("score")
        )

    group_key = F.struct(*baseline_by).alias("group")
    baselines = exact_medians(
        training.select(group_key, "label"), "group", "label", "baseline"
    )
    return TrainingResult(
        model,
        results,
        _evaluate(results, abs_log_error, group_key, baselines, overall_median),
    )


def _fit(
    training: DataFrame,
    model: Effects,
    residual_stats: dict[str, Column],
    shift_to_effect: Callable[[Column], Column],
    min_pseudo_count: int,
) -> Effects:
    """Fit each feature in turn and append its effects to the model.

    ``residual_stats`` holds the aggregates per feature value: ``shift``, the residual against the
    current model, and ``noise``, the variance of a shift estimated from a single row.
    """
    row_count, shift = F.col("rows"), F.col("shift")
    pooled_noise = F.try_divide(
        F.sum((row_count - 1) * F.col("noise")), F.sum(row_count - 1)
    )
    signal_variance = (
        F.sum(row_count * shift**2) - F.count("*") * pooled_noise
    ) / F.sum(row_count)
    aggregates = [expr.alias(name) for name, expr in residual_stats.items()]
    with Scratch(training.sparkSession) as scratch:
        for index in range(len(training.first().traits)):
            by_value = model.add_score(training).groupBy(
                F.col("traits")[index].alias("trait")
            )
            value_stats = scratch.keep(
                by_value.agg(F.count("*").alias("rows"), *aggregates)
            )
            noise, signal = value_stats.agg(pooled_noise, signal_variance).first()
            pseudo_count = (
                max(noise / signal, min_pseudo_count) if (signal or 0) > 0 else math.inf
            )
            shrunk_effect = shift_to_effect(
                shift * row_count / (row_count + pseudo_count)
            ).alias("effect")
            model = Effects(
                model.intercept,
                [*model.tables, value_stats.select("trait", shrunk_effect)],
            )
        return Effects.from_table(materialize(model.to_table()))


def _evaluate(
    results: DataFrame,
    loss_fn: Callable[[Column], Column],
    group_key: Column,
    baselines: DataFrame,
    default_baseline: float | None,
) -> DataFrame:
    """Compute mean model and baseline test errors. Unseen groups use ``default_baseline``."""
    test_rows = results.filter(F.col("split") == TEST).select(
        "label", "prediction", group_key
    )
    return lookup_join(test_rows, baselines, ["group"]).agg(
        F.count("*").alias("test_rows"),
        F.avg(loss_fn(F.col("prediction"))).alias("test_error"),
        F.avg(loss_fn(F.coalesce("baseline", F.lit(default_baseline)))).alias(
            "baseline_error"
        ),
    )
