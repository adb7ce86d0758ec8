"""The twelve data-quality checks that run before publishing, and the report of their results."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.models.catalog import (
    CATALOG,
    INTERMEDIATE,
    MART,
    STAGING,
    Models,
    models_in_layers,
)
from leadweave.models.scope import scoped_columns
from leadweave.operators.rows import literal_rows, union_by_name
from leadweave.quality import rules

log = logging.getLogger(__name__)

CheckRule = Callable[[DataFrame], DataFrame]

CRITICAL = "critical"
WARNING = "warning"

# Check severity by layer. Dirty source values are expected; a broken model is not.
POLICIES = {
    "standard": {STAGING: WARNING, INTERMEDIATE: CRITICAL, MART: CRITICAL},
    "strict": {STAGING: CRITICAL, INTERMEDIATE: CRITICAL, MART: CRITICAL},
}


class CheckFailed(Exception):
    """Raised when a critical check finds violations."""


def assert_no_violations(violations: DataFrame, check_name: str) -> None:
    """Raise :class:`CheckFailed` with sample rows if there are violations, otherwise log a pass."""
    if count := violations.count():
        examples = [row.asDict() for row in violations.head(3)]
        raise CheckFailed(f"{check_name}: {count}, such as {examples}")
    log.info("%s: passed", check_name)


class Check(NamedTuple):
    """A named check that maps models in a single layer to their validation rules."""

    name: str
    rules: Mapping[str, CheckRule]

    @property
    def layer(self) -> str:
        """The layer that the checked models belong to."""
        return CATALOG[next(iter(self.rules))].layer


class CheckOutcome(NamedTuple):
    """The result of a single check."""

    check_name: str
    layer: str
    severity: str
    violations: int


def _unique_grain_rules(*models: str) -> dict[str, CheckRule]:
    return {
        model: partial(rules.repeated_grain, grain=CATALOG[model].grain)
        for model in models
    }


def _staging_rules(
    lead_rule: CheckRule, conversion_rule: CheckRule
) -> dict[str, CheckRule]:
    return {"stg_leads": lead_rule, "stg_conversions": conversion_rule}


CHECKS = (
    Check("status_accepted", {"stg_conversions": rules.unknown_statuses}),
    Check(
        "dates_parsed",
        _staging_rules(rules.unparsed_lead_dates, rules.unparsed_signing_dates),
    ),
    Check("premiums_parsed", {"stg_conversions": rules.unparsed_premiums}),
    Check(
        "ids_present",
        _staging_rules(rules.leads_without_id, rules.conversions_without_id),
    ),
    Check("conversions_unique", _unique_grain_rules("conversions_deduplicated")),
    Check("leads_unique", _unique_grain_rules("leads_canonical")),
    Check("attribution_unique", _unique_grain_rules("conversion_attribution")),
    Check("match_consistent", {"conversion_attribution": rules.mislabelled_matches}),
    Check(
        "grain_unique",
        _unique_grain_rules("mart_lead_conversion", "mart_monthly_conversion_kpi"),
    ),
    Check(
        "counts_non_negative",
        dict.fromkeys(models_in_layers(MART), rules.negative_counts),
    ),
    Check("rate_in_range", {"mart_monthly_conversion_kpi": rules.impossible_rates}),
    Check("customers_unique", {"mart_customer": rules.repeated_customers}),
)


def find_violations(models: Models, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return all violating rows as ``check_name``, ``model`` and a JSON ``record``."""
    record = F.to_json(F.struct("*")).alias("record")
    return union_by_name(
        rule(models[model]).select(
            *scoped_columns(models[model]),
            F.lit(check.name).alias("check_name"),
            F.lit(model).alias("model"),
            record,
        )
        for check in checks
        for model, rule in check.rules.items()
    )


class Report:
    """Check outcomes under a severity policy, aggregated from :func:`find_violations`."""

    def __init__(
        self,
        violations: DataFrame,
        policy: Mapping[str, str] = POLICIES["standard"],
        checks: Sequence[Check] = CHECKS,
    ):
        counts = dict(violations.groupBy("check_name").count().collect())
        self._violations = violations
        self.outcomes = [
            CheckOutcome(
                check.name, check.layer, policy[check.layer], counts.get(check.name, 0)
            )
            for check in checks
        ]

    def failed(self, severity: str) -> list[CheckOutcome]:
        """Return the outcomes of the failed checks with the given severity."""
        return [
            outcome
            for outcome in self.outcomes
            if outcome.violations and outcome.severity == severity
        ]

    def raise_if_critical(self) -> None:
        """Raise :class:`CheckFailed` if any critical check failed."""
        if failures := self.failed(CRITICAL):
            raise CheckFailed(
                ", ".join(f"{f.check_name}: {f.violations}" for f in failures)
            )

    def rows(self) -> DataFrame:
        """Return the report as a DataFrame with one row per check."""
        schema = "check_name string, layer string, severity string, violations bigint"
        outcomes = [outcome._asdict() for outcome in self.outcomes]
        report_df = literal_rows(self._violations.sparkSession, outcomes, schema)
        return report_df.withColumn("passed", F.col("violations") == 0)

    def alerts(self) -> DataFrame:
        """Return one row per failed critical check, listing the models that failed it."""
        is_critical = F.col("check_name").isin(
            [outcome.check_name for outcome in self.failed(CRITICAL)]
        )
        failed_models = F.array_join(F.array_sort(F.collect_set("model")), ",")
        return (
            self._violations.filter(is_critical)
            .groupBy("check_name")
            .agg(failed_models.alias("model"), F.count("*").alias("violations"))
        )
