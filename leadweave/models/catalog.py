"""Catalog of models with their inputs, layer and grain."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadweave.models.attribution import attribute_conversions
from leadweave.models.marts import COHORT, customer_mart, lead_mart, monthly_mart
from leadweave.models.resolution import canonicalize_leads, deduplicate_conversions
from leadweave.models.scope import scoped_columns
from leadweave.models.staging import stage_conversions, stage_leads
from leadweave.sources.scratch import Scratch
from leadweave.sources.tables import read_tables
from leadweave.sources.warehouse import Transaction

STAGING = "staging"
INTERMEDIATE = "intermediate"
MART = "mart"


class Model(NamedTuple):
    """A model definition. ``build`` takes the ``inputs`` as positional arguments, in order."""

    layer: str
    grain: tuple[str, ...]
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


CATALOG = {
    "stg_leads": Model(STAGING, ("lead_id",), stage_leads, ("leads",)),
    "stg_conversions": Model(
        STAGING, ("conversion_id",), stage_conversions, ("conversions",)
    ),
    "conversions_deduplicated": Model(
        INTERMEDIATE, ("conversion_id",), deduplicate_conversions, ("conversions",)
    ),
    "leads_canonical": Model(
        INTERMEDIATE, ("lead_id",), canonicalize_leads, ("stg_leads",)
    ),
    "conversion_attribution": Model(
        INTERMEDIATE,
        ("conversion_id",),
        attribute_conversions,
        ("conversions_deduplicated", "leads_canonical"),
    ),
    "mart_lead_conversion": Model(
        MART, ("lead_id",), lead_mart, ("leads_canonical", "conversion_attribution")
    ),
    "mart_monthly_conversion_kpi": Model(
        MART, COHORT, monthly_mart, ("mart_lead_conversion",)
    ),
    "mart_customer": Model(
        MART,
        ("customer_id",),
        customer_mart,
        ("leads_canonical", "conversions_deduplicated"),
    ),
}
RESOLVED = ("leads_canonical", "conversions_deduplicated")
_PREFILTERABLE_MODELS = (*RESOLVED, "conversion_attribution", "mart_lead_conversion")


def models_in_layers(*layers: str) -> list[str]:
    """Return the names of the models in the given layers, in dependency order."""
    return [name for name, model in CATALOG.items() if model.layer in layers]


class Models(dict[str, DataFrame]):
    """DataFrames keyed by name. Missing models are built from their inputs on first access."""

    _is_sifting = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Initialize from the raw ``leads`` and ``conversions`` tables in ``data_dir``."""
        leads, conversions = read_tables(spark, data_dir, "leads", "conversions")
        return cls(leads=leads, conversions=conversions)

    def __missing__(self, name: str) -> DataFrame:
        model = CATALOG[name]
        options = (
            {"sifted": True}
            if self._is_sifting and name in _PREFILTERABLE_MODELS
            else {}
        )
        self[name] = model.build(*[self[source] for source in model.inputs], **options)
        return self[name]

    def sifting(self) -> "Models":
        """Enable prefiltering, so models built afterwards shuffle only rows that may have a match.

        These models scan their inputs several times, so materialize or write each one before
        building the next.
        """
        self._is_sifting = True
        return self

    def keep(self, *names: str) -> "Models":
        """Materialize models to scratch storage for reuse."""
        dfs = [self[name] for name in names]
        self.update(zip(names, Scratch(dfs[0].sparkSession).keep_all(*dfs)))
        return self

    def keep_columns(self, name: str, *columns: str) -> "Models":
        """Materialize only a model's grain and ``columns``. Use when no other column is needed."""
        self[name] = self[name].select(
            *scoped_columns(self[name], *CATALOG[name].grain), *columns
        )
        return self.keep(name)

    def keep_intermediate(self) -> "Models":
        """Enable prefiltering (:meth:`sifting`) and materialize the whole intermediate layer."""
        return self.sifting().keep(*RESOLVED).keep("conversion_attribution")

    def write(self, transaction: Transaction, *names: str) -> "Models":
        """Write models in a transaction. Models built afterwards read the written tables."""
        transaction.replace(**{name: self[name] for name in names})
        self.update({name: transaction[name] for name in names})
        return self

    def write_marts(self, transaction: Transaction) -> "Models":
        """Write all three marts, building the monthly mart from the stored lead mart."""
        self.write(transaction, "mart_lead_conversion", "mart_customer")
        return self.write(transaction, "mart_monthly_conversion_kpi")
