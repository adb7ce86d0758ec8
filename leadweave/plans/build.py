"""Full rebuilds that replace all three marts in a single commit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.models.attribution import MATCH_QUALITY
from leadweave.models.catalog import (
    CATALOG,
    INTERMEDIATE,
    RESOLVED,
    STAGING,
    Models,
    models_in_layers,
)
from leadweave.operators.duplicates import repeated_keys
from leadweave.operators.rows import union_by_name, union_with_label
from leadweave.quality.report import assert_no_violations
from leadweave.sources.exports import EXPORTED_TABLES, load_exports
from leadweave.sources.warehouse import Snapshot, Warehouse

_CONTROL_SUMS = ("conversion_count", "total_active_premium")
_PROFILE_METRICS = (
    "duplicate_rows",
    "duplicate_ids",
    "raw_emails",
    "normalized_emails",
    "unparsed_dates",
)


def rebuild(warehouse: Warehouse, models: Models) -> None:
    """Write all eight models in one commit and register the five non-mart models as temp views."""
    draft = warehouse.draft()
    models.sifting().write(draft, *models_in_layers(STAGING)).write(draft, *RESOLVED)
    models.write(draft, "conversion_attribution").write_marts(draft)
    draft.commit()
    for name in models_in_layers(STAGING, INTERMEDIATE):
        models[name].createOrReplaceTempView(name)


def build_from_exports(warehouse: Warehouse, csv_dir: str, file_names: str) -> Snapshot:
    """Load a directory of CSV files and write the raw tables, quarantine tables and marts.

    If conversion ids aren't unique after deduplication, the run fails and nothing is replaced.
    """
    draft = warehouse.draft()
    load_exports(draft, csv_dir, file_names=file_names)
    models = Models(
        {table: draft[f"raw_{table}"].drop("file_name") for table in EXPORTED_TABLES}
    )
    models.keep(*RESOLVED)
    duplicate_ids = repeated_keys(models["conversions_deduplicated"], ["conversion_id"])
    assert_no_violations(duplicate_ids, "unique conversion ids")
    models.write_marts(draft)
    draft.commit()
    return draft


def control_totals(models: Models) -> DataFrame:
    """Return each model's layer, row count and, where present, conversion and premium totals."""
    totals = {}
    for name, model in CATALOG.items():
        df = models[name]
        sum_columns = [column for column in _CONTROL_SUMS if column in df.columns]
        totals[name] = df.agg(
            F.lit(model.layer).alias("layer"),
            F.count("*").alias("row_count"),
            *[coalesce_zero(F.sum(column)).alias(column) for column in sum_columns],
        )
    return union_with_label("model", totals)


def collect_workflow_metrics(snapshot: Snapshot) -> DataFrame:
    """Return one row per metric for the stored load, profile, build and test outputs."""

    def compute_metrics(
        command: str, relation: str, df: DataFrame, **aggregates: Column
    ) -> DataFrame:
        totals = df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        labels = [F.lit(command).alias("command"), F.lit(relation).alias("relation")]
        return totals.unpivot([], None, "measure", "value").select(*labels, "*")

    row_count, metrics = F.count("*"), []
    for table in EXPORTED_TABLES:
        overview = snapshot["source_overview"].filter(F.col("table_name") == table)
        metrics += [
            compute_metrics(
                "load", table, snapshot[f"raw_{table}"], accepted=row_count
            ),
            compute_metrics(
                "load", table, snapshot[f"rejected_{table}"], rejected=row_count
            ),
            compute_metrics(
                "profile",
                table,
                overview,
                **{name: F.max(name) for name in _PROFILE_METRICS},
            ),
        ]
    metrics += [
        compute_metrics("build", model, snapshot[model], row_count=row_count)
        for model in CATALOG
    ]
    method_counts = {
        method: F.count_if(F.col("match_method") == method) for method in MATCH_QUALITY
    }
    duplicate_ids = snapshot["repeated_conversion_ids"].filter(
        F.col("layer") == "deduplicated"
    )
    metrics += [
        compute_metrics(
            "build",
            "conversion_attribution",
            snapshot["conversion_attribution"],
            **method_counts,
        ),
        compute_metrics(
            "test", "conversions_deduplicated", duplicate_ids, repeated_ids=row_count
        ),
    ]
    return union_by_name(metrics)
