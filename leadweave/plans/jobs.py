"""End-to-end build jobs, and drills that verify quality gates and recovery on real tables."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadweave.models.catalog import Models
from leadweave.models.marts import sort_cohorts
from leadweave.operators.rows import literal_rows, union_by_name
from leadweave.plans import build, subsidiaries
from leadweave.plans.daily import run_day
from leadweave.plans.publishing import publish_if_valid, published_run
from leadweave.plans.resumable import ResumableBuild
from leadweave.profiling.jobs import profile_sources
from leadweave.quality.jobs import assert_stored_ids_unique
from leadweave.quality.report import CRITICAL, WARNING
from leadweave.sources.exports import FILE_NAMES
from leadweave.sources.jobs import load_seeds
from leadweave.sources.tables import read_tables
from leadweave.sources.warehouse import Snapshot, Warehouse


def rebuild_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and write all eight models, register five as views, and return control totals."""
    models = Models.read(spark, data_dir)
    build.rebuild(Warehouse(spark, output_dir), models)
    return build.control_totals(models)


def build_marts_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    file_names: str = FILE_NAMES,
) -> DataFrame:
    """Load CSV files, build and write the three marts, and return the monthly KPI mart."""
    snapshot = build.build_from_exports(
        Warehouse(spark, output_dir), csv_dir, file_names
    )
    return sort_cohorts(snapshot["mart_monthly_conversion_kpi"])


def run_seed_workflow(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, profile, build and test leads.csv and conversions.csv; return metrics for each step."""
    warehouse = Warehouse(spark, output_dir)
    load_seeds(spark, csv_dir, warehouse.root)
    profile_sources(spark, warehouse.root, warehouse.root)
    rebuild_models(spark, warehouse.root, warehouse.root)
    assert_stored_ids_unique(spark, warehouse.root)
    return build.collect_workflow_metrics(warehouse.snapshot())


def consolidate_subsidiaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate head office and each branch separately; return entity and group KPIs."""
    tables = read_tables(spark, data_dir, "leads", "conversions", "export_lines")
    snapshot = subsidiaries.consolidate(Warehouse(spark, output_dir), *tables)
    return union_by_name(
        [snapshot["mart_monthly_conversion_kpi"], snapshot[subsidiaries.GROUP_KPI]]
    )


def subsidiary_mart(
    spark: SparkSession, output_dir: str, mart: str, subsidiary: str
) -> DataFrame:
    """Read one subsidiary's rows from a consolidated mart, scanning only its own files."""
    return subsidiaries.read_subsidiary_mart(
        Warehouse(spark, output_dir).snapshot(), mart, subsidiary
    )


def daily_production_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    load_date: date | None = None,
    policy: str = "standard",
) -> DataFrame:
    """Ingest new records, rebuild, validate and publish all three marts; return the lead mart."""
    load_date = load_date or date.today()
    warehouse = Warehouse(spark, output_dir)
    tables = read_tables(
        spark, data_dir, "leads", "conversions", "lead_feed", "conversion_feed"
    )
    run_id = run_id or f"daily-{load_date}"
    run_day(warehouse, *tables, run_id=run_id, load_date=load_date, policy=policy)
    return warehouse.snapshot()["mart_lead_conversion"]


def resumable_build(
    spark: SparkSession, data_dir: str, output_dir: str, run_id: str
) -> DataFrame:
    """Build and publish stage by stage, resuming ``run_id`` if it failed; return its run log."""
    run = ResumableBuild(Warehouse(spark, output_dir), data_dir, run_id)
    run.attempt()
    return run.run_log()


def publication_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policies: str = "strict,standard,strict",
) -> DataFrame:
    """Try to publish under each policy and report the snapshot visible to readers after each run."""
    warehouse = Warehouse(spark, output_dir)
    inputs = Models.read(spark, data_dir).keep_intermediate()
    runs = []
    for run_no, policy in enumerate(policies.split(","), start=1):
        report = publish_if_valid(
            warehouse, Models(inputs).sifting(), str(run_no), policy
        )
        runs.append(
            {
                "run_no": run_no,
                "policy": policy,
                "failed_critical": len(report.failed(CRITICAL)),
                "failed_warnings": len(report.failed(WARNING)),
                "published": not report.failed(CRITICAL),
                **_summarize_snapshot(warehouse.snapshot()),
            }
        )
    schema = (
        "run_no int, policy string, failed_critical bigint, failed_warnings bigint, "
        "published boolean, visible_run int, "
        "visible_leads bigint, visible_cohorts bigint, visible_customers bigint"
    )
    return literal_rows(spark, runs, schema)


def recovery_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: str = "mart_lead_conversion",
) -> DataFrame:
    """Interrupt a build after a model is written, resume it, and return the log of both attempts."""

    def interrupt(model: str) -> None:
        if model == stop_after:
            raise InterruptedError(f"drill: stopped after {model}")

    warehouse = Warehouse(spark, output_dir)
    with suppress(InterruptedError):
        ResumableBuild(warehouse, data_dir, "drill", on_stored=interrupt).attempt()
    run_log = resumable_build(spark, data_dir, warehouse.root, "drill")
    return run_log.select("attempt", "stage", "outcome", "row_count")


def _summarize_snapshot(snapshot: Snapshot) -> dict[str, int]:
    run_id = published_run(snapshot)
    if run_id is None:
        return {}
    return {
        "visible_run": int(run_id),
        "visible_leads": snapshot["mart_lead_conversion"].count(),
        "visible_cohorts": snapshot["mart_monthly_conversion_kpi"].count(),
        "visible_customers": snapshot["mart_customer"].count(),
    }
