"""Write-audit-publish: build marts in an isolated workspace and publish them after validation."""

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.models.catalog import MART, Models, models_in_layers
from leadweave.operators.rows import literal_rows
from leadweave.quality.report import (
    CRITICAL,
    POLICIES,
    WARNING,
    Report,
    find_violations,
)
from leadweave.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

PUBLISHED_RUN = "published_run"
ALERTS = "alerts"
CHECK_RESULTS = "check_results"
CHECK_VIOLATIONS = "check_violations"


def publish_if_valid(
    warehouse: Warehouse, models: Models, run_id: str, policy: str = "standard"
) -> Report:
    """Write the marts, validate the output, and publish all three unless a critical check fails.

    Check results and violating rows are always written under ``run_id``, overwriting those of any
    previous attempt. A blocked run leaves the published marts unchanged and adds one alert per
    failed critical check.
    """
    txn = warehouse.draft()

    def write_audit_rows(table: str, df: DataFrame) -> DataFrame:
        with_run_id = df.select(F.lit(run_id).alias("run_id"), "*")
        txn.replace_parts(table, with_run_id, F.col("run_id"), [run_id])
        return txn.read_parts(table, [run_id])

    severities = POLICIES[policy]
    workspace_txn = run_workspace(warehouse, run_id).draft()
    models.write_marts(workspace_txn)
    workspace_txn.commit(run_id)

    report = Report(
        write_audit_rows(CHECK_VIOLATIONS, find_violations(models)), severities
    )
    write_audit_rows(CHECK_RESULTS, report.rows())
    write_audit_rows(ALERTS, report.alerts())
    for result in report.failed(WARNING):
        log.warning(
            "run %s: %s has %d violations", run_id, result.check_name, result.violations
        )
    if not report.failed(CRITICAL):
        publish_marts(txn, workspace_txn, run_id)
    txn.commit(run_id)
    return report


def publish_marts(txn: Transaction, run_snapshot: Snapshot, run_id: str) -> None:
    """Replace the three published marts with those from a run's workspace."""
    txn.adopt(run_snapshot, models_in_layers(MART))
    run_df = literal_rows(txn.spark, [{"run_id": run_id}], "run_id string")
    txn.replace(**{PUBLISHED_RUN: run_df})


def published_run(snapshot: Snapshot) -> str | None:
    """Return the id of the currently published run, if any."""
    return snapshot[PUBLISHED_RUN].first().run_id if PUBLISHED_RUN in snapshot else None


def run_workspace(warehouse: Warehouse, run_id: str) -> Warehouse:
    """Return the workspace used to build a run before publishing and to inspect it if blocked."""
    if not re.fullmatch(r"\w[\w.-]*", run_id, re.ASCII):
        raise ValueError(f"A run id must be usable as a folder name: {run_id!r}")
    return warehouse.area(f"runs/{run_id}")
