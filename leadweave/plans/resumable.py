"""A build that checkpoints every stage so a failed run can resume where it stopped."""

import logging
from collections.abc import Callable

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
from leadweave.models.staging import CONVERSION_RULES, restore_raw_columns
from leadweave.operators.rows import literal_rows, union_by_name
from leadweave.plans.publishing import publish_marts, run_workspace
from leadweave.quality.report import CHECKS, Report, find_violations
from leadweave.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

RUN_LOG = "run_log"
STAGE_OUTPUTS = {
    "staging": models_in_layers(STAGING),
    "intermediate": models_in_layers(INTERMEDIATE),
    "checks": ["quality_report"],
    "marts": models_in_layers(MART),
    "publish": models_in_layers(MART),
}
_LOG_SCHEMA = "stage string, outcome string, row_count bigint, error string"


def log_progress(model: str) -> None:
    """Log that a model was written. This is the default progress callback."""
    log.info("stored %s", model)


class ResumableBuild:
    """A resumable run over the raw tables in ``data_dir``, with all state in the run's workspace.

    A stage is complete only once its 'done' log entry is committed together with its tables.
    ``on_stored`` is called with the name of each model after it is written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_id: str,
        on_stored: Callable[[str], None] = log_progress,
    ):
        self._warehouse = warehouse
        self._area = run_workspace(warehouse, run_id)
        self._data_dir = data_dir
        self._run_id = run_id
        self._on_stored = on_stored

    def attempt(self) -> None:
        """Run the stages not completed by a previous attempt. Log and re-raise any failure."""
        txn = self._area.draft()
        history = txn[RUN_LOG].collect() if RUN_LOG in txn else []
        attempt = max((entry.attempt for entry in history), default=0) + 1
        completed = {
            entry.stage: entry.row_count for entry in history if entry.outcome == "done"
        }
        if completed:
            reused = [
                _entry(stage, "reused", row_count=n) for stage, n in completed.items()
            ]
            self._record(txn, attempt, reused)

        remaining = [stage for stage in STAGE_OUTPUTS if stage not in completed]
        while remaining:
            stage = remaining.pop(0)
            try:
                self._run(stage, txn)
                count = union_by_name(
                    txn[name].select() for name in STAGE_OUTPUTS[stage]
                ).count()
            except Exception as error:
                failed = _entry(stage, "failed", error=repr(error))
                skipped = [
                    _entry(pending_stage, "not_run") for pending_stage in remaining
                ]
                self._record(self._area.draft(), attempt, [failed, *skipped])
                raise
            self._record(txn, attempt, [_entry(stage, "done", row_count=count)])

    def run_log(self) -> DataFrame:
        """Return the outcome, row count, error and end time for each attempt and stage."""
        return self._area.snapshot()[RUN_LOG]

    def _run(self, stage: str, txn: Transaction) -> None:
        if stage == "checks":
            self._check(txn)
        elif stage == "publish":
            publish_txn = self._warehouse.draft()
            publish_marts(publish_txn, txn, self._run_id)
            publish_txn.commit(self._run_id)
        else:
            models = self._models(txn)
            for name in STAGE_OUTPUTS[stage]:
                models.write(txn, name)
                self._on_stored(name)

    def _check(self, txn: Transaction) -> None:
        checks = [check for check in CHECKS if check.layer != MART]
        txn.replace(quality_violations=find_violations(self._models(txn), checks))
        report = Report(txn["quality_violations"], checks=checks)
        report.raise_if_critical()
        txn.replace(quality_report=report.rows())

    def _models(self, txn: Transaction) -> Models:
        """Load the models. Once staging is written, the input is not reread, even if it changed."""
        stored = {name: txn[name] for name in CATALOG if name in txn}
        if not stored:
            return Models.read(txn.spark, self._data_dir)
        conversions = restore_raw_columns(stored["stg_conversions"], CONVERSION_RULES)
        return Models(stored, conversions=conversions).sifting()

    def _record(self, txn: Transaction, attempt: int, entries: list[dict]) -> None:
        log_df = literal_rows(txn.spark, entries, _LOG_SCHEMA).select(
            F.lit(self._run_id).alias("run_id"),
            F.lit(attempt).alias("attempt"),
            "*",
            F.current_timestamp().alias("logged_at"),
        )
        txn.append(RUN_LOG, log_df)
        txn.commit(self._run_id)


def _entry(stage: str, outcome: str, **details: object) -> dict:
    return {"stage": stage, "outcome": outcome, **details}
