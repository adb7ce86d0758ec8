"""Build and validate the marts for any number of subsidiaries in one run, plus the group KPI."""

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.models.catalog import INTERMEDIATE, MART, Models, models_in_layers
from leadweave.models.marts import with_conversion_rate, sum_cohorts
from leadweave.models.scope import SUBSIDIARY
from leadweave.operators.rows import literal_rows, union_by_name
from leadweave.quality.report import (
    CHECKS,
    CRITICAL,
    POLICIES,
    find_violations,
    assert_no_violations,
)
from leadweave.sources.exports import EXPORTED_TABLES, filter_table_lines, parse_lines
from leadweave.sources.warehouse import Transaction, Snapshot, Warehouse

HEAD_OFFICE = "head_office"
GROUP_KPI = "group_monthly_kpi"
CHECK_RESULTS = "subsidiary_check_results"
CHECK_VIOLATIONS = "subsidiary_check_violations"
REJECTED_LINES = "rejected_lines"

_UNSAFE_FOLDER_CHARS = "[^0-9A-Za-z_]"


def consolidate(
    warehouse: Warehouse,
    leads: DataFrame,
    conversions: DataFrame,
    branch_lines: DataFrame,
) -> Snapshot:
    """Write each subsidiary's marts and check results, plus a group rollup of the monthly marts.

    Head office data comes from the two raw tables; export lines are assigned to branches by file
    name. If a critical check fails for any subsidiary, the check results are still written, the
    published marts are left unchanged and the run fails.
    """
    parsed = {
        table: parse_lines(filter_table_lines(branch_lines, table), table)
        for table in EXPORTED_TABLES
    }
    models = Models()
    for table, head_office_df in zip(EXPORTED_TABLES, (leads, conversions)):
        branch_df = parsed[table].accepted.select(
            _branch_from_file_name(), *head_office_df.columns
        )
        models[table] = branch_df.union(head_office_df.select(F.lit(HEAD_OFFICE), "*"))
    models.keep_intermediate()

    build_txn = warehouse.draft()
    models.update(_write_marts(build_txn, models))
    build_txn.replace(
        **{
            GROUP_KPI: with_conversion_rate(
                sum_cohorts(build_txn["mart_monthly_conversion_kpi"])
            )
        }
    )

    txn = warehouse.draft()
    rejected = union_by_name(result.rejected for result in parsed.values()).select(
        _branch_from_file_name(), "*"
    )
    txn.replace(**{CHECK_VIOLATIONS: find_violations(models), REJECTED_LINES: rejected})
    txn.replace(
        **{
            CHECK_RESULTS: _summarize_check_results(
                _names(branch_lines), txn[CHECK_VIOLATIONS]
            )
        }
    )
    failures = txn[CHECK_RESULTS].filter(
        (F.col("severity") == CRITICAL) & ~F.col("passed")
    )
    if failures.isEmpty():
        txn.adopt(build_txn, [*models_in_layers(MART), GROUP_KPI])
    txn.commit()
    assert_no_violations(failures, "critical checks of all subsidiaries")
    return txn


def read_subsidiary_mart(snapshot: Snapshot, mart: str, subsidiary: str) -> DataFrame:
    """Read one subsidiary's partition of a mart."""
    return snapshot.read_parts(mart, [_subsidiary_folder(subsidiary)])


def _write_marts(txn: Transaction, models: Models) -> dict[str, DataFrame]:
    """Write the marts partitioned by subsidiary and return the written tables.

    Only branch rows are shuffled, because the head office partition is known in advance.
    """
    is_head_office = F.col(SUBSIDIARY) == HEAD_OFFICE
    head_office_models, branch_models = (
        Models(
            {
                name: models[name].filter(condition)
                for name in models_in_layers(INTERMEDIATE)
            }
        ).sifting()
        for condition in (is_head_office, ~is_head_office)
    )
    for mart in models_in_layers(MART):
        txn.replace_parts(mart, branch_models[mart], _folder())
        branch_models[mart] = txn[mart]
        txn.replace_part(
            mart, head_office_models[mart], _subsidiary_folder(HEAD_OFFICE)
        )
        head_office_models[mart] = read_subsidiary_mart(txn, mart, HEAD_OFFICE)
    return {mart: txn[mart] for mart in models_in_layers(MART)}


def _subsidiary_folder(subsidiary: str) -> str:
    """Return the partition folder name for one subsidiary, matching :func:`_folder`."""
    sanitized = re.sub(_UNSAFE_FOLDER_CHARS, "", subsidiary)[:40]
    return f"{sanitized}-{hashlib.md5(subsidiary.encode()).hexdigest()}"


def _folder() -> Column:
    """Build the partition folder name: the sanitized subsidiary plus a hash to avoid collisions."""
    sanitized = F.left(
        F.regexp_replace(SUBSIDIARY, _UNSAFE_FOLDER_CHARS, ""), F.lit(40)
    )
    return F.concat_ws("-", sanitized, F.md5(SUBSIDIARY))


def _branch_from_file_name() -> Column:
    return F.regexp_extract("file_name", "_([^_.]*)", 1).alias(SUBSIDIARY)


def _names(lines: DataFrame) -> DataFrame:
    """Return all subsidiary names, including those with no accepted rows."""
    branches = [
        filter_table_lines(lines, table).select(_branch_from_file_name())
        for table in EXPORTED_TABLES
    ]
    head_office = literal_rows(
        lines.sparkSession, [{SUBSIDIARY: HEAD_OFFICE}], f"{SUBSIDIARY} string"
    )
    return union_by_name([head_office, *branches]).distinct()


def _summarize_check_results(
    subsidiaries: DataFrame, violations: DataFrame
) -> DataFrame:
    checks = [
        F.struct(
            *map(F.lit, (check.name, check.layer, POLICIES["standard"][check.layer]))
        )
        for check in CHECKS
    ]
    check_metadata = F.inline(F.array(*checks)).alias("check_name", "layer", "severity")
    join_keys = [SUBSIDIARY, "check_name"]
    return (
        subsidiaries.select(SUBSIDIARY, check_metadata)
        .join(violations.groupBy(*join_keys).count(), join_keys, "left")
        .withColumns(
            {"violations": coalesce_zero("count"), "passed": F.isnull("count")}
        )
        .drop("count")
    )
