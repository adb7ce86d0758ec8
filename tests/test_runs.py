"""End-to-end tests of pipeline outputs and the data visible to readers after a failed run."""

from datetime import date

import pytest

from leadweave import cli
from leadweave.models.catalog import (
    CATALOG,
    INTERMEDIATE,
    MART,
    STAGING,
    Models,
    models_in_layers,
)
from leadweave.plain_sql import plain_sql
from leadweave.plans import jobs, subsidiaries
from leadweave.plans.publishing import (
    ALERTS,
    CHECK_RESULTS,
    publish_if_valid,
    published_run,
)
from leadweave.plans.resumable import ResumableBuild
from leadweave.profiling.jobs import profile_sources
from leadweave.sources.jobs import stored_table
from tests.support import (
    CLEAN_TABLES,
    assert_matches_sql,
    inject_model_fault,
    rows_of,
    write_tables,
)

MARTS = models_in_layers(MART)


def get_mart_folders(warehouse):
    return [warehouse.snapshot().folders(name) for name in MARTS]


def test_rebuild_registers_views_and_overwrites_marts(
    spark, warehouse, clean_dir, odd_dir
):
    jobs.rebuild_models(spark, odd_dir, warehouse.root)
    jobs.rebuild_models(spark, clean_dir, warehouse.root)
    assert [
        spark.table(name).count() for name in models_in_layers(STAGING, INTERMEDIATE)
    ] == [1] * 5
    assert [warehouse.snapshot()[name].count() for name in MARTS] == [1] * 3


def test_profiling_stores_each_report_under_its_name(spark, warehouse, odd_dir):
    profile_sources(spark, odd_dir, warehouse.root)
    for name in ("profile_null_counts", "unresolved_orphan_leads", "negative_premiums"):
        assert_matches_sql(warehouse.snapshot()[name], plain_sql(name), odd_dir)


def test_invalid_mart_blocks_publishing_all_marts_and_records_alert(
    spark, warehouse, clean_dir, monkeypatch
):
    publish_if_valid(warehouse, Models.read(spark, clean_dir), "good", "strict")
    published_folders = get_mart_folders(warehouse)
    inject_model_fault(monkeypatch, "mart_customer", lambda df: df.union(df))
    for _ in range(2):
        publish_if_valid(warehouse, Models.read(spark, clean_dir), "bad")

    snapshot = warehouse.snapshot()
    assert (
        published_run(snapshot) == "good"
        and get_mart_folders(warehouse) == published_folders
    )
    assert rows_of(snapshot[ALERTS]) == [
        ("bad", "customers_unique", "mart_customer", 1)
    ]
    assert snapshot[CHECK_RESULTS].count() == 24


def test_rejects_path_traversal_in_run_id(spark, warehouse, clean_dir):
    with pytest.raises(ValueError, match="run id"):
        jobs.resumable_build(spark, clean_dir, warehouse.root, "../elsewhere")


def test_failed_build_resumes_from_checkpoint_without_source_data(
    spark, warehouse, odd_dir
):
    def fail_on_mart(model):
        if model in MARTS:
            raise OSError("disk full")

    with pytest.raises(OSError):
        ResumableBuild(warehouse, odd_dir, "run", on_stored=fail_on_mart).attempt()
    assert published_run(warehouse.snapshot()) is None

    stored_models = []
    resumed = ResumableBuild(
        warehouse, "no longer there", "run", on_stored=stored_models.append
    )
    resumed.attempt()
    assert stored_models == MARTS
    failures = rows_of(
        resumed.run_log().filter("outcome = 'failed'"), "run_id", "stage", "error"
    )
    assert failures == [("run", "marts", "OSError('disk full')")]
    for name in MARTS:
        assert_matches_sql(warehouse.snapshot()[name], plain_sql(name), odd_dir)


def test_cli_exit_code_reflects_check_result(spark, clean_dir, monkeypatch, caplog):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    assert cli.main(["assert_unique_conversion_ids", clean_dir]) == 0
    assert "unique conversion ids: passed" in caplog.text
    inject_model_fault(monkeypatch, "conversions_deduplicated", lambda df: df.union(df))
    assert cli.main(["assert_unique_conversion_ids", clean_dir]) == 1


def test_cli_derives_arguments_from_job_signatures():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["daily_production_run", "in", "--load-date", "2025-01-02"]
    )
    assert args.job is jobs.daily_production_run
    assert (args.data_dir, args.load_date) == ("in", date(2025, 1, 2))
    assert "stream_monthly_kpi" in parser.format_help()


def test_cli_loads_profiles_builds_and_validates_csv_seeds(
    spark, warehouse, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    seed_dir = tmp_path / "seeds"
    out_dir = warehouse.root
    seed_dir.mkdir()
    for table, exit_code in [("leads", 1), ("conversions", 0)]:
        line = ",".join(map(str, CLEAN_TABLES[table][0]))
        (seed_dir / f"{table}.csv").write_text(f"header\n{line}\n{line}\ncut,short\n")
        assert cli.main(["load_seeds", str(seed_dir), out_dir]) == exit_code
    assert "No file named conversions.csv" in caplog.text

    for command in ("profile_sources", "rebuild_models"):
        assert cli.main([command, out_dir, "--output-dir", out_dir]) == 0
    assert cli.main(["assert_stored_ids_unique", out_dir]) == 0
    session = spark.newSession()
    assert [stored_table(session, out_dir, model).count() for model in CATALOG] == [
        2,
        2,
        *[1] * 6,
    ]
    assert rows_of(
        stored_table(session, out_dir, "source_overview"), "duplicate_rows"
    ) == [(1,), (1,)]

    warehouse.store(conversions_deduplicated=warehouse.snapshot()["stg_conversions"])
    assert cli.main(["assert_stored_ids_unique", out_dir]) == 1
    assert ("deduplicated", 10, 2) in rows_of(
        warehouse.snapshot()["repeated_conversion_ids"]
    )


def test_ids_and_emails_are_isolated_per_subsidiary(spark, warehouse, tmp_path):
    # Synthetic subsidiaries that reuse the head office's IDs and email.
    lines = [
        ("leads_Nörd.csv", 2, "1,ada@example.com,motor,search,2024-01-20,"),
        ("leads_Nörd_2.csv", 2, "cut,short"),
        ("conversions_s_1.csv", 2, "10,1,ada@example.com,5,2024-03-01,active"),
        ("conversions_s_1.csv", 3, "11,1,ada@example.com,5,2024-03-01,lapsed"),
    ]
    data_dir = write_tables(tmp_path / "data", **CLEAN_TABLES, export_lines=lines)
    kpis_df = jobs.consolidate_subsidiaries(spark, data_dir, warehouse.root)
    cohort = date(2024, 1, 1), "motor", "search"
    assert rows_of(kpis_df) == [
        ("Nörd", *cohort, 1, 0, 0, 0),
        ("head_office", *cohort, 1, 1, 1, 1),
        (None, *cohort, 2, 1, 1, 0.5),
    ]

    snapshot = warehouse.snapshot()
    checks_df = snapshot[subsidiaries.CHECK_RESULTS]
    assert checks_df.count() == 3 * 12
    assert rows_of(checks_df.filter("NOT passed"), *checks_df.columns[:2]) == [
        ("s", "status_accepted")
    ]
    assert rows_of(snapshot[subsidiaries.REJECTED_LINES], "file_name") == [
        ("leads_Nörd_2.csv",)
    ]
    for name, counts in {"Nörd": (1, 0), "s": (0, 1)}.items():
        customers_df = jobs.subsidiary_mart(
            spark, warehouse.root, "mart_customer", name
        )
        assert rows_of(customers_df, "lead_count", "conversion_count") == [counts]
