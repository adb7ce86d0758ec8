"""Tests for CSV ingestion, using synthetic malformed lines."""

from datetime import datetime

import pytest

from leadweave.plain_sql import plain_sql
from leadweave.plans.jobs import build_marts_from_csv
from leadweave.profiling.jobs import infer_csv_column_types
from leadweave.sources import jobs
from leadweave.sources.exports import parse_lines, read_lines
from leadweave.sources.raw_layer import (
    LOADED_FILES,
    RAW_LINES,
    append_new_files,
    read_new_files,
)
from leadweave.sources.warehouse import Transaction, Warehouse
from tests.support import assert_matches_sql, assert_same_rows, rows_of

DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30)


@pytest.fixture
def csv_dir(odd_rows, tmp_path):
    directory = tmp_path / "csv"
    directory.mkdir()
    for name, _, line in odd_rows["export_lines"]:
        with open(directory / name, "a", encoding="utf-8") as file:
            file.write(f"{line}\r\n" if "retry" in name else f"{line}\n")
    return directory


@pytest.mark.parametrize(
    ("load", "table"),
    [(jobs.load_leads_csv, "leads"), (jobs.load_conversions_csv, "conversions")],
)
def test_load_stores_valid_lines_and_quarantines_malformed_lines(
    spark, warehouse, csv_dir, odd_dir, load, table
):
    load(spark, str(csv_dir), warehouse.root)
    reloaded_df = load(spark, str(csv_dir), warehouse.root)
    accepted_sql = f"SELECT * EXCLUDE (line_no) FROM ({plain_sql(f'exported_{table}')})"
    assert_matches_sql(reloaded_df, accepted_sql, odd_dir)

    rejected_sql = (
        f"FROM ({plain_sql('csv_rejected_lines')}) WHERE file_name LIKE '{table}%'"
    )
    assert_matches_sql(warehouse.snapshot()[f"rejected_{table}"], rejected_sql, odd_dir)
    reasons = dict(
        rows_of(warehouse.snapshot()[f"rejected_{table}"], "line_text", "reason")
    )
    assert reasons["1.0,2,c,d,e,f"] == "bad_id"
    assert reasons['1,2,"cut, short'] == reasons["1,2,3,4,5,6,7"] == "field_count"


def test_load_preserves_raw_values(spark, tmp_path):
    lines = ["header", '+1, A@b ,NA,"","x ""y"", z","open, end', '2,,,,,"']
    (tmp_path / "leads_a+b 100%.csv").write_text("\n".join(lines))
    assert rows_of(jobs.load_leads_csv(spark, str(tmp_path))) == [
        ("leads_a+b 100%.csv", 1, " A@b ", "NA", None, 'x "y", z', "open, end"),
        ("leads_a+b 100%.csv", 2, None, None, None, None, None),
    ]


def test_missing_input_files_raise_and_preserve_the_table(
    spark, warehouse, csv_dir, empty_dir
):
    loaded_count = jobs.load_leads_csv(spark, str(csv_dir), warehouse.root).count()
    with pytest.raises(FileNotFoundError):
        jobs.load_leads_csv(spark, empty_dir, warehouse.root)
    assert warehouse.snapshot()["raw_leads"].count() == loaded_count


def test_builds_marts_from_csv_end_to_end(spark, warehouse, csv_dir, odd_dir):
    (csv_dir / "leads_twice.csv").write_bytes((csv_dir / "leads_2023.csv").read_bytes())
    sql = (
        f"WITH leads AS ({plain_sql('exported_leads')}), "
        f"conversions AS ({plain_sql('exported_conversions')}) "
        f"FROM ({plain_sql('mart_monthly_conversion_kpi')})"
    )
    assert_matches_sql(
        build_marts_from_csv(spark, str(csv_dir), warehouse.root), sql, odd_dir
    )
    expected_tables = (
        "raw_leads",
        "rejected_conversions",
        "mart_lead_conversion",
        "mart_customer",
    )
    assert all(name in warehouse.snapshot() for name in expected_tables)


def test_column_types_are_inferred_per_file_from_all_values(spark, tmp_path):
    (tmp_path / "one.csv").write_text('h\n1,1,1,,"1,5",1\n2,2.5,x,,2, 2\n3,4\n')
    (tmp_path / "two.csv").write_text(f"h\n{2**63},1,1e3,1,,\n")
    inferred = rows_of(infer_csv_column_types(spark, str(tmp_path)))
    assert inferred[1] == ("one.csv", 2, 0, 1, 1, 0, "double")
    assert [row[-1] for row in inferred] == [
        *["bigint", "double", "string", "string", "string", "string"],
        *["double", "bigint", "double", "bigint", "string", "string"],
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "500")
    paths = [tmp_path / "long[1].csv", tmp_path / "short.csv"]
    for path, line_count in zip(paths, [2000, 2]):
        path.write_text("".join(f"{i + 1}\n" for i in range(line_count)))
    lines = read_lines(spark, list(map(str, paths))).collect()
    assert len(lines) == 2002
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_no_lines_are_lost_when_parallelism_changes_during_load(
    spark, warehouse, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "100")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    line_nos = range(1, 3_001)
    (inbox / "leads.csv").write_text(
        "".join(f"{n}{',' * (5 if n % 9 else 2)}\n" for n in line_nos)
    )
    session_warehouse = Warehouse(session, warehouse.root)
    lines = read_new_files(session_warehouse.snapshot(), str(inbox))
    assert not any(file.endswith(".csv") for file in lines.inputFiles())

    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    accepted, rejected = parse_lines(lines, "leads")
    assert rows_of(accepted, "line_no", "lead_id") == [
        (n, n) for n in line_nos[1:] if n % 9
    ]
    assert rows_of(rejected, "line_no", "line_text") == [
        (n, f"{n},,") for n in line_nos[8::9]
    ]
    raw_rows = rows_of(
        append_new_files(session_warehouse, lines, "run", DST_GAP_TIMESTAMP),
        "line_no",
        "line_text",
    )
    assert [(n, text.rstrip(",")) for n, text in raw_rows] == [
        (n, str(n)) for n in line_nos[1:]
    ]


def test_nonstandard_file_names_require_an_explicit_pattern(spark, tmp_path, caplog):
    (tmp_path / "leads.csv").write_text("header\n1,,,,,")
    assert jobs.load_leads_csv(spark, str(tmp_path)).isEmpty()
    assert "No file named leads_*" in caplog.text
    assert (
        jobs.load_leads_csv(spark, str(tmp_path), file_names="{table}.csv").count() == 1
    )


def test_raw_layer_loads_each_file_exactly_once_after_failed_commit(
    spark, warehouse, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest(run_id):
        return jobs.append_raw_layer(
            spark, str(inbox), warehouse.root, run_id, DST_GAP_TIMESTAMP
        )

    (inbox / "first file.csv").write_text("header\na\n\na\n")
    ingest("one")
    initial_folders = warehouse.snapshot().folders(RAW_LINES)
    (inbox / "first file.csv").write_text("header\nchanged\n")
    (inbox / "second.csv").write_text("header\nb\n")
    (inbox / "bare.csv").write_text("header\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "commit", lambda *_: 1 / 0)
        ingest("two")
    ingest("two")

    metadata = DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP.date()
    expected = [
        ("first file.csv", *line, "one", *metadata)
        for line in [(2, "a"), (3, ""), (4, "a")]
    ]
    assert_same_rows(
        ingest("three").collect(), [*expected, ("second.csv", 2, "b", "two", *metadata)]
    )
    assert warehouse.snapshot().folders(RAW_LINES)[:1] == initial_folders
    assert warehouse.snapshot()[LOADED_FILES].count() == 3
