"""Test helpers for building small input tables and comparing Spark results with reference SQL."""

import io
import math
import os
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadweave.models.catalog import CATALOG
from leadweave.session import start_session
from leadweave.sources.tables import COLUMN_TYPES, declared_schema

# One synthetic customer whose records pass every check.
CLEAN_TABLES = {
    "leads": [(1, "ada@example.com", "motor", "search", "2024-01-10", "North")],
    "conversions": [(10, 1, "ada@example.com", "100.50", "2024-02-10", "active")],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_local_session() -> SparkSession:
    """Create a small local session. Its time zone observes DST, which must not affect results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "Europe/Vienna",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return start_session("leadweave tests", settings)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the input table's declared schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMN_TYPES[table].items()]
    )
    return _rows_to_arrow(schema, rows)


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table, rows), declared_schema(table))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in COLUMN_TYPES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(
        _rows_to_arrow(to_arrow_schema(StructType.fromDDL(schema)), rows)
    )


def inject_model_fault(
    monkeypatch: pytest.MonkeyPatch, name: str, fault: Callable[[DataFrame], DataFrame]
) -> None:
    """Patch the catalog to apply ``fault`` to the model's output whenever it is built."""
    model = CATALOG[name]
    faulty_model = model._replace(
        build=lambda *dfs, **options: fault(model.build(*dfs, **options))
    )
    monkeypatch.setitem(CATALOG, name, faulty_model)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(result.select(*columns or result.columns).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last, using float values only as tie-breakers."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [(v is None, 0 if isinstance(v, float) else v) for v in row]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point summation error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def query_duckdb(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB; return Spark-style dtypes and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        types = [
            _SPARK_NAMES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the reference SQL output."""
    columns, rows = query_duckdb(sql, data_dir)
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(result.collect(), rows)


def get_executed_plan(result: DataFrame) -> str:
    """Run a query and return the physical plan that was executed."""
    result.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def _rows_to_arrow(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
