"""Shared test fixtures."""

import pytest

from leadweave.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import CLEAN_TABLES, create_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=2, size=400)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clean"), **CLEAN_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
