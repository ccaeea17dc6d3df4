"""Fixtures for the shared Spark session and the test export directories."""

from __future__ import annotations

import os

import pytest

from objectframe import get_session
from objectframe.sources.local import local_frame
from tests.awkward_export import EdgeCaseGenerator, write_export
from tests.support import NO_BROADCAST_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.driver.memory": "2g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and row tuples."""
    return lambda schema, *rows: local_frame(spark, rows, schema)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def export(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_export(export, tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), export, EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_export(export, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), export, {})


@pytest.fixture
def large_data(spark):
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield
