"""Shared test helpers."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from objectframe.sources.tables import StoredTable

TABLES = (
    "accounts",
    "leads",
    "activities",
    "crm_users",
    "record_types",
    "key_lists",
    "response_pages",
    "record_lines",
    "entity_definitions",
    "field_definitions",
)

# Disable automatic broadcast joins so small test inputs use the same plans as large datasets.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def values(df: DataFrame) -> list:
    """Return the sorted values of the first column."""
    return sorted(row[0] for row in df.collect())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_to_hashable, df.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, f"extra: {extra[:5]}\nmissing: {missing[:5]}"


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{export_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, export_dir: str, approx_last_column: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB query result on the same export.

    Set ``approx_last_column`` when the last column is a floating-point sum, whose rounding
    depends on summation order.
    """
    with connect_duckdb(export_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        expected_rows = expected.fetchall()
    if not approx_last_column:
        return assert_rows(df, expected_rows)
    actual_rows = rows(df)
    assert len(actual_rows) == len(expected_rows)
    assert _sums_by_key(actual_rows) == pytest.approx(
        _sums_by_key(expected_rows), rel=1e-12, nan_ok=True
    )


def measure_scan_rows(df: DataFrame, path: str) -> list[int]:
    """Execute the query and return the row count of each file scan whose path contains ``path``."""
    scans = _iter_executed_nodes(df, "FileSourceScanExec")
    matching_scans = (
        scan for scan in scans if path in str(scan.relation().location().rootPaths())
    )
    return _get_metric_values(matching_scans, "numOutputRows")


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""
    return _get_metric_values(
        _iter_executed_nodes(df, "ShuffleExchangeExec"), "shuffleRecordsWritten"
    )


def plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def crash_before_commit(path_suffix: str):
    """Return a patch that fails the matching table's commits after the data files are written."""
    original_publish = StoredTable._publish

    def publish_or_crash(table: StoredTable, commit) -> None:
        if table.path.endswith(path_suffix):
            raise SimulatedCrash(table.path)
        original_publish(table, commit)

    return mock.patch.object(StoredTable, "_publish", publish_or_crash)


def _iter_executed_nodes(df: DataFrame, node_type: str) -> Iterator:
    """Execute the query and yield the nodes of ``node_type`` in its final plan and subqueries."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif class_name.startswith("Reused"):
            stack.append(node.child())
        elif class_name == node_type:
            yield node
        for subplans in (node.children(), node.subqueries()):
            stack += (subplans.apply(index) for index in range(subplans.size()))


def _get_metric_values(nodes: Iterable, name: str) -> list[int]:
    """Return the named metric's value for each plan node, counting reused nodes once."""
    metrics = (node.metrics().apply(name) for node in nodes)
    return list({metric.id(): metric.value() for metric in metrics}.values())


def _sums_by_key(result_rows: list[tuple]) -> dict:
    return {row[:-1]: math.nan if row[-1] is None else row[-1] for row in result_rows}


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _to_spark_type(duckdb_type) -> str:
    name = str(duckdb_type)
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name.lower())
