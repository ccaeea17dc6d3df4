"""Write independent tables concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from objectframe.sources.files import folder_name
from objectframe.sources.local import local_frame
from objectframe.sources.scratch import new_scratch_path

Result = TypeVar("Result")

_MAX_CONCURRENT_WRITES = 8


def for_each_object(
    spark: SparkSession, names: Iterable[str], write_fn: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``write_fn`` for each name concurrently, so that small objects don't leave cores idle.

    If a call fails, the others run to completion before the exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        # Each write needs its own copy of the caller's job group and other local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_fn), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def gather_reports(
    spark: SparkSession,
    names: Iterable[str],
    report_fn: Callable[[str], DataFrame],
    schema: str,
) -> DataFrame:
    """Append each name's report to one staged table, keeping the query plan a constant size."""
    path = new_scratch_path(spark)

    def write_report(name: str) -> None:
        report_fn(name).write.parquet(f"{path}/{folder_name(name)}")

    if not for_each_object(spark, names, write_report):
        return local_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
