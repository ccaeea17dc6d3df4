"""Jobs for full object exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from objectframe.jobs.crm import DATA_TABLES, open_store
from objectframe.loading import export
from objectframe.operators.profile import summarize_table
from objectframe.operators.reshape import union_named
from objectframe.sources.local import local_frame
from objectframe.sources.scratch import resolve_output_folder

_REPORT_SCHEMA = """
    object_name string, row_count bigint, id_count bigint, column_count int, null_cells bigint
"""


def export_objects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each catalog object that has data as a flat table and return summary statistics.

    Rerunning with the same ``output`` resumes an interrupted export.
    """
    output = resolve_output_folder(spark, output, "export_objects")
    tables = export.export_objects(open_store(spark, folder), output, list(DATA_TABLES))
    if not tables:
        return local_frame(spark, [], _REPORT_SCHEMA)
    reports = {name: summarize_table(table.read()) for name, table in tables.items()}
    return union_named(reports, "object_name")
