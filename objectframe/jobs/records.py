"""Jobs that read, validate and version opportunities ingested weekly as JSON Lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

from objectframe.jobs.crm import OPPORTUNITY_COPY_SCHEMA, read_table
from objectframe.loading.upsert import ObjectReplica
from objectframe.loading.validation import ACCEPTED, Rule, validate_lines
from objectframe.operators import json_checks, json_flatten, versions
from objectframe.operators.flatten import detect_nested_columns, underscored
from objectframe.operators.json_cells import unpivot_json
from objectframe.operators.reshape import union_batches, union_named
from objectframe.sources.json_lines import read_json_lines, write_json_lines
from objectframe.sources.local import local_frame
from objectframe.sources.scratch import resolve_output_folder
from objectframe.sources.tables import StoredTable

OPPORTUNITY_SCHEMA = """
    Id string, Name string, AccountId string,
    Owner struct<Manager struct<Name string>, Name string>,
    StageName string, Amount double, CloseDate string, IsDeleted boolean, LastModifiedDate string,
    Tags array<string>
"""
OPPORTUNITY_RULES = (
    Rule("Id", StringType(), "bad_id", required=True),
    Rule("LastModifiedDate", TimestampNTZType(), "bad_stamp", required=True),
    Rule("Amount", DoubleType(), "bad_amount"),
    Rule("CloseDate", DateType(), "bad_date"),
)

_FIRST_HALF = "run_date < DATE'2024-07-01'"
LOADS = {
    "first_half": _FIRST_HALF,
    "third_quarter": "run_date >= DATE'2024-07-01' AND run_date < DATE'2024-10-01'",
    "rest": "run_date >= DATE'2024-10-01'",
}


def scan_json_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the raw lines as JSON Lines files and read them back into one flat table.

    Lines that are neither blank nor a JSON object are quarantined.
    """
    output = resolve_output_folder(spark, output, "scan_json_records")
    landing_path = f"{output}/lines/{uuid.uuid4().hex}"
    write_json_lines(_read_record_lines(spark, folder), landing_path)
    parsed = read_json_lines(
        spark, landing_path, OPPORTUNITY_SCHEMA, quarantine_in=output
    )
    return underscored(parsed.records)


def flatten_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the records as a wide table with an inferred schema.

    The schema can drift, so the result is unpivoted to one row per non-null cell.
    """
    wide_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output, 'flatten_json')}/wide"
    )
    wide_table.replace(
        json_flatten.flatten_json(
            _read_record_lines(spark, folder).select("line_id", "line"), "line"
        )
    )
    return unpivot_json(wide_table.read())


def detect_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fields of the typed activities table and the JSON records need flattening."""
    is_nested_by_column = detect_nested_columns(read_table(spark, folder, "activities"))
    json_fields = json_checks.detect_nested_fields(_read_record_lines(spark, folder))
    reports = {
        "activities": local_frame(
            spark, is_nested_by_column.items(), "column_name string, is_nested boolean"
        ),
        "record_lines": json_fields.withColumnRenamed("field_name", "column_name"),
    }
    return union_named(reports, "source_name")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report fields that are added, removed or change type between consecutive ingestion runs."""
    return json_checks.detect_schema_drift(_read_record_lines(spark, folder))


def catalog_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Check the records against the catalog for undeclared or unused fields and type mismatches."""
    fields = read_table(spark, folder, "field_definitions").where(
        "object_name = 'Opportunity'"
    )
    return json_checks.check_catalog_conformance(
        _read_record_lines(spark, folder), fields
    )


def validate_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cast and store valid records, quarantine the rest, and return each line's validation result."""
    output = resolve_output_folder(spark, output, "validate_records")
    accepted, rejected = validate_lines(
        _read_record_lines(spark, folder), OPPORTUNITY_RULES, output
    )
    fields = (rule.field for rule in OPPORTUNITY_RULES)
    accepted = accepted.select("line_id", F.lit(ACCEPTED).alias("verdict"), *fields)
    return union_batches([accepted, rejected.drop("line")])


def upsert_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the ``LOADS`` batches in order into the opportunity replica; return non-deleted rows."""
    output = resolve_output_folder(spark, output, "upsert_records")
    replica = ObjectReplica(spark, output, OPPORTUNITY_COPY_SCHEMA)
    lines = _read_record_lines(spark, folder)
    for load_name, condition in LOADS.items():
        replica.catch_up(lines.where(condition), load_name)
    return replica.live_records()


def pull_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, updated, duplicate and stale records, and invalid lines, per ingestion run."""
    return versions.pull_changes(
        versions.parse_versions(_read_record_lines(spark, folder), StructType())
    )


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each opportunity's stage, amount and deletion flag."""
    record_versions = _read_versions(spark, folder, "StageName string, Amount double")
    return versions.build_scd2_history(
        record_versions, ["StageName", "Amount", "IsDeleted"]
    )


def opportunity_stage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stage's opportunity count, new entries and total amount as of each ingestion run."""
    record_versions = _read_versions(spark, folder, "StageName string, Amount double")
    run_dates = _read_record_lines(spark, folder).select("run_date")
    trend = versions.aggregate_state_by_run(
        record_versions, run_dates, group="StageName", amount="Amount"
    )
    return trend.withColumnRenamed("record_count", "opportunity_count")


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opportunities added, removed or changed since the mid-2024 snapshot."""
    schema = (
        "Amount double, CloseDate string, Owner struct<Name string>, StageName string"
    )
    compare_cols = ["Amount", "CloseDate", "Owner.Name", "StageName"]
    return versions.snapshot_diff(
        _read_versions(spark, folder, schema), F.expr(_FIRST_HALF), compare_cols
    )


def _read_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_lines")


def _read_versions(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return versions.filter_versions(
        versions.parse_versions(_read_record_lines(spark, folder), schema)
    )
