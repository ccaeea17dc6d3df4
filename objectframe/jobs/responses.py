"""Jobs that parse ingested response pages into tables and check their completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.jobs.crm import read_object_pages, read_table
from objectframe.loading.landing import land_by_object
from objectframe.loading.parallel import gather_reports
from objectframe.operators import requests
from objectframe.operators.flatten import Metadata, underscored
from objectframe.operators.json_cells import unpivot_json
from objectframe.operators.profile import count_non_nulls
from objectframe.operators.reshape import union_batches
from objectframe.sources.local import local_frame
from objectframe.sources.responses import RECORD_KEY, unpack_children, unpack_responses
from objectframe.sources.scratch import resolve_output_folder

CONTACT_SCHEMA = """
    Id string, LastName string, Email string, Phone string, Title string,
    Account struct<
        Owner struct<Name string>, Id string, Name string, ExtraAttributes string,
        Tags array<string>
    >,
    CreatedDate string, Note string
"""
CASE_SCHEMA = """
    attributes struct<type string, url string>, Id string, Subject string, Status string,
    CreatedDate string,
    Contact struct<attributes struct<type string, url string>, LastName string, Email string>
"""
COMMENT_SCHEMA = "Id string, Body string, CreatedDate string"


def response_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the contact response pages into one flat table. Malformed pages are quarantined."""
    output = resolve_output_folder(spark, output, "response_records")
    pages = read_object_pages(spark, folder, "Contact")
    return underscored(
        unpack_responses(pages, CONTACT_SCHEMA, quarantine_in=output).records
    )


def record_metadata(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the case response pages, keeping top-level metadata. Malformed pages are quarantined."""
    output = resolve_output_folder(spark, output, "record_metadata")
    pages = read_object_pages(spark, folder, "Case")
    return underscored(
        unpack_responses(pages, CASE_SCHEMA, Metadata.KEEP_OWN, output).records
    )


def child_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the comments nested in the case response pages, each with its case ID."""
    comments = unpack_children(
        read_object_pages(spark, folder, "Case"), "Case", "Comments", COMMENT_SCHEMA
    )
    return underscored(comments).withColumnRenamed("child_no", "comment_no")


def merge_partial_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each contact's latest known values across queries that selected different fields."""
    schema = "LastName string, Email string, Phone string, Title string"
    return requests.merge_partial_records(
        read_object_pages(spark, folder, "Contact"), schema
    )


def response_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each request has all its pages and the record count its response declared."""
    return requests.check_completeness(read_table(spark, folder, "response_pages"))


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page ranges to refetch because they are missing or have only malformed copies."""
    return requests.find_missing_pages(read_table(spark, folder, "response_pages"))


def land_responses_by_object(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one flat table per object in the response pages and report non-null counts per column."""
    output = resolve_output_folder(spark, output, "land_responses_by_object")
    tables = land_by_object(read_table(spark, folder, "response_pages"), output)

    def profile_table(object_name: str) -> DataFrame:
        return count_non_nulls(tables[object_name].read()).withColumn(
            "object_name", F.lit(object_name)
        )

    schema = (
        "object_name string, column_name string, row_count bigint, filled_count bigint"
    )
    return gather_reports(spark, tables, profile_table, schema)


def schemaless_response_metadata(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one wide table per object in the response pages, keeping top-level record metadata.

    The tables have different schemas, so they are unpivoted to one row per non-null cell.
    """
    output = resolve_output_folder(spark, output, "schemaless_response_metadata")
    pages = read_table(spark, folder, "response_pages")
    tables = land_by_object(pages, output, Metadata.KEEP_OWN_DROP_SUBSTRING, keyed=True)
    empty_df = local_frame(spark, [], "request_id bigint, page_no int, record_no int")
    wide_dfs = [table.read() for table in tables.values()] or [empty_df]
    return union_batches([unpivot_json(df, len(RECORD_KEY)) for df in wide_dfs])
