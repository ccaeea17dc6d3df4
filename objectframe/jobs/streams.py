"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the available files and returns its table. When rerun with the same
``output``, it resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from objectframe.jobs.crm import (
    OPPORTUNITY_COPY_SCHEMA,
    read_list_keys,
    read_table,
    table_path,
)
from objectframe.operators.flatten import underscored
from objectframe.sources.json_lines import LINE_SCHEMA
from objectframe.sources.responses import PAGE_SCHEMA
from objectframe.sources.scratch import resolve_output_folder
from objectframe.streaming.lookups import track_daily_totals, track_keys
from objectframe.streaming.pages import publish_completed_requests, flatten_pages
from objectframe.streaming.records import upsert_records
from objectframe.streaming.runner import read_stream

_CONTACT_SCHEMA = """
    Id string, LastName string, Email string, Account struct<Name string, Owner struct<Name string>>
"""
_ENTRY_SCHEMA = (
    "entry_id bigint, list_name string, key_value string, listed_at timestamp_ntz"
)
_ACTIVITY_SCHEMA = (
    "Id string, AccountId string, DurationSeconds bigint, CreatedDate timestamp_ntz"
)


def stream_flatten_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten and append contacts as response pages arrive, deduplicating within each request."""
    output = resolve_output_folder(spark, output, "stream_flatten_pages")
    pages = read_stream(spark, table_path(folder, "response_pages"), PAGE_SCHEMA)
    stream_job = flatten_pages(
        pages.where("object_name = 'Contact'"), _CONTACT_SCHEMA, output
    )
    return underscored(stream_job.result())


def stream_complete_responses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the requests whose full response has arrived, with their completion times."""
    output = resolve_output_folder(spark, output, "stream_complete_responses")
    pages = read_stream(spark, table_path(folder, "response_pages"), PAGE_SCHEMA)
    return publish_completed_requests(pages, output).result()


def stream_upsert_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each opportunity, keeping deleted ones as soft deletes."""
    output = resolve_output_folder(spark, output, "stream_upsert_records")
    lines = read_stream(spark, table_path(folder, "record_lines"), LINE_SCHEMA)
    return upsert_records(lines, OPPORTUNITY_COPY_SCHEMA, output).result()


def stream_lookup_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the leads that match the buyer emails received so far, ignoring case."""
    output = resolve_output_folder(spark, output, "stream_lookup_keys")
    entries = read_stream(spark, table_path(folder, "key_lists"), _ENTRY_SCHEMA)
    buyers = entries.where("list_name = 'buyer_emails'")
    leads = read_table(spark, folder, "leads")
    return track_keys(buyers, leads, "Email", output, ignore_case=True).result()


def stream_listed_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain daily activity totals for the accounts in the ``account_ids`` key list."""
    stream_job = track_daily_totals(
        read_stream(spark, table_path(folder, "activities"), _ACTIVITY_SCHEMA),
        on="AccountId",
        keys=read_list_keys(spark, folder, "account_ids"),
        time="CreatedDate",
        sums={"total_seconds": "DurationSeconds"},
        folder=resolve_output_folder(spark, output, "stream_listed_activity"),
    )
    return stream_job.result().toDF(
        "AccountId", "created_day", "activity_count", "total_seconds"
    )
