"""Jobs that build analytics tables from stored objects and landed JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.jobs.crm import (
    OPPORTUNITY_COPY_SCHEMA,
    open_store,
    read_object_pages,
    read_table,
)
from objectframe.operators import versions
from objectframe.operators.children import join_child_aggregates
from objectframe.operators.requests import merge_partial_records
from objectframe.sources.quarantine import quarantine
from objectframe.sources.scratch import resolve_output_folder, stage
from objectframe.sources.tables import StoredTable


def account_overview(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate activities, converted leads, current contacts and opportunities per account.

    The result is written to the ``overview`` table under ``output``. Unparseable pages go to
    ``pages/quarantine`` and lines that are not valid record versions go to ``lines/quarantine``
    in the same folder.
    """
    output = resolve_output_folder(spark, output, "account_overview")
    store = open_store(spark, folder)
    activities_df = store.extract("Activity", "AccountId, Id").dropna().distinct()
    contacts_df = merge_partial_records(
        read_object_pages(spark, folder, "Contact"),
        "Account struct<Id string>",
        f"{output}/pages",
    )
    won_amount = F.when(F.col("StageName") == "Won", F.col("Amount"))
    overview_df = join_child_aggregates(
        store.extract("Account", "Id, Name"),
        activities_df.groupBy("AccountId").agg(F.count("*").alias("activity_count")),
        store.table("Lead")
        .groupBy("ConvertedAccountId")
        .agg(F.count("*").alias("lead_count")),
        contacts_df.groupBy("Account.Id").agg(F.count("*").alias("contact_count")),
        _get_live_opportunities(
            read_table(spark, folder, "record_lines"), f"{output}/lines"
        )
        .groupBy("AccountId")
        .agg(
            F.count("*").alias("opportunity_count"),
            F.sum(won_amount).alias("won_amount"),
        ),
    )
    table = StoredTable(spark, f"{output}/overview")
    table.replace(overview_df)
    return table.read()


def _get_live_opportunities(lines_df: DataFrame, quarantine_in: str) -> DataFrame:
    parsed_df = stage(versions.parse_versions(lines_df, OPPORTUNITY_COPY_SCHEMA))
    quarantine(
        parsed_df.where("NOT is_version").select("line_id", "line"), quarantine_in
    )
    return versions.latest_versions(versions.filter_versions(parsed_df)).where(
        ~F.col(versions.DELETED)
    )
