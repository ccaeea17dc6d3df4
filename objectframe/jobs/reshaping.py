"""Jobs that flatten, deduplicate, number and union extracted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from objectframe.jobs.crm import open_store, read_table
from objectframe.operators import ordering, reshape
from objectframe.operators.flatten import Metadata, flatten, underscored


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the activities' nested structs into leaf columns, keeping all metadata."""
    activities = read_table(spark, folder, "activities")
    nested = activities.select("Id", "attributes", "Campaign", "Subject")
    return underscored(flatten(nested, Metadata.KEEP))


def strip_nested_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each activity's campaign, dropping leaf fields whose path contains ``attributes``."""
    store = open_store(spark, folder)
    return underscored(
        store.extract("Activity", "Id, Campaign", metadata=Metadata.DROP_SUBSTRING)
    )


def explode_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each lead's products into rows, pairing each with the quantity at the same index."""
    leads = open_store(spark, folder).extract("Lead", "Id, Products, Quantities")
    array_cols = {"product": "Products", "quantity": "Quantities"}
    return reshape.explode_aligned(leads, array_cols, "item_no")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of account, channel and subject in the activities."""
    activities = read_table(spark, folder, "activities")
    return reshape.distinct_rows(activities, ["AccountId", "Channel", "Subject"])


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each key list, keeping the last entry per key."""
    entries = read_table(spark, folder, "key_lists")
    return reshape.keep_last(entries, ["list_name", "key_value"], ["entry_id"])


def number_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Add a numeric suffix to duplicate activity subjects within an account: Call, Call2, Call3."""
    numbered = ordering.number_duplicates(
        open_store(spark, folder).extract(
            "Activity", "Id, AccountId, Subject, CreatedDate"
        ),
        "Subject",
        within=["AccountId"],
        order_by=["CreatedDate", "Id"],
        name="Subject_index",
        drop_copies=True,
    )
    return numbered.drop("CreatedDate")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union deferred activities, high-priority activities and hot leads into one work list."""
    store = open_store(spark, folder)
    return reshape.union_batches(
        [
            store.extract("Activity", "Id, Subject, Status", "Status = 'Deferred'"),
            store.extract("Activity", "DueDate, Subject, Id", "Priority = 'High'"),
            store.extract("Lead", "Email, Id", "Rating = 'Hot'"),
        ]
    )
