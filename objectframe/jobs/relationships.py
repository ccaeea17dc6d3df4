"""Jobs that traverse parent-child relationships and hierarchies among CRM objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.jobs.crm import DATA_TABLES, read_list_keys, open_store, read_table
from objectframe.operators import children, hierarchy
from objectframe.operators.flatten import underscored
from objectframe.operators.joins import join_to_one
from objectframe.operators.lookup import lookup
from objectframe.operators.reshape import union_named


def parent_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each activity with fields from its account, that account's parents, and its lead."""
    fields = """
        Id, Subject, Account.Name, Account.Industry, Account.Owner.Name, Account.RecordType.Name,
        Account.Parent.Name, Lead.Email
    """
    return underscored(open_store(spark, folder).extract("Activity", fields))


def parent_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activities of retail accounts with an active owner."""
    return open_store(spark, folder).extract(
        "Activity",
        "Id, AccountId, Subject, CreatedDate",
        "Account.Industry = 'Retail' AND Account.Owner.IsActive",
    )


def accounts_with_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account with its activity count and the IDs of its five latest activities."""
    store = open_store(spark, folder)
    accounts = children.with_newest_children(
        store.extract("Account", "Id, Name"),
        store.table("Activity"),
        "AccountId",
        "CreatedDate",
        5,
    )
    return accounts.withColumnRenamed("child_count", "activity_count")


def accounts_without_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts with no completed activity created on or after 2024-07-01."""
    store = open_store(spark, folder)
    is_recent_completed = (
        "Status = 'Completed' AND CreatedDate >= TIMESTAMP_NTZ'2024-07-01 00:00:00'"
    )
    active_account_ids = store.extract("Activity", "AccountId", is_recent_completed)
    return lookup(
        store.extract("Account", "Id, Name, OwnerId"),
        "Id",
        active_account_ids,
        exclude=True,
    )


def grouped_query(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up activities by account industry and month, with subtotals and a grand total."""
    store = open_store(spark, folder)
    month = F.trunc(F.col("CreatedDate").cast("date"), "month")
    totals = children.rollup_children(
        store.table("Activity").withColumn("created_month", month),
        "AccountId",
        store.table("Account"),
        outer="Industry",
        inner="created_month",
        sums={"total_seconds": "DurationSeconds"},
    )
    return totals.selectExpr(
        "array('total', 'industry', 'month')[level] AS level_name",
        "Industry",
        "created_month",
        "child_count AS activity_count",
        "parent_count AS account_count",
        "total_seconds",
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in accounts, leads and activities with no parent record in the export."""
    store = open_store(spark, folder)
    reports = {}
    for child in ("Account", "Lead", "Activity"):
        relationships = (rel for rel in store.relationships if rel.child == child)
        parents = {rel.field: store.table(rel.parent) for rel in relationships}
        reports[DATA_TABLES[child]] = children.find_orphan_keys(
            store.table(child), parents
        )
    return union_named(reports, "table_name")


def sample_related_records(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic 10% sample of accounts with all their activities, for exploration."""
    store = open_store(spark, folder)
    sample = children.sample_parents_with_children(
        store.table("Account"),
        store.table("Activity"),
        "AccountId",
        fraction=0.1,
        seed=seed,
    )
    return sample.toDF("AccountId", "ActivityId")


def account_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's root account and depth, or nulls if its ancestors form a cycle."""
    accounts = read_table(spark, folder, "accounts")
    root_names = accounts.select("Id", F.col("Name").alias("root_name"))
    roots = join_to_one(
        hierarchy.find_roots(accounts, "Id", "ParentId"), root_names, "root_id", "Id"
    )
    all_accounts = accounts.select("Id").join(roots, "Id", "left")
    return all_accounts.select("Id", "root_id", "root_name", "depth")


def account_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate account and activity metrics over each account and all its descendants."""
    store = open_store(spark, folder)
    activities = store.extract("Activity", "Id, AccountId, CreatedDate").distinct()
    activity_stats = activities.groupBy(F.col("AccountId").alias("Id")).agg(
        F.count("*").alias("activity_count"),
        F.max("CreatedDate").alias("last_activity_at"),
    )
    accounts = (
        store.extract("Account", "Id, ParentId")
        .join(activity_stats, "Id", "left")
        .fillna({"activity_count": 0})
        .withColumn("account_count", F.lit(1).cast("bigint"))
    )
    return hierarchy.aggregate_subtrees(
        accounts,
        "Id",
        "ParentId",
        sums=["account_count", "activity_count"],
        maxima=["last_activity_at"],
    )


def lookup_with_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed accounts and all their descendants, each with its nearest listed account."""
    accounts = open_store(spark, folder).extract("Account", "Id, Name, ParentId")
    keys = read_list_keys(spark, folder, "account_ids")
    return hierarchy.find_descendants(accounts, "Id", "ParentId", keys)
