"""Object extraction jobs: projection, filtering, sorting, limits and SQL queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.functions.text import escape_like, like
from objectframe.jobs.crm import open_store
from objectframe.operators import reshape
from objectframe.operators.flatten import underscored
from objectframe.operators.ordering import number_rows

_IS_OPEN = "Status = 'Open'"
_PREVIEW_ROWS = 200

SAVED_QUERIES = {
    "hot_leads": """
        SELECT FIELDS(ALL) FROM Lead
        WHERE Rating = 'Hot' AND Email != null AND Owner.IsActive = true
    """,
    "retail_backlog": """
        SELECT Id, Subject, Account.Name, Account.Owner.Name, Campaign.Name FROM Activity
        WHERE Account.Industry = 'Retail' AND Status IN ('Open', 'Waiting') AND DueDate < 2024-07-01
    """,
    "newly_won_accounts": """
        SELECT Id, Name, Parent.Name, RecordType.Name FROM Account
        WHERE Id IN (SELECT ConvertedAccountId FROM Lead WHERE CreatedDate >= 2024-07-01T00:00:00Z)
    """,
    "accounts_never_won": """
        SELECT Id FROM Account WHERE Id NOT IN (SELECT ConvertedAccountId FROM Lead)
    """,
    "other_known_industries": """
        SELECT Id, Industry FROM Account WHERE Industry NOT IN ('Retail', null)
    """,
    "queryable_custom_objects": r"""
        SELECT QualifiedApiName, Label FROM EntityDefinition
        WHERE QualifiedApiName LIKE '%\_\_c' AND IsQueryable = true
    """,
}

DATED_FILTERS = {
    "overdue": "DueDate < TODAY AND Status = 'Open'",
    "recent": "CreatedDate = LAST_N_DAYS:30",
    "later": "DueDate > NEXT_N_DAYS:7 AND CreatedDate <= YESTERDAY",
    "last_month": "CreatedDate = LAST_MONTH",
}


def scan_object(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all account rows and fields, flattened and without API metadata."""
    return underscored(open_store(spark, folder).extract("Account"))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select a subset of activity fields, including two nested campaign fields."""
    fields = "DueDate,Id , Campaign.Name, Campaign.Owner.Name"
    return underscored(open_store(spark, folder).extract("Activity", fields))


def filter_where(spark: SparkSession, folder: str) -> DataFrame:
    """Return unconverted leads that are rated hot or whose company has at least 500 employees."""
    where = "NOT IsConverted AND (Rating = 'Hot' OR NumberOfEmployees >= 500)"
    fields = "Id, Company, Rating, NumberOfEmployees"
    return open_store(spark, folder).extract("Lead", fields, where)


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Match activity descriptions against four LIKE patterns in one scan, one row per match."""
    description = F.col("Description")
    conditions = {
        "exact_case": like(description, "%refund%"),
        "any_case": like(description, "%refund%", ignore_case=True),
        "one_char": like(description, "%re_quote%"),
        "escaped": like(description, f"%{escape_like('10%')}%"),
    }
    matches = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    activities_df = (
        open_store(spark, folder).table("Activity").where(description.isNotNull())
    )
    return activities_df.select(
        F.explode(matches).alias("pattern_name"), "Id", "Subject"
    )


def compose_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract open, high-priority activities, filtering on fields that are not selected."""
    return open_store(spark, folder).extract(
        "Activity",
        "Id, AccountId, Subject, CreatedDate",
        "Status = 'Open' AND Priority = 'High'",
    )


def empty_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Union three extracts, using an all-null placeholder row so empty ones still appear."""
    store = open_store(spark, folder)

    def extract(where: str | None = None, limit: int | None = None) -> DataFrame:
        return store.extract(
            "Activity", "Id, Subject, CreatedDate", where, limit, placeholder=True
        )

    extracts = {
        "deferred": extract("Status = 'Deferred'"),
        "archived": extract("Status = 'Archived'"),
        "limit_0": extract(limit=0),
    }
    return reshape.union_named(extracts, "extract_name")


def total_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each of four activity extracts would return."""
    store = open_store(spark, folder)
    total_counts_df = store.total_sizes("Activity", {"all": None, "open": _IS_OPEN})
    limited_counts = {
        "open_limit_200": store.total_size("Activity", _IS_OPEN, limit=_PREVIEW_ROWS),
        "open_limit_0": store.total_size("Activity", _IS_OPEN, limit=0),
    }
    return total_counts_df.unionByName(
        reshape.union_named(limited_counts, "extract_name")
    )


def order_by(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all activities by subject, creation time and ID, and add row numbers."""
    activities_df = open_store(spark, folder).extract(
        "Activity", "Id, Subject, CreatedDate"
    )
    numbered_df = number_rows(activities_df, ["Subject", "CreatedDate", "Id"], "row_no")
    return numbered_df.select("row_no", *activities_df.columns)


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview up to 200 arbitrary open activities."""
    store = open_store(spark, folder)
    return store.extract(
        "Activity", "Id, Subject, Status", _IS_OPEN, limit=_PREVIEW_ROWS
    )


def ordered_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 200 open activities with the earliest due dates."""
    return open_store(spark, folder).extract(
        "Activity",
        "Id, AccountId, Subject, DueDate",
        f"{_IS_OPEN} AND DueDate IS NOT NULL",
        order_by="DueDate, Id",
        limit=_PREVIEW_ROWS,
    )


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with names like O'Brien using a parameterized SQL query."""
    query = """
        SELECT Id, attributes, Name, BillingAddress FROM Account
        WHERE Name LIKE :pattern ORDER BY Id
    """
    return underscored(open_store(spark, folder).query(query, {"pattern": "%O'%"}))


def native_query_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``SAVED_QUERIES`` in the CRM's query dialect and union the results by column name."""
    store = open_store(spark, folder)
    results = {
        name: underscored(store.saved_query(query))
        for name, query in SAVED_QUERIES.items()
    }
    return reshape.union_named(results, "query_name")


def relative_date_queries(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 10, 15)
) -> DataFrame:
    """Extract standard activity fields for each of ``DATED_FILTERS``, relative to ``as_of``."""
    store = open_store(spark, folder)
    query_prefix = "SELECT FIELDS(STANDARD) FROM Activity WHERE"
    results = {
        name: store.saved_query(f"{query_prefix} {condition}", as_of=as_of)
        for name, condition in DATED_FILTERS.items()
    }
    return underscored(reshape.union_named(results, "query_name"))


def catalog_parent_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List every catalog field with its parent object's name and current label."""
    query = """
        SELECT Id, Label, QualifiedApiName, DataType,
            EntityDefinition.QualifiedApiName, EntityDefinition.Label
        FROM FieldDefinition
    """
    return underscored(open_store(spark, folder).saved_query(query))
