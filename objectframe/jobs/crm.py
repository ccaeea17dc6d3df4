"""Tables, relationships and schemas of the CRM export read by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.plans.relationships import Relationship
from objectframe.store import FIELD_CATALOG, OBJECT_CATALOG, ObjectStore

DATA_TABLES = {
    "Account": "accounts",
    "Lead": "leads",
    "Activity": "activities",
    "User": "crm_users",
    "RecordType": "record_types",
}
CATALOG_TABLES = {
    OBJECT_CATALOG: "entity_definitions",
    FIELD_CATALOG: "field_definitions",
}

RELATIONSHIPS = (
    Relationship("Account", "Parent", "ParentId", "Account"),
    Relationship("Account", "Owner", "OwnerId", "User"),
    Relationship("Account", "RecordType", "RecordTypeId", "RecordType"),
    Relationship("Lead", "Owner", "OwnerId", "User"),
    Relationship("Lead", "ConvertedAccount", "ConvertedAccountId", "Account"),
    Relationship("Activity", "Account", "AccountId", "Account"),
    Relationship("Activity", "Lead", "LeadId", "Lead"),
    Relationship("Activity", "Owner", "OwnerId", "User"),
    Relationship("User", "Manager", "ManagerId", "User"),
)

# Dummy values entered in required email fields when the address is unknown.
PLACEHOLDER_EMAILS = ("none@unknown.invalid",)

# Fields retained in the persisted copy of the opportunities.
OPPORTUNITY_COPY_SCHEMA = "AccountId string, StageName string, Amount double"


def table_path(folder: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an exported Parquet table without transforming it."""
    return spark.read.parquet(table_path(folder, table))


def open_store(spark: SparkSession, folder: str) -> ObjectStore:
    """Create an ``ObjectStore`` exposing the export's objects and catalogs by API name."""
    tables = {**DATA_TABLES, **CATALOG_TABLES}
    paths = {name: table_path(folder, table) for name, table in tables.items()}
    return ObjectStore(spark, paths, RELATIONSHIPS)


def read_list_entries(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """Read the entries of the given key list."""
    return read_table(spark, folder, "key_lists").where(F.col("list_name") == list_name)


def read_list_keys(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """Read a key list's raw values, including duplicates, nulls and typos."""
    return read_list_entries(spark, folder, list_name).select("key_value")


def read_object_pages(spark: SparkSession, folder: str, object_name: str) -> DataFrame:
    """Read the landed response pages for all queries on the given object."""
    return read_table(spark, folder, "response_pages").where(
        F.col("object_name") == object_name
    )
