"""Jobs that look up records using key lists from external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from objectframe.functions.text import fold_case
from objectframe.jobs.crm import (
    read_list_entries,
    read_list_keys,
    open_store,
    read_table,
)
from objectframe.operators.flatten import flatten, underscored
from objectframe.operators.lookup import (
    batch_keys,
    classify_key_matches,
    lookup_as_of,
    suggest_fuzzy_matches,
    match_repaired_keys,
)


def listed_accounts_open_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Look up open activities for the listed accounts, with campaign and account details."""
    activities_df = open_store(spark, folder).lookup(
        "Activity",
        "Id, Subject, DueDate, Campaign.Name,"
        " Account.Name, Account.Industry, Account.BillingAddress.country",
        on="AccountId",
        keys=read_list_keys(spark, folder, "account_ids"),
        where="Status = 'Open'",
    )
    return underscored(activities_df)


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Filter leads by a hardcoded list of sources that includes a duplicate and a null."""
    sources = ["Web", "Referral", "Web", "Owner's Network", "Radio", None]
    store = open_store(spark, folder)
    return store.lookup(
        "Lead", "Id, LeadSource, Company", on="LeadSource", keys=sources
    )


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the creation time of each listed account."""
    keys_df = read_list_keys(spark, folder, "account_ids")
    return open_store(spark, folder).lookup(
        "Account", "Id, CreatedDate", on="Id", keys=keys_df
    )


def lookup_keys_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Look up leads by buyer email using a case-insensitive match."""
    return open_store(spark, folder).lookup(
        "Lead",
        "Id, Email, Company, LeadSource, CreatedDate",
        on="Email",
        keys=read_list_keys(spark, folder, "buyer_emails"),
        ignore_case=True,
    )


def lookup_typed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up accounts by number using spreadsheet strings. Malformed numbers do not match."""
    keys_df = read_list_keys(spark, folder, "account_numbers")
    store = open_store(spark, folder)
    return store.lookup(
        "Account", "Id, AccountNumber, Name", on="AccountNumber", keys=keys_df
    )


def lookup_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Look up all activities for the listed accounts, returning every field."""
    keys_df = read_list_keys(spark, folder, "account_ids")
    return underscored(
        open_store(spark, folder).lookup("Activity", on="AccountId", keys=keys_df)
    )


def chained_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up activities for the accounts that buyers' leads were converted to."""
    store = open_store(spark, folder)
    emails_df = read_list_keys(spark, folder, "buyer_emails")
    converted_ids_df = store.lookup(
        "Lead", "ConvertedAccountId", on="Email", keys=emails_df, ignore_case=True
    )
    accounts_df = store.lookup("Account", "Id", on="Id", keys=converted_ids_df)
    fields = "Id, AccountId, Subject, CreatedDate"
    return store.lookup("Activity", fields, on="AccountId", keys=accounts_df)


def lookup_key_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each buyer email by whether it matches zero, one or multiple leads."""
    leads_df = read_table(spark, folder, "leads")
    keys_df = read_list_keys(spark, folder, "buyer_emails")
    outcomes_df = classify_key_matches(leads_df, "Email", keys_df, ignore_case=True)
    return outcomes_df.withColumnRenamed("match_count", "lead_count")


def lookup_near_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest lead emails at edit distance 1 from each unmatched buyer email."""
    leads_df = read_table(spark, folder, "leads")
    keys_df = read_list_keys(spark, folder, "buyer_emails")
    suggestions_df = suggest_fuzzy_matches(leads_df, "Email", keys_df, ignore_case=True)
    return suggestions_df.toDF("key_value", "email", "lead_count")


def lookup_repaired_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up listed accounts after repairing padded, quoted, truncated or lowercased IDs."""
    accounts_df = open_store(spark, folder).extract("Account", "Id, Name")
    return match_repaired_keys(
        accounts_df, "Id", read_list_keys(spark, folder, "account_ids")
    )


def lookup_key_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split distinct buyer emails into batches that each fit in one API request."""
    entries_df = read_list_entries(spark, folder, "buyer_emails")
    return batch_keys(entries_df, "key_value", "entry_id", ignore_case=True)


def buyer_lead_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each purchase to a lead source with an as-of join to the buyer's latest lead."""
    attributed_df = lookup_as_of(
        read_list_entries(spark, folder, "buyer_emails").select(
            "entry_id", "key_value", "listed_at"
        ),
        read_table(spark, folder, "leads"),
        keys=(fold_case("key_value"), fold_case("Email")),
        times=("listed_at", "CreatedDate"),
        tie_breaker="Id",
        fields=["Id", "LeadSource", "CreatedDate"],
        name="Lead",
    )
    return underscored(flatten(attributed_df))
