"""Jobs for lead deduplication, conversion scoring and account matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from objectframe.functions.contact import normalize_email, normalize_phone
from objectframe.jobs.crm import PLACEHOLDER_EMAILS, open_store, read_table
from objectframe.learning.conversion import ConversionModel
from objectframe.learning.name_matching import NameMatcher
from objectframe.operators.duplicates import find_duplicates, cluster_by_shared_keys

_IS_OLDER = "CreatedDate < TIMESTAMP_NTZ'2024-07-01 00:00:00'"
_IS_NEWER = f"NOT ({_IS_OLDER})"


def duplicate_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate leads by email, with the oldest in each group as the surviving record."""
    leads_df = read_table(spark, folder, "leads")
    keyed_df = leads_df.withColumn(
        "email_key", normalize_email("Email", PLACEHOLDER_EMAILS)
    )
    return find_duplicates(keyed_df, "Id", "email_key", "CreatedDate")


def lead_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities by clustering leads transitively linked by email or phone number."""
    match_keys = [
        normalize_email("Email", PLACEHOLDER_EMAILS),
        normalize_phone("Phone"),
    ]
    return cluster_by_shared_keys(read_table(spark, folder, "leads"), "Id", match_keys)


def lead_conversion_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict conversion probability for leads since July 2024, training on earlier leads."""
    leads_df = read_table(spark, folder, "leads")
    model = ConversionModel.fit(
        leads_df.where(_IS_OLDER),
        outcome="IsConverted",
        categories=["LeadSource", "Industry", "Rating", "Country"],
        sizes=["NumberOfEmployees"],
    )
    return leads_df.where(_IS_NEWER).select("Id", model.score().alias("score"))


def lead_account_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match leads created since July 2024 to accounts, training on earlier converted leads."""
    store = open_store(spark, folder)
    recent_leads_df = store.extract("Lead", "Id, Company", _IS_NEWER)
    matcher = NameMatcher.fit(
        store.extract("Account", "Id, Name"),
        store.extract("Lead", "Company, ConvertedAccountId", _IS_OLDER),
        upcoming=recent_leads_df.select("Company"),
    )
    suggestions_df = matcher.suggest(recent_leads_df, "Company")
    return suggestions_df.selectExpr("Id", "suggested_id AS AccountId", "confidence")
