"""Jobs for profiling large objects before querying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.functions.text import fold_case
from objectframe.jobs.crm import read_list_keys, open_store, read_table
from objectframe.operators import sketches
from objectframe.operators.profile import profile_text
from objectframe.operators.reshape import union_named


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile activity string fields: nulls, distinct values, lengths and most frequent value."""
    return profile_text(open_store(spark, folder).extract("Activity"))


def approx_field_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of activity key fields, per month and overall."""
    month = F.substring_index(F.col("CreatedDate").cast("date").cast("string"), "-", 2)
    fields = ["Id", "AccountId", "LeadId", "OwnerId", "Subject"]
    return sketches.estimate_distinct_counts(
        read_table(spark, folder, "activities"), fields, month
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 activity duration per channel."""
    activities_df = read_table(spark, folder, "activities")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_quantiles(
        activities_df, "Channel", "DurationSeconds", quantiles
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that skew lookups: accounts with at least 1% of all activities."""
    hot_keys_df = sketches.find_frequent_keys(
        read_table(spark, folder, "activities"), "AccountId", 0.01
    )
    return hot_keys_df.withColumnRenamed("row_count", "row_estimate")


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many keys in the buyer email and account ID lists a lookup would match."""
    estimates = {
        "buyer_emails": sketches.estimate_overlap(
            read_list_keys(spark, folder, "buyer_emails").select(
                fold_case("key_value")
            ),
            read_table(spark, folder, "leads").select(fold_case("Email")),
        ),
        "account_ids": sketches.estimate_overlap(
            read_list_keys(spark, folder, "account_ids"),
            read_table(spark, folder, "activities").select("AccountId"),
        ),
    }
    return union_named(estimates, "list_name")
