"""Streaming ingestion of landed response pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from objectframe.operators.flatten import flatten
from objectframe.operators.joins import join_to_one
from objectframe.operators.lookup import lookup
from objectframe.sources.ranges import clustered, build_range_filter
from objectframe.sources.responses import PAGE_KEY, parse_pages
from objectframe.sources.scratch import cached
from objectframe.sources.tables import LoadId, StoredTable
from objectframe.streaming.runner import (
    MAX_PARTS,
    RunningStream,
    start,
    start_merge_stream,
)


def flatten_pages(
    pages: DataFrame, schema: StructType | str, folder: str, every: str | None = None
) -> RunningStream:
    """Flatten and deduplicate each request's records, and append them to a table exactly once.

    A redelivered page adds only the records that changed. Malformed pages are written to a
    quarantine partition of the same sink, so both outputs share one parse and one commit.
    """
    spark = pages.sparkSession
    is_malformed = F.col("records").isNull()
    exploded_df = (
        parse_pages(pages, schema)
        .where(is_malformed | (F.size("records") > 0))
        .select(
            "request_id",
            F.when(is_malformed, F.col("page_id")).alias("page_id"),
            F.col("body").alias("page_body"),
            is_malformed.alias("quarantined"),
            F.explode_outer("records").alias("record"),
        )
    )
    flat_df = flatten(exploded_df.select("*", "record.*").drop("record"))
    deduplicated_df = flat_df.dropDuplicates(flat_df.drop("page_body").columns)
    writer = deduplicated_df.writeStream.partitionBy("quarantined").option(
        "path", f"{folder}/records"
    )

    def read_records() -> DataFrame:
        stored_df = spark.read.schema(deduplicated_df.schema).parquet(
            f"{folder}/records"
        )
        return stored_df.where("NOT quarantined").drop(
            "page_id", "page_body", "quarantined"
        )

    return RunningStream(
        start(spark, writer.format("parquet"), folder, every), read_records
    )


def read_quarantined_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the malformed pages that ``flatten_pages`` quarantined in ``folder``."""
    schema = "page_id bigint, request_id bigint, page_body string, quarantined boolean"
    stored_df = spark.read.schema(schema).parquet(f"{folder}/records")
    return stored_df.where("quarantined").selectExpr(
        "page_id", "request_id", "page_body AS body"
    )


def publish_completed_requests(
    pages: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Publish each request in the micro-batch in which its last missing page arrives.

    A request's ``page_count`` is its lowest page number marked done. ``completed_at`` is the latest
    first-fetch time among the pages up to that number. Later deliveries can only decrease these
    values, in which case the published row is updated.

    Arrivals are stored as one row per page rather than one array per request, so a request may
    have any number of pages. They are sorted by request, and each micro-batch scans only the
    ranges that may contain its request IDs.
    """
    spark = pages.sparkSession
    cluster_by_request = partial(clustered, order=PAGE_KEY)
    arrivals_table = StoredTable(
        spark, f"{folder}/arrived", _deduplicate_arrivals, MAX_PARTS, cluster_by_request
    )
    completed_table = completed_requests_table(spark, folder)

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            arrivals_table.merge(batch_df, load_id)
            request_ids = batch_df.select("request_id")
            range_filter = build_range_filter(request_ids, "request_id")
            affected_df = arrivals_table.read(
                lambda df: lookup(df.where(range_filter), "request_id", request_ids)
            )
            completed_table.merge(_find_completed_requests(affected_df), load_id)

    valid_pages = parse_pages(pages.where("page_no >= 1"), "Id string").where(
        "records IS NOT NULL"
    )
    arrivals = valid_pages.select(*PAGE_KEY, "fetched_at", "done")
    return RunningStream(
        start_merge_stream(arrivals, merge_batch, folder, every), completed_table.read
    )


def completed_requests_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``publish_completed_requests`` maintains in ``folder``."""
    return StoredTable(spark, f"{folder}/complete", _deduplicate_completions, MAX_PARTS)


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*PAGE_KEY).agg(
        F.min("fetched_at").alias("fetched_at"), F.bool_or("done").alias("done")
    )


def _find_completed_requests(arrivals: DataFrame) -> DataFrame:
    page_counts = (
        arrivals.where("done")
        .groupBy("request_id")
        .agg(F.min("page_no").alias("page_count"))
    )
    return (
        join_to_one(arrivals, page_counts, "request_id", "request_id")
        .where("page_no <= page_count")
        .groupBy("request_id", "page_count")
        .agg(F.count("*").alias("present"), F.max("fetched_at").alias("completed_at"))
        .where("present = page_count")
        .drop("present")
    )


def _deduplicate_completions(completions: DataFrame) -> DataFrame:
    return completions.groupBy("request_id").agg(
        F.min("page_count").alias("page_count"),
        F.min("completed_at").alias("completed_at"),
    )
