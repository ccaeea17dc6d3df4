"""Completeness checks and record merging for the landed pages of paginated requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from objectframe.functions.json_values import as_schema, raw_record_schema
from objectframe.operators.ordering import SkewSafeWindow
from objectframe.operators.skew import stage_if_large
from objectframe.sources.quarantine import quarantine
from objectframe.sources.responses import (
    drop_superseded,
    explode_records,
    parse_pages,
    get_unreadable_pages,
)
from objectframe.sources.scratch import stage


def check_completeness(pages: DataFrame) -> DataFrame:
    """Return counts for each request and a ``verdict``, the first of the following that applies.

    ``unreadable``: there are no usable pages. ``incomplete``: the page numbers are not 1 to n, or
    the last page is not marked done. ``miscounted``: ``totalSize`` differs from the record count or
    the distinct ID count. Otherwise ``complete``.
    """
    valid_pages = drop_superseded(
        parse_pages(pages, "Id string").where("records IS NOT NULL")
    )
    records_df = valid_pages.select(
        "*", F.posexplode_outer("records").alias("at", "record")
    )
    request_stats_df = records_df.groupBy("request_id").agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("page_count"),
        F.count("at").alias("record_count"),
        F.count_distinct("record.Id").alias("id_count"),
        F.min_by("totalSize", "page_no").alias("totalSize"),
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
        F.max_by("done", "page_no").alias("done"),
    )
    verdict = F.expr("""
        CASE WHEN page_count IS NULL THEN 'unreadable'
             WHEN first_page != 1 OR last_page != page_count OR NOT done THEN 'incomplete'
             WHEN totalSize = record_count AND totalSize = id_count THEN 'complete'
             ELSE 'miscounted' END
    """)
    count_cols = ("page_count", "record_count", "id_count")
    delivery_counts_df = pages.groupBy("request_id").agg(
        F.count("*").alias("delivery_count")
    )
    return delivery_counts_df.join(request_stats_df, "request_id", "left").select(
        "request_id",
        "delivery_count",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_cols),
        "totalSize",
        verdict.alias("verdict"),
    )


def find_missing_pages(pages: DataFrame) -> DataFrame:
    """Return each request's page ranges (``from_page`` to ``to_page``) with no readable delivery.

    ``to_page`` is null if the highest readable page is not marked done, as the end is unknown.
    """
    # Add a sentinel page 0 to each request so that a missing first page is also detected as a gap.
    sentinel_pages = pages.selectExpr("request_id", "0 AS page_no", "false AS done")
    readable_pages = parse_pages(pages.where("page_no >= 1"), "Id string").where(
        "records IS NOT NULL"
    )
    present_pages = (
        sentinel_pages.union(readable_pages.select(*sentinel_pages.columns))
        .groupBy("request_id", "page_no")
        .agg(F.bool_or("done").alias("done"))
    )
    window = SkewSafeWindow.of(
        stage_if_large(present_pages), ["request_id"], ["page_no"]
    )
    return (
        window.following(F.col("page_no"), "next_page")
        .frame()
        .where("coalesce(next_page - page_no > 1, NOT done)")
        .selectExpr(
            "request_id", "page_no + 1L AS from_page", "next_page - 1L AS to_page"
        )
    )


def merge_partial_records(
    pages: DataFrame, schema: StructType | str, quarantine_dir: str | None = None
) -> DataFrame:
    """Merge responses that selected different fields into one record per ``Id``.

    Each field of ``schema`` comes from the most recently fetched record that contains its key. An
    explicit null therefore clears a value, while an unselected field keeps its previous value.
    If ``quarantine_dir`` is set, pages are parsed eagerly and unreadable ones are written under it.
    """
    schema = StructType([field for field in as_schema(schema) if field.name != "Id"])
    sort_key = F.struct("fetched_at", "page_id", "record_no")
    agg_exprs = []
    for field in schema:
        # A raw value is null only if its key is absent.
        raw_value = F.col("record")[field.name]
        latest_value = F.max_by(
            raw_value.try_cast(field.dataType), F.when(raw_value.isNotNull(), sort_key)
        )
        agg_exprs.append(latest_value.alias(field.name))
    parsed_pages = parse_pages(
        pages, raw_record_schema(schema.names).add("Id", StringType())
    )
    if quarantine_dir:
        parsed_pages = stage(parsed_pages)
        quarantine(get_unreadable_pages(parsed_pages), quarantine_dir)
    return (
        explode_records(drop_superseded(parsed_pages))
        .groupBy(F.col("record.Id").alias("Id"))
        .agg(
            *agg_exprs,
            F.count("*").alias("record_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("Id").isNotNull())
    )
