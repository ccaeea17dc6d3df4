"""Parse raw, paginated query responses.

A pages table has one row per delivery: ``page_id`` (the delivery order), ``request_id``,
``page_no``, ``object_name``, ``fetched_at`` and the JSON ``body``. A page is *readable* if its body
is a valid JSON object with a ``records`` array. Pages can be redelivered, so they are deduplicated
by keeping the latest readable delivery of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType, VariantType

from objectframe.functions.json_values import as_schema, parse_json_object, cast_strict
from objectframe.operators.flatten import Metadata, flatten
from objectframe.operators.reshape import keep_last
from objectframe.sources.quarantine import ParseResult, quarantine
from objectframe.sources.scratch import stage

PAGE_SCHEMA = """
    page_id bigint, request_id bigint, page_no int, object_name string, fetched_at timestamp_ntz,
    body string
"""
PAGE_KEY = ("request_id", "page_no")
RECORD_KEY = (*PAGE_KEY, "record_no")


def parse_pages(
    pages_df: DataFrame, schema: StructType | str | None = None
) -> DataFrame:
    """Parse each page body into ``totalSize``, ``done`` and ``records``. Supports streaming.

    Records have the fields in ``schema``, or are parsed as variants if no schema is given.
    Unreadable pages have null ``records`` and are the only ones that retain ``body``.
    """
    record_type = VariantType() if schema is None else as_schema(schema)
    envelope = as_schema("totalSize variant, done boolean").add(
        "records", ArrayType(record_type)
    )
    records = F.col("_page.records")
    columns = {
        "body": F.when(records.isNull(), F.col("body")),
        "totalSize": cast_strict(F.col("_page.totalSize"), LongType()),
        "done": F.col("_page.done").eqNullSafe(True),
        "records": records,
    }
    parsed_df = pages_df.select("*", parse_json_object("body", envelope).alias("_page"))
    return parsed_df.withColumns(columns).drop("_page")


def drop_superseded(
    parsed_df: DataFrame, page_key: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Keep the latest readable delivery of each page, plus all unreadable deliveries."""
    keyed_df = parsed_df.withColumn(
        "_apart", F.when(F.col("records").isNull(), F.col("page_id"))
    )
    return keep_last(keyed_df, [*page_key, "_apart"], ["page_id"]).drop("_apart")


def get_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable deliveries in their raw form."""
    return parsed_df.where(F.col("records").isNull()).drop(
        "totalSize", "done", "records"
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode pages into one row per ``record``, with a 1-based ``record_no`` within each page."""
    exploded_df = parsed_df.select(
        "*", F.posexplode("records").alias("record_no", "record")
    )
    return exploded_df.withColumn("record_no", F.col("record_no") + 1).drop(
        "body", "records"
    )


def unpack_responses(
    pages_df: DataFrame,
    schema: StructType | str,
    metadata: Metadata | str = Metadata.DROP,
    quarantine_in: str | None = None,
) -> ParseResult:
    """Deduplicate pages and return flattened records keyed by ``RECORD_KEY``, plus unreadable pages.

    ``totalSize`` and ``done`` never limit the rows. Both results are lazy unless ``quarantine_in``
    is set, which parses the pages once, eagerly, and writes unreadable ones under that folder.
    """
    parsed_df = drop_superseded(parse_pages(pages_df, schema))
    if quarantine_in:
        parsed_df = stage(parsed_df)
        quarantine(get_unreadable_pages(parsed_df), quarantine_in)
    records_df = explode_records(parsed_df).select(*RECORD_KEY, "record.*")
    return ParseResult(flatten(records_df, metadata), get_unreadable_pages(parsed_df))


def unpack_children(
    pages_df: DataFrame, parent: str, child_field: str, schema: StructType | str
) -> DataFrame:
    """Explode and flatten the child records of the nested response in each record's ``child_field``.

    Each child has its parent's ``RECORD_KEY``, a 1-based ``child_no`` and a ``<parent>.Id`` column.
    """
    envelope = StructType().add("records", ArrayType(as_schema(schema)))
    parsed_df = drop_superseded(
        parse_pages(pages_df, as_schema("Id string").add(child_field, envelope))
    )
    children_df = explode_records(parsed_df).select(
        *RECORD_KEY,
        F.struct("record.Id").alias("parent"),
        F.posexplode(F.col("record")[child_field]["records"]).alias("at", "child"),
    )
    child_no = (F.col("at") + 1).alias("child_no")
    return flatten(
        children_df.select(
            *RECORD_KEY, child_no, "child.*", F.col("parent").alias(parent)
        )
    )
