"""Split mixed response pages into one flat table per object, inferring each schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.loading.parallel import for_each_object
from objectframe.operators.flatten import Metadata
from objectframe.operators.json_flatten import flatten_variant
from objectframe.sources import responses
from objectframe.sources.files import Folder, folder_name
from objectframe.sources.quarantine import quarantine
from objectframe.sources.scratch import stage
from objectframe.sources.tables import StoredTable


def land_by_object(
    pages: DataFrame,
    folder: str,
    metadata: Metadata | str = Metadata.DROP,
    keyed: bool = False,
) -> dict[str, StoredTable]:
    """Overwrite the table ``objects/<name>`` under ``folder`` for each object that has records.

    Tables from earlier runs are truncated if their object no longer has records. Unreadable pages
    go to the ``quarantine`` table. With ``keyed``, each table starts with the ``RECORD_KEY``
    columns. To keep that key unique, a page then supersedes its earlier deliveries regardless of
    their object name.

    Response bodies are parsed once and staged, partitioned by object. Schema inference and the
    write read only that object's partition, so the limit on JSON paths applies per object.
    """
    spark = pages.sparkSession
    name_col = F.col("object_name")
    record_key = responses.RECORD_KEY if keyed else ()
    page_key = responses.PAGE_KEY if keyed else ("object_name", *responses.PAGE_KEY)
    parsed = responses.drop_superseded(responses.parse_pages(pages), page_key)
    parsed = stage(
        parsed.withColumn("object_hash", F.xxhash64(name_col)),
        partition_by="object_hash",
    )
    quarantine(responses.get_unreadable_pages(parsed).drop("object_hash"), folder)

    def land_object(object_name: str) -> StoredTable | None:
        in_partition = F.col("object_hash") == F.xxhash64(F.lit(object_name))
        records = responses.explode_records(
            parsed.where(in_partition & (name_col == object_name))
        )
        flattened = flatten_variant(
            records.select(*record_key, "record"), "record", metadata
        )
        if len(flattened.columns) == len(record_key):
            return None
        table = StoredTable(spark, f"{folder}/objects/{folder_name(object_name)}")
        table.replace(flattened)
        return table

    names = sorted(
        row.object_name for row in parsed.select(name_col).dropna().distinct().collect()
    )
    tables = {
        name: table
        for name, table in for_each_object(spark, names, land_object).items()
        if table
    }
    _truncate_stale_tables(spark, f"{folder}/objects", set(map(folder_name, tables)))
    return tables


def _truncate_stale_tables(
    spark: SparkSession, folder: str, current_names: set[str]
) -> None:
    def truncate_table(name: str) -> None:
        table = StoredTable(spark, f"{folder}/{name}")
        if table.exists():
            table.replace(table.read().limit(0))

    for_each_object(
        spark, set(Folder(spark, folder).names()) - current_names, truncate_table
    )
