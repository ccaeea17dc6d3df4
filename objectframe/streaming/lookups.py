"""Stream-static lookups in which either the keys or the records are streamed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.functions.text import fold_case
from objectframe.operators.joins import Salt, join_to_one
from objectframe.operators.lookup import KEY
from objectframe.operators.skew import collect_hot_keys, fits_broadcast
from objectframe.sources.ranges import clustered, build_range_filter
from objectframe.sources.scratch import cached, stage
from objectframe.sources.tables import LoadId, StoredTable
from objectframe.streaming.runner import MAX_PARTS, RunningStream, start_merge_stream

_KEY_HASH = "_key_hash"


def track_keys(
    entries: DataFrame,
    records: DataFrame,
    on: str,
    folder: str,
    ignore_case: bool = False,
    every: str | None = None,
) -> RunningStream:
    """Maintain a table of the static ``records`` whose ``on`` field matches a streamed key.

    Entries have ``entry_id``, ``key_value`` and ``listed_at``; records have a unique ``Id``. Each
    match includes ``entry_count``, ``last_entry_id`` and ``first_listed_at``. Micro-batches are
    pre-aggregated to one row per key to avoid join fan-out on keys that are frequent on both sides.

    Case folding, sorting by key hash and hot key detection run on the records once at startup.
    Each micro-batch then scans only the hash ranges that may contain its keys.
    """
    entry_key, record_key = F.col(KEY), column(on)
    if ignore_case:
        entry_key = fold_case(entry_key)
        record_key = fold_case(record_key)
    entry_key = entry_key.try_cast(records.select(record_key).schema[0].dataType)
    lookup_df = records.select(
        *map(column, dict.fromkeys(["Id", on])), record_key.alias(KEY)
    )
    lookup_df = lookup_df.dropna(subset=[KEY]).withColumn(_KEY_HASH, F.xxhash64(KEY))
    lookup_df = stage(clustered(lookup_df, [_KEY_HASH, "Id"]))
    salt = Salt(collect_hot_keys(lookup_df, F.col(KEY)))
    matches = matches_table(records.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(_merge_entry_totals(batch_df)) as totals:
            hashes = totals.select(F.xxhash64(KEY).alias(_KEY_HASH))
            candidates = lookup_df.where(build_range_filter(hashes, _KEY_HASH))
            matches.merge(
                join_to_one(candidates, totals, KEY, KEY, salt=salt).drop(
                    KEY, _KEY_HASH
                ),
                load_id,
            )

    increments = entries.where(F.col(KEY).isNotNull()).select(
        entry_key.alias(KEY),
        F.lit(1).alias("entry_count"),
        F.col("entry_id").alias("last_entry_id"),
        F.col("listed_at").alias("first_listed_at"),
    )
    return RunningStream(
        start_merge_stream(increments, merge_batch, folder, every), matches.read
    )


def matches_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``track_keys`` maintains in ``folder``."""
    return StoredTable(spark, f"{folder}/matches", _merge_entry_totals, MAX_PARTS)


def track_daily_totals(
    stream_df: DataFrame,
    on: str,
    keys: DataFrame,
    time: str,
    sums: Mapping[str, str],
    folder: str,
    every: str | None = None,
    num_salts: int = 16,
) -> RunningStream:
    """Maintain totals by ``on`` and ``day`` for streamed rows whose ``on`` value is in ``keys``.

    ``keys`` is a static single-column DataFrame. Each ``Id`` counts once towards ``row_count`` and
    ``sums``, which maps output names to the columns to sum. Late rows count towards their event
    date.

    Only matching rows enter the deduplication state, so a row redelivered after its key was added
    is still counted. If ``keys`` is too large to broadcast, the join is salted: each key is
    replicated ``num_salts`` times to spread its rows across tasks.
    """
    table = totals_table(stream_df.sparkSession, folder)
    keys_df = stage(keys.toDF(KEY).dropna().distinct())
    join_condition = column(on) == F.col(KEY)
    if not fits_broadcast(keys_df):
        keys_df = keys_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        join_condition &= F.pmod(F.hash("Id"), F.lit(num_salts)) == F.col("_salt")

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(_merge_daily_totals(batch_df)) as totals:
            # Fully evaluate the batch even on replay, or its IDs would not reach the state store.
            totals.count()
            table.merge(totals, load_id)

    valid_df = stream_df.where(column(on).isNotNull() & column(time).isNotNull())
    deduplicated_df = valid_df.join(
        keys_df, join_condition, "left_semi"
    ).dropDuplicates(["Id"])
    increments = deduplicated_df.select(
        column(on),
        column(time).cast("date").alias("day"),
        F.lit(1).alias("row_count"),
        *(
            F.coalesce(column(source), F.lit(0)).alias(name)
            for name, source in sums.items()
        ),
    )
    return RunningStream(
        start_merge_stream(increments, merge_batch, folder, every), table.read
    )


def totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``track_daily_totals`` maintains in ``folder``."""
    return StoredTable(spark, f"{folder}/totals", _merge_daily_totals, MAX_PARTS)


def _merge_entry_totals(counted: DataFrame) -> DataFrame:
    """Merge partial entry totals, grouping by all other columns."""
    aggs = {"entry_count": F.sum, "last_entry_id": F.max, "first_listed_at": F.min}
    keys = (column(name) for name in counted.columns if name not in aggs)
    return counted.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )


def _merge_daily_totals(counted: DataFrame) -> DataFrame:
    key, day, *measures = counted.columns
    sums = (F.sum(column(name)).alias(name) for name in measures)
    return counted.groupBy(column(key), column(day)).agg(*sums)
