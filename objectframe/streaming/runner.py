"""Helpers for starting streams that store their checkpoint and tables in one folder.

Restarting a stream on the same folder resumes it from the checkpoint. These streams do not use
watermarks, because CRM exports arrive months late and must still be processed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from objectframe.session import is_local, get_shuffle_partitions
from objectframe.sources.files import Folder
from objectframe.sources.tables import LoadId

# Number of micro-batches a table accumulates before it is compacted into one part.
MAX_PARTS = 16

_BYTES_PER_PARTITION = 128 * 2**20

# State is never evicted, so it needs an on-disk store with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream of size-limited micro-batches."""
    if Folder(spark, path).is_file():
        # The file source accepts a single file only if its name is given as a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    max_bytes = bytes_per_batch or get_shuffle_partitions(spark) * _BYTES_PER_PARTITION
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query. Without a ``trigger_interval``, it stops once it has caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Spark's default would open 200 state stores on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _default_settings(spark, settings):
        return writer.start()


def start_merge_stream(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, LoadId], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``merge_fn`` with a load ID, so tables apply it exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(batch_df, LoadId("stream", batch_id))

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        folder,
        trigger_interval,
    )


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
