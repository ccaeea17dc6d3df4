"""Streaming upserts of changed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from objectframe.loading.upsert import ObjectReplica
from objectframe.streaming.runner import MAX_PARTS, RunningStream, start_merge_stream


def upsert_records(
    lines: DataFrame, schema: StructType | str, folder: str, every: str | None = None
) -> RunningStream:
    """Upsert a stream of JSON lines into an ``ObjectReplica``, applying deletes as soft deletes.

    Each micro-batch writes only the affected records. The stored timestamps are the only state
    needed to prevent an older version from overwriting a newer one.
    """
    replica = ObjectReplica(lines.sparkSession, folder, schema, MAX_PARTS)
    changes = lines.select("line_id", "line")
    return RunningStream(
        start_merge_stream(changes, replica.apply, folder, every), replica.all_records
    )
