"""Maintain a replica of an object by upserting incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from objectframe.functions.names import column
from objectframe.operators.versions import (
    DELETED,
    latest_versions,
    filter_versions,
    parse_versions,
)
from objectframe.sources.scratch import cached
from objectframe.sources.tables import LoadId, StoredTable

_QUARANTINE_PARTITIONS = 64
_MIN_LINE_ID = -(2**63)


class ObjectReplica:
    """Stores the latest version of each record in tables under ``folder``.

    ``schema`` declares the fields to keep besides ``Id``, the timestamp and the delete flag.
    Deleted records are kept as tombstones, because their timestamp is needed to stop a
    late-arriving older version from restoring them. A load writes only the affected records.
    See ``StoredTable`` for ``max_parts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        max_parts: int = 16,
    ):
        self._schema = schema
        self.records = StoredTable(
            spark, f"{folder}/records", latest_versions, max_parts
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", max_parts=_QUARANTINE_PARTITIONS
        )

    def apply(self, lines: DataFrame, load_id: LoadId) -> None:
        """Merge one load's inserts, updates and deletes, and quarantine invalid record versions.

        The load is idempotent and becomes visible to readers atomically.
        """
        if self.records.has(load_id):
            return
        with cached(
            parse_versions(lines.select("line_id", "line"), self._schema)
        ) as parsed:
            rejected = parsed.where("NOT is_version").select("line_id", "line")
            self.quarantine.merge(rejected.hint("rebalance"), load_id)
            # Merge the records last, since that commit marks the load as complete.
            self.records.merge(filter_versions(parsed), load_id)

    def catch_up(self, lines: DataFrame, source_name: str) -> None:
        """Apply the lines appended to a source since its last load.

        Loads of one ``source_name`` are numbered by their maximum ``line_id``, which reflects
        delivery order.
        """
        if (watermark := self.records.loads().get(source_name)) is not None:
            lines = lines.where(F.col("line_id") > watermark)
        (max_line_id,) = lines.agg(
            F.coalesce(F.max("line_id"), F.lit(_MIN_LINE_ID))
        ).first()
        # Resume an interrupted load with its original bounds to avoid quarantining lines twice.
        for end_id in sorted(
            {self.quarantine.loads().get(source_name, max_line_id), max_line_id}
        ):
            self.apply(
                lines.where(F.col("line_id") <= end_id), LoadId(source_name, end_id)
            )
            lines = lines.where(F.col("line_id") > end_id)

    def all_records(self) -> DataFrame:
        """Return every record with its ``IsDeleted`` flag and source ``line_id``."""
        records = self.records.read()
        return records.select(*map(column, records.drop("line_id").columns), "line_id")

    def live_records(self) -> DataFrame:
        """Return the records that are not deleted."""
        return self.all_records().where(~F.col(DELETED)).drop(DELETED)
