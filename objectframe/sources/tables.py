"""Parquet tables with atomic commits and exactly-once loads.

Each write goes to a new folder under ``parts/``. It becomes visible once a small commit file under
``commits/`` references it and records the loads applied so far. A job that fails before committing
leaves an orphaned folder that readers never see. Nothing is overwritten or deleted, so concurrent
readers are unaffected. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from objectframe.functions.names import make_names_unique
from objectframe.sources.files import Folder

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class LoadId(NamedTuple):
    """Idempotency key for a load. Numbers must increase per name, like streaming batch IDs."""

    name: str
    number: int = 0


class _Commit(NamedTuple):
    version: int
    parts: list[str]
    loads: dict[str, int]
    stored_schema: dict
    columns: list[str]
    must_combine: bool = False


class StoredTable:
    """A table at ``path`` that supports full overwrites and incremental merges.

    ``combine`` defines the merge logic, such as "latest version per id" or "sum per day". It must
    accept its own output and be independent of how rows are batched. By default, rows are appended.

    With ``max_parts=1``, every merge rewrites the table (copy-on-write), which suits a few large
    loads. With a higher value, a merge writes only its own rows and readers combine the parts
    (merge-on-read), which suits many small loads into a large table. Once ``max_parts`` is reached,
    the next merge compacts the parts, skipping older ones that are larger than all newer ones
    combined. ``layout`` partitions or sorts the rows of each part before it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Transform = _identity,
        max_parts: int = 1,
        layout: Transform = _identity,
    ):
        self.path = path
        self._spark = spark
        self._combine = combine
        self._max_parts = max_parts
        self._arrange = layout
        self._commits = Folder(spark, f"{path}/commits")
        self._parts = Folder(spark, f"{path}/parts")
        self._last_seen = _Commit(
            version=0, parts=[], loads={}, stored_schema={}, columns=[]
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest().version > 0

    def loads(self) -> dict[str, int]:
        """Return the last applied number for each load name."""
        return dict(self._latest().loads)

    def has(self, load: LoadId) -> bool:
        """Return whether ``load`` has already been applied."""
        return self.loads().get(load.name, -math.inf) >= load.number

    def read(self, prefilter: Transform = _identity) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``prefilter`` runs before the parts are combined, to avoid shuffling unneeded keys. It must
        keep either all or none of the rows for each key.
        """
        commit = self._latest()
        if not commit.parts:
            raise FileNotFoundError(f"No write to {self.path} has completed")
        if commit.must_combine and self._combine is _identity:
            raise ValueError(
                f"{self.path} must be opened with the combine step that wrote it"
            )
        rows = prefilter(self._scan(commit))
        return self._combine(rows) if commit.must_combine else rows

    def replace(self, rows: DataFrame, expected_rows: int | None = None) -> None:
        """Overwrite the table. If ``expected_rows`` is set, verify the count before committing."""
        commit = self._write(rows, self._latest(), kept_parts=[], loads={})
        if (
            expected_rows is not None
            and (row_count := self._scan(commit).count()) != expected_rows
        ):
            raise RuntimeError(
                f"Wrote {row_count} rows to {self.path}, expected {expected_rows}"
            )
        self._publish(commit)

    def merge(self, rows: DataFrame, load: LoadId) -> None:
        """Merge ``rows`` into the table, unless ``load`` has already been applied."""
        if self.has(load):
            return
        latest = self._latest()
        if latest.parts:
            table_schema = StructType.fromJson(latest.stored_schema).simpleString()
            if (
                new_schema := self._combine(rows).schema.simpleString()
            ) != table_schema:
                raise ValueError(
                    f"Cannot merge {new_schema} into {self.path}, which holds {table_schema}"
                )
        kept_parts = latest.parts
        if len(latest.parts) >= self._max_parts:
            num_kept = self._outweighing_parts(latest.parts)
            kept_parts = latest.parts[:num_kept]
            to_compact = latest._replace(parts=latest.parts[num_kept:])
            rows = self._scan(to_compact).unionByName(rows)
        loads = {**latest.loads, load.name: load.number}
        self._publish(self._write(self._combine(rows), latest, kept_parts, loads))

    def unused_parts(self) -> list[str]:
        """List part folders absent from the latest commit, for a retention job to delete between writes."""
        active_parts = self._latest().parts
        return [
            self._part_path(part)
            for part in self._parts.names()
            if part not in active_parts
        ]

    def _latest(self) -> _Commit:
        # Versions are contiguous, so exponential search avoids listing a stream's long commit log.
        version, step = self._last_seen.version, 1
        while step:
            if self._commits.holds(_commit_filename(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._last_seen.version:
            self._last_seen = _Commit(
                **json.loads(self._commits.read(_commit_filename(version)))
            )
        return self._last_seen

    def _outweighing_parts(self, parts: list[str]) -> int:
        """Return how many of the oldest parts to exclude from compaction."""
        sizes = [self._parts.size(part) for part in parts]
        num_kept = 0
        while num_kept < self._max_parts // 2 and sizes[num_kept] > sum(
            sizes[num_kept + 1 :]
        ):
            num_kept += 1
        return num_kept

    def _write(
        self,
        rows: DataFrame,
        latest: _Commit,
        kept_parts: list[str],
        loads: dict[str, int],
    ) -> _Commit:
        # JSON keys may differ only in case, which Spark does not allow within one Parquet file.
        columns = rows.columns
        output_df = self._arrange(rows).toDF(
            *make_names_unique(columns, map(str, range(len(columns))))
        )
        part = uuid.uuid4().hex
        output_df.write.parquet(self._part_path(part))
        schema = output_df.schema.jsonValue()
        must_combine = bool(kept_parts) and self._combine is not _identity
        return _Commit(
            latest.version + 1,
            [*kept_parts, part],
            loads,
            schema,
            columns,
            must_combine,
        )

    def _publish(self, commit: _Commit) -> None:
        self._commits.publish(
            _commit_filename(commit.version), json.dumps(commit._asdict())
        )

    def _scan(self, commit: _Commit) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit.stored_schema))
        return reader.parquet(*map(self._part_path, commit.parts)).toDF(*commit.columns)

    def _part_path(self, part: str) -> str:
        return f"{self.path}/parts/{part}"


def _commit_filename(version: int) -> str:
    return f"{version:012d}.json"
