"""Task-side file I/O in a folder shared by all executors.

Each task attempt writes to unique file names, and a Parquet manifest committed by Spark lists the
files from successful attempts. Readers use the manifest, so orphaned files from lost executors are
never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


class TaskFolder:
    """Task-side handle to the folder at a URI."""

    def __init__(self, uri: str):
        self._store, self._path = fs.FileSystem.from_uri(uri)

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        self._store.create_dir(self._path)
        return self._store.open_output_stream(f"{self._path}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, memory-mapping it if the folder is mounted locally."""
        if isinstance(self._store, fs.LocalFileSystem):
            return pa.memory_map(f"{self._path}/{name}")
        return self._store.open_input_file(f"{self._path}/{name}")


def attempt_name() -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
