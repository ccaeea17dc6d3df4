"""Manage small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

_MAX_SEGMENT = 200


def folder_name(name: str) -> str:
    """Encode ``name`` as a single path segment with no hidden prefix, globs or path traversal.

    Distinct names produce distinct segments.
    """
    segment = re.sub(
        r"^_|[^A-Za-z0-9_]", lambda match: f"-{ord(match.group()):x}-", name
    )
    if 0 < len(segment) <= _MAX_SEGMENT:
        return segment
    return f"--{hashlib.sha256(segment.encode()).hexdigest()}"


class Folder:
    """A folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path points to a regular file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was published by another writer"
            )

    def make_temporary(self, prefix: str) -> str:
        """Create a new subfolder that is deleted when the application exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class TempFolder(Folder):
    """A new temporary folder under ``parent``. Only folders created this way support removal."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = Folder(spark, parent).make_temporary(prefix)
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)
