"""Helpers for column names that may contain dots, spaces and backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

FieldPath = tuple[str, ...]


def quote(*path: str) -> str:
    """Build a SQL identifier for a column or nested field, backtick-quoting each path segment."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def column(*path: str) -> Column:
    """Return the column or nested field at ``path``.

    ``column("a.b")`` is a top-level column, whereas ``column("a", "b")`` is a nested field.
    """
    return F.col(quote(*path))


def resolve_name(target: str, names: Iterable[str]) -> str | None:
    """Find ``target`` in ``names`` case-insensitively, preferring an exact match."""
    matches = [name for name in names if name.lower() == target.lower()]
    return target if target in matches else next(iter(matches), None)


def make_names_unique(names: Iterable[str], suffixes: Iterable[str]) -> list[str]:
    """Append each name's suffix until it differs from all preceding names, ignoring case."""
    seen: dict[str, str] = {}
    for name, suffix in zip(names, suffixes):
        while name.lower() in seen:
            name = f"{name}_{suffix}"
        seen[name.lower()] = name
    return list(seen.values())
