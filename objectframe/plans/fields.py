"""Parse, resolve and select the fields that an extract returns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from objectframe.functions.names import FieldPath, resolve_name
from objectframe.operators.flatten import select_paths

Fields = str | Iterable[str] | None


def parse_fields(fields: Fields, column_order: Sequence[str] = ()) -> list[str]:
    """Parse comma-separated text or a collection into distinct field names.

    An empty result means all fields. Sets are unordered, so they are sorted by ``column_order``.
    """
    raw_names = (
        fields.split(",")
        if isinstance(fields, str)
        else [] if fields is None else fields
    )
    names = list(dict.fromkeys(filter(None, (name.strip() for name in raw_names))))
    if isinstance(fields, Set):
        positions = {name.lower(): index for index, name in enumerate(column_order)}
        names.sort(
            key=lambda name: (
                positions.get(name.split(".")[0].lower(), len(positions)),
                name,
            )
        )
    return names


def find_path(schema: StructType, path: FieldPath) -> FieldPath | None:
    """Resolve a nested path case-insensitively to its spelling in ``schema``, or return None."""
    resolved, data_type = [], schema
    for segment in path:
        name = resolve_name(
            segment, data_type.names if isinstance(data_type, StructType) else []
        )
        if name is None:
            return None
        resolved.append(name)
        data_type = data_type[name].dataType
    return tuple(resolved)


def resolve_path(schema: StructType, name: str) -> FieldPath:
    """Resolve ``name`` as a top-level column, falling back to a dotted path."""
    resolved = find_path(schema, (name,)) or find_path(schema, tuple(name.split(".")))
    if resolved is None:
        raise KeyError(f"There is no field {name!r} among or within {schema.names}")
    return resolved


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select each field once, in the given order, aliased to its resolved dotted path."""
    paths = dict.fromkeys(resolve_path(df.schema, name) for name in names)
    return select_paths(df, _outermost_paths(paths))


def promote_nested_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a top-level dotted column for each name that refers to a nested field of ``df``.

    Spark reads the entire struct if its fields are only selected after several joins. Selecting
    them first enables nested column pruning in the scan.
    """
    local_names = (
        name for name in names if resolve_name(name.split(".")[0], df.columns)
    )
    paths = dict.fromkeys(resolve_path(df.schema, name) for name in local_names)
    nested_paths = [path for path in _outermost_paths(paths) if len(path) > 1]
    return select_paths(df, [*zip(df.columns), *nested_paths]) if nested_paths else df


def _outermost_paths(paths: Collection[FieldPath]) -> list[FieldPath]:
    """Return the paths that are not nested under another path in ``paths``."""
    return [
        path
        for path in paths
        if not any(path[:end] in paths for end in range(len(path)))
    ]
