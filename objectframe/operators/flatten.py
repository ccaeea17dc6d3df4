"""Flatten nested structs into leaf columns with dot-separated names.

Output columns are derived from the schema alone, so they never depend on row order or on which
values are null, and flattening is a single projection.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from enum import Enum
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from objectframe.functions.names import FieldPath, quote

# The metadata field that the service adds to each record and nested record.
METADATA_FIELD = "attributes"


class Metadata(str, Enum):
    """Policy for handling the service's ``attributes`` fields when flattening."""

    DROP = "drop"
    """Drop fields named exactly ``attributes``, at every depth."""
    DROP_SUBSTRING = "drop_substring"
    """Also drop leaves whose path below the top level contains ``attributes``, ignoring case."""
    KEEP_OWN = "keep_own"
    """Keep the top-level ``attributes`` field and drop nested ones."""
    KEEP_OWN_DROP_SUBSTRING = "keep_own_drop_substring"
    """Keep the top-level ``attributes`` field and drop nested leaves as in ``DROP_SUBSTRING``."""
    KEEP = "keep"
    """Keep all fields."""

    def keeps(self, path: FieldPath) -> bool:
        """Return whether this policy keeps the leaf at ``path``."""
        if self is Metadata.KEEP:
            return True
        keeps_top_level = self in (Metadata.KEEP_OWN, Metadata.KEEP_OWN_DROP_SUBSTRING)
        if path[0] == METADATA_FIELD and not keeps_top_level:
            return False
        if self in (Metadata.DROP_SUBSTRING, Metadata.KEEP_OWN_DROP_SUBSTRING):
            return not any(METADATA_FIELD in name.lower() for name in path[1:])
        return METADATA_FIELD not in path[1:]


def get_leaf_paths(
    schema: StructType, metadata: Metadata | str = Metadata.DROP
) -> list[FieldPath]:
    """Return the leaf paths of ``schema``, listing non-struct fields first at each level."""
    return list(filter(Metadata(metadata).keeps, _iter_leaf_paths(schema, ())))


def flatten(df: DataFrame, metadata: Metadata | str = Metadata.DROP) -> DataFrame:
    """Flatten structs of any depth into columns named ``parent.child``.

    Rows, values and arrays are unchanged, and a null struct produces null leaf columns.
    """
    return select_paths(df, get_leaf_paths(df.schema, metadata))


def flatten_with_unique_names(
    df: DataFrame, metadata: Metadata | str = Metadata.DROP
) -> DataFrame:
    """Flatten a DataFrame that may have duplicate column names, such as a join result.

    Duplicates (ignoring case) get the next unused numeric suffix: ``Name``, ``Name2``, ``Name3``.
    """
    indexed_df = df.toDF(*map(str, range(len(df.columns))))
    leaf_paths = {
        leaf: (df.columns[int(leaf[0])], *leaf[1:])
        for leaf in _iter_leaf_paths(indexed_df.schema, ())
    }
    leaf_names = {
        leaf: ".".join(path)
        for leaf, path in leaf_paths.items()
        if Metadata(metadata).keeps(path)
    }
    reserved_names = {name.lower() for name in leaf_names.values()}
    output_names = {}
    for name in leaf_names.values():
        if name.lower() in output_names:
            candidates = (f"{name}{suffix}" for suffix in count(2))
            name = next(
                c
                for c in candidates
                if c.lower() not in reserved_names | output_names.keys()
            )
        output_names[name.lower()] = name
    return indexed_df.select([quote(*leaf) for leaf in leaf_names]).toDF(
        *output_names.values()
    )


def select_paths(df: DataFrame, paths: Sequence[FieldPath]) -> DataFrame:
    """Select each field path as a column with a dot-separated name."""
    names = _validate_names([".".join(path) for path in paths])
    return df.select([quote(*path) for path in paths]).toDF(*names)


def underscored(df: DataFrame) -> DataFrame:
    """Rename ``Account.Name`` to ``Account_Name``, for tools that do not support dots."""
    return df.toDF(*_validate_names([name.replace(".", "_") for name in df.columns]))


def detect_nested_columns(df: DataFrame) -> dict[str, bool]:
    """Return whether each column is a struct. Arrays and maps do not count as nested."""
    return {field.name: isinstance(field.dataType, StructType) for field in df.schema}


def _iter_leaf_paths(schema: StructType, parent_path: FieldPath) -> Iterator[FieldPath]:
    for field in sorted(
        schema, key=lambda field: isinstance(field.dataType, StructType)
    ):
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def _validate_names(names: Sequence[str]) -> Sequence[str]:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several fields would get the same column name: {duplicates}")
    return names
