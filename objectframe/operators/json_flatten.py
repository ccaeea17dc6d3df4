"""Flatten JSON records that have no declared schema.

The first pass scans all records to infer the field paths and their types. Only that schema-sized
list is collected to the driver. A second pass projects the columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from objectframe.functions.json_values import entries, json_type_of, parse_json_object
from objectframe.functions.names import FieldPath, column
from objectframe.operators.flatten import METADATA_FIELD, Metadata
from objectframe.sources.scratch import stage

_INITIAL_DEPTH = 4

# A column gets the first type compatible with all types observed at its path, or else variant.
# HUGE is an integer outside the range that a double represents exactly.
_COLUMN_TYPES = {
    StringType(): {"STRING"},
    BooleanType(): {"BOOLEAN"},
    LongType(): {"BIGINT", "HUGE"},
    DoubleType(): {"BIGINT", "DEC", "DOU"},
    ArrayType(StringType()): {"ARRAY<VOID>", "ARRAY<STRING>"},
    ArrayType(BooleanType()): {"ARRAY<VOID>", "ARRAY<BOOLEAN>"},
    ArrayType(LongType()): {"ARRAY<VOID>", "ARRAY<BIGINT>"},
}


@dataclass(frozen=True)
class JsonLayout:
    """The inferred output columns and the paths that hold an object in at least one record."""

    columns: Mapping[FieldPath, DataType]
    objects: frozenset[FieldPath]

    @classmethod
    def from_types(
        cls, types_by_path: Mapping[FieldPath, set[str]], metadata: Metadata
    ) -> JsonLayout:
        """Build a layout from the observed types. Fields sort by name, with nested fields last."""
        object_paths = {
            path[:end] for path in types_by_path for end in range(1, len(path))
        }
        object_paths |= {
            path for path, types in types_by_path.items() if "OBJ" in types
        }
        columns = {}
        for path in sorted(types_by_path, key=lambda path: (path[:-1], path[-1])):
            value_types = types_by_path[path] - {"OBJ", "VOI"}
            if metadata.keeps(path) and (value_types or path not in object_paths):
                compatible_types = (
                    dtype
                    for dtype, accepted in _COLUMN_TYPES.items()
                    if value_types <= accepted
                )
                columns[path] = next(compatible_types, VariantType())
        return cls(columns, frozenset(object_paths))


def infer_layout(
    df: DataFrame, variant_col: str, metadata: Metadata = Metadata.DROP
) -> JsonLayout:
    """Infer the layout of ``variant_col`` from all rows, covering paths of any depth."""
    depth = _INITIAL_DEPTH
    while True:
        types_by_path: dict[FieldPath, set[str]] = defaultdict(set)
        for path, type_name in _infer_path_types(
            df, variant_col, depth, metadata
        ).collect():
            types_by_path[tuple(path)].add(type_name)
        unexpanded_paths = (
            path
            for path in types_by_path
            if len(path) == depth and "OBJ" in types_by_path[path]
        )
        if not any(map(metadata.keeps, unexpanded_paths)):
            return JsonLayout.from_types(types_by_path, metadata)
        depth *= 2


def flatten_variant(
    df: DataFrame,
    variant_col: str,
    metadata: Metadata | str = Metadata.DROP,
    prefix: str = "",
) -> DataFrame:
    """Replace ``variant_col`` with one dot-separated column per path that ``metadata`` keeps.

    Arrays are not exploded. A mixed-type field stays a variant to avoid data loss, and a path that
    holds objects also gets a column if it ever holds a non-object value. The new column names start
    with ``prefix``.
    """
    layout = infer_layout(df, variant_col, Metadata(metadata))
    passthrough_cols = [name for name in df.columns if name != variant_col]

    # A bare cast would be pushed into a Parquet scan, whose config expands keys such as "${name}".
    df = df.withColumn(
        variant_col, F.coalesce(column(variant_col), F.parse_json(F.lit("null")))
    )

    # Keys may contain any character or differ only in case, so use temporary aliases until the end.
    aliases: dict[FieldPath, str] = {(): variant_col}
    children: dict[FieldPath, list[FieldPath]] = defaultdict(list)
    for path in (
        path[:end] for path in layout.columns for end in range(1, len(path) + 1)
    ):
        if path not in aliases:
            aliases[path] = f"_value{len(aliases)}"
            children[path[:-1]].append(path)

    def extract_fields(parent: FieldPath) -> Column:
        source_schema = StructType()
        aliased_schema = StructType()
        for path in children[parent]:
            data_type = (
                VariantType() if path in layout.objects else layout.columns[path]
            )
            source_schema.add(path[-1], data_type)
            aliased_schema.add(aliases[path], data_type)
        return column(aliases[parent]).try_cast(source_schema).cast(aliased_schema)

    for level, parents in groupby(sorted(children, key=len), key=len):
        struct_cols = {
            f"_fields{level}_{i}": extract_fields(parent)
            for i, parent in enumerate(parents)
        }
        df = df.withColumns(struct_cols).select(
            "*", *(f"{name}.*" for name in struct_cols)
        )

    def extract_leaf(path: FieldPath, data_type: DataType) -> Column | str:
        if path not in layout.objects and data_type != VariantType():
            return aliases[path]
        value = F.col(aliases[path])
        return F.when(json_type_of(value) != "object", value.try_cast(data_type))

    flat_df = df.select(
        [*map(column, passthrough_cols), *starmap(extract_leaf, layout.columns.items())]
    )
    return flat_df.toDF(
        *passthrough_cols, *(prefix + ".".join(path) for path in layout.columns)
    )


def flatten_json(
    df: DataFrame, json_col: str, metadata: Metadata | str = Metadata.DROP
) -> DataFrame:
    """Flatten the records in a JSON string column, skipping rows that are not JSON objects.

    The JSON is parsed once, into a staged table that both passes read.
    """
    parsed_df = df.withColumn(json_col, parse_json_object(column(json_col)))
    return flatten_variant(
        stage(parsed_df.where(column(json_col).isNotNull())), json_col, metadata
    )


def flatten_json_fields(df: DataFrame, json_cols: Sequence[str]) -> DataFrame:
    """Flatten JSON string columns that hold nested records into ``column.path`` columns.

    All rows are preserved. Leaf columns are null where the string is not a JSON object.
    """
    for json_col in json_cols:
        parsed_df = df.withColumn(json_col, parse_json_object(column(json_col)))
        df = flatten_variant(parsed_df, json_col, prefix=f"{json_col}.")
    return df


def _infer_path_types(
    df: DataFrame, variant_col: str, depth: int, metadata: Metadata
) -> DataFrame:
    """Find distinct (path, type) pairs up to ``depth`` in one scan. Dropped metadata is not expanded."""
    keys = [f"key{level}" for level in range(depth)]
    value = F.col("value")
    nodes = df.select(F.explode(entries(column(variant_col))).alias(keys[0], "value"))
    for level, (parent_key, key) in enumerate(zip(keys, keys[1:])):
        child_entries = entries(value)
        if not metadata.keeps((*keys[:level], METADATA_FIELD)):
            child_entries = F.when(F.col(parent_key) != METADATA_FIELD, child_entries)
        nodes = nodes.select("*", F.explode_outer(child_entries).alias(key, "inner"))
        nodes = nodes.withColumn("value", F.coalesce("inner", "value")).drop("inner")

    # Type names not in _COLUMN_TYPES can list every nested field, so truncate them to a prefix.
    type_name = F.col("type")
    is_large_integer = (type_name == "BIGINT") & (
        F.abs(value.try_cast("double")) >= 2**53
    )
    short_name = (
        F.when(is_large_integer, "HUGE")
        .when(type_name.isin(sorted(set().union(*_COLUMN_TYPES.values()))), type_name)
        .otherwise(type_name.substr(1, 3))
    )
    return (
        nodes.withColumn("type", F.schema_of_variant(value))
        .select(*keys, short_name.alias("type"))
        .distinct()
        .select(F.array_compact(F.array(*keys)).alias("path"), "type")
    )
