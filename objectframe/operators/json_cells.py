"""Unpivot flattened JSON to a long format whose columns are unaffected by schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, VariantType

from objectframe.functions.json_values import JSON_TYPE_MAP_SQL
from objectframe.functions.text import string_array_literal


def unpivot_json(wide_df: DataFrame, num_key_cols: int = 1) -> DataFrame:
    """Return one row per non-null cell, keyed by the first ``num_key_cols`` columns.

    Each row has the ``column_name``, the JSON type (``kind``), a ``text_value`` for strings and
    booleans, and a ``number_value`` for numbers and array lengths.
    """
    fields = wide_df.schema.fields[num_key_cols:]
    keys_by_alias = {
        f"_key{i}": name for i, name in enumerate(wide_df.columns[:num_key_cols])
    }
    value_aliases = [f"_value{i}" for i in range(len(fields))]
    cell_exprs = [
        _build_cell_sql(alias, field.dataType)
        for alias, field in zip(value_aliases, fields)
    ]
    cells_sql = ", ".join(cell_exprs or [_build_cell_sql("NULL", StringType())])
    name_expr = string_array_literal(field.name for field in fields)[
        F.col("place")
    ].alias("column_name")
    return (
        wide_df.toDF(*keys_by_alias, *value_aliases)
        .selectExpr(*keys_by_alias, f"posexplode(array({cells_sql})) AS (place, cell)")
        .where("cell IS NOT NULL")
        .select(
            *(F.col(alias).alias(key) for alias, key in keys_by_alias.items()),
            name_expr,
            "cell.*",
        )
    )


def _build_cell_sql(value: str, data_type: DataType) -> str:
    """Build the SQL for one column's cell struct, which is null if the value is null."""
    text_sql = number_sql = "NULL"
    if isinstance(data_type, VariantType):
        type_sql = (
            f"try_element_at({JSON_TYPE_MAP_SQL}, left(schema_of_variant({value}), 3))"
        )
        # Spark may push a variant cast down into the scan, past its guard, so it must not fail.
        text_sql = f"if({type_sql} IN ('string', 'boolean'), try_cast({value} AS string), NULL)"
        length_sql = f"array_size(try_cast({value} AS array<variant>))"
        number_sql = (
            f"if({type_sql} = 'number', try_cast({value} AS double), {length_sql})"
        )
    elif isinstance(data_type, ArrayType):
        type_sql = "'array'"
        number_sql = f"array_size({value})"
    elif isinstance(data_type, NumericType):
        type_sql, number_sql = "'number'", value
    else:
        type_sql = f"'{data_type.typeName()}'"
        text_sql = value
    cell_sql = f"struct({type_sql} AS kind, string({text_sql}) AS text_value, double({number_sql}) AS number_value)"
    return f"if({value} IS NULL, NULL, {cell_sql})"
