"""Strict JSON parsing and casting, evaluated entirely in the JVM.

A *raw* value is a variant. Unlike a typed column, it preserves the JSON type and distinguishes an
explicit null from a missing field. ``cast_strict`` converts raw values to typed columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Randomized per process to avoid collisions with input data.
_END_SENTINEL = f"end{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}

# Maps the first three letters of a schema_of_variant result to the JSON type.
JSON_TYPE_MAP_SQL = """map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean',
                   'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"""


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def raw_record_schema(field_names: Iterable[str]) -> StructType:
    """Build a schema with one variant field per name."""
    return StructType([StructField(name, VariantType()) for name in field_names])


def to_raw_type(data_type: DataType) -> DataType:
    """Replace every non-struct type in ``data_type`` with variant, preserving nested structs."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_raw_type(f.dataType)) for f in data_type]
        )
    return VariantType()


def parse_json_object(text: Column | str, schema: StructType | None = None) -> Column:
    """Parse a string containing exactly one valid JSON object; return null for anything else.

    Returns a variant or, if ``schema`` is given, a struct of only those fields, which is faster.
    Values that do not match their field's type become null, except that string fields accept any
    JSON value as text.

    Spark stops parsing after the first value, so it would accept two concatenated records and
    silently drop the second. To detect this, the input is wrapped in an array and accepted only
    if the next element is the end sentinel.

    The result is a single-row generator and must be a top-level ``select`` expression. This stops
    the optimizer from inlining the parse into every filter and column that references it.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"' + _END_SENTINEL + '":true}]}')
    )
    sentinel_schema = raw_record_schema([_END_SENTINEL])

    def parse(item_type: DataType) -> Column:
        wrapper_schema = (
            StructType().add("items", ArrayType(item_type)).add("corrupt", StringType())
        )
        return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        record = F.get(items, 0)
        sentinel = F.get(items, 1)
        is_single_object = F.size(items) == 2
        if schema is None:
            is_single_object &= record.try_cast(raw_record_schema([])).isNotNull()
            sentinel = sentinel.try_cast(sentinel_schema)
        else:
            record = record.dropFields(f"`{_END_SENTINEL}`")
        # Spark also flags type mismatches as corrupt, so recheck with the sentinel-only schema.
        is_valid = (
            parsed["corrupt"].isNull() | parse(sentinel_schema)["corrupt"].isNull()
        )
        return F.when(
            is_single_object & sentinel[_END_SENTINEL].isNotNull() & is_valid, record
        )

    item_type = (
        VariantType() if schema is None else StructType([*schema, *sentinel_schema])
    )
    return F.explode(F.transform(F.array(parse(item_type)), unwrap))


def entries(value: Column) -> Column:
    """Cast a variant object to ``map<string, variant>``, returning null for non-objects."""
    return value.try_cast("map<string, variant>")


def json_type_of(value: Column) -> Column:
    """Return a variant's JSON type, or null if the value is null or missing.

    The type is one of ``array``, ``boolean``, ``number``, ``object`` or ``string``.
    """
    return F.try_element_at(
        F.expr(JSON_TYPE_MAP_SQL), F.schema_of_variant(value).substr(1, 3)
    )


def cast_strict(value: Column, data_type: DataType) -> Column:
    """Cast from ``to_raw_type(data_type)`` to ``data_type``; return null on a JSON type mismatch.

    Strings are not coerced to numbers, numbers to strings, or fractional values to integers. An
    array becomes null if any element has the wrong type.
    """
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StructType):
        return F.when(value.isNotNull(), F.struct(*cast_fields(value, data_type)))
    if isinstance(data_type, MapType):
        return F.transform_values(
            entries(value), lambda _, raw: _cast_element(raw, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return _cast_array(value, data_type.elementType)
    if isinstance(data_type, NumericType):
        matches_type = json_type_of(value) == "number"
        if isinstance(data_type, IntegralType):
            matches_type &= value.try_cast("double") % 1 == 0
    else:
        expected_type = "BOOLEAN" if isinstance(data_type, BooleanType) else "STRING"
        matches_type = F.schema_of_variant(value) == expected_type
    return F.when(matches_type, value.try_cast(data_type))


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast a ``to_raw_type(schema)`` struct to one typed, aliased column per schema field."""
    return [
        cast_strict(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _cast_array(value: Column, element_type: DataType) -> Column:
    if element_type == StringType():
        matches_type = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
        return F.when(matches_type, value.try_cast("array<string>"))
    items = value.try_cast("array<variant>")
    matches_type = F.forall(
        items,
        lambda raw: F.is_variant_null(raw)
        | _cast_element(raw, element_type).isNotNull(),
    )
    return F.when(
        matches_type, F.transform(items, lambda raw: _cast_element(raw, element_type))
    )


def _cast_element(raw: Column, data_type: DataType) -> Column:
    return cast_strict(raw.try_cast(to_raw_type(data_type)), data_type)
