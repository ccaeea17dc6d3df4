"""Schema checks on the fields and JSON types of landed records.

All checks pre-aggregate the lines to counts per field and type before the first shuffle, so later
steps scale with the size of the schema. Lines that are not JSON objects are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.functions.json_values import entries, json_type_of
from objectframe.operators.catalog import API_NAME, get_current_fields
from objectframe.operators.flatten import METADATA_FIELD
from objectframe.sources.json_lines import parse_lines
from objectframe.sources.scratch import stage

# Catalog type name prefixes, grouped by expected JSON type.
_FIELD_TYPES_BY_KIND = {
    "number": ("Number", "Currency"),
    "boolean": ("Checkbox",),
    "string": ("Text", "Long Text", "Date", "Picklist"),
}


def count_field_kinds(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the record ``count`` per ``group_cols``, top-level ``field_name`` and JSON ``kind``.

    Null values have a null ``kind``. Records with no fields are counted under a null field name.
    """
    records = parse_lines(lines).where(F.col("record").isNotNull())
    exploded_df = records.select(*group_cols, F.explode_outer(entries(F.col("record"))))
    return exploded_df.groupBy(
        *group_cols,
        F.col("key").alias("field_name"),
        json_type_of(F.col("value")).alias("kind"),
    ).count()


def detect_nested_fields(lines: DataFrame) -> DataFrame:
    """Flag each top-level ``field_name`` as ``is_nested`` if it holds an object in any record."""
    is_nested = F.bool_or(F.col("kind").eqNullSafe("object")).alias("is_nested")
    return (
        count_field_kinds(lines)
        .dropna(subset=["field_name"])
        .groupBy("field_name")
        .agg(is_nested)
    )


def detect_schema_drift(lines: DataFrame, run_col: str = "run_date") -> DataFrame:
    """Return the fields whose JSON types changed since the previous run.

    ``kinds_before`` and ``kinds_after`` are comma-separated lists of types. They are empty if the
    field held only nulls, and null if it was absent from every record in the run.
    """
    types_expr = F.array_join(F.sort_array(F.collect_set("kind")), ",").alias(
        "kinds_after"
    )
    types_by_run = stage(
        count_field_kinds(lines, [run_col])
        .groupBy(run_col, "field_name")
        .agg(types_expr)
    )

    # One row per run, regardless of how many records and fields the run has.
    runs = types_by_run.agg(F.sort_array(F.collect_set(run_col)).alias("runs"))
    next_runs = F.filter("runs", lambda _, index: index > 0)
    run_pairs = (
        runs.select(F.inline(F.arrays_zip("runs", next_runs)))
        .toDF(run_col, "next_run")
        .dropna()
    )

    previous_df = types_by_run.join(run_pairs, run_col).select(
        F.col("next_run").alias(run_col),
        "field_name",
        F.col("kinds_after").alias("kinds_before"),
    )
    current_df = types_by_run.join(
        run_pairs.select(F.col("next_run").alias(run_col)), run_col, "left_semi"
    )
    return previous_df.join(current_df, [run_col, "field_name"], "full").where(
        "field_name IS NOT NULL AND kinds_before IS DISTINCT FROM kinds_after"
    )


def check_catalog_conformance(lines: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compare one object's records with its catalog rows, field by field.

    Undeclared fields have ``in_catalog`` set to false; unused fields have a ``filled_count`` of 0.
    ``mismatch_count`` counts the values whose JSON type does not match the declared ``DataType``.
    """
    declared_fields = get_current_fields(catalog_df).select(
        F.col(API_NAME).alias("field_name"), "DataType", F.lit(True).alias("declared")
    )
    expected_type = F.coalesce(
        *(
            F.when(F.col("DataType").startswith(prefix), json_type)
            for json_type, prefixes in _FIELD_TYPES_BY_KIND.items()
            for prefix in prefixes
        )
    )
    actual_type, count = F.col("kind"), F.col("count")
    return (
        count_field_kinds(lines)
        .join(declared_fields, "field_name", "full")
        .where(F.col("field_name") != METADATA_FIELD)
        .groupBy(
            "field_name", F.col("declared").isNotNull().alias("in_catalog"), "DataType"
        )
        .agg(
            F.sum(F.when(actual_type.isNotNull(), count).otherwise(0)).alias(
                "filled_count"
            ),
            F.sum(F.when(actual_type != expected_type, count).otherwise(0)).alias(
                "mismatch_count"
            ),
        )
    )
