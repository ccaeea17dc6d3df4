"""Derive object and field metadata from the service's two catalogs.

The object catalog has ``QualifiedApiName``, ``Label`` and ``Version``. The field catalog has
``object_name``, ``ordinal`` (arrival order), ``Id``, ``Label``, ``QualifiedApiName`` and
``DataType``. Either catalog may redeliver an entry with a different label or type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import make_names_unique
from objectframe.functions.text import fold_case
from objectframe.operators.ordering import number_duplicates
from objectframe.operators.reshape import (
    collect_ordered,
    distinct_rows,
    top_n_per_key,
    keep_last,
)

OBJECT = "object_name"
API_NAME = "QualifiedApiName"
NUMBERED_LABEL = "Label_index"

FIELD_SCHEMA = """
    object_name string, ordinal bigint, Id string, Label string, QualifiedApiName string,
    DataType string
"""


def list_objects(objects: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``Api`` name and ``Label``."""
    return distinct_rows(objects, [API_NAME, "Label"]).withColumnRenamed(
        API_NAME, "Api"
    )


def get_current_objects(objects: DataFrame) -> DataFrame:
    """Return each object's highest-version entry, breaking ties by smallest label, nulls last."""
    version_order = (
        [F.desc_nulls_last("Version")] if "Version" in objects.columns else []
    )
    sort_order = [*version_order, F.asc_nulls_last("Label")]
    return top_n_per_key(objects, [API_NAME], sort_order, 1, "_place").drop("_place")


def get_field_parents(objects: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the current entry of each object with fields, or only its name if it has no entry."""
    object_names = fields.select(F.col(OBJECT).alias(API_NAME)).distinct()
    return object_names.join(get_current_objects(objects), API_NAME, "left")


def build_field_catalog(fields: DataFrame) -> DataFrame:
    """Return all catalog rows, numbering each object's duplicate labels in ``Label_index``."""
    projected = fields.select(OBJECT, "ordinal", "Id", "Label", API_NAME, "DataType")
    return _with_numbered_labels(projected).select(
        OBJECT, "ordinal", "Id", "Label", NUMBERED_LABEL, API_NAME, "DataType"
    )


def get_current_fields(fields: DataFrame) -> DataFrame:
    """Return the most recently delivered entry for each field."""
    return keep_last(fields, [OBJECT, API_NAME], ["ordinal"])


def build_label_map(fields: DataFrame) -> DataFrame:
    """Return each field's latest numbered label. Labels are numbered before deduplication."""
    labelled = _with_numbered_labels(
        fields.select(OBJECT, "ordinal", "Label", API_NAME)
    )
    return get_current_fields(labelled).select(OBJECT, API_NAME, NUMBERED_LABEL)


def find_label_collisions(fields: DataFrame) -> DataFrame:
    """Find numbered labels shared by multiple fields of an object, ignoring case."""
    labels = build_label_map(fields).dropna(subset=[NUMBERED_LABEL])
    labels = labels.withColumn("folded_label", fold_case(NUMBERED_LABEL))
    grouped = collect_ordered(
        labels, [OBJECT, "folded_label"], {"api_names": API_NAME}, [API_NAME]
    )
    field_count = F.size("api_names").cast("bigint").alias("field_count")
    return grouped.select(OBJECT, "folded_label", field_count, "api_names").where(
        "field_count > 1"
    )


def apply_labels(df: DataFrame, labels: Mapping[str, str | None]) -> DataFrame:
    """Rename columns to their labels.

    An unlabelled column keeps its API name. A label that collides with an earlier column, ignoring
    case, gets the suffix ``_<API name>``.
    """
    target_names = [labels.get(name) or name for name in df.columns]
    return df.toDF(*make_names_unique(target_names, df.columns))


def relationships(fields: DataFrame) -> DataFrame:
    """Return the lookup fields as ``child``, relationship ``name``, ``field`` and ``parent``.

    The relationship name is ``Owner`` for ``OwnerId`` and ``Site__r`` for ``Site__c``.
    """
    name = F.regexp_replace(
        F.regexp_replace(API_NAME, r"(?<=.)Id\z", ""), r"__c\z", "__r"
    )
    parent = F.regexp_extract("DataType", r"\ALookup\((.+)\)\z", 1)
    candidates = get_current_fields(fields).select(OBJECT, name, API_NAME, parent)
    return candidates.toDF("child", "name", "field", "parent").where("parent != ''")


def build_data_dictionary(objects: DataFrame, fields: DataFrame) -> DataFrame:
    """Build one summary row for each object that appears in either catalog."""
    current_objects = get_current_objects(objects).selectExpr(
        f"{API_NAME} AS Api", "Label", "true AS listed"
    )
    count_exprs = {
        "field_count": F.count("*"),
        "unlabelled_fields": F.count_if(F.col("Label").isNull()),
        "lookup_fields": F.count_if(F.col("DataType").startswith("Lookup(")),
    }
    field_counts = (
        get_current_fields(fields)
        .groupBy(F.col(OBJECT).alias("Api"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return current_objects.join(field_counts, "Api", "full").select(
        "Api",
        "Label",
        F.col("listed").isNotNull().alias("is_listed"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_exprs),
    )


def _with_numbered_labels(fields: DataFrame) -> DataFrame:
    return number_duplicates(fields, "Label", [OBJECT], ["ordinal"], NUMBERED_LABEL)
