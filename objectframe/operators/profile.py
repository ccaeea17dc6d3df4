"""Exact profiling statistics for an object's fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from objectframe.functions.names import column
from objectframe.functions.text import string_array_literal


def profile_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile string columns: null and distinct counts, maximum length and most frequent value.

    All columns share one scan and one large shuffle of per-value counts. Frequency ties resolve to
    the smallest value. Returns one row per column, even if the input is empty.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    values_df = df.select(
        F.posexplode(F.array(*map(column, columns))).alias("place", "value")
    )
    counts_df = values_df.groupBy("place", "value").count()
    placeholder_df = df.sparkSession.range(len(columns), numPartitions=1)
    counts_df = counts_df.union(
        placeholder_df.selectExpr("int(id)", "string(NULL)", "0L")
    )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    profile_df = counts_df.groupBy("place").agg(
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        F.sum(F.when(value.isNotNull(), count).otherwise(0)).alias("filled_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
    )
    column_name = string_array_literal(columns)[F.col("place")].alias("column_name")
    return profile_df.select(column_name, "*").drop("place")


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the total ``row_count`` and non-null ``filled_count`` for each ``column_name``."""
    aliases = _positional_aliases(df)
    count_exprs = ", ".join(f"count({alias})" for alias in aliases)
    totals_df = df.toDF(*aliases).selectExpr(
        "count(*) AS row_count",
        f"CAST(array({count_exprs}) AS array<bigint>) AS counts",
    )
    column_name = string_array_literal(df.columns)[F.col("place")].alias("column_name")
    per_column_df = totals_df.select(
        "row_count", F.posexplode("counts").alias("place", "filled_count")
    )
    return per_column_df.select(column_name, "row_count", "filled_count")


def summarize_table(df: DataFrame, id_col: str = "Id") -> DataFrame:
    """Return one row: ``row_count``, distinct ``id_count``, ``column_count`` and ``null_cells``."""
    aliases = _positional_aliases(df)
    null_checks = ", ".join(f"{alias} IS NULL" for alias in aliases)
    null_counts_df = df.toDF(*aliases).selectExpr(
        f"{aliases[df.columns.index(id_col)]} AS id",
        f"size(array_remove(array({null_checks}), false)) AS nulls",
    )
    return null_counts_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_cells"),
    )


def _positional_aliases(df: DataFrame) -> list[str]:
    """Return SQL-safe aliases, since column names may need quoting or differ only in case."""
    return [f"c{index}" for index in range(len(df.columns))]
