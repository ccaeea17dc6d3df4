"""Operators to deduplicate, union, collect and explode rows.

DataFrames are unordered, so order-dependent operations take explicit sort columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType

from objectframe.functions.names import column


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating nulls as equal."""
    return df.select(*map(column, columns)).distinct()


def sort_prefix(keys: Sequence[str]) -> Column:
    """Return a hash column to prepend to ``keys`` when partitioning a window by them.

    Spark sorts on an eight-byte prefix before comparing full rows, and record IDs share a common
    prefix. Leading with a hash of the keys gives the same window partitions and a much faster sort.
    """
    return F.hash(*map(column, keys))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so few rows are shuffled even for a hot key.
    """
    window = Window.partitionBy(sort_prefix(keys), *map(column, keys)).orderBy(
        *order_by
    )
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        column(rank_col) <= n
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row in ascending ``order_by``. Null keys are equal."""
    descending_order = [column(name).desc() for name in order_by]
    return top_n_per_key(df, keys, descending_order, 1, "_place").drop("_place")


def collect_ordered(
    df: DataFrame,
    keys: Sequence[str],
    arrays: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    """Collect aligned arrays per key, in ascending ``order_by`` order.

    ``arrays`` maps each output array name to its source column. Nulls keep their positions.
    Each group becomes one row, so use this for catalogs and other groups that are meant to be
    read in full. For fact objects, apply ``top_n_per_key`` first.
    """
    struct_cols = [
        *order_by,
        *(name for name in arrays.values() if name not in order_by),
    ]
    sorted_items = F.sort_array(F.collect_list(F.struct(*map(column, struct_cols))))
    grouped_df = df.groupBy(*map(column, keys)).agg(sorted_items.alias("_items"))
    array_cols = (
        column("_items", source).alias(name) for name, source in arrays.items()
    )
    return grouped_df.select(*map(column, keys), *array_cols)


def explode_aligned(
    df: DataFrame, elements: Mapping[str, str], position_col: str
) -> DataFrame:
    """Explode parallel arrays into rows; ``elements`` maps each output name to its array column.

    Elements are zipped by position, which is stored (1-based) in ``position_col``. Shorter and null
    arrays are padded with nulls. Rows with no elements are kept with a null position.
    """
    other_cols = [column(name) for name in df.columns if name not in elements.values()]
    array_cols = (
        F.coalesce(column(source), F.array()).alias(name)
        for name, source in elements.items()
    )
    exploded_df = df.select(
        *other_cols, F.posexplode_outer(F.arrays_zip(*array_cols)).alias("_at", "_item")
    )
    return exploded_df.select(
        *other_cols, (F.col("_at") + 1).alias(position_col), "_item.*"
    )


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    Columns are ordered by first appearance and numeric types are widened. A column that is a string
    in one batch and another type in another raises ``TypeError`` up front rather than mid-job.
    """
    if not batches:
        raise ValueError("There are no batches to stack")
    is_string_by_name: dict[str, bool] = {}
    for field in (field for batch in batches for field in batch.schema):
        is_string = isinstance(field.dataType, StringType)
        if (
            field.dataType != NullType()
            and is_string_by_name.setdefault(field.name.lower(), is_string) != is_string
        ):
            raise TypeError(
                f"Column {field.name!r} is text in only some of the batches"
            )
    return _union_balanced(batches)


def union_named(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_batches``, prepending ``label_col`` to identify each row's source batch."""
    return union_batches(
        [
            batch.select(F.lit(label).alias(label_col), "*")
            for label, batch in batches.items()
        ]
    )


def with_null_row_if_empty(df: DataFrame) -> DataFrame:
    """Return the rows of ``df``, or a single all-null row if it is empty. Evaluated lazily."""
    placeholder_df = df.limit(1).agg(F.count("*").alias("found")).where("found = 0")
    return df.unionByName(placeholder_df.drop("found"), allowMissingColumns=True)


def _union_balanced(batches: Sequence[DataFrame]) -> DataFrame:
    """Union as a balanced tree to keep planning time near linear in the number of batches."""
    if len(batches) == 1:
        return batches[0]
    middle = len(batches) // 2
    return _union_balanced(batches[:middle]).unionByName(
        _union_balanced(batches[middle:]), allowMissingColumns=True
    )
