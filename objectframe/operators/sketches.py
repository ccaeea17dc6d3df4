"""Approximate aggregations that shuffle fixed-size sketches instead of an object's rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from objectframe.functions.names import column

# Log2 of the HLL and Theta sketch sizes, for standard errors of about 0.8% and 0.55%.
_COUNT_PRECISION = 14
_SET_PRECISION = 15

# KLL sketch size, for a normalized rank error below 0.04% at 99% confidence.
_QUANTILE_SIZE = 8192

_MERGE_GROUPS = 256


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Estimate the number of distinct non-null values per ``column_name`` and string ``period``.

    The ``all`` period covers every row, including those with a null period. It is computed by
    merging the per-period sketches, so the input is scanned only once.
    """
    # Hash the values first because the HLL sketch ignores empty strings.
    hashes = (
        F.when(column(name).isNotNull(), F.xxhash64(column(name))) for name in columns
    )
    sketches = (
        F.hll_sketch_agg(value, _COUNT_PRECISION).alias(name)
        for name, value in zip(columns, hashes)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(column(name))).alias(name)
        for name in columns
    )
    per_period_df = _group_for_partial_merge(df, period.alias("period")).agg(*sketches)
    periods = F.explode(F.array_compact(F.array("period", F.lit("all"))))
    placeholder_df = df.sparkSession.sql("SELECT 'all' AS period")
    return (
        per_period_df.withColumn("period", periods)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(*estimates)
        .unpivot(
            "period", list(map(column, columns)), "column_name", "distinct_estimate"
        )
        .select("column_name", "period", "distinct_estimate")
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of a numeric column for each non-null ``group_col`` value.

    Each estimate is a value that occurs in the group. The returned ``value_count`` is exact.
    """
    is_integral = isinstance(df.schema[value_col].dataType, IntegralType)
    sql_type = "bigint" if is_integral else "double"
    values_df = df.select(
        column(group_col), column(value_col).cast(sql_type).alias("_value")
    )
    values_df = values_df.where(
        column(group_col).isNotNull() & F.col("_value").isNotNull()
    )
    sketches_df = (
        _group_for_partial_merge(values_df, column(group_col))
        .agg(F.expr(f"kll_sketch_agg_{sql_type}(_value, {_QUANTILE_SIZE}) AS sketch"))
        .groupBy(column(group_col))
        .agg(F.expr(f"kll_merge_agg_{sql_type}(sketch, {_QUANTILE_SIZE}) AS sketch"))
    )
    estimates = (
        F.expr(f"kll_sketch_get_quantile_{sql_type}(sketch, double({quantile}))").alias(
            name
        )
        for name, quantile in quantiles.items()
    )
    value_count = F.expr(f"kll_sketch_get_n_{sql_type}(sketch) AS value_count")
    return sketches_df.select(column(group_col), value_count, *estimates)


def find_frequent_keys(df: DataFrame, key_col: str, min_support: float) -> DataFrame:
    """Find keys that account for at least a ``min_support`` fraction of rows with a non-null key.

    The first scan finds candidates using ``2 / min_support`` counters, with no false negatives.
    The second counts each candidate and puts all other keys in one bucket, so the returned
    ``row_count`` and ``total_rows`` are exact.
    """
    keys_df = df.select(column(key_col).alias("key")).dropna()
    candidates_df = keys_df.freqItems(["key"], min_support / 2).select(
        F.explode("key_freqItems").alias("hot")
    )
    counts_df = (
        keys_df.join(F.broadcast(candidates_df), F.col("key") == F.col("hot"), "left")
        .groupBy("hot")
        .agg(F.count("*").alias("row_count"))
        .agg(
            F.collect_list(F.struct("hot", "row_count")).alias("counts"),
            F.sum("row_count").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
    )
    is_frequent = F.col("hot").isNotNull() & (
        F.col("row_count") / F.col("total_rows") >= min_support
    )
    return counts_df.where(is_frequent).withColumnRenamed("hot", key_col)


def estimate_overlap(keys_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Estimate distinct non-null counts for two single-column DataFrames and their intersection.

    Returns one row with ``key_estimate``, ``value_estimate`` and ``shared_estimate``.
    """
    sides = ("key", "value")
    hashed_dfs = [
        df.toDF(side)
        .dropna()
        .select(F.xxhash64(F.col(side).cast("string")).alias(side))
        for side, df in zip(sides, (keys_df, values_df))
    ]
    sketches_df = (
        _group_for_partial_merge(
            hashed_dfs[0].unionByName(hashed_dfs[1], allowMissingColumns=True)
        )
        .agg(*(F.theta_sketch_agg(side, _SET_PRECISION).alias(side) for side in sides))
        .agg(*(F.theta_union_agg(side, _SET_PRECISION).alias(side) for side in sides))
    )
    cardinalities = [F.theta_sketch_estimate(side) for side in sides]
    overlap = F.least(
        F.theta_sketch_estimate(F.theta_intersection(*sides)), *cardinalities
    )
    return sketches_df.select(*cardinalities, overlap).toDF(
        "key_estimate", "value_estimate", "shared_estimate"
    )


def _group_for_partial_merge(df: DataFrame, *keys: Column) -> GroupedData:
    """Group for a partial aggregation so that no task has to merge every partition's sketch."""
    salted_df = df.withColumn("_merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    return salted_df.groupBy(*keys, "_merge_group")
