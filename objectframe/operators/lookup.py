"""Look up rows by a set of keys.

Keys are treated as data and never interpolated into queries, so quotes need no escaping. Null keys
never match, and duplicating, reordering or batching keys does not change which rows match.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    StringType,
)

from objectframe.functions.names import column
from objectframe.functions.record_ids import repair_id
from objectframe.functions.text import fold_case, parse_strict_date, parse_integer
from objectframe.operators.joins import Salt, join_to_one
from objectframe.operators.near import one_edit_pairs
from objectframe.operators.ordering import SkewSafeWindow, number_rows
from objectframe.operators.skew import find_hot_keys
from objectframe.sources.scratch import stage

Keys = DataFrame | Iterable

KEY = "key_value"

# Maximum number of keys that the service accepts per request.
KEYS_PER_REQUEST = 300

_MAX_LITERALS = 1000


def lookup(
    df: DataFrame,
    on: Column | str,
    keys: Keys,
    ignore_case: bool = False,
    exclude: bool = False,
    salt: Salt | None = None,
) -> DataFrame:
    """Return the rows whose ``on`` value is in ``keys``, or all other rows if ``exclude`` is set.

    ``keys`` is a single-column DataFrame of any size, applied as a semi join, or a collection such
    as a list or a pandas Series. A small collection becomes a filter pushed down to the scan.

    Keys are cast to the column's type, and a key that cannot be cast losslessly never matches.
    ``ignore_case`` lowercases both sides of a string lookup; whitespace is not trimmed. See
    ``join_to_one`` for ``salt``.
    """
    value = column(on) if isinstance(on, str) else on
    value_type = df.select(value).schema[0].dataType
    can_inline = False
    if not isinstance(keys, DataFrame):
        keys, num_keys = _keys_to_frame(df.sparkSession, keys)
        can_inline = num_keys <= _MAX_LITERALS
    key, value = _normalize_for_comparison(keys, value, value_type, ignore_case)
    keys = keys.select(key.alias(KEY)).dropna()

    if can_inline and isinstance(value_type, (StringType, IntegralType)):
        # Safe to collect: this is the caller's small collection, cast to the column's type.
        is_match = value.isin([row[0] for row in keys.collect()])
        return df.where(value.isNull() | ~is_match if exclude else is_match)
    how = "left_anti" if exclude else "left_semi"
    return join_to_one(df, keys.distinct(), value, KEY, how, salt)


def flag_matching_rows(
    df: DataFrame, value: Column, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for rows that ``lookup`` would match and null otherwise."""
    key, value = _normalize_for_comparison(
        keys, value, df.select(value).schema[0].dataType, False
    )
    distinct_keys = keys.select(key.alias(KEY)).dropna().distinct()
    return join_to_one(
        df, distinct_keys.withColumn(flag_col, F.lit(True)), value, KEY, "left"
    )


def classify_key_matches(
    df: DataFrame, on: str, keys: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the ``entry_count``, ``match_count`` and ``outcome`` for each distinct key.

    The outcome is ``missing``, ``single`` or ``ambiguous`` for zero, one or multiple matching rows.
    """
    match_count = F.col("match_count")
    outcome = (
        F.when(match_count == 0, "missing")
        .when(match_count == 1, "single")
        .otherwise("ambiguous")
    )
    key_counts = _count_key_occurrences(df, on, keys, ignore_case).where(
        "entry_count > 0"
    )
    return key_counts.withColumn("outcome", outcome)


def suggest_fuzzy_matches(
    df: DataFrame, on: str, keys: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """For each unmatched key, return every stored value at edit distance 1 as a ``suggestion``.

    ``match_count`` is the number of rows that the suggestion would match.
    """
    key_counts = stage(_count_key_occurrences(df, on, keys, ignore_case))
    unmatched_keys = key_counts.where("match_count = 0").select(KEY)
    candidates = key_counts.where("match_count > 0").select(
        F.col(KEY).alias("suggestion"), "match_count"
    )
    return one_edit_pairs(unmatched_keys, KEY, candidates, "suggestion")


def match_repaired_keys(df: DataFrame, on: str, keys: DataFrame) -> DataFrame:
    """Return the row for each key that matches the unique ID column ``on`` only after repair."""
    distinct_keys = keys.toDF(KEY).dropna().distinct()
    repaired_keys = distinct_keys.withColumn(on, repair_id(KEY)).where(
        column(on) != F.col(KEY)
    )
    unmatched_keys = join_to_one(
        repaired_keys, df.select(column(on)), KEY, on, "left_anti"
    )
    return join_to_one(
        unmatched_keys, df, on, on, salt=Salt(find_hot_keys(repaired_keys, column(on)))
    )


def batch_keys(
    df: DataFrame,
    key_col: str,
    position_col: str,
    size: int = KEYS_PER_REQUEST,
    ignore_case: bool = False,
) -> DataFrame:
    """Deduplicate non-null keys and assign a 1-based ``batch_no``, ordered by last position."""
    if size < 1:
        raise ValueError("A batch must hold at least one key")
    normalized_key = fold_case(column(key_col)) if ignore_case else column(key_col)
    distinct_keys = (
        df.where(column(key_col).isNotNull())
        .groupBy(normalized_key.alias(key_col))
        .agg(F.max(column(position_col)).alias(position_col))
    )
    numbered_df = number_rows(distinct_keys, [column(position_col)], "batch_no")
    return numbered_df.withColumn(
        "batch_no", F.expr(f"(batch_no - 1) div {size:d} + 1")
    )


def lookup_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: tuple[Column, Column],
    times: tuple[str, str],
    tie_breaker: str,
    fields: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the latest matching right row as of each left row's time, in the struct column ``name``.

    ``keys`` and ``times`` are (left, right) pairs. Ties on time are resolved by the greatest
    ``tie_breaker``. Left rows with a null key, a null time or no match get null.

    Both sides are unioned into one timeline per key and the latest right row is forward-filled,
    so a key that is frequent on both sides does not cause a join explosion.
    """
    left_events = left_df.select(
        keys[0].alias("key"),
        column(times[0]).alias("time"),
        F.lit(True).alias("is_entry"),
        F.struct("*").alias("entry"),
    )
    right_events = right_df.select(
        keys[1].alias("key"),
        column(times[1]).alias("time"),
        F.lit(False).alias("is_entry"),
        column(tie_breaker).alias("tie_breaker"),
        F.struct(*map(column, fields)).alias("record"),
    ).dropna(subset=["key", "time"])
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    window = SkewSafeWindow.of(timeline, ["key"], ["time", "is_entry", "tie_breaker"])
    filled_df = window.previous(F.col("record"), "newest").frame()
    return filled_df.where("is_entry").select("entry.*", F.col("newest").alias(name))


def _count_key_occurrences(
    df: DataFrame, on: str, keys: DataFrame, ignore_case: bool
) -> DataFrame:
    """Count occurrences of each non-null value on each side, using one pre-aggregated shuffle."""
    value_type = df.select(column(on)).schema[0].dataType
    key, value = _normalize_for_comparison(keys, column(on), value_type, ignore_case)
    return (
        df.select(value.alias(KEY), F.lit(False).alias("is_entry"))
        .union(keys.select(key, F.lit(True)))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count_if("is_entry").alias("entry_count"),
            F.count_if(~F.col("is_entry")).alias("match_count"),
        )
    )


def _normalize_for_comparison(
    keys: DataFrame, value: Column, value_type: DataType, ignore_case: bool
) -> tuple[Column, Column]:
    """Return the single column of ``keys`` and the stored ``value``, normalized for comparison."""
    if len(keys.columns) != 1:
        raise ValueError(f"Keys must have exactly one column, not {keys.columns}")
    key = _cast_lossless(column(keys.columns[0]), keys.schema[0].dataType, value_type)
    if ignore_case and isinstance(value_type, StringType):
        return fold_case(key), fold_case(value)
    return key, value


def _cast_lossless(key: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``key`` to ``target_type``, returning null where the cast would change its value."""
    if source_type in (target_type, NullType()):
        return key.cast(target_type)
    if not isinstance(source_type, StringType):
        converted = key.try_cast(target_type)
        return F.when(converted.try_cast(source_type) == key, converted)
    if isinstance(target_type, IntegralType):
        return parse_integer(key).try_cast(target_type)
    if isinstance(target_type, DecimalType):
        max_scale_type = DecimalType(38, 38 - target_type.precision + target_type.scale)
        return _cast_lossless(key.try_cast(max_scale_type), max_scale_type, target_type)
    return (
        parse_strict_date(F.trim(key))
        if isinstance(target_type, DateType)
        else key.try_cast(target_type)
    )


def _keys_to_frame(spark: SparkSession, keys: Iterable) -> tuple[DataFrame, int]:
    """Return a DataFrame of the non-null keys and their count. Mixed-type keys become strings."""
    if isinstance(keys, (str, bytes, pd.DataFrame)):
        raise TypeError("Keys must be a Spark DataFrame or a flat collection of values")
    values = [key for key in keys if not pd.isna(key)]
    try:
        array = pa.array(values, type=None if values else pa.string())
    except (pa.ArrowInvalid, pa.ArrowTypeError, OverflowError):
        normalized = (
            int(v) if isinstance(v, float) and v.is_integer() else v for v in values
        )
        array = pa.array([str(value) for value in normalized])
    is_naive_timestamp = pa.types.is_timestamp(array.type) and array.type.tz is None
    schema = f"{KEY} timestamp_ntz" if is_naive_timestamp else None
    return spark.createDataFrame(pa.table({KEY: array}), schema), len(values)
