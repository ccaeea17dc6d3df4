"""Skew detection: find the hot keys that would overload a single task.

These checks only choose between equivalent plans, so an inaccurate estimate or sample can hurt
performance but never changes the result.
"""

from __future__ import annotations

import re
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.session import get_shuffle_partitions
from objectframe.sources.scratch import stage

HOT_KEY = "_hot_key"
NUM_SPLITS = "_pieces"
SALT_SEED = "_spread"

_SAMPLE_ONE_IN = 50
_MIN_SAMPLED_ROWS = 8
_SPLITS_PER_PARTITION = 4

# Plan operators whose output rows each derive from exactly one row of their first child.
_PASSTHROUGH_OPERATORS = ("Project", "Filter", "Generate", "Join")

# Plan operators and functions whose results depend on input row order.
_NONDETERMINISTIC_PATTERN = re.compile(
    r"^[ :+-]*(?:GlobalLimit|Offset|Sample|Tail)\b|\b(?:monotonically_increasing_id|randn?|uuid)\(",
    re.MULTILINE,
)


def fits_broadcast(df: DataFrame) -> bool:
    """Check if Spark's size estimate is within the session's broadcast threshold. Reads no rows."""
    return _estimate_size_bytes(_get_optimized_plan(df)) <= _get_broadcast_threshold(df)


def is_small(df: DataFrame) -> bool:
    """Check if the combined sources of ``df`` are within the broadcast threshold. Reads no rows.

    Unlike the DataFrame's own size estimate, this is not distorted by projections or joins.
    """
    leaves = _get_optimized_plan(df).collectLeaves()
    return sum(
        _estimate_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    ) <= _get_broadcast_threshold(df)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a large DataFrame for reuse. Small ones are cheaper to recompute."""
    return df if is_small(df) else stage(df)


def find_hot_keys(
    df: DataFrame, *keys: Column, draw: Column | None = None
) -> DataFrame | None:
    """Return the skewed values of ``keys`` and the number of splits each one needs.

    The result is lazy, and a single scan covers all ``keys``, which must have the same type.
    Returns None for a small DataFrame, which needs no splitting.

    The target split size is a quarter of the average row count per shuffle partition, and a value
    is hot if it needs more than one split. Each key thus has fewer than four hot values per shuffle
    partition regardless of input size, so the result is safe to broadcast. Null counts as a value.

    Both sides of a join use the result, so it must be deterministic. Rows are therefore sampled by
    ``draw``, a hash that varies per row, falling back to their file position. If neither is
    available, all rows are counted. Returns None for a nondeterministic DataFrame, such as one
    with a limit.
    """
    if is_small(df) or not _is_deterministic(df):
        return None
    exploded_keys = F.posexplode(F.array(*keys)).alias("which", HOT_KEY)
    min_split_size = _MIN_SAMPLED_ROWS * _SAMPLE_ONE_IN
    draw = _file_position_hash(df) if draw is None else draw
    if draw is not None:
        df = df.withColumn(SALT_SEED, draw).where(
            F.pmod(SALT_SEED, F.lit(_SAMPLE_ONE_IN)) == 0
        )
        min_split_size = _MIN_SAMPLED_ROWS
    counts_df = df.select(exploded_keys).groupBy("which", HOT_KEY).count()
    total_splits = (
        get_shuffle_partitions(df.sparkSession) * _SPLITS_PER_PARTITION * len(keys)
    )
    split_size = counts_df.agg(
        F.greatest(F.sum("count") / total_splits, F.lit(min_split_size))
    ).scalar()
    splits_df = counts_df.select(
        HOT_KEY, F.ceil(F.col("count") / split_size).alias(NUM_SPLITS)
    )
    hot_keys = splits_df.where(F.col(NUM_SPLITS) > 1)
    return (
        hot_keys
        if len(keys) == 1
        else hot_keys.groupBy(HOT_KEY).agg(F.max(NUM_SPLITS).alias(NUM_SPLITS))
    )


def collect_hot_keys(df: DataFrame, key: Column) -> DataFrame | None:
    """Evaluate ``find_hot_keys`` eagerly, for plans that depend on whether any hot keys exist."""
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None or not (arrow_table := hot_keys.toArrow()).num_rows:
        return None
    return df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)


def split_by_hot_keys(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """Lazily split ``df`` into rows that are safe to shuffle by ``key`` and rows with hot keys.

    Each output rescans ``df``. If hot key detection is skipped, all rows are treated as hot.
    """
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return df.where(F.lit(False)), df
    hot_keys = F.broadcast(hot_keys)
    is_hot = key.eqNullSafe(F.col(HOT_KEY))
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )


def with_salt_seed(df: DataFrame) -> DataFrame:
    """Add a salt seed that varies across duplicate rows and is stable across task retries.

    Prefers the row's position in its Parquet file, which does not block predicate pushdown. Falls
    back to the partition ID if the position is unavailable.
    """
    position_hash = _file_position_hash(df)
    return df.withColumn(
        SALT_SEED, F.spark_partition_id() if position_hash is None else position_hash
    )


def _is_deterministic(df: DataFrame) -> bool:
    return not _NONDETERMINISTIC_PATTERN.search(
        df._jdf.queryExecution().analyzed().toString()
    )


def _file_position_hash(df: DataFrame) -> Column | None:
    """Hash each row's Parquet file position, or return None if it has no single source row."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _PASSTHROUGH_OPERATORS:
        node = node.children().head()
    if node.nodeName() == "LogicalRelation":
        with suppress(AnalysisException):
            metadata = df.metadataColumn("_metadata")
            if "row_index" in df.select(metadata).schema[0].dataType.names:
                return F.hash(metadata["file_size"], metadata["row_index"])
    return None


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_size_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
