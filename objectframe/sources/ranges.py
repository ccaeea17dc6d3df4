"""Cluster tables by a numeric column so that small key lookups avoid a full scan.

Parquet stores min/max statistics for every row group and page, which lets readers skip those that
cannot match a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import quote

_MAX_RANGES = 128


def clustered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows for writing. Secondary columns spread hot keys across files."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def build_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a range predicate on the integer column ``key_col`` covering its values in ``keys_df``.

    The number of ranges is capped regardless of the key count, so the predicate may also match
    other values. Scans ``keys_df`` twice.
    """
    key = F.col(quote(key_col))
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.width_bucket(
        key.cast("double"), F.lit(min_key), F.lit(max_key), _MAX_RANGES
    )
    bounds = (
        keys_df.where(key.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    predicates = [
        f"{quote(key_col)} >= {low} AND {quote(key_col)} <= {high}"
        for _, low, high in bounds
    ]
    return F.expr(" OR ".join(predicates))
