"""Row numbering and window operations that avoid sending a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.functions.text import append_occurrence_suffix
from objectframe.operators.reshape import sort_prefix
from objectframe.operators.skew import HOT_KEY, collect_hot_keys, is_small
from objectframe.session import get_shuffle_partitions
from objectframe.sources.scratch import checkpoint_partitions

_PREFIX = "_prefix"
_SLICE = "_slice"
_UNSPLIT = -1
_CARRY = "_carry"

# monotonically_increasing_id stores a row counter in this many low bits, below the partition ID.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort the DataFrame globally and add consecutive row numbers starting at 1.

    Rows are numbered within each range partition, then offset by the row counts of the preceding
    partitions. Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    checkpointed_df = checkpoint_partitions(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(column(name), _ROW_BITS).cast("int")
    sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return checkpointed_df.withColumn(
        name, offset + column(name).bitwiseAND(2**_ROW_BITS - 1)
    )


@dataclass(frozen=True)
class SkewSafeWindow:
    """Ordered window operations that tolerate heavily skewed groups.

    A standard window processes each group in one task. This class first range-partitions hot
    groups into slices by the sort key. Windows run per slice, and values from preceding slices are
    carried over through a summary with one row per slice. Like the set of hot keys, that summary
    is bounded by the number of shuffle partitions.

    Nulls form their own group and sort first. The order of tied rows is not guaranteed.
    """

    rows: DataFrame
    groups: Sequence[str]
    order_by: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groups: Sequence[str],
        order_by: Sequence[str],
        drop_copies: bool = False,
    ) -> SkewSafeWindow:
        """Build a window over ``df``. Large inputs are read repeatedly, so stage expensive ones.

        ``drop_copies`` keeps one row per group and sort key, and requires tied rows to be exact
        duplicates. Deduplication shares its shuffle and sort with subsequent operations.
        """
        group_key = F.struct(*map(column, groups))
        hot_keys = collect_hot_keys(df, group_key)
        if hot_keys is not None:
            hot_keys = F.broadcast(hot_keys)
            is_hot = group_key == F.col(HOT_KEY)
            unsplit_df = df.join(hot_keys, is_hot, "left_anti").withColumn(
                _SLICE, F.lit(_UNSPLIT)
            )
            skewed_df = df.join(hot_keys, is_hot, "left_semi")
            sort_cols = [column(name) for name in (*groups, *order_by)]
            sliced_df = _range_partition(
                skewed_df.distinct() if drop_copies else skewed_df, sort_cols
            )
            sliced_df = sliced_df.withColumn(_SLICE, F.spark_partition_id())
            df = unsplit_df.unionByName(checkpoint_partitions(sliced_df))
        df = df.withColumn(_PREFIX, sort_prefix(groups))
        window = cls(df, groups, order_by, is_sliced=hot_keys is not None)
        return window._without_ties() if drop_copies else window

    def number(self, name: str) -> SkewSafeWindow:
        """Add a 1-based row number within each group."""
        row_number = F.row_number().over(self._window()).cast("bigint")
        if not self.is_sliced:
            return replace(self, rows=self.rows.withColumn(name, row_number))
        df = self._with_carry(F.count("*"), F.sum(_CARRY))
        row_number += F.coalesce(F.col(_CARRY), F.lit(0))
        return replace(self, rows=df.withColumn(name, row_number).drop(_CARRY))

    def previous(self, value: Column, name: str) -> SkewSafeWindow:
        """Add the last non-null ``value`` from the preceding rows in the group."""
        return self._nearest(value, name, backwards=False)

    def following(self, value: Column, name: str) -> SkewSafeWindow:
        """Add the first non-null ``value`` from the following rows in the group."""
        return self._nearest(value, name, backwards=True)

    def where(self, condition: Column) -> SkewSafeWindow:
        """Filter rows by ``condition``. Slices remain valid for subsequent operations."""
        return replace(self, rows=self.rows.where(condition))

    def frame(self) -> DataFrame:
        """Return the resulting DataFrame without the internal helper columns."""
        return self.rows.drop(_PREFIX, _SLICE)

    def _without_ties(self) -> SkewSafeWindow:
        is_first = F.rank().over(self._window()) == F.row_number().over(self._window())
        df = (
            self.rows.withColumn("_is_first", is_first)
            .where("_is_first")
            .drop("_is_first")
        )
        return replace(self, rows=df)

    def _nearest(self, value: Column, name: str, backwards: bool) -> SkewSafeWindow:
        nearest = F.last(value, ignorenulls=True).over(_before(self._window(backwards)))
        if not self.is_sliced:
            return replace(self, rows=self.rows.withColumn(name, nearest))
        sort_key = F.when(value.isNotNull(), F.struct(*map(column, self.order_by)))
        boundary_value = (
            F.min_by(value, sort_key) if backwards else F.max_by(value, sort_key)
        )
        df = self._with_carry(
            boundary_value, F.last(_CARRY, ignorenulls=True), backwards
        )
        return replace(
            self, rows=df.withColumn(name, F.coalesce(nearest, _CARRY)).drop(_CARRY)
        )

    def _window(self, backwards: bool = False) -> WindowSpec:
        partition_cols = [*self.groups, _SLICE] if self.is_sliced else self.groups
        return _build_window([_PREFIX, *partition_cols], self.order_by, backwards)

    def _with_carry(
        self, slice_agg: Column, carry_agg: Column, backwards: bool = False
    ) -> DataFrame:
        """Add a carry column: ``carry_agg`` over the ``slice_agg`` results of preceding slices."""
        slice_cols = [column(name) for name in (*self.groups, _SLICE)]
        slice_key = F.struct(*slice_cols)
        preceding_window = _before(_build_window(self.groups, [_SLICE], backwards))
        carry_df = (
            self.rows.where(F.col(_SLICE) != _UNSPLIT)
            .groupBy(*slice_cols)
            .agg(slice_agg.alias(_CARRY))
            .select(
                slice_key.alias("_carried_to"),
                carry_agg.over(preceding_window).alias(_CARRY),
            )
        )
        joined_df = self.rows.join(
            F.broadcast(carry_df), slice_key == F.col("_carried_to"), "left"
        )
        return joined_df.drop("_carried_to")


def number_duplicates(
    df: DataFrame,
    text_col: str,
    within: Sequence[str],
    order_by: Sequence[str],
    name: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Add column ``name``: ``text_col`` with duplicates suffixed, e.g. Name, Name2, Name3.

    Strings are compared exactly and nulls stay null. A suffixed value may collide with an existing
    one. With ``drop_copies``, exact duplicate rows are removed before numbering.
    """
    numbered_df = (
        SkewSafeWindow.of(df, [*within, text_col], order_by, drop_copies)
        .number("_nth")
        .frame()
    )
    return numbered_df.withColumn(
        name, append_occurrence_suffix(column(text_col), F.col("_nth"))
    ).drop("_nth")


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the DataFrame by ``order_by``.

    The input partition ID breaks ties, so even heavily duplicated rows are spread over several
    partitions. Such rows compress extremely well, so the partition count is set explicitly to stop
    adaptive query execution (AQE) from coalescing them again.
    """
    partition_args = [] if is_small(df) else [get_shuffle_partitions(df.sparkSession)]
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )


def _build_window(
    within: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    sort_cols = [
        column(name).desc() if backwards else column(name) for name in order_by
    ]
    return Window.partitionBy(*map(column, within)).orderBy(*sort_cols)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
