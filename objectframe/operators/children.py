"""Joins, aggregations and sampling over parent-child relationships.

Parents are unique by ``Id``. Children reference their parent through a foreign key column and may
have been loaded twice: rows with the same ``Id`` are duplicates and are counted once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.functions.text import string_array_literal
from objectframe.operators.joins import Salt, join_to_one
from objectframe.operators.reshape import collect_ordered, union_batches
from objectframe.operators.skew import is_small, split_by_hot_keys
from objectframe.session import get_shuffle_partitions

_SAMPLE_BUCKETS = 2**32


def with_newest_children(
    parents: DataFrame, children: DataFrame, foreign_key: str, created_col: str, n: int
) -> DataFrame:
    """Add each parent's ``child_count`` and the ``newest_ids`` of up to ``n`` children.

    Null creation times sort last, and ties are broken by smallest id. Deduplication, counting,
    ranking and the join share one shuffle by parent. Children of hot keys are first counted and
    reduced to the top ``n`` within each partition, so they don't all end up in one task.
    """
    rows = children.select(
        column(foreign_key).alias("Id"), F.col("Id").alias("child"), column(created_col)
    )
    cold, hot = split_by_hot_keys(rows.dropna(subset=["Id"]), F.col("Id"))
    recency_window = Window.partitionBy("Id").orderBy(
        column(created_col).desc(), "child"
    )
    rank = F.row_number().over(recency_window)
    is_top_n = F.col("place") <= n

    if not is_small(rows):
        # Hot-key rows compress so well that AQE would coalesce them into a few large tasks.
        hot = hot.repartition(
            get_shuffle_partitions(rows.sparkSession), *map(column, rows.columns)
        )
    hot = hot.distinct()
    hot_counts = hot.groupBy("Id").agg(F.count("*").alias("hot_count"))
    hot_top_n = (
        hot.withColumn("place", rank)
        .where(is_top_n)
        .drop("place")
        .join(hot_counts, "Id")
    )

    flagged = union_batches([cold, hot_top_n]).withColumn(
        "is_copy", _is_duplicate(recency_window)
    )
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = flagged.where("NOT is_copy").withColumns(
        {
            "place": rank,
            "child_count": F.coalesce("hot_count", F.count("*").over(full_window)),
        }
    )
    top_n = ranked.where(is_top_n)
    summary = collect_ordered(
        top_n, ["Id", "child_count"], {"newest_ids": "child"}, ["place"]
    )
    return parents.join(summary, "Id", "left").withColumns(
        {
            "child_count": F.coalesce("child_count", F.lit(0)),
            "newest_ids": F.coalesce("newest_ids", F.array()),
        }
    )


def find_orphan_keys(
    children: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find non-null foreign key values that have no matching parent row.

    ``parents`` maps each foreign key column to its parent table. The output columns are
    ``field_name``, ``missing_id`` and ``child_count``. All foreign keys are checked in one join.
    """
    key_values = F.posexplode(F.array(*map(column, parents))).alias(
        "link", "missing_id"
    )
    child_keys = children.select("Id", key_values).dropna(subset=["missing_id"])
    parent_keys = union_batches(
        [
            parent.select(
                F.expr(f"struct({key_index} AS link, Id AS missing_id) AS known")
            )
            for key_index, parent in enumerate(parents.values())
        ]
    )
    orphans = join_to_one(
        child_keys, parent_keys, F.struct("link", "missing_id"), "known", "left_anti"
    )
    field_name = string_array_literal(parents)[F.col("link")].alias("field_name")
    return orphans.groupBy(field_name, "missing_id").agg(
        F.count_distinct("Id").alias("child_count")
    )


def join_child_aggregates(parents: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left join each summary's measures to the parents, filling missing values with zero.

    A summary has one row per parent, with the parent id in its first column. Since children are
    aggregated before the join, neither a hot parent nor multiple child tables cause fan-out.
    """
    for summary in summaries:
        measures = summary.columns[1:]
        parents = parents.join(summary.toDF("Id", *measures), "Id", "left").fillna(
            0, measures
        )
    return parents


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Return whether a key is sampled. For a given seed, the result is the same in any table."""
    if not 0 <= fraction <= 1:
        raise ValueError("A fraction must be between 0 and 1")
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SAMPLE_BUCKETS))
    return bucket < int(fraction * _SAMPLE_BUCKETS)


def sample_parents_with_children(
    parents: DataFrame,
    children: DataFrame,
    foreign_key: str,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Deterministically sample parents with all their children, as ``parent_id`` and ``child_id``.

    A parent without children gets one row with a null ``child_id``. Both sides are sampled before
    the join, so only the sampled fraction of each is shuffled.
    """
    in_sample = is_sampled(F.col("parent_id"), fraction, seed)
    parent_ids = parents.select(F.col("Id").alias("parent_id")).where(in_sample)
    pairs = children.select(
        column(foreign_key).alias("parent_id"), F.col("Id").alias("child_id")
    )
    pairs = pairs.where(in_sample)
    matched = join_to_one(
        pairs, parent_ids, "parent_id", "parent_id", "left_semi"
    ).distinct()
    childless = parent_ids.join(
        pairs.select("parent_id").distinct(), "parent_id", "left_anti"
    )
    return union_batches([matched, childless])


def rollup_children(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    outer: str,
    inner: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Roll up children by the parent column ``outer`` and the child column ``inner``.

    ``level`` is 2 for an (``outer``, ``inner``) group, 1 for an ``outer`` subtotal and 0 for the
    grand total, which is returned even if there are no children. Each row has ``child_count``,
    ``parent_count`` (distinct foreign key values, including orphans) and the totals in ``sums``,
    which maps output names to the columns to sum.

    Deduplication, flagging each key's first rows and the parent join share one shuffle by foreign
    key. Hot keys are pre-aggregated to one row per ``inner`` value, so no salting is needed.
    """
    measures = [column(source).alias(name) for name, source in sums.items()]
    sum_exprs = [F.sum(column(name)).alias(name) for name in ("child_count", *sums)]
    rows = children.select(
        "Id", column(foreign_key).alias("_link"), column(inner), *measures
    )
    cold, hot = split_by_hot_keys(
        rows.withColumn("child_count", F.lit(1)), F.col("_link")
    )
    hot_totals = hot.distinct().groupBy("_link", column(inner)).agg(*sum_exprs)

    parent_window = Window.partitionBy("_link").orderBy(
        column(inner), "Id", *map(column, sums)
    )
    flagged = cold.unionByName(hot_totals, allowMissingColumns=True).withColumns(
        {
            "_is_copy": _is_duplicate(parent_window),
            "_new_link": F.row_number().over(parent_window) == 1,
            "_new_inner": ~column(inner).eqNullSafe(
                F.lag(column(inner)).over(parent_window)
            ),
        }
    )
    parent_groups = parents.select("Id", column(outer))
    expanded = (
        join_to_one(
            flagged.where("NOT _is_copy"),
            parent_groups,
            "_link",
            "Id",
            "left",
            Salt(None),
        )
        .withColumn("level", F.explode(F.lit([2, 1, 0])))
        .withColumn(outer, F.when(F.col("level") > 0, column(outer)))
        .withColumn(inner, F.when(F.col("level") > 1, column(inner)))
    )
    distinct_parent_id = F.when(
        F.expr("_new_link OR (_new_inner AND level = 2)"), F.col("_link")
    )
    empty_total = children.sparkSession.sql("SELECT 0 AS level, 0L AS child_count")
    return (
        union_batches([expanded, empty_total])
        .groupBy("level", column(outer), column(inner))
        .agg(
            sum_exprs[0],
            F.count(distinct_parent_id).alias("parent_count"),
            *sum_exprs[1:],
        )
    )


def _is_duplicate(window: WindowSpec) -> Column:
    """Flag rows that tie with an earlier row. Unlike ``distinct``, this needs no extra shuffle."""
    return F.rank().over(window) < F.row_number().over(window)
