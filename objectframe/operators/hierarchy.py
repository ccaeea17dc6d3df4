"""Traverse parent-child hierarchies of any depth.

A record's parent is the record whose unique key equals its parent field. A null or unmatched
parent value means the record has no parent. The graph may contain cycles.

Traversal uses pointer jumping: each iteration at least doubles the distance covered, so a chain of
length n takes about log2(n) iterations. An iteration holds at most one row per record, and the
transitive closure is never built. Each iteration is staged to shared storage, so losing an executor
recomputes only that iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.operators.joins import Salt, join_to_one
from objectframe.operators.reshape import union_batches
from objectframe.operators.skew import fits_broadcast, find_hot_keys, stage_if_large
from objectframe.sources.scratch import stage, stage_with_metrics

# When the edges can be broadcast, extra hops need no shuffle and reduce the number of iterations.
_BROADCAST_HOPS = 3


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow edges (``node``, ``next``) and return each ``node`` with its ``end`` and ``steps``.

    A path ends at a node with no outgoing edge. Nodes that never reach one are excluded.
    """
    active_df = edges.selectExpr(
        "node", "next AS end", "1L AS steps", "false AS arrived"
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        pointers = union_batches([active_df, *resolved_dfs])
        pointers = pointers.selectExpr("node", "struct(end, steps, arrived) AS ahead")
        for _ in range(_BROADCAST_HOPS if fits_broadcast(pointers) else 1):
            active_df = join_to_one(
                active_df, pointers, "end", "node", "left"
            ).selectExpr(
                "node",
                "coalesce(ahead.end, end) AS end",
                "steps + coalesce(ahead.steps, 0) AS steps",
                "coalesce(ahead.arrived, true) AS arrived",
            )
        staged_df, metrics = stage_with_metrics(
            active_df, rows=F.count("*"), arrived=F.count_if("arrived")
        )
        resolved_dfs.append(staged_df.where("arrived"))
        active_df = staged_df.where("NOT arrived")
        # Each iteration resolves the shortest remaining finite path, so stop if none was resolved.
        if metrics["arrived"] in (0, metrics["rows"]):
            return union_batches(resolved_dfs).selectExpr(
                "node", "end", "int(steps) AS steps"
            )


def find_roots(
    df: DataFrame, key_col: str, parent_col: str, stop: Column | None = None
) -> DataFrame:
    """Return each record's ``key_col``, its ``root_id`` and its ``depth`` below that root.

    A record is its own root if it has no parent or satisfies ``stop``. Records in a cycle and
    their descendants have no root and are excluded.
    """
    parent_expr = (
        column(parent_col) if stop is None else F.when(~stop, column(parent_col))
    )
    edges = stage(
        _build_edges(df.withColumn("_above", parent_expr), key_col, "_above", [])
    )
    roots = edges.where("next IS NULL").selectExpr("node", "node AS end", "0 AS steps")
    paths = roots.unionByName(find_terminal_nodes(edges.where("next IS NOT NULL")))
    return paths.toDF(key_col, "root_id", "depth")


def find_descendants(
    df: DataFrame, key_col: str, parent_col: str, keys: DataFrame
) -> DataFrame:
    """Return the records listed in the single-column DataFrame ``keys`` and all their descendants.

    ``listed_id`` is the nearest listed ancestor (or the record itself), ``distance`` hops away.
    """
    seed_keys = keys.toDF("listed").distinct().withColumn("_is_listed", F.lit(True))
    flagged_df = join_to_one(
        df.select(column(key_col), column(parent_col)),
        seed_keys,
        key_col,
        "listed",
        "left",
    )
    paths = find_roots(
        flagged_df, key_col, parent_col, stop=F.col("_is_listed").isNotNull()
    )
    descendants = join_to_one(paths, seed_keys, "root_id", "listed", "left_semi")
    return df.join(descendants.toDF(key_col, "listed_id", "distance"), key_col)


def aggregate_subtrees(
    df: DataFrame,
    key_col: str,
    parent_col: str,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over each record and all its descendants, counting each record once.

    ``sums`` lists non-null columns to sum and ``maxima`` lists columns to take the maximum of.
    Records in the same cycle are all descendants of each other, so they get the same aggregates.
    """
    measures = [*sums, *maxima]
    agg_exprs = [
        *(F.sum(column(name)).alias(name) for name in sums),
        *(F.max(column(name)).alias(name) for name in maxima),
    ]
    edges = stage(_build_edges(df, key_col, parent_col, measures))
    propagated_df = stage_if_large(_propagate_totals(edges, sums, maxima, agg_exprs))

    # Propagation overcounts sums in cycles, so recompute each cycle's total from its own nodes and
    # its attached subtrees. The minimum key in the connected component identifies the cycle.
    cycle_nodes = propagated_df.where("fed").select(
        "node", F.col("least").alias("cycle")
    )
    tree_nodes = propagated_df.where("NOT fed")
    contributions = union_batches(
        [
            edges.select("node", *map(column, measures)),
            tree_nodes.select(F.col("next").alias("node"), *map(column, measures)),
        ]
    )
    cycle_totals = (
        join_to_one(contributions, cycle_nodes, "node", "node")
        .groupBy("cycle")
        .agg(*agg_exprs)
    )
    node_totals = union_batches(
        [tree_nodes, join_to_one(cycle_nodes, cycle_totals, "cycle", "cycle")]
    )
    return node_totals.select(F.col("node").alias(key_col), *map(column, measures))


def _build_edges(
    df: DataFrame, key_col: str, parent_col: str, extra_cols: Sequence[str]
) -> DataFrame:
    """Return ``node``, ``next`` and ``extra_cols``; ``next`` is null unless the parent exists."""
    nodes = df.select(
        column(key_col).alias("node"),
        column(parent_col).alias("_parent"),
        *map(column, extra_cols),
    )
    existing_keys = df.select(
        column(key_col).alias("known"), column(key_col).alias("next")
    )
    return join_to_one(nodes, existing_keys, "_parent", "known", "left").drop("_parent")


def _propagate_totals(
    edges: DataFrame,
    sums: Sequence[str],
    maxima: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Propagate totals to ancestors. In the result, ``fed`` marks exactly the nodes in cycles.

    Before iteration k, a node holds the totals of the nodes fewer than 2^k hops below it, and
    ``jump`` is its ancestor 2^k hops up. Sending totals to that ancestor doubles the depth covered.
    """
    incoming = F.col("inflow")
    active_df = edges.selectExpr("*", "next AS jump", "node AS least", "true AS fed")
    finished_dfs: list[DataFrame] = []
    while True:
        message_agg = F.struct(
            *agg_exprs, F.min("least").alias("least"), F.bool_or("fed").alias("fed")
        )
        by_ancestor = active_df.where("jump IS NOT NULL").groupBy(
            F.col("jump").alias("node")
        )
        joined_df = active_df.join(
            by_ancestor.agg(message_agg.alias("inflow")), "node", "left"
        )
        pointers = active_df.selectExpr("node", "jump AS further")
        salt = Salt(find_hot_keys(active_df, F.col("jump")))
        updated_df = join_to_one(
            joined_df, pointers, "jump", "node", "left", salt
        ).select(
            "node",
            "next",
            *(
                (column(name) + F.coalesce(incoming[name], F.lit(0))).alias(name)
                for name in sums
            ),
            *(F.greatest(column(name), incoming[name]).alias(name) for name in maxima),
            F.col("further").alias("jump"),
            F.least("least", incoming["least"]).alias("least"),
            incoming.isNotNull().alias("fed"),
            # Once every `fed` node receives from a `fed` node, only cycle nodes still receive totals.
            (~incoming["fed"] | (incoming["least"] < F.col("least"))).alias(
                "unsettled"
            ),
        )
        updated_df, metrics = stage_with_metrics(
            updated_df, unsettled=F.count_if("unsettled")
        )
        # `fed` starts true for all nodes, so the first iteration cannot tell trees from cycles.
        if finished_dfs and not metrics["unsettled"]:
            return union_batches([*finished_dfs, updated_df])
        finished_dfs.append(updated_df.where("jump IS NULL AND NOT fed"))
        active_df = updated_df.where("jump IS NOT NULL OR fed")
