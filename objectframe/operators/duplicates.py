"""Find duplicate records that represent the same entity.

Records that share a key are linked to one representative of their group rather than pairwise, so
the cost stays linear in the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.operators.hierarchy import find_terminal_nodes
from objectframe.operators.joins import join_to_one
from objectframe.sources.scratch import IterationStager


def find_duplicates(
    records: DataFrame, id_col: str, key: str, created_col: str
) -> DataFrame:
    """Return the records that share a non-null ``key``, with ``survivor_id`` and ``group_size``.

    The survivor is the earliest created record, with nulls last and ties broken by smallest id.
    """
    keyed = records.where(column(key).isNotNull())
    survivor_order = F.struct(
        column(created_col).isNull(), column(created_col), column(id_col)
    )
    groups = keyed.groupBy(column(key)).agg(
        F.min(survivor_order)[id_col].alias("survivor_id"),
        F.count("*").alias("group_size"),
    )
    members = keyed.select(column(id_col), column(key))
    return join_to_one(members, groups.where("group_size > 1"), key, key)


def cluster_by_shared_keys(
    records: DataFrame, id_col: str, keys: Sequence[Column]
) -> DataFrame:
    """Cluster records that are transitively connected by shared non-null ``keys``.

    Every record gets the smallest id in its cluster as ``cluster_id``, and the ``cluster_size``.
    """
    node = column(id_col).alias("node")
    node_keys = (
        records.select(node, F.posexplode(F.array(*keys)).alias("which", "value"))
        .where(F.col("value").isNotNull())
        .select("node", F.concat_ws(":", "which", "value").alias("key"))
    )
    groups = node_keys.groupBy("key").agg(
        F.min("node").alias("next"), F.count("*").alias("holders")
    )
    edges = join_to_one(node_keys, groups.where("holders > 1"), "key", "key")

    components = connected_components(edges.select("node", "next"))
    members = records.select(node).join(components, "node", "left")
    members = members.select("node", F.coalesce("end", "node").alias("cluster_id"))
    non_root_counts = components.groupBy("end").count()
    return join_to_one(members, non_root_counts, "cluster_id", "end", "left").select(
        F.col("node").alias(id_col),
        "cluster_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("cluster_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges (``node``, ``next``).

    Each node is mapped to the smallest node in its component as ``end``. Those root nodes get no
    row themselves. Each iteration links every node to its smallest neighbour with a lower id, then
    contracts the resulting trees to their roots. The node count at least halves every two
    iterations, so long chains take a logarithmic number of iterations. A completed iteration keeps
    only its merges in shared storage, not its edges.
    """
    merges: list[DataFrame] = []
    edge_stager = IterationStager()
    parent_stager = IterationStager()
    label_stager = IterationStager()
    while True:
        oriented_edges = edges.where("node != next").selectExpr(
            "greatest(node, next) AS node", "least(node, next) AS next"
        )
        edges = edge_stager.stage(oriented_edges.distinct())
        if edges.isEmpty():
            break
        parent_edges = parent_stager.stage(
            edges.groupBy("node").agg(F.min("next").alias("next"))
        )
        merges.append(find_terminal_nodes(parent_edges).drop("steps"))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", merges[-1]), "next", merges[-1]
        )

    components = merges.pop() if merges else edges.toDF("node", "end")
    for merge in reversed(merges):
        components = label_stager.stage(
            components.unionByName(_relabel_nodes(merge, "end", components))
        )
    return components


def _relabel_nodes(df: DataFrame, node_col: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    joined = join_to_one(
        df, merge_map.toDF("merged", "merged_into"), node_col, "merged", "left"
    )
    return joined.withColumn(node_col, F.coalesce("merged_into", node_col)).drop(
        "merged_into"
    )
