"""Connected components of similarity graphs, which are dense within near-duplicate clusters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.operators.duplicates import connected_components
from objectframe.operators.joins import join_to_one
from objectframe.sources.scratch import stage, stage_with_metrics


def find_connected_components(
    links: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``root``.

    ``links`` is an edge list with columns ``low`` and ``high``. Each task first contracts about
    ``edges_per_task`` edges locally. The only remaining edges connect roots assigned to the same
    node by different tasks, and these are resolved with iterative joins.
    """
    links, metrics = stage_with_metrics(links, links=F.count("*"))
    num_tasks = max(math.ceil(metrics["links"] / edges_per_task), 1)
    bucketed = links.withColumn(
        "task", F.pmod(F.xxhash64("low", "high"), F.lit(num_tasks))
    )
    local_roots = stage(
        bucketed.groupBy("task").applyInArrow(_contract_edges, "node long, root long")
    )
    if num_tasks == 1:
        return local_roots

    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("least"))
    root_edges = local_roots.join(min_roots, "node").selectExpr(
        "root AS node", "least AS next"
    )
    global_roots = connected_components(root_edges).toDF("merged", "end")
    resolved = join_to_one(min_roots, global_roots, "least", "merged", "left")
    return resolved.select("node", F.coalesce("end", "least").alias("root"))


def _contract_edges(links: pa.Table) -> pa.Table:
    """Union each root with its smallest neighbour and compress paths until no edges remain."""
    endpoints = np.concatenate((links["low"].to_numpy(), links["high"].to_numpy()))
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "root": nodes[parent]})
