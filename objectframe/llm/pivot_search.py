"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot; a cell is a range of these
keys. A query first searches its own cell and uses the k-th best score as a pruning threshold. It is
then routed only to the cells that the triangle inequality cannot prune. Within each cell, sorted
rings are expanded until the same bound ends the search (see ``annuli``).

Each task processes one block of a cell's vectors and one block of its queries, so skew on either
side is tolerated. Apart from the sample used to fit the cells, only one row per cell is collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from objectframe.llm.annuli import (
    NO_SCORE,
    Cells,
    as_matrix,
    pairwise_distances,
    score_upper_bound,
    search_rings,
    squared_norms,
)
from objectframe.llm.frames import AliasedFrame, bounded_sample
from objectframe.sources.scratch import releasing_shuffles, stage

_KEYED_SCHEMA = "id long, vector array<long>, cell long, distance double, norm double"
_PROBE_SCHEMA = (
    "id long, vector array<long>, variant long, floor long, cell long, distance double"
)
_RESULT_SCHEMA = "id long, variant long, vec_id long, score long"
_QUERY_KEY = ["id", "variant"]
_BATCH_ROWS = 1024
_MIN_CELL_POINTS = 4


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """Indexed vectors, with per-cell statistics (row count, radii, max norm) in ``contents``."""

    entries: DataFrame
    cells: Cells
    contents: dict[str, np.ndarray]
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        pivots: int = 64,
        sample_rows: int = 8192,
        block_rows: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PivotIndex:
        """Build an index over integer vectors, fitting the cells on at most ``sample_rows`` rows.

        Rows are dropped if the id or vector is null, the vector contains a null, or its squared
        norm overflows 64 bits. Vectors of different dimensions are compared as if zero-padded.
        Each task receives at most about ``block_rows`` vectors. ``block_rows`` and ``pivots``
        affect performance only. Other columns are ignored.
        """
        valid_vectors = stage(_filter_valid_vectors(vectors, id_column, vector_column))
        sample = bounded_sample(
            valid_vectors, F.struct("id", "vector"), sample_rows
        ).toArrow()
        cell_points = max(
            block_rows * len(sample) // max(valid_vectors.count(), 1), _MIN_CELL_POINTS
        )
        cells = Cells.fit(as_matrix(sample["vector"]), pivots, cell_points)
        entries = stage(
            valid_vectors.mapInArrow(partial(_assign_cells, cells), _KEYED_SCHEMA)
        )
        cell_stats = entries.groupBy("cell").agg(
            F.count("*").alias("rows"),
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("norm"),
        )
        return cls(entries, cells, _collect_cell_stats(cell_stats, cells), block_rows)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        A query never matches its own id. Ties are broken by the smaller id, and a query with fewer
        than ``k`` candidates returns all of them. Duplicate candidates count separately, while
        duplicate queries are deduplicated; different vectors with the same id are separate queries.
        Invalid queries are dropped by the same rules as indexed rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        with releasing_shuffles(queries.sparkSession):
            valid_queries = _filter_valid_vectors(
                queries, id_column, vector_column
            ).distinct()
            valid_queries = valid_queries.mapInArrow(
                partial(_assign_cells, self.cells), _KEYED_SCHEMA
            )
            valid_queries = stage(
                valid_queries.withColumn("variant", F.xxhash64("vector"))
            )
            initial_top_k = stage(
                _select_top_k(
                    self._visit(valid_queries.withColumn("floor", F.lit(NO_SCORE)), k),
                    k,
                )
            )

            thresholds = initial_top_k.where(F.col("rank") == k).select(
                *_QUERY_KEY, "score"
            )
            valid_queries = valid_queries.join(thresholds, _QUERY_KEY, "left")
            valid_queries = valid_queries.withColumn(
                "floor", F.coalesce("score", F.lit(NO_SCORE))
            )
            probes = stage(
                valid_queries.mapInArrow(
                    partial(_route_queries, self.cells, self.contents), _PROBE_SCHEMA
                )
            )
            candidates = initial_top_k.drop("rank").unionByName(self._visit(probes, k))
        return _select_top_k(candidates, k).select(
            F.col("id").alias("query_id"), "rank", "vec_id", "score"
        )

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each block of a cell's vectors with each block of the queries routed to it."""
        probe_counts = _collect_cell_stats(probes.groupBy("cell").count(), self.cells)[
            "count"
        ]
        query_blocks, entry_blocks = (
            F.lit(np.ceil(row_counts / self.block_rows).astype(np.int32))[
                F.col("cell").cast("int")
            ]
            for row_counts in (probe_counts, self.contents["rows"])
        )

        def group_by_block_pair(
            df: DataFrame,
            block_column: str,
            block_count: Column,
            other_column: str,
            other_count: Column,
        ):
            df = df.where(other_count > 0).withColumn(
                block_column, F.pmod(F.hash("id", "vector"), block_count)
            )
            df = df.withColumn(
                other_column, F.explode(F.sequence(F.lit(0), other_count - 1))
            )
            return df.groupBy("cell", "query_block", "entry_block")

        queries = group_by_block_pair(
            probes, "query_block", query_blocks, "entry_block", entry_blocks
        )
        entries = group_by_block_pair(
            self.entries, "entry_block", entry_blocks, "query_block", query_blocks
        )
        return queries.cogroup(entries).applyInArrow(
            lambda query_block, held: _search_block(query_block, held, k),
            _RESULT_SCHEMA,
        )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    source = AliasedFrame(vectors)
    df = source.frame.select(source[id_column].cast("long"), source[vector_column])
    if not isinstance(df.schema[1].dataType.elementType, IntegralType):
        raise TypeError("The vectors must hold integers; see quantize")
    df = df.toDF("id", "vector").withColumn(
        "vector", F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.where(F.col("id").isNotNull() & (squared_norm < 2.0**63))


def _collect_cell_stats(cell_stats: DataFrame, cells: Cells) -> dict[str, np.ndarray]:
    """Collect at most one row per ``cell`` into an array per column; missing cells are zero."""
    table = cell_stats.toArrow()
    return {
        name: np.bincount(
            table["cell"].to_numpy(), table[name].to_numpy(), len(cells.pivot)
        )
        for name in table.drop_columns("cell").column_names
    }


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _iter_matrix_batches(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            yield rows, as_matrix(rows["vector"])


def _assign_cells(cells: Cells, batches: Iterator[pa.RecordBatch]):
    for rows, matrix in _iter_matrix_batches(batches):
        columns = [
            rows["id"],
            rows["vector"],
            *cells.locate(matrix),
            squared_norms(matrix),
        ]
        yield pa.record_batch(columns, ["id", "vector", "cell", "distance", "norm"])


def _route_queries(
    cells: Cells, held: dict[str, np.ndarray], batches: Iterator[pa.RecordBatch]
):
    """Emit a row per query and additional cell whose upper bound meets the query's threshold."""
    for rows, matrix in _iter_matrix_batches(batches):
        distances = pairwise_distances(matrix, cells.pivots)[:, cells.pivot]
        norms = squared_norms(matrix)
        bounds = score_upper_bound(
            norms[:, None], distances, held["inner"], held["outer"], held["norm"]
        )
        should_probe = (bounds >= rows["floor"].to_numpy()[:, None]) & (
            held["rows"] > 0
        )
        should_probe[np.arange(len(rows)), rows["cell"].to_numpy()] = False
        queries = rows.select(["id", "vector", "variant", "floor"])
        probe_pairs = np.argwhere(should_probe)
        for start in range(0, len(probe_pairs), _BATCH_ROWS):
            query_idx, cell_idx = probe_pairs[start : start + _BATCH_ROWS].T.copy()
            probes = queries.take(query_idx).append_column("cell", pa.array(cell_idx))
            yield probes.append_column(
                "distance", pa.array(distances[query_idx, cell_idx])
            )


def _search_block(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    scores, ids = search_rings(queries, entries, k)
    has_score = scores != NO_SCORE
    matches = queries.select(_QUERY_KEY).take(np.nonzero(has_score)[0])
    return matches.append_column("vec_id", [ids[has_score]]).append_column(
        "score", [scores[has_score]]
    )
